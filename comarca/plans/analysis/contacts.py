"""Analysis of school and cultural centre e-mail addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    lower,
    posexplode_outer,
    sort_array,
    transform,
    zeroifnull,
)

from comarca.functions.emails import email_provider, extract_emails
from comarca.operators.aggregates import count_by
from comarca.operators.graphs import connected_components
from comarca.operators.joins import lookup_join
from comarca.operators.ordering import add_group_row_number
from comarca.plans.cleaning.schools import school_id
from comarca.storage import materialize


def count_email_providers(school_rows: DataFrame, centre_rows: DataFrame) -> DataFrame:
    """Count addresses and raw rows per register and e-mail provider, ranked by address count."""
    email_texts = school_rows.select(
        lit("schools").alias("register"), "email_text"
    ).unionByName(centre_rows.select(lit("centres").alias("register"), "email_text"))
    # Sort each row's providers so first occurrences can be detected without a shuffle.
    providers = sort_array(transform(extract_emails(col("email_text")), email_provider))
    is_first_occurrence = ~col("provider").eqNullSafe(get("providers", col("nth") - 1))
    counts = (
        email_texts.withColumn("providers", providers)
        .select(
            "register",
            "providers",
            posexplode_outer("providers").alias("nth", "provider"),
        )
        .groupBy("register", "provider")
        .agg(
            count("*").alias("addresses"),
            count_if(is_first_occurrence).alias("row_count"),
        )
        .dropna()
    )
    return add_group_row_number(
        counts, ["register"], [desc("addresses"), "provider"], "position"
    )


def find_shared_addresses(school_rows: DataFrame, centres: DataFrame) -> DataFrame:
    """Return the e-mail addresses used by two or more schools or centres, ignoring case."""
    distinct_emails = array_distinct(
        transform(extract_emails(col("email_text")), lower)
    )
    email = explode(distinct_emails).alias("email")
    school_emails = (
        school_rows.select(school_id(), "email_text")
        .select("school_id", email)
        .distinct()
    )
    all_emails = school_emails.unionByName(
        centres.select(email, lit(1).alias("centre")), True
    )
    return (
        all_emails.groupBy("email")
        .agg(count("centre").alias("centres"), count("school_id").alias("schools"))
        .where(col("centres") + col("schools") >= 2)
    )


def build_contact_groups(centre_emails: DataFrame) -> DataFrame:
    """Group centres into the connected components formed by shared e-mail addresses."""
    normalized_emails = materialize(
        centre_emails.select("centre_id", lower("email").alias("email"))
    )
    # Link each centre to the lowest centre_id with the same address to avoid generating all pairs.
    shared_emails = (
        normalized_emails.dropna()
        .groupBy("email")
        .agg(F.min("centre_id").alias("first_user"), count("*").alias("users"))
        .where(col("users") > 1)
    )
    edges = lookup_join(normalized_emails, shared_emails, ["email"], "inner").select(
        "centre_id", "first_user"
    )
    components = connected_components(edges.distinct()).toDF("centre_id", "group_id")
    centre_groups = (
        normalized_emails.select("centre_id")
        .distinct()
        .join(components, "centre_id", "left")
        .withColumn("group_id", coalesce("group_id", "centre_id"))
    )
    return lookup_join(
        centre_groups, count_by(components, ["group_id"], "others"), ["group_id"]
    ).select("centre_id", "group_id", (zeroifnull("others") + 1).alias("group_size"))
