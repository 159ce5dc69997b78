"""Group duplicate centre records and build a master record for each group.

Two records match if they are in the same department, have similar names, and share an address or
phone number. Department and contact form the blocking key, and only distinct names are compared
within a block. Records with identical names are linked to the first such record, so the number of
edges grows linearly rather than quadratically with the number of duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    min_by,
    posexplode,
    struct,
    when,
)

from comarca.functions.cells import missing_to_null
from comarca.functions.text import fold_accents
from comarca.operators.graphs import connected_components
from comarca.operators.hot_keys import materialize_with_hot_keys
from comarca.operators.joins import lookup_join
from comarca.operators.similarity import close_text_pairs
from comarca.plans.cleaning.centres import assign_centre_ids, standardise_departments
from comarca.plans.cleaning.registers import Registers
from comarca.plans.model.geography import province_id
from comarca.storage import materialize

MAX_NAME_EDITS = 2

_CONTACT_KEY = ["province_id", "department", "kind", "contact"]
_SPELLING_KEY = [*_CONTACT_KEY, "text"]


def prepare_match_records(registers: Registers) -> DataFrame:
    """Return each ``centre_id`` with its cleaned match columns, using null for missing values."""
    columns = ["province_code", "department", "centre_name", "address", "phone"]
    cleaned_df = standardise_departments(
        registers.repaired_centres(columns), registers.centre_aliases
    )
    name, address = (
        missing_to_null(col(column)) for column in ("centre_name", "address")
    )
    return assign_centre_ids(cleaned_df, registers.table("centre_rows")).select(
        "centre_id",
        province_id(),
        missing_to_null(col("department")).alias("department"),
        fold_accents(name).alias("name"),
        fold_accents(address).alias("address"),
        missing_to_null(col("phone")).alias("phone"),
    )


def assign_master_ids(
    records_df: DataFrame, max_edits: int = MAX_NAME_EDITS
) -> DataFrame:
    """Map each ``centre_id`` to a ``master_id``, the lowest id in its connected component."""
    records_df = materialize(records_df)
    contacts = posexplode(array("address", "phone")).alias("kind", "contact")
    exploded_df = records_df.select("*", contacts, col("name").alias("text"))
    keyed_df, hot_keys = materialize_with_hot_keys(
        exploded_df.select("centre_id", *_SPELLING_KEY).dropna(), _SPELLING_KEY
    )
    spellings_df = materialize(
        keyed_df.groupBy(*_SPELLING_KEY).agg(
            F.min("centre_id").alias("first"), count("*").alias("uses")
        )
    )
    exact_matches_df = lookup_join(
        keyed_df, spellings_df.where(col("uses") > 1), _SPELLING_KEY, "inner", hot_keys
    )
    other_spellings_df = spellings_df.withColumnsRenamed(
        {"text": "other_text", "first": "other_first"}
    )
    fuzzy_matches_df = (
        close_text_pairs(spellings_df, _CONTACT_KEY, max_edits)
        .join(spellings_df, _SPELLING_KEY)
        .join(other_spellings_df, [*_CONTACT_KEY, "other_text"])
    )
    edges_df = exact_matches_df.select("centre_id", "first").union(
        fuzzy_matches_df.select("first", "other_first")
    )
    components_df = connected_components(edges_df).toDF("centre_id", "master_id")
    mapping_df = records_df.select("centre_id").join(components_df, "centre_id", "left")
    return materialize(
        mapping_df.withColumn("master_id", coalesce("master_id", "centre_id"))
    )


def build_master_records(centres_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Apply survivorship rules to build one row per ``master_id``, with its ``records`` count.

    ``name`` is the most frequent spelling, since typos rarely repeat; ties go to the earliest.
    ``capacity`` is the latest non-null value.
    """
    known_capacity = when(isnotnull("capacity"), struct("centre_id", "capacity"))
    return materialize(
        centres_df.join(mapping_df, "centre_id")
        .groupBy("master_id", "department_id", "name")
        .agg(
            count("*").alias("uses"),
            F.min("centre_id").alias("first"),
            F.max(known_capacity).alias("latest"),
        )
        .groupBy("master_id")
        .agg(
            F.sum("uses").alias("records"),
            min_by("name", struct(-col("uses"), "first")).alias("name"),
            F.max("latest")["capacity"].alias("capacity"),
            F.max("department_id").alias("department_id"),
        )
    )


def build_master_emails(
    centre_emails_df: DataFrame, mapping_df: DataFrame
) -> DataFrame:
    """Return each group's distinct emails keyed by master id, or one null email if it has none."""
    distinct_df = (
        centre_emails_df.join(mapping_df, "centre_id")
        .select("master_id", "email")
        .distinct()
    )
    emails_df = materialize(distinct_df.withColumnRenamed("master_id", "centre_id"))
    non_null_df = emails_df.dropna()
    ids_with_email_df = non_null_df.select("centre_id").distinct()
    return non_null_df.unionByName(
        emails_df.where(isnull("email")).join(ids_with_email_df, "centre_id", "anti")
    )
