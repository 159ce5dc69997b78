"""Check the raw registers against the functional dependencies the normalised model assumes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    posexplode,
    when,
)

from comarca.functions.cells import as_integer, missing_to_null
from comarca.functions.ratios import rate
from comarca.functions.text import fold_accents

# Expected (determinant, dependent) column pairs for each raw table.
FUNCTIONAL_DEPENDENCIES = {
    "school_rows": (
        ("school_code", "school_name"),
        ("school_code", "department"),
        ("locality_code", "locality"),
        ("locality_code", "department"),
        ("department", "province"),
    ),
    "centre_rows": (
        ("province_code", "province"),
        ("department_code", "department"),
        ("centre_name", "address"),
    ),
}


def check_functional_dependencies(
    df: DataFrame, column_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """For each pair, count the keys with multiple values and the minimum rows that must change.

    Each pair is checked in two forms: ``written`` (raw values) and ``cleaned`` (codes cast to
    integers and names folded, as the model compares them). Any difference between the two is due
    to spelling alone. Rows are excluded if either value is missing or a cleaned code is not an
    integer.
    """
    determinants, dependents = (
        lit(list(names))[col("pair")] for names in zip(*column_pairs)
    )
    value_pairs = (
        array(*(missing_to_null(col(column)) for column in pair))
        for pair in column_pairs
    )
    # Used in the aggregation: a filter would be pushed down and re-evaluate the cleaning expressions.
    is_complete = isnotnull("key") & isnotnull("value")
    key_counts = (
        df.select(posexplode(array(*value_pairs)).alias("pair", "cells"))
        .withColumn("form", explode(lit(["written", "cleaned"])))
        .withColumn("key", _value_for_form(col("cells")[0], determinants))
        .withColumn("value", _value_for_form(col("cells")[1], dependents))
        .groupBy("pair", "form", "key", "value")
        .agg(count_if(is_complete).alias("count"))
        .where(col("count") > 0)
        .groupBy("pair", "form", "key")
        .agg(
            F.sum("count").alias("rows"),
            (F.sum("count") - F.max("count")).alias("deviating"),
        )
    )
    return key_counts.groupBy(
        determinants.alias("determinant"), dependents.alias("dependent"), "form"
    ).agg(
        count("*").alias("keys"),
        count_if(col("deviating") > 0).alias("ambiguous_keys"),
        F.sum("rows").alias("row_count"),
        F.sum("deviating").alias("deviating_rows"),
        rate(F.sum("deviating"), F.sum("rows")).alias("deviating_share"),
    )


def _value_for_form(value: Column, column_name: Column) -> Column:
    return (
        when(col("form") == "written", value)
        .when(column_name.endswith("_code"), as_integer(value).cast("string"))
        .otherwise(fold_accents(value))
    )
