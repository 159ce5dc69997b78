"""Internal consistency checks for the census data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    min_by,
    rint,
    when,
)

from comarca.functions.cells import as_number
from comarca.functions.ratios import rate

# Sum shares as scaled integers (billionths) so the result is independent of row order.
_SHARE_SCALE = 10**9
# The report rounds each share to five decimals.
_ROUNDING_TOLERANCE = _SHARE_SCALE // 200_000


def compute_section_totals(labelled_rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum each section's age rows and compare the result with its first stated total."""
    is_detail = col("role") == "detail"
    is_total = col("role") == "total"
    sections = (
        labelled_rows.where(isnotnull("header_row_no"))
        .groupBy("source_file", "header_row_no", "area")
        .agg(
            count_if(is_detail).alias("details"),
            F.sum(when(is_detail, col("people")).otherwise(0)).alias("detail_sum"),
            min_by("people", when(is_total, col("row_no"))).alias("stated_total"),
            *extra_aggs,
        )
    )
    status = (
        when(isnull("stated_total"), "no_total")
        .when(col("stated_total") == col("detail_sum"), "ok")
        .otherwise("mismatch")
    )
    return sections.withColumnRenamed("header_row_no", "row_no").withColumn(
        "status", status
    )


def diagnose_sections(labelled_rows: DataFrame) -> DataFrame:
    """Return sections that fail the total check, with a ``finding`` inferred from their shares."""
    share = as_number(col("pct"))
    is_valid = (col("role") == "detail") & share.between(0, 1)
    scaled = labelled_rows.withColumn(
        "parts", when(is_valid, rint(share * _SHARE_SCALE).cast("bigint"))
    )
    has_all_shares = count("parts") == count_if(col("role") == "detail")
    sections = compute_section_totals(
        scaled, when(has_all_shares, F.sum("parts")).alias("listed")
    )

    share_sum = col("listed")
    tolerance = col("details") * _ROUNDING_TOLERANCE
    finding = (
        when(share_sum.isNull(), "no_shares")
        .when(share_sum < _SHARE_SCALE - tolerance, "rows_lost")
        .when(share_sum > _SHARE_SCALE + tolerance, "rows_repeated")
        .when(isnull("stated_total"), "total_absent")
        .otherwise("total_wrong")
    )
    return sections.where(col("status") != "ok").select(
        *("source_file", "row_no", "area", "detail_sum", "stated_total"),
        (share_sum / _SHARE_SCALE).alias("listed_share"),
        rate(col("detail_sum"), share_sum, _SHARE_SCALE).alias("implied_total"),
        finding.alias("finding"),
    )


def deduplicate_population(age_rows: DataFrame) -> DataFrame:
    """Sum each area's maximum population per age and report the ``excess`` from duplicates."""
    return (
        age_rows.groupBy("area", "age")
        .agg(F.max("population").alias("largest"), F.sum("population").alias("all"))
        .groupBy("area")
        .agg(
            count("*").alias("ages"),
            F.sum("largest").alias("population"),
            F.sum("all").alias("plain_sum"),
        )
        .withColumn("excess", col("plain_sum") - col("population"))
    )
