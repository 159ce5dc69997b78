"""Profile the raw registers before cleaning."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    lower,
    percentile_approx,
    posexplode_outer,
    spark_partition_id,
    when,
    zeroifnull,
)

from comarca.functions.cells import (
    BLANKS,
    PLACEHOLDERS,
    as_number,
    as_positive_integer,
    mark_missing,
)
from comarca.functions.emails import email_host, extract_emails
from comarca.functions.ratios import rate
from comarca.operators.sampling import stratified_sample
from comarca.plans.cleaning.schools import school_id
from comarca.sources.schemas import ROW_ID
from comarca.sources.tables import create_literal_df
from comarca.storage import materialize

# 2**15 HyperLogLog buckets give distinct counts a standard error of about 0.6%.
_SKETCH_BITS = 15
# Limits the quantile rank error to 0.1% of the rows.
_QUANTILE_ACCURACY = 1_000
# Tracking this many hosts limits the count error to about 0.02% of all addresses.
_MAX_TRACKED_HOSTS = 10_000
# Pre-merge per-partition sketches into this many groups so that no single task receives them all.
_NUM_MERGE_GROUPS = 256


def profile_missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the null, blank, placeholder and present values in each column of the raw tables."""
    data_columns = {
        name: [c for c in table.columns if c not in ROW_ID]
        for name, table in tables.items()
    }
    value_counts = reduce(
        DataFrame.unionByName,
        (
            table.unpivot([], data_columns[name], "column_name", "value")
            .groupBy(lit(name).alias("table_name"), "column_name", "value")
            .count()
            for name, table in tables.items()
        ),
    )
    zero_counts = create_literal_df(
        value_counts.sparkSession,
        [(name, column, None, 0) for name in tables for column in data_columns[name]],
        "table_name string, column_name string, value string, count bigint",
    )
    value, count = col("value"), col("count")
    conditions = {
        "nulls": value.isNull(),
        "blanks": value.isin(*BLANKS),
        "tokens": value.isin(*PLACEHOLDERS),
        "present": ~value.isin(*BLANKS, *PLACEHOLDERS),
    }
    totals = {
        kind: F.sum(when(condition, count).otherwise(0))
        for kind, condition in conditions.items()
    }
    return (
        value_counts.unionByName(zero_counts)
        .groupBy("table_name", "column_name")
        .agg(
            *(total.alias(kind) for kind, total in totals.items()),
            count_if(conditions["present"]).alias("distinct_present"),
            rate(F.sum(count) - totals["present"], F.sum(count)).alias("missing_share"),
        )
    )


def approx_distinct_contacts(school_rows: DataFrame) -> DataFrame:
    """Count rows and estimate distinct schools and email addresses, per raw province and overall.

    A single scan builds HyperLogLog sketches per province, which are merged for the country total.
    """
    emails = school_rows.select(
        mark_missing(col("province")).alias("province"), school_id(), "email_text"
    ).select(
        "*", posexplode_outer(extract_emails(col("email_text"))).alias("nth", "email")
    )
    sketch_columns = ("schools", "addresses")
    grouped = emails.withColumn("part", _merge_group_id()).groupBy("province", "part")
    partial_sketches = grouped.agg(
        count_if(zeroifnull("nth") == 0).alias("row_count"),
        hll_sketch_agg("school_id", _SKETCH_BITS).alias("schools"),
        hll_sketch_agg(lower("email"), _SKETCH_BITS).alias("addresses"),
    )
    merge_aggs = [
        zeroifnull(F.sum("row_count")).alias("row_count"),
        *(hll_union_agg(sketch).alias(sketch) for sketch in sketch_columns),
    ]
    provinces = materialize(partial_sketches.groupBy("province").agg(*merge_aggs))
    country = provinces.agg(
        lit("country").alias("area_level"), lit("all").alias("province"), *merge_aggs
    )
    areas = country.unionByName(provinces.withColumn("area_level", lit("province")))
    return areas.withColumns(
        {sketch: hll_sketch_estimate(sketch) for sketch in sketch_columns}
    )


def approx_capacity_quantiles(centre_rows: DataFrame) -> DataFrame:
    """Estimate the quartiles and the 95th percentile of raw centre capacity per province."""
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    estimates = percentile_approx(
        "capacity", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        centre_rows.select(
            as_positive_integer(col("province_code")).alias("province_id"),
            as_number(col("capacity")).alias("capacity"),
        )
        .where(isnotnull("province_id") & (col("capacity") > 0))
        .groupBy("province_id")
        .agg(
            F.count("*").alias("centres"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def frequent_email_hosts(
    school_rows: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the hosts whose estimated count is at least ``min_share`` of all email addresses.

    Counting uses a fixed-size top-k sketch to avoid shuffling the long tail of rare hosts.
    """
    top_hosts = expr(f"approx_top_k_estimate(sketch, {int(1 / min_share) * 2})")
    return (
        school_rows.select(explode(extract_emails(col("email_text"))).alias("email"))
        .select(email_host(col("email")).alias("host"), _merge_group_id().alias("part"))
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(host, {_MAX_TRACKED_HOSTS})").alias(
                "sketch"
            ),
            F.count("*").alias("total"),
        )
        # Group by a constant: a global aggregation would also combine empty partitions, which fails.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_HOSTS})").alias("sketch"),
            F.sum("total").alias("total"),
        )
        .select("total", inline(top_hosts).alias("host", "addresses"))
        .where(col("addresses") >= col("total") * min_share)
        .drop("total")
    )


def draw_audit_sample(
    school_rows: DataFrame, sampling_interval: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a weighted sample of raw school rows, stratified by province and sector."""
    strata = ["province", "sector"]
    rows = school_rows.select(
        *ROW_ID, *(mark_missing(col(column)).alias(column) for column in strata)
    )
    return stratified_sample(rows, strata, ROW_ID, sampling_interval, seed)


def _merge_group_id() -> Column:
    return spark_partition_id() % _NUM_MERGE_GROUPS
