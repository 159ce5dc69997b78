"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, row_number, shiftright, xxhash64

from comarca.functions.ratios import floor_divide
from comarca.operators.joins import lookup_join

# Row hashes are bucketed by this many leading bits.
_RANGE_BITS = 14


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_columns: Sequence[str],
    one_in: int,
    seed: int = 0,
) -> DataFrame:
    """Sample one in ``one_in`` rows, rounded up, from each stratum and add a ``weight`` column.

    The rows with the lowest id hashes are selected. Row counts per hash bucket locate the cutoff,
    which avoids sorting an entire stratum. Strata must not be null.
    """
    row_hash = xxhash64(lit(seed), *id_columns)
    # Hashes far above the expected cutoff are only selected in tiny strata, so they share a bucket.
    overflow_bucket = 4 * 2**_RANGE_BITS // one_in + 1 - 2 ** (_RANGE_BITS - 1)
    bucket = least(shiftright(row_hash, 64 - _RANGE_BITS), lit(overflow_bucket))
    hashed_df = df.withColumns({"_ticket": row_hash, "_range": bucket})
    bucket_keys = [*strata, "_range"]

    stratum_window = Window.partitionBy(*strata)
    stratum_size = F.sum("count").over(stratum_window)
    selected_buckets = (
        hashed_df.groupBy(*bucket_keys)
        .count()
        .select(
            *bucket_keys,
            stratum_size.alias("_size"),
            floor_divide(stratum_size + one_in - 1, lit(one_in)).alias("_quota"),
            (
                F.sum("count").over(stratum_window.orderBy("_range")) - col("count")
            ).alias("_before"),
        )
        .where(col("_before") < col("_quota"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("_ticket", *id_columns)
    )
    return (
        lookup_join(hashed_df, selected_buckets, bucket_keys, "inner")
        .withColumn("_draw", col("_before") + rank_in_bucket)
        .where(col("_draw") <= col("_quota"))
        .select(*df.columns, (col("_size") / col("_quota")).alias("weight"))
    )
