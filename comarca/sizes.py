"""DataFrame size estimates, used to choose between small-table and scalable query plans."""

import re

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_PATTERN = re.compile(r"\bExchange ")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: close for stored tables, far too high after joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    return fits_broadcast(df.sparkSession, estimate_size_bytes(df))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the session's broadcast threshold."""
    return size_bytes <= spark._jconf.autoBroadcastJoinThreshold()


def has_shuffle(df: DataFrame) -> bool:
    """Return whether the physical plan contains a shuffle, which each consumer would recompute."""
    return bool(
        _SHUFFLE_PATTERN.search(df._jdf.queryExecution().executedPlan().toString())
    )


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether the plan is a single leaf scan, whose size is measured, not estimated."""
    return df._jdf.queryExecution().optimizedPlan().children().isEmpty()
