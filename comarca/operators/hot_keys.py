"""Detect hot keys, which have too many rows for one task, so that joins can salt them."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, desc, lit, xxhash64

from comarca.storage import materialize

ROWS_PER_SALT = 100_000

# A key outside the top 10,000 has less than 0.01% of the rows and is left to Spark's built-in
# skew handling. The limit bounds the size of the hot key list, at 16 bytes per key.
MAX_HOT_KEYS = 10_000

# Each write task reports a top-k sketch of this size. It detects any key with 0.4% of all rows.
_SKETCH_CAPACITY = 700

# Maps a key's hash to the number of salt buckets its rows must be split into.
HotKeys = dict[int, int]


def key_hash(rows: DataFrame, on: Sequence[str]) -> Column:
    """Hash the key cast to its types in ``rows``, since the hash of a value depends on its type."""
    typed_keys = (
        col(key).try_cast(rows.schema[key].dataType.simpleString()) for key in on
    )
    return xxhash64(*typed_keys)


def materialize_with_hot_keys(
    rows: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, HotKeys]:
    """Materialize ``rows`` to a scratch table and estimate its hot keys in the same pass."""
    capacity = lit(_SKETCH_CAPACITY)
    observation = Observation()
    top_keys = call_function(
        "approx_top_k", key_hash(rows, on), capacity, capacity
    ).alias("frequent")
    materialized = materialize(rows.observe(observation, top_keys))
    return materialized, _salts(observation.get["frequent"])


def count_hot_keys(rows: DataFrame, on: Sequence[str], weight: Column) -> HotKeys:
    """Find the hot keys of a table that is cheap to scan, counting each row ``weight`` times."""
    counts = rows.groupBy(key_hash(rows, on).alias("hash")).agg(
        F.sum(weight).alias("count")
    )
    hot_counts = counts.where(col("count") > ROWS_PER_SALT).orderBy(
        desc("count"), "hash"
    )
    return _salts(hot_counts.take(MAX_HOT_KEYS))


def max_key_row_count(hot_keys: HotKeys) -> int:
    """Estimate the row count of the most frequent hot key."""
    return max(hot_keys.values()) * ROWS_PER_SALT


def _salts(key_counts: Iterable[tuple[int, int]]) -> HotKeys:
    return {
        key: math.ceil(count / ROWS_PER_SALT)
        for key, count in key_counts
        if count > ROWS_PER_SALT
    }
