"""Bloom filter pruning of rows that cannot match a join, applied before the shuffle.

The build side's keys populate a blocked Bloom filter, stored as a table of 64-bit words. All bits
of a key fall in one word, so the probe side needs only one broadcast lookup per row. Spark injects
its own runtime filter only when the plan filters the smaller side, which is not the case for a
materialized table.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
)

# Gives a false positive rate of about 1 in 200. At the minimum bits per key, it is 1 in 5.
BITS_PER_KEY = 16
_MIN_BITS_PER_KEY = 4
_NUM_PROBES = 5

_MAX_BITS_CONFIG_KEY = "spark.sql.optimizer.runtime.bloomFilter.maxNumBits"


def apply_bloom_filter(df: DataFrame, table: DataFrame, key_hash: Column) -> DataFrame:
    """Keep the rows whose 64-bit ``key_hash`` is in a materialized table, plus false positives.

    The filter is sized from the table's row count and capped at the session's Bloom filter limit,
    which bounds the broadcast. If there are too many keys for that limit, all rows are returned.
    """
    return split_by_bloom_filter(df, table, key_hash)[0]


def split_by_bloom_filter(
    df: DataFrame, table: DataFrame, key_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those kept by :func:`apply_bloom_filter` and definite non-matches."""
    num_keys = table.count()
    max_bits = int(df.sparkSession.conf.get(_MAX_BITS_CONFIG_KEY))
    if num_keys * _MIN_BITS_PER_KEY > max_bits:
        return df, df.limit(0)
    num_words = math.ceil(min(num_keys * BITS_PER_KEY, max_bits) / 64) or 1
    word_index = shiftrightunsigned(key_hash, 6 * _NUM_PROBES) % num_words
    mask = lit(0).cast("bigint")
    for probe in range(_NUM_PROBES):
        bit_index = shiftright(key_hash, 6 * probe).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )

    bloom_df = table.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_set"))
    probe_df = df.withColumns({"_wanted_word": word_index, "_bits": mask})
    might_contain = expr("_wanted_word = _word AND _set & _bits = _bits")
    splits = (
        probe_df.join(broadcast(bloom_df), might_contain, how)
        for how in ("semi", "anti")
    )
    return tuple(split.drop("_wanted_word", "_bits") for split in splits)
