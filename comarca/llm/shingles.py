"""Word n-gram shingles for each document, sorted by ascending document frequency.

Most shingles occur in only one document and can never match, so each document is represented by
its shingle count and its shared shingles. Shingles are shuffled as packed arrays of 64-bit hashes:
first into bounded-size buckets for counting, then the shared ones are regrouped by document.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, pmod, shiftright

from comarca.llm.batches import lengths_to_offsets, iter_sub_batch_slices, split_words
from comarca.storage import materialize

SHINGLES_PER_BUCKET = 1_500_000

# A shingle that occurs in many documents would skew its bucket. These hot shingles are collected up
# front (16 bytes each) and spread across all buckets. They are ordered by that precomputed count,
# which may be a slight underestimate. The resulting links do not depend on the order.
HOT_DOCUMENTS = 1000
MAX_HOT_SHINGLES = 500_000

# A shared shingle's key is its log frequency in the high bits, followed by this many hash bits.
_HASH_BITS = 56
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PRIME = 2**31 - 1
_PACKED_SCHEMA = "bucket int, row_ids array<bigint>, shingles array<bigint>"


def build_shingle_sets(
    texts_df: DataFrame, words: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return DataFrames of shingle counts (``size``) and sorted ``shared`` shingles per row.

    The input needs ``row_id`` and ``text`` columns. The second result only includes rows that share
    at least ``percent`` percent of their shingles with other rows. A text with fewer than ``words``
    words yields one shingle, and a text with no words yields none.
    """
    counts_df = materialize(
        texts_df.mapInArrow(
            partial(_count_shingles, words),
            "row_id bigint, shingle bigint, count bigint",
        )
    )
    sizes_df = counts_df.where(col("row_id").isNotNull()).select(
        "row_id", col("count").alias("size")
    )
    hot = (
        counts_df.where(col("shingle").isNotNull())
        .groupBy("shingle")
        .agg(F.sum("count").alias("documents"))
        .where(col("documents") >= HOT_DOCUMENTS)
        .orderBy(desc("documents"), "shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
    )
    total_shingles = sizes_df.agg(F.sum("size")).first()[0] or 0
    shuffle_partitions = int(
        texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = max(shuffle_partitions, math.ceil(total_shingles / SHINGLES_PER_BUCKET))

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return df.repartitionById(buckets, "bucket").groupBy("bucket")

    def filter_shared(bucket_table: pa.Table) -> pa.Table:
        return pa.table(_filter_shared_shingles(hot, buckets, bucket_table))

    bucketed_df = texts_df.mapInArrow(
        partial(_partition_shingles, words, hot, buckets), _PACKED_SCHEMA
    )
    shared_df = group_by_bucket(bucketed_df).applyInArrow(filter_shared, _PACKED_SCHEMA)
    bucketed_sizes_df = sizes_df.withColumn(
        "bucket", pmod(_hash_row_ids(col("row_id")), buckets).cast("int")
    )
    cogrouped = group_by_bucket(shared_df).cogroup(group_by_bucket(bucketed_sizes_df))
    schema = "row_id bigint, size bigint, shared array<bigint>"
    return sizes_df, cogrouped.applyInArrow(
        partial(_collect_shingle_sets, percent), schema
    )


def frequency_level(shingle: Column) -> Column:
    """Return a shared shingle's document frequency on a log2 scale, four levels per doubling."""
    return shiftright(shingle, _HASH_BITS)


def _count_shingles(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count shingles per row, and rows per shingle for those in over two rows of a sub-batch."""
    for row_ids, sizes, shingles in _iter_shingle_batches(words, batches):
        distinct, counts = np.unique(shingles, return_counts=True)
        frequent = distinct[counts > 2]
        for columns in (
            [row_ids, pa.nulls(len(row_ids), pa.int64()), sizes],
            [pa.nulls(len(frequent), pa.int64()), frequent, counts[counts > 2]],
        ):
            yield pa.record_batch(columns, ["row_id", "shingle", "count"])


def _partition_shingles(
    words: int, hot: pa.Table, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row_ids, sizes, shingles in _iter_shingle_batches(words, batches):
        shingle_row_ids = np.repeat(row_ids, sizes)
        is_hot = pc.is_in(shingles, hot["shingle"]).to_numpy(zero_copy_only=False)
        yield _pack_buckets(
            np.where(is_hot, _hash_row_ids(shingle_row_ids), shingles),
            buckets,
            shingle_row_ids,
            shingles,
        )


def _filter_shared_shingles(
    hot: pa.Table, buckets: int, bucket_table: pa.Table
) -> pa.RecordBatch:
    row_ids, shingles = _unpack_bucket(bucket_table)
    distinct, inverse, doc_counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    hot_counts = hot["documents"].take(pc.index_in(distinct, hot["shingle"]))
    doc_counts = pc.coalesce(hot_counts, doc_counts).to_numpy()[inverse]

    is_shared = doc_counts > 1
    frequency_levels = (
        (4 * np.log2(doc_counts[is_shared] + 0.5)).astype(np.int64).clip(max=127)
    )
    keys = frequency_levels << _HASH_BITS | shingles[is_shared] & (1 << _HASH_BITS) - 1
    return _pack_buckets(
        _hash_row_ids(row_ids[is_shared]), buckets, row_ids[is_shared], keys
    )


def _collect_shingle_sets(percent: int, block: pa.Table, sizes: pa.Table) -> pa.Table:
    shingle_row_ids, keys = _unpack_bucket(block)
    order = np.lexsort([keys, shingle_row_ids])
    row_ids, shared = _group_by_sorted_keys(shingle_row_ids[order], keys[order])
    set_sizes = sizes["size"].take(pc.index_in(row_ids, sizes["row_id"])).to_numpy()
    meets_threshold = pc.list_value_length(shared).to_numpy() >= -(
        -set_sizes * percent // 100
    )
    return pa.table([row_ids, set_sizes, shared], ["row_id", "size", "shared"]).filter(
        meets_threshold
    )


def _hash_row_ids[Ids: (np.ndarray, Column)](row_ids: Ids) -> Ids:
    """Hash IDs so that any stride spreads evenly, with identical results in Spark and NumPy."""
    reduced = (row_ids % _PRIME + _PRIME) * 1_583_458_089 % _PRIME
    return reduced * reduced % _PRIME


def _pack_buckets(
    partition_keys: np.ndarray, buckets: int, row_ids: np.ndarray, shingles: np.ndarray
) -> pa.RecordBatch:
    bucket_ids = (partition_keys % buckets).astype(np.int32)
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    columns = _group_by_sorted_keys(bucket_ids[order], row_ids[order], shingles[order])
    return pa.record_batch(columns, ["bucket", "row_ids", "shingles"])


def _unpack_bucket(bucket_table: pa.Table) -> list[np.ndarray]:
    return [
        pc.list_flatten(bucket_table[name]).to_numpy()
        for name in ("row_ids", "shingles")
    ]


def _group_by_sorted_keys(keys: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """Group consecutive equal keys into one row, collecting each column's values into a list."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    offsets = np.append(starts, len(keys))
    return [
        pa.array(keys[starts]),
        *(pa.ListArray.from_arrays(offsets, column) for column in columns),
    ]


def _iter_shingle_batches(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row IDs, distinct shingle counts and flattened shingles of each sub-batch."""
    for batch in batches:
        for row_slice in iter_sub_batch_slices(batch["text"]):
            yield batch["row_id"][row_slice].to_numpy(), *_distinct_shingles(
                batch["text"][row_slice], words
            )


def _distinct_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    tokenized = split_words(pc.ascii_lower(texts))
    word_bytes = tokenized.distinct.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
        tokenized.indexes
    ]
    # Zero-pad each text so short texts still fill a shingle and no shingle spans two texts.
    padded = np.insert(word_hashes, np.repeat(tokenized.offsets[1:], words), 0)
    window_hashes = np.zeros(len(padded) - words, np.uint64)
    for position in range(words):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += padded[position : position + len(window_hashes)]

    word_counts = np.diff(tokenized.offsets)
    shingle_counts = np.maximum(word_counts - words + 1, word_counts > 0)
    offsets = lengths_to_offsets(shingle_counts)
    shifts = tokenized.offsets[:-1] + words * np.arange(len(texts)) - offsets[:-1]
    shingles = window_hashes.view(np.int64)[
        np.arange(offsets[-1]) + np.repeat(shifts, shingle_counts)
    ]
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return np.diff(lengths_to_offsets(is_first)[offsets]), shingles[is_first]
