"""Exact top-k inner-product search over a bit-sliced index.

Each index block stores one row bitmap per bit of each vector component. A query sums these bitmaps,
shifted by the bits of its own components, to compute the bit slices of all scores at once. It then
selects the top rows, starting from the most significant slice (Rinfret, O'Neil and O'Neil,
"Bit-Sliced Index Arithmetic", 2001). The index and queries are cogrouped into bounded-size tiles;
neither side is broadcast.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    length,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from comarca.storage import materialize

ROWS_PER_BLOCK = 8192

# Approximate size limit for each side of a tile. Each side is shuffled once per partition of the
# other, so tiles are only split further to keep all cores busy, and never below MIN_TILE_SCORES.
TILE_BYTES = 32 << 20
MIN_TILE_SCORES = 8_000_000
TILES_PER_TASK = 8

# Queries are batched so that their bitmaps total this many 64-bit words, which fits in CPU cache.
_WORDS_PER_STEP = 8192

# Sums below this magnitude cannot overflow int64. Larger ones use arbitrary-precision Python ints.
_MAX_SAFE_MAGNITUDE = 2.0**61

# If a score overflows int64, its sign is stored in ``overflow`` so that it still sorts correctly.
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "vec_id", "overflow", "score"], pa.int64())
)


def quantise(embeddings_df: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise ``embedding`` to an integer ``vector`` of ``floor(scale * x)``, keyed by ``vec_id``.

    Rows with a null ID, a null vector, or any null or non-finite component are dropped. Values are
    stored as doubles, which represent them exactly at any magnitude. Other columns are not read,
    regardless of their names.
    """

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**52, floor(scaled).cast("double")).otherwise(
            scaled
        )

    # Spark orders NaN above infinity, and a null component makes the whole predicate null.
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    valid_df = embeddings_df.where(col("vec_id").isNotNull() & is_finite)
    vector = transform("embedding", quantise_component)
    return valid_df.select(col("vec_id").cast("bigint"), vector.alias("vector"))


def build_index(vectors_df: DataFrame) -> DataFrame:
    """Materialize quantised vectors as bit-sliced blocks. The index can be saved and reloaded."""
    schema = "ids array<bigint>, lowest array<double>, depth bigint, slices binary"
    return materialize(
        vectors_df.select("vec_id", "vector").mapInArrow(_build_index_blocks, schema)
    )


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return up to ``k`` rows with the highest inner product for each quantised query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties are
    broken by the smaller ID, and a query never matches a row with its own ID. Shorter vectors are
    zero-padded. Indexed rows are not deduplicated; queries are deduplicated by ID, keeping the
    maximum vector. An empty index or query set yields an empty result. The job fails if a score in
    the result overflows 64 bits.
    """
    deduped_queries_df = materialize(
        queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    num_cores = index.sparkSession.sparkContext.defaultParallelism
    num_rows, index_bytes = _sum_columns(
        index, size("ids"), length("slices") + 8 * size("ids")
    )
    num_queries, query_bytes = _sum_columns(
        deduped_queries_df, lit(1), 8 * (size("vector") + 4 * k)
    )
    min_tiles = min(4 * num_cores, num_rows * num_queries / MIN_TILE_SCORES)
    row_parts, query_parts = compute_tile_grid(
        num_rows, index_bytes, query_bytes, min_tiles
    )

    # Tiles are compute-heavy for their size, so Spark must not size the tasks by shuffle bytes.
    num_tiles = row_parts * query_parts
    num_tasks = min(num_tiles, max(8 * num_cores, num_tiles // TILES_PER_TASK))

    def group_by_tile(
        df: DataFrame, row_part: Column, query_part: Column
    ) -> GroupedData:
        tiled_df = df.withColumn("row_part", row_part).withColumn(
            "query_part", query_part
        )
        return tiled_df.repartition(num_tasks, "row_part", "query_part").groupBy(
            "row_part", "query_part"
        )

    matches_df = (
        group_by_tile(
            index,
            _hash_partition_id("ids", row_parts),
            _explode_partition_ids(query_parts),
        )
        .cogroup(
            group_by_tile(
                deduped_queries_df,
                _explode_partition_ids(row_parts),
                _hash_partition_id("vec_id", query_parts),
            )
        )
        .applyInArrow(partial(_search_tile, k), from_arrow_schema(_MATCH_SCHEMA))
    )
    rank_window = Window.partitionBy("query_id").orderBy(
        desc("overflow"), desc("score"), "vec_id"
    )
    top_k_df = matches_df.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )
    overflow_error = raise_error("A score exceeds 64 bits; choose a smaller scale.")
    score = when(col("overflow") == 0, col("score")).otherwise(overflow_error)
    return top_k_df.select("query_id", "rank", "vec_id", score.alias("score"))


def compute_tile_grid(
    num_rows: int, index_bytes: int, query_bytes: int, min_tiles: float
) -> tuple[int, int]:
    """Return the index and query partition counts, preferring square tiles to minimize shuffle."""
    row_parts = math.ceil(index_bytes / TILE_BYTES) or 1
    query_parts = math.ceil(query_bytes / TILE_BYTES) or 1
    while row_parts * query_parts < min_tiles:
        can_split_index = num_rows / row_parts > 2 * ROWS_PER_BLOCK
        if can_split_index and index_bytes / row_parts > query_bytes / query_parts:
            row_parts += 1
        else:
            query_parts += 1
    return row_parts, query_parts


def _sum_columns(table: DataFrame, *columns: Column) -> tuple[int, ...]:
    return table.agg(*(zeroifnull(F.sum(column)) for column in columns)).first()


def _hash_partition_id(column: str, num_partitions: int) -> Column:
    return pmod(xxhash64(column), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _build_index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bit-slice each component's offset from its minimum in the block, with rows sorted by ID."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BLOCK):
            rows = batch.slice(start, ROWS_PER_BLOCK).sort_by("vec_id")
            values = _to_matrix(rows["vector"])
            min_values = values.min(axis=0)
            magnitude = np.abs(values).max(initial=0)
            deltas = (
                _to_integer_array(values, magnitude)
                - _to_integer_array(min_values, magnitude)
            ).T
            bit_depth = int(deltas.max(initial=0)).bit_length()
            slices = b"".join(
                _pack_bits(deltas >> bit & 1).tobytes() for bit in range(bit_depth)
            )
            block = {
                "ids": rows["vec_id"].to_numpy(),
                "lowest": min_values,
                "depth": bit_depth,
            }
            yield pa.RecordBatch.from_pylist([{**block, "slices": slices}])


def _search_tile(k: int, index: pa.Table, queries: pa.Table) -> pa.Table:
    blocks = [block | {"ids": np.array(block["ids"])} for block in index.to_pylist()]
    if not blocks:
        return _MATCH_SCHEMA.empty_table()
    batch_size = max(
        1, _WORDS_PER_STEP * 64 // max(len(block["ids"]) for block in blocks)
    )
    matches = []
    for start in range(0, len(queries), batch_size):
        query_batch = queries.slice(start, batch_size)
        query_ids, vectors = query_batch["vec_id"].to_numpy(), _to_matrix(
            query_batch["vector"]
        )
        block_matches = (
            _search_block(k, block, query_ids, vectors) for block in blocks
        )
        matches.append(_top_k_matches(k, *map(np.concatenate, zip(*block_matches))))
    return pa.Table.from_batches(matches, _MATCH_SCHEMA)


def _search_block(
    k: int, block: dict, query_ids: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query IDs, row IDs and scores of each query's top ``k`` rows in a block."""
    ids, bit_depth, min_values = block["ids"], block["depth"], np.array(block["lowest"])
    candidates = _pack_bits(ids != query_ids[:, None])
    common_dims = min(len(min_values), vectors.shape[1])
    slices = np.frombuffer(block["slices"], np.uint64)
    slices = slices.reshape(bit_depth, len(min_values), candidates.shape[1])[
        :, :common_dims
    ]
    magnitude = (np.abs(vectors).sum(axis=1).max() + 1) * (
        np.abs(min_values).max(initial=0) + 2**bit_depth
    )
    weights, min_values = (
        _to_integer_array(array[..., :common_dims], magnitude)
        for array in (vectors, min_values)
    )

    score_slices = _add_bitmaps(
        _weighted_slices(slices, weights), np.zeros_like(candidates)
    )
    query_indices, row_indices = _top_k_indices(score_slices, candidates, k)
    scores = (
        weights @ min_values + np.minimum(weights, 0).sum(axis=1) * (2**bit_depth - 1)
    )[query_indices]
    for bit_position, bitmap in enumerate(score_slices):
        bits = (
            bitmap.view(np.int64)[query_indices, row_indices // 64] >> row_indices % 64
            & 1
        )
        scores += bits.astype(scores.dtype) << bit_position
    return query_ids[query_indices], ids[row_indices], scores


def _top_k_matches(
    k: int, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    overflow = (scores >= 2**63).astype(np.int64) - (scores < -(2**63))
    scores = np.where(overflow, 0, scores).astype(np.int64)
    order = np.lexsort([ids, ~scores, -overflow, queries])
    top_indices = order[
        np.arange(len(order)) - queries[order].searchsorted(queries[order]) < k
    ]
    return pa.record_batch(
        [column[top_indices] for column in (queries, ids, overflow, scores)],
        _MATCH_SCHEMA,
    )


def _weighted_slices(
    slices: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the partial products of the scores, each as a bit position and one bitmap per query.

    Negative weights use the complemented slices, which offsets all of a query's scores equally.
    """
    bit_depth, num_dims, num_words = slices.shape
    slice_table = np.concatenate(
        [slices, ~slices, np.zeros((bit_depth, 1, num_words), np.uint64)], axis=1
    )
    slice_indices = np.arange(num_dims) + num_dims * (weights < 0)
    for shift in range(int(np.abs(weights).max(initial=0)).bit_length()):
        has_bit = (np.abs(weights) >> shift & 1).astype(bool)
        selected_indices = np.sort(
            np.where(has_bit, slice_indices, 2 * num_dims), axis=1
        )
        for indices in selected_indices.T[: has_bit.sum(axis=1).max()]:
            for bit in range(bit_depth):
                yield shift + bit, slice_table[bit].take(indices, axis=0)


def _add_bitmaps(
    terms: Iterable[tuple[int, np.ndarray]], zero: np.ndarray
) -> list[np.ndarray]:
    """Sum bitmaps with carry-save addition and return the bit slices, least significant first."""
    pending: defaultdict[int, list[np.ndarray]] = defaultdict(list)

    def add(bit_position: int, bitmap: np.ndarray) -> None:
        while len(pending[bit_position]) == 2:
            first, second = pending[bit_position]
            parity = first ^ second
            pending[bit_position] = [parity ^ bitmap]
            bit_position = bit_position + 1
            bitmap = (first & second) | (parity & bitmap)
        pending[bit_position].append(bitmap)

    for term in terms:
        add(*term)
    sum_slices = []
    while pending:
        if len(pending[len(sum_slices)]) != 1:
            add(len(sum_slices), zero)
        sum_slices += pending.pop(len(sum_slices))
    return sum_slices


def _top_k_indices(
    score_slices: list[np.ndarray], candidates: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the query and row indices of the top ``k`` matches, breaking ties by row order."""
    selected = np.zeros_like(candidates)
    tied = candidates
    for bitmap in reversed(score_slices):
        tentative = selected | (tied & bitmap)
        exceeds_k = _popcount(tentative) > k
        selected = np.where(exceeds_k, selected, tentative)
        tied = tied & np.where(exceeds_k, bitmap, ~bitmap)
    is_tied = _unpack_bits(tied)
    within_limit = is_tied.cumsum(axis=1, dtype=np.int32) <= k - _popcount(selected)
    return np.nonzero(_unpack_bits(selected) | (is_tied & within_limit))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = np.zeros((len(lengths), lengths.max(initial=0)))
    values[np.arange(values.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return values


def _to_integer_array(values: np.ndarray, magnitude: float) -> np.ndarray:
    """Convert integer-valued doubles to int64, or to Python ints if ``magnitude`` may overflow."""
    if magnitude < _MAX_SAFE_MAGNITUDE:
        return values.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(values)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    padded = np.pad(bits.astype(bool), [(0, 0), (0, -bits.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        np.uint64
    )


def _unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, keepdims=True, dtype=np.int32)
