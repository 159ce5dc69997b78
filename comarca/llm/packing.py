"""Pack tokenised documents into fixed-length sequences with little padding and few splits.

Each document fills as many full sequences as it can, leaving a tail. The histogram of tail lengths
defines a cutting-stock problem, whose solution allocates a number of slots for each piece length.
Pieces are ranked within their slot length, and each piece's sequence is computed from its rank.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    array_union,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
)

from comarca.functions.literals import array_literal
from comarca.llm.cutting_stock import Pattern, solve_cutting_stock
from comarca.llm.tokenizing import ID_BYTES, token_id_to_bytes, tokenize_documents
from comarca.operators.ordering import add_group_row_number
from comarca.sources.tables import create_literal_df

# Slot lengths are rounded up to this many significant bits. That limits the linear programme to
# a few hundred rows, and wastes 0.5% on average.
_LENGTH_BITS = 7


class PackingPlan(NamedTuple):
    """The number of sequences per pattern, with tails split every ``tail_step`` tokens."""

    capacity: int
    tail_step: int
    patterns: Mapping[Pattern, int]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenise documents, split them into pieces and assign each piece to a sequence.

    Use :func:`assemble_sequences` to concatenate the pieces. Each has ``doc_id``, ``start``,
    ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset``, and every token belongs to
    exactly one piece. Rows with a null or duplicate ``doc_id`` are packed like any other, and null
    or empty text yields only ``end_id``. A long document fills as many full sequences as it can.
    Pieces of equal length are assigned to slots in order of ``doc_id`` and ``start``. Empty input
    gives an empty result, and other columns are not read.
    """
    tokenized = tokenize_documents(docs, tokenizer_path, end_id)
    plan = plan_packing(tokenized, capacity)
    pieces = split_into_pieces(tokenized, plan)
    join_keys = ["serial", "start"]
    # Drop the token ids before ranking so that they are shuffled only once.
    assignments = assign_pieces_to_sequences(pieces.drop("ids"), plan).hint(
        "shuffle_hash"
    )
    joined = pieces.select(*join_keys, "ids").join(assignments, join_keys)
    return joined.select(
        "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
    )


def plan_packing(
    tokenized: DataFrame, capacity: int, max_waste: float = 0.02
) -> PackingPlan:
    """Build a packing plan from a histogram of ``doc_tokens`` with at most ``capacity`` rows.

    Tails are kept intact if they pack within ``max_waste`` of the ideal. Otherwise (e.g. when all
    are just over half a sequence) they are split at half the capacity, then a quarter, and so on.
    """
    num_tokens = col("doc_tokens")
    histogram = (
        tokenized.groupBy((num_tokens % capacity).alias("tail"))
        .agg(
            F.count("*").alias("documents"),
            F.sum(floor(num_tokens / capacity)).alias("whole"),
        )
        .collect()
    )
    tail_step = capacity
    while True:
        demand: Counter[int] = Counter()
        for tail_length, num_docs, num_full_sequences in histogram:
            demand[capacity] += num_full_sequences
            demand[_slot_length(tail_step, capacity)] += num_docs * (
                tail_length // tail_step
            )
            demand[_slot_length(tail_length % tail_step, capacity)] += num_docs
        del demand[0]
        patterns = solve_cutting_stock(demand, capacity)
        lower_bound = sum(length * count for length, count in demand.items()) / capacity
        if patterns.total() <= math.ceil(lower_bound * (1 + max_waste)):
            return PackingPlan(capacity, tail_step, patterns)
        tail_step //= 2


def split_into_pieces(tokenized: DataFrame, plan: PackingPlan) -> DataFrame:
    """Split each document's ``ids`` into pieces that fit the plan's slots."""
    num_tokens = (F.length("ids") / ID_BYTES).cast("bigint")
    tail_start = num_tokens - num_tokens % plan.capacity
    split_points = array_union(
        sequence(lit(0), tail_start, lit(plan.capacity)),
        sequence(tail_start, num_tokens, lit(plan.tail_step)),
    )
    start = col("start")
    length = least(
        when(start < tail_start, plan.capacity).otherwise(plan.tail_step),
        num_tokens - start,
    )
    ids = substring(
        "ids", (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    )
    return tokenized.withColumn(
        "start", explode(array_remove(split_points, num_tokens))
    ).select(
        "serial",
        "doc_id",
        "start",
        length.alias("length"),
        ids.alias("ids"),
        "doc_tokens",
    )


def assign_pieces_to_sequences(pieces: DataFrame, plan: PackingPlan) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` within it. Both are contiguous from 0."""
    slot_lengths = [
        _slot_length(length, plan.capacity) for length in range(plan.capacity + 1)
    ]
    with_slots = pieces.select(
        struct("*").alias("piece"),
        array_literal(slot_lengths, "array<int>")[col("length").cast("int")].alias(
            "place"
        ),
        spark_partition_id().alias("origin"),
    )
    ranked = add_group_row_number(
        with_slots, ["place"], ["piece.doc_id", "piece.start", "origin"], "rank"
    )
    schema = "place int, first_rank bigint, last_rank bigint, first_sequence bigint, copies int"
    # The plan has about as many patterns as there are lengths, which bounds the broadcast size.
    rank_ranges = broadcast(
        create_literal_df(pieces.sparkSession, _piece_rank_ranges(plan), schema)
    )
    assigned = ranked.join(rank_ranges, "place").where(
        "rank BETWEEN first_rank AND last_rank"
    )
    sequence_id = expr("first_sequence + (rank - first_rank) DIV copies")
    cumulative_length = F.sum("piece.length").over(
        Window.partitionBy("sequence_id").orderBy(desc("place"), "rank")
    )
    return assigned.withColumn("sequence_id", sequence_id).select(
        "piece.*",
        "sequence_id",
        (cumulative_length - col("piece.length")).alias("offset"),
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with its ``ids``, unpadded ``length`` and piece ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = when(bit_count("length") == 1, col("length")).otherwise(capacity)
    return sequences.select(
        "sequence_id",
        "length",
        col("pieces.offset").alias("offsets"),
        rpad(
            ids, (padded_length * ID_BYTES).cast("int"), lit(token_id_to_bytes(pad_id))
        ).alias("ids"),
    )


def _slot_length(length: int, capacity: int) -> int:
    step = 1 << max(0, length.bit_length() - _LENGTH_BITS)
    return min(length + -length % step, capacity)


def _piece_rank_ranges(plan: PackingPlan) -> list[tuple[int, ...]]:
    """Return the range of piece ranks assigned to each slot length in each pattern."""
    rank_ranges, first_sequence = [], 0
    ranks_used: defaultdict[int, int] = defaultdict(int)
    for pattern, num_sequences in plan.patterns.items():
        for slot_length, num_slots in Counter(pattern).items():
            first_rank = ranks_used[slot_length] + 1
            ranks_used[slot_length] += num_sequences * num_slots
            rank_ranges.append(
                (
                    slot_length,
                    first_rank,
                    ranks_used[slot_length],
                    first_sequence,
                    num_slots,
                )
            )
        first_sequence += num_sequences
    return rank_ranges
