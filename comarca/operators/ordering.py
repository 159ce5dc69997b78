"""Row numbers, running totals and ranks that avoid moving a table into a single partition.

A global sort range-partitions the rows. Each partition is processed independently, and a summary
with one row per partition supplies the offsets between them. The sorted rows are materialized
first, because partition boundaries are sampled and every downstream read must see the same ones.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    rank,
    spark_partition_id,
    struct,
    zeroifnull,
)

from comarca.functions.literals import array_literal
from comarca.functions.ratios import floor_divide
from comarca.operators.hot_keys import materialize_with_hot_keys
from comarca.operators.joins import lookup_join
from comarca.storage import checkpoint, materialize

# Each source file is processed in blocks of this many row numbers.
FILE_BLOCK_ROWS = 65_536
BLOCK_KEY = ["source_file", "_block"]

# monotonically_increasing_id() stores the row index in these low bits and the partition id above.
_INDEX_BITS = 33

SortKeys = Sequence[str | Column]


def add_surrogate_key(
    df: DataFrame, order_by: SortKeys, name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in the given order as a new first column.

    The result is a materialized table of known size, which suits tables used in later joins.
    """
    sorted_df = materialize(_sort_into_partitions(df, order_by))
    return _add_row_number(sorted_df, len(sorted_df.inputFiles()) > 1, name, start)


def sort_and_number(
    df: DataFrame, order_by: SortKeys, name: str, start: int = 1
) -> DataFrame:
    """Like :func:`add_surrogate_key`, but the rows are also returned and written in that order."""
    sorted_df = checkpoint(_sort_into_partitions(df, order_by))
    return _add_row_number(sorted_df, _has_multiple_partitions(sorted_df), name, start)


def with_file_block(df: DataFrame) -> DataFrame:
    """Add ``_block``, the index of each raw row's block within its source file."""
    return df.withColumn("_block", floor_divide(col("row_no"), lit(FILE_BLOCK_ROWS)))


def add_row_ordinal(
    df: DataFrame, name: str, source: DataFrame | None = None
) -> DataFrame:
    """Number raw rows from 0 in file order: by ``source_file``, then ``row_no``.

    Only the per-block row counts are sorted globally, never the rows themselves. Pass ``source``
    to take the counts from a table that has the same rows as ``df`` but is cheaper to scan.
    """
    counts = (
        with_file_block(df if source is None else source).groupBy(*BLOCK_KEY).count()
    )
    block_sizes = checkpoint(_sort_into_partitions(counts, BLOCK_KEY))
    offset = F.sum("count").over(
        Window.partitionBy("_slice").orderBy("_sequence")
    ) - col("count")
    if _has_multiple_partitions(block_sizes):
        offset += _partition_offset(block_sizes, F.sum("count"))
    block_row_number = F.row_number().over(
        Window.partitionBy(*BLOCK_KEY).orderBy("row_no")
    )
    return (
        with_file_block(df)
        .withColumn("_in_block", block_row_number)
        .join(
            block_sizes.select(*BLOCK_KEY, offset.alias("_offset")), BLOCK_KEY, "left"
        )
        .select((col("_offset") + col("_in_block") - 1).alias(name), *df.columns)
    )


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortKeys,
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add ``<amount>_before``, the sum over the group's preceding rows, and ``<amount>_total``.

    Groups may be of any size. Amounts must not be null.
    """
    sorted_df = checkpoint(_sort_into_partitions(df, [*group_by, *order_by]))
    window = Window.partitionBy("_slice", *group_by)
    totals = _running_total_columns(amount_cols, window, "_sequence")
    local_totals = sorted_df.withColumns(
        {**totals, "_part": F.min("_sequence").over(window)}
    )
    if not _has_multiple_partitions(sorted_df):
        return local_totals.select(*df.columns, *totals)

    # At most two groups per partition extend into other partitions, which bounds the broadcast.
    offsets = broadcast(_cross_partition_sums(sorted_df, group_by, amount_cols))
    return local_totals.join(offsets, "_part", "left").select(
        *df.columns,
        *((col(name) + zeroifnull(f"_{name}")).alias(name) for name in totals),
    )


def add_group_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: SortKeys, name: str
) -> DataFrame:
    """Number the rows of each group from 1. Groups may be of any size."""
    counted = add_running_totals(
        df.withColumn("_rows", lit(1)), group_by, order_by, ["_rows"]
    )
    return counted.select(*df.columns, (col("_rows_before") + 1).alias(name))


def rank_descending(
    df: DataFrame, group_by: Sequence[str], values: Sequence[Column], name: str
) -> DataFrame:
    """Rank rows by descending ``values`` within groups of any size, leaving gaps after ties."""
    key = [*group_by, "_value"]
    keyed, hot_keys = materialize_with_hot_keys(
        df.withColumn("_value", struct(*values)), key
    )
    counts = keyed.groupBy(*key).count()
    ranks = add_running_totals(counts, group_by, [desc("_value")], ["count"]).select(
        *key, (col("count_before") + 1).alias(name)
    )
    return lookup_join(keyed, ranks, key, hot_keys=hot_keys).select(*df.columns, name)


def top_per_group_with_ties(
    df: DataFrame, group_by: Sequence[str], order_by: SortKeys, places: int = 1
) -> DataFrame:
    """Keep the top ``places`` ranks of each group, including ties, and add a ``rank`` column.

    Spark applies the rank limit within each task before the shuffle, so large groups shrink first.
    """
    ranked = df.withColumn(
        "rank", rank().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.where(col("rank") <= places)


def _sort_into_partitions(df: DataFrame, order_by: SortKeys) -> DataFrame:
    position_cols = {
        "_slice": spark_partition_id(),
        "_sequence": monotonically_increasing_id(),
    }
    return df.orderBy(*order_by).withColumns(position_cols)


def _has_multiple_partitions(sorted_df: DataFrame) -> bool:
    return not sorted_df.where(col("_slice") > 0).isEmpty()


def _add_row_number(
    sorted_df: DataFrame, is_multi_partition: bool, name: str, start: int
) -> DataFrame:
    row_number = col("_sequence").bitwiseAND((1 << _INDEX_BITS) - 1) + start
    if is_multi_partition:
        row_number += _partition_offset(sorted_df, count("*"))
    return sorted_df.select(row_number.alias(name), "*").drop("_slice", "_sequence")


def _partition_offset(sorted_df: DataFrame, agg_expr: Column) -> Column:
    """Sum ``agg_expr`` over all preceding partitions, collecting one value per partition."""
    totals = dict(sorted_df.groupBy("_slice").agg(agg_expr).collect())
    preceding = (totals.get(index, 0) for index in range(max(totals, default=0)))
    return array_literal(list(accumulate(preceding, initial=0)), "array<bigint>")[
        col("_slice")
    ]


def _running_total_columns(
    amount_cols: Sequence[str], group: Window, order_by: str
) -> dict[str, Column]:
    columns = {}
    for amount in amount_cols:
        columns[f"{amount}_before"] = F.sum(amount).over(group.orderBy(order_by)) - col(
            amount
        )
        columns[f"{amount}_total"] = F.sum(amount).over(group)
    return columns


def _cross_partition_sums(
    sorted_df: DataFrame, group_by: Sequence[str], amount_cols: Sequence[str]
) -> DataFrame:
    """For groups that span partitions, compute what other partitions add to each local total."""
    partial_sums = sorted_df.groupBy("_slice", *group_by).agg(
        F.min("_sequence").alias("_part"),
        *(F.sum(amount).alias(amount) for amount in amount_cols),
    )
    window = Window.partitionBy(*group_by)
    totals = _running_total_columns(amount_cols, window, "_slice")
    return partial_sums.select(
        "_part",
        count("*").over(window).alias("_parts"),
        *(totals[f"{name}_before"].alias(f"_{name}_before") for name in amount_cols),
        *(
            (totals[f"{name}_total"] - col(name)).alias(f"_{name}_total")
            for name in amount_cols
        ),
    ).where(col("_parts") > 1)
