"""Forward filling for sectioned reports, where a header row applies to the rows below it."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, isnotnull, last, lit, max_by, when

from comarca.operators.ordering import BLOCK_KEY, with_file_block
from comarca.sizes import is_small


def forward_fill(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with the last non-null value, ordered by ``row_no`` within ``source_file``.

    Pass a header as a single struct so its null fields are not filled from the previous header.
    Files are processed in blocks, so one large file parallelises as well as many small ones. Small
    tables skip this step because it is not worth the extra stages.
    """
    if is_small(df):
        return _forward_fill_within(df, ["source_file"], columns)
    blocked_df = with_file_block(df)
    return (
        _forward_fill_within(blocked_df, BLOCK_KEY, columns)
        .join(_block_carry_over_values(blocked_df, columns), BLOCK_KEY, "left")
        .withColumns({c: coalesce(c, f"_carried_{c}") for c in columns})
        .select(*df.columns)
    )


def _forward_fill_within(
    df: DataFrame, partition_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    window = _cumulative_window(Window.partitionBy(*partition_keys).orderBy("row_no"))
    return df.withColumns({c: last(c, True).over(window) for c in columns})


def _block_carry_over_values(
    blocked_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per block with the last non-null values from the file's preceding blocks."""
    last_values = (
        max_by(c, when(isnotnull(c), col("row_no"))).alias(c) for c in columns
    )
    block_ends = (
        blocked_df.where(reduce(or_, map(isnotnull, columns)))
        .groupBy(*BLOCK_KEY)
        .agg(lit(True).alias("_is_end"), *last_values)
    )
    block_starts = blocked_df.select(*BLOCK_KEY, lit(False).alias("_is_end")).distinct()
    window = _cumulative_window(
        Window.partitionBy("source_file").orderBy("_block", "_is_end")
    )
    carry_over_columns = {f"_carried_{c}": last(c, True).over(window) for c in columns}
    return (
        block_starts.unionByName(block_ends, allowMissingColumns=True)
        .withColumns(carry_over_columns)
        .where(~col("_is_end"))
        .select(*BLOCK_KEY, *carry_over_columns)
    )


def _cumulative_window(window: Window) -> Window:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
