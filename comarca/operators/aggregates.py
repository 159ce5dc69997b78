"""Aggregations shared by several jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, min_by, struct, when

from comarca.functions.ratios import format_percent, rate


def sum_by_band(
    band_col: str, value_col: str, bands: Mapping[str, tuple[float, float]]
) -> list[Column]:
    """Build one sum per named band of ``band_col``. Bounds are inclusive; empty bands sum to 0."""
    return [
        F.sum(when(col(band_col).between(*bounds), col(value_col)).otherwise(0)).alias(
            name
        )
        for name, bounds in bands.items()
    ]


def count_by(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Count the rows per grouping key."""
    return df.groupBy(*keys).agg(count("*").alias(name))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate pre-counted values to their mode, breaking ties by the smallest value."""
    return min_by(value_col, struct(-col(count_col), value_col)).alias(value_col)


def has_distinct_values(column: str | Column) -> Column:
    """Build an aggregate that is true if any values differ, which a rounded variance can't tell."""
    return F.min(column) < F.max(column)


def null_cell_ratio(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with the ``cells`` and ``null_cells`` counts of ``columns`` and the ratio."""
    cells = col("cells")
    null_cells = col("null_cells")
    counts = df.agg(
        (count("*") * len(columns)).alias("cells"),
        sum(count_if(isnull(column)) for column in columns).alias("null_cells"),
    )
    return counts.withColumns(
        {
            "ratio": rate(null_cells, cells),
            "ratio_text": format_percent(null_cells, cells),
        }
    )


def merge_subunits(
    df: DataFrame, is_subunit: Column, sum_cols: Sequence[str]
) -> DataFrame:
    """Sum ``sum_cols`` over subunit rows, grouped by all other columns. Other rows pass through."""
    keys = [column for column in df.columns if column not in sum_cols]
    merged = (
        df.where(is_subunit)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )
    return df.where(~is_subunit.eqNullSafe(True)).unionByName(merged)
