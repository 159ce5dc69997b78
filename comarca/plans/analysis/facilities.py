"""Analysis of school education levels and cultural centre locations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, max_by, nullifzero, struct

from comarca.conventions import LEVEL_FLAGS
from comarca.functions.cells import as_number, mark_missing
from comarca.operators.spatial import nearest_neighbours
from comarca.plans.cleaning.schools import (
    format_level_list,
    filter_mainstream,
    parse_level_flags,
    school_id,
)
from comarca.sources.schemas import ROW_ID


def count_level_combinations(school_rows: DataFrame) -> DataFrame:
    """Count mainstream schools by their combination of levels and latest sector and setting."""
    group_keys = ["sector", "setting"]
    latest_values = max_by(
        struct(*(mark_missing(col(c)).alias(c) for c in group_keys)), struct(*ROW_ID)
    )
    counts = (
        parse_level_flags(filter_mainstream(school_rows))
        .groupBy(school_id())
        .agg(
            latest_values.alias("latest"),
            *(bool_or(flag).alias(flag) for flag in LEVEL_FLAGS)
        )
        .dropna()
        .select("latest.*", format_level_list())
        .groupBy(*group_keys, "levels")
        .agg(count("*").alias("schools"))
    )
    # With seven levels, each window partition has at most 128 rows.
    group_total = F.sum("schools").over(Window.partitionBy(*group_keys))
    return counts.withColumn("share", col("schools") / group_total)


def select_valid_coordinates(centres: DataFrame, id_expr: Column) -> DataFrame:
    """Return the ``id``, ``latitude`` and ``longitude`` of centres with valid coordinates."""
    points = centres.select(
        id_expr.alias("id"),
        as_number(col("latitude")).alias("latitude"),
        as_number(col("longitude")).alias("longitude"),
    )
    # The register uses zero as a placeholder for a missing coordinate.
    has_valid_coordinates = (F.abs(nullifzero("latitude")) <= 90) & (
        F.abs(nullifzero("longitude")) <= 180
    )
    return points.where(has_valid_coordinates)


def find_nearest_centres(centre_rows: DataFrame) -> DataFrame:
    """Find the nearest neighbour and its distance for each raw centre row with valid coordinates."""
    return nearest_neighbours(
        select_valid_coordinates(centre_rows, struct(*ROW_ID))
    ).select(
        "id.*",
        "distance_km",
        col("nearest_id.source_file").alias("nearest_file"),
        col("nearest_id.row_no").alias("nearest_row_no"),
    )
