"""Partition a corpus into equal-sized shards, the leaves of a k-d tree over its metadata.

Readers filtering by source, language or length range can then skip most shards. The tree is built
level by level, splitting each node along its widest dimension at the byte-weighted median. Medians
are exact and take one range sort per level, over the metadata only. Rows that must be co-located,
such as duplicate texts, can be collapsed into a single point.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    count,
    isnull,
    lit,
    octet_length,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from comarca.llm.documents import with_row_ids
from comarca.operators.joins import lookup_join
from comarca.operators.ordering import add_group_row_number, add_running_totals
from comarca.storage import materialize

DIMENSIONS = ("source", "lang", "n_chars")

# Storage overhead per document, excluding its text.
RECORD_BYTES = 16


def stored_size(column: str = "text") -> Column:
    """Return the text's UTF-8 byte length (0 for null) plus the per-record overhead."""
    return zeroifnull(octet_length(column)).cast("bigint") + RECORD_BYTES


def assign_shards(
    metadata: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    target_bytes: int = 1 << 30,
    shards: int | None = None,
    together: str | None = None,
) -> DataFrame:
    """Add or replace the 0-based ``shard`` and ``slot`` (consecutive within each shard) columns.

    Each row must have a positive ``size``. The shard count is derived from ``target_bytes`` unless
    ``shards`` is given. A shard deviates from the mean size by at most roughly its largest row, and
    is empty only if the rows are too few or too large to fill it. Nulls sort first in every
    dimension. Rows tied at a median, including duplicates, are divided between both sides. Long
    texts are never split, and empty input gives an empty result.

    Rows with the same non-null value in the ``together`` column form a co-located group, placed by
    its minimum dimension tuple. A group that spans a median goes entirely to one side, and smaller
    rows nearby move to the other side to rebalance. Only groups too large for any shard, meaning
    larger than the mean shard size plus the largest row, are assigned row by row.
    """
    points = materialize(
        metadata.select(struct("*").alias("row")).select(
            "row",
            struct(*(col("row")[name].alias(name) for name in dimensions)).alias(
                "point"
            ),
            "row.size",
            _group_key(together).alias("group"),
            xxhash64(to_json("row")).alias("lot"),
            spark_partition_id().alias("origin"),
            lit(0).alias("shard"),
        )
    )
    coordinates = [col("point")[name] for name in dimensions]
    extents = [
        _extent(coordinate, isinstance(field.dataType, NumericType))
        for coordinate, field in zip(coordinates, points.select(*coordinates).schema)
    ]
    total_size, max_size, *root_extents = points.agg(
        F.sum("size"), F.max("size"), *extents
    ).first()
    shards = shards or math.ceil((total_size or 1) / target_bytes)
    widths = array(
        *(extent / (scale or 1) for extent, scale in zip(extents, root_extents))
    )

    has_groups = bool(together and total_size)
    nodes = (
        _collapse_groups(points, total_size / shards + max_size)
        if has_groups
        else points
    )
    # A node is identified by its first shard id and the number of leaves in its subtree.
    nodes = nodes.withColumn("leaves", lit(shards))
    for _ in range((shards - 1).bit_length()):
        nodes = _split_nodes(nodes, coordinates, widths)
    if has_groups:
        nodes = _expand_groups(materialize(nodes.drop("leaves")), points)
    numbered = add_group_row_number(
        nodes, ["shard"], [*coordinates, "lot", "origin"], "slot"
    )
    assigned = numbered.withColumn("row", col("row").dropFields("shard", "slot"))
    return assigned.select("row.*", "shard", (col("slot") - 1).alias("slot"))


def write_shards(
    docs: DataFrame,
    path: str,
    target_bytes: int = 1 << 30,
    dimensions: Sequence[str] = DIMENSIONS,
    together: str | None = None,
) -> DataFrame:
    """Write each shard to a ``shard=N`` partition of a new directory and return shard statistics.

    The statistics are ``rows``, ``bytes`` and the min and max of each dimension. These bounding
    boxes overlap only where ``together`` co-locates a row with the rest of its group.
    """
    rows = with_row_ids(docs)
    axes = {f"axis_{index}": col("row")[name] for index, name in enumerate(dimensions)}
    group_key = _group_key(together)
    metadata = rows.withColumns(
        {**axes, "size": stored_size("row.text"), "group": group_key}
    )
    assignments = materialize(
        assign_shards(
            metadata.drop("row"),
            list(axes),
            target_bytes,
            together=together and "group",
        )
    )
    (
        rows.join(assignments.select("row_id", "shard", "slot"), "row_id")
        .repartition("shard")
        .sortWithinPartitions("shard", "slot")
        .select(col("row").dropFields("shard").alias("row"), "shard")
        .select("row.*", "shard")
        .write.partitionBy("shard")
        .parquet(path)
    )
    bound_aggs = (
        agg_fn(axis).alias(f"{agg_fn.__name__}_{name}")
        for axis, name in zip(axes, dimensions)
        for agg_fn in (F.min, F.max)
    )
    size_aggs = count("*").alias("rows"), F.sum("size").alias("bytes")
    return assignments.groupBy("shard").agg(*size_aggs, *bound_aggs)


def _group_key(field: str | None) -> Column:
    """Hash the given field of ``row``, or return null. A collision only co-locates two groups."""
    value = col("row")[field] if field else lit(None)
    return when(value.isNotNull(), xxhash64(value))


def _collapse_groups(points: DataFrame, max_bytes: float) -> DataFrame:
    """Replace each multi-row group of at most ``max_bytes`` with one point with a null ``row``."""
    groups = materialize(
        points.where(col("group").isNotNull())
        .groupBy("group", "shard")
        .agg(
            F.min("point").alias("point"),
            F.sum("size").alias("size"),
            count("*").alias("rows"),
        )
        .where((col("rows") > 1) & (col("size") <= max_bytes))
    )
    ungrouped = lookup_join(points, groups.select("group", "rows"), ["group"]).where(
        "rows IS NULL"
    )
    merged = ungrouped.unionByName(
        groups.withColumn("lot", col("group")), allowMissingColumns=True
    )
    return materialize(merged.drop("rows"))


def _expand_groups(assigned: DataFrame, points: DataFrame) -> DataFrame:
    """Reverse :func:`_collapse_groups`, assigning each member its group's ``shard``."""
    groups = assigned.where(col("row").isNull()).select("group", "shard")
    members = lookup_join(points.drop("shard"), materialize(groups), ["group"], "inner")
    return assigned.where(col("row").isNotNull()).unionByName(members)


def _extent(coordinate: Column, is_numeric: bool) -> Column:
    """Return max - min for numeric values, otherwise the approximate distinct count minus one."""
    if is_numeric:
        return zeroifnull(F.max(coordinate).cast("double") - F.min(coordinate))
    return approx_count_distinct(xxhash64(coordinate)) - 1


def _split_nodes(
    nodes: DataFrame, coordinates: Sequence[Column], widths: Column
) -> DataFrame:
    """Split every node in two, shifting the split for odd leaf counts to keep leaf sizes equal.

    A heavy group (larger than the node's mean point size) goes to the side containing its midpoint.
    The remaining light points fill the left side up to its target size, and the rest go right.
    """
    size, leaves = col("size"), col("leaves")
    split_axis = array_position(widths, array_max(widths)).alias("axis")
    with_axis = _with_shard_totals(nodes, split_axis, avg(size).alias("mean"))
    is_heavy = isnull("row") & (size > col("mean"))
    axis_keys = (
        when(col("axis") == axis, value) for axis, value in enumerate(coordinates, 1)
    )
    sort_keys = [*axis_keys, *coordinates, "lot", "origin"]
    with_light_size = with_axis.withColumn("light", when(is_heavy, 0).otherwise(size))
    with_totals = add_running_totals(
        with_light_size, ["shard"], sort_keys, ["size", "light"]
    )

    left_leaves = shiftright(leaves, 1)
    left_bytes = col("size_total") * (left_leaves / leaves)
    midpoint_is_left = col("size_before") + size / 2 < left_bytes
    heavy_left = F.sum(when(is_heavy & midpoint_is_left, size).otherwise(0)).alias(
        "heavy_left"
    )
    fits_left = col("heavy_left") + col("light_before") + size / 2 < left_bytes
    goes_right = ~when(is_heavy, midpoint_is_left).otherwise(fits_left)
    child_cols = {
        "shard": col("shard") + when(goes_right, left_leaves).otherwise(0),
        "leaves": when(goes_right, leaves - left_leaves).otherwise(left_leaves),
    }
    return (
        _with_shard_totals(with_totals, heavy_left)
        .withColumns(child_cols)
        .select(*nodes.columns)
    )


def _with_shard_totals(nodes: DataFrame, *aggs: Column) -> DataFrame:
    # The aggregate has at most one row per shard, which bounds the broadcast size.
    return nodes.join(broadcast(nodes.groupBy("shard").agg(*aggs)), "shard")
