"""Exact nearest-neighbour search on the sphere, for any distance and point density.

Points are converted to unit vectors, so the poles and the antimeridian need no special handling.
A point's neighbours on a Z-order curve give an upper bound on its nearest-neighbour distance. The
search then covers the few cells within that radius, on a grid sized to match it. A point with a
large radius has no close neighbours, so the number of points searching any one cell is bounded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    ceil,
    col,
    conv,
    cos,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    min_by,
    radians,
    sequence,
    shiftleft,
    shiftright,
    sin,
    sqrt,
    struct,
    when,
    xxhash64,
)

from comarca.operators.joins import fan_out_join, lookup_join
from comarca.operators.ordering import add_surrogate_key, top_per_group_with_ties
from comarca.storage import materialize

EARTH_RADIUS_KM = 6371.0

# Maximum number of children (points or boxes) per bounding box.
BOX_FAN_OUT = 32

_COORDINATE_COLUMNS = ["latitude", "longitude"]
_AXES = ("x", "y", "z")
_BITS_PER_WORD = 21
_GRID_STEP = 4.0


def nearest_neighbours(points: DataFrame) -> DataFrame:
    """Return the ``nearest_id`` and ``distance_km`` of each point's nearest neighbour.

    The input has ``id``, ``latitude`` and ``longitude``. Points with identical coordinates are each
    other's nearest neighbours. If there is only one point, both result columns are null.
    """
    longitude = col("longitude")
    canonical_longitude = when(F.abs("latitude") == 90, 0.0).when(
        longitude == -180, 180.0
    )
    points = materialize(
        points.withColumn("longitude", canonical_longitude.otherwise(longitude))
    )
    locations = points.groupBy(*_COORDINATE_COLUMNS).agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    sites = add_surrogate_key(
        locations.withColumn("at", _unit_vector()), _z_order(), "site"
    )

    neighbour_ids = sites.select(
        col("site").alias("other"), col("first").alias("other_id")
    )
    nearest_sites = _find_nearest_sites(sites, _compute_search_radii(sites)).join(
        neighbour_ids, "other"
    )
    site_neighbours = sites.join(nearest_sites, "site", "left").drop(
        "site", "other", "at"
    )

    is_colocated = col("first") != col("last")
    colocated_id = when(col("id") == col("first"), col("last")).otherwise(col("first"))
    return lookup_join(points, site_neighbours, _COORDINATE_COLUMNS).select(
        "id",
        when(is_colocated, colocated_id).otherwise(col("other_id")).alias("nearest_id"),
        when(is_colocated, 0.0).otherwise(_great_circle_km()).alias("distance_km"),
    )


def k_nearest_neighbours(
    query_points: DataFrame, reference_points: DataFrame, k: int
) -> DataFrame:
    """Find the ``k`` nearest reference points for each query point.

    Both inputs have ``id``, ``latitude`` and ``longitude``. The result has ``id``, ``nearest_id``,
    ``distance_km`` and ``rank``, with ties broken by the smaller id.

    Reference points are indexed in a tree of bounding boxes along the Z-order curve. Each query
    traverses the tree top-down and prunes any box that lies entirely beyond another box with at
    least ``k`` points, so distant dense clusters add little cost.
    """
    eligible_points = top_per_group_with_ties(
        reference_points, _COORDINATE_COLUMNS, ["id"], k
    ).withColumn("at", _unit_vector())
    leaves = add_surrogate_key(
        eligible_points.select("id", "at"), [*_z_order(), "id"], "box", start=0
    )
    tree_levels = [
        leaves.selectExpr(
            "box", "at AS low", "at AS high", "1L AS held", "id AS nearest_id"
        )
    ]
    parent_id = floor(col("box") / BOX_FAN_OUT)
    corners = [
        struct(*(agg_func(f"{corner}.{axis}").alias(axis) for axis in _AXES)).alias(
            corner
        )
        for corner, agg_func in (("low", F.min), ("high", F.max))
    ]
    leaf_count = leaves.count()
    while leaf_count > BOX_FAN_OUT ** len(tree_levels):
        boxes = (
            tree_levels[-1]
            .groupBy(parent_id.alias("box"))
            .agg(*corners, F.sum("held").alias("held"))
        )
        tree_levels.append(materialize(boxes))

    axis_offsets = [
        [expr(f"low.{a} - at.{a}"), expr(f"at.{a} - high.{a}")] for a in _AXES
    ]
    min_distance = _euclidean_norm(
        [greatest(*offsets, lit(0.0)) for offsets in axis_offsets]
    )
    max_distance = _euclidean_norm([least(*offsets) for offsets in axis_offsets])
    pruning_bound = F.min(when(col("held") >= k, max_distance)).over(
        Window.partitionBy("id")
    )
    candidates = materialize(
        query_points.select("id", _unit_vector().alias("at"), lit(0).alias("box"))
    )
    for boxes in reversed(tree_levels):
        frontier = candidates.select("id", "at", col("box").alias("parent"))
        candidates = (
            lookup_join(
                frontier, boxes.withColumn("parent", parent_id), ["parent"], "inner"
            )
            .withColumns({"chord": min_distance, "enough": pruning_bound})
            .where(isnull("enough") | (col("chord") <= col("enough")))
        )
    ranked_df = top_per_group_with_ties(candidates, ["id"], ["chord", "nearest_id"], k)
    return ranked_df.select(
        "id", "nearest_id", _great_circle_km().alias("distance_km"), "rank"
    )


def _compute_search_radii(sites: DataFrame) -> DataFrame:
    """Return each single-point site's search radius: the distance to its closer Z-order neighbour."""
    site = col("site")
    radii = (
        sites.where(col("first") == col("last"))
        .select("site", "at", explode(array(site - 1, site + 1)).alias("other"))
        .join(_alias_as_other_sites(sites), "other")
        .groupBy("site", "at")
        # Add an epsilon so rounding error never excludes the neighbour that set the radius.
        .agg((F.min(_chord_length()) + 1e-14).alias("radius"))
    )
    grid_level = ceil(log(_GRID_STEP, 2 * col("radius"))).cast("int")
    return materialize(radii.withColumn("grid", grid_level))


def _find_nearest_sites(sites: DataFrame, radii: DataFrame) -> DataFrame:
    """Return the nearest ``other`` site and its ``chord`` distance for each site in ``radii``."""
    # Safe to collect: there are at most 25 grid levels between the epsilon and the sphere's diameter.
    grid_levels = [row.grid for row in radii.select("grid").distinct().collect()]
    cell_size = F.pow(_GRID_STEP, "grid")
    radius = col("radius")

    search_cells = radii
    for axis in _AXES:
        cell_bounds = (
            floor((col(f"at.{axis}") + offset) / cell_size)
            for offset in (-radius, radius)
        )
        search_cells = search_cells.withColumn(axis, explode(sequence(*cell_bounds)))
    search_cells = materialize(
        search_cells.select(xxhash64("grid", *_AXES).alias("cell"), "site", "at")
    )

    cell_key = xxhash64(
        "grid", *(floor(col(f"other_at.{a}") / cell_size) for a in _AXES)
    )
    sites_by_cell = (
        _alias_as_other_sites(sites)
        .withColumn("grid", explode(lit(grid_levels).cast("array<int>")))
        .select(cell_key.alias("cell"), "other", "other_at")
    )
    return (
        fan_out_join(sites_by_cell, search_cells, ["cell"])
        .where(col("site") != col("other"))
        .withColumn("chord", _chord_length())
        .groupBy("site")
        .agg(min_by("other", "chord").alias("other"), F.min("chord").alias("chord"))
    )


def _alias_as_other_sites(sites: DataFrame) -> DataFrame:
    return sites.select(col("site").alias("other"), col("at").alias("other_at"))


def _unit_vector() -> Column:
    latitude = radians("latitude")
    longitude = radians("longitude")
    return struct(
        (cos(latitude) * cos(longitude)).alias("x"),
        (cos(latitude) * sin(longitude)).alias("y"),
        sin(latitude).alias("z"),
    )


def _chord_length() -> Column:
    return _euclidean_norm(
        [col(f"at.{axis}") - col(f"other_at.{axis}") for axis in _AXES]
    )


def _euclidean_norm(components: list[Column]) -> Column:
    return sqrt(sum(component * component for component in components))


def _great_circle_km() -> Column:
    half_chord = when(col("chord") > 2, 1.0).otherwise(col("chord") / 2)
    return 2 * EARTH_RADIUS_KM * asin(half_chord)


def _z_order() -> list[Column]:
    """Return the Z-order (Morton) code as two words, with a resolution of a few micrometres."""
    word_base = 2**_BITS_PER_WORD
    quantized_coords = [
        floor((col(f"at.{axis}") + 1) / 2 * (word_base * word_base - 1))
        for axis in _AXES
    ]

    def interleave_bits(coords: list[Column]) -> Column:
        # Parsing binary digits as octal inserts two zero bits between consecutive bits.
        spread_bits = (conv(F.bin(coord), 8, 10).cast("bigint") for coord in coords)
        return sum(shiftleft(bits, offset) for offset, bits in enumerate(spread_bits))

    return [
        interleave_bits(
            [shiftright(coord, _BITS_PER_WORD) for coord in quantized_coords]
        ),
        interleave_bits([coord % word_base for coord in quantized_coords]),
    ]
