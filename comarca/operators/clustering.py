"""Deterministic k-means clustering.

Spark's k-means samples its initial centroids per partition, so its result depends on the input
partitioning. This version is deterministic: it initializes from a given order and sums integers.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    expr,
    lit,
    sqrt,
    struct,
)

from comarca.functions.literals import array_literal
from comarca.operators.ordering import add_surrogate_key

_FIXED_POINT_SCALE = 2**60

Centroids = list[list[float]]


def k_means(
    points: DataFrame, k: int, start_by: Column, tolerance: float = 0.005
) -> DataFrame:
    """Assign each ``id`` and ``point`` row a ``cluster`` and the ``distance`` to its centroid.

    A point is an array of fractions from 0 to 1. The initial clusters are ``k`` near-equal groups
    in ``start_by`` order. Iteration stops when at most a ``tolerance`` fraction of the rows would
    be reassigned. Clusters are numbered from 1 in order of their lowest id; there are fewer than
    ``k`` only if there are fewer distinct points.
    """
    ranked = add_surrogate_key(points, [start_by, "id"], "rank")
    distinct_points = [
        row.point for row in ranked.select("point").distinct().take(k + 1)
    ]
    if not distinct_points:
        return ranked.select(
            "id", col("rank").alias("cluster"), lit(0.0).alias("distance")
        )

    num_dims = len(distinct_points[0])
    if len(distinct_points) <= k:
        assigned = _assign_clusters(ranked, distinct_points)
        clusters = _summarise_clusters(assigned, num_dims)
    else:
        assigned, clusters = _run_lloyd_iterations(ranked, k, num_dims, tolerance)

    lowest_ids = sorted(cluster.lowest_id for cluster in clusters)
    labels = lit([lowest_ids.index(cluster.lowest_id) + 1 for cluster in clusters])
    return _with_centroids(assigned, _compute_centroids(clusters)).select(
        "id",
        labels[col("cluster")].cast("bigint").alias("cluster"),
        sqrt(_squared_distance(num_dims, "cluster")).alias("distance"),
    )


def _run_lloyd_iterations(
    ranked: DataFrame, k: int, num_dims: int, tolerance: float
) -> tuple[DataFrame, list[Row]]:
    """Run Lloyd's algorithm and return the final assignments and the cluster summaries."""
    num_rows = ranked.count()
    group_ends = accumulate(
        num_rows // k + (group < num_rows % k) for group in range(k - 1)
    )
    initial_cluster = sum((col("rank") > end).cast("int") for end in group_ends)
    assigned = ranked.withColumn("cluster", initial_cluster)
    clusters = _summarise_clusters(assigned, num_dims)
    num_reassigned = count_if(col("cluster") != col("previous")).alias("moves")
    while True:
        centroids = _compute_centroids(clusters)
        previous = assigned.withColumnRenamed("cluster", "previous")
        new_clusters = _summarise_clusters(
            _assign_clusters(previous, centroids), num_dims, num_reassigned
        )
        if sum(cluster.moves for cluster in new_clusters) <= tolerance * num_rows:
            return assigned, clusters
        while len(new_clusters) < k:
            # Reseed an empty cluster with the point farthest from its nearest centroid.
            farthest = (
                _assign_clusters(ranked, centroids)
                .agg(F.max(struct("cost", "point")))
                .first()[0]
            )
            centroids[
                min(set(range(k)) - {cluster.cluster for cluster in new_clusters})
            ] = farthest.point
            new_clusters = _summarise_clusters(
                _assign_clusters(ranked, centroids), num_dims
            )
        assigned = _assign_clusters(ranked, centroids)
        clusters = new_clusters


def _assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the index of the nearest centroid as ``cluster`` and the squared distance as ``cost``."""
    costs = array(
        *(
            _squared_distance(len(centroids[0]), str(index))
            for index in range(len(centroids))
        )
    )
    min_cost = array_min("costs")
    return (
        _with_centroids(points, centroids)
        .withColumn("costs", costs)
        .withColumns(
            {
                "cost": min_cost,
                "cluster": array_position("costs", min_cost).cast("int") - 1,
            }
        )
    )


def _summarise_clusters(
    assigned: DataFrame, num_dims: int, *extra_aggs: Column
) -> list[Row]:
    """Collect one summary row per non-empty cluster, sorted by cluster index."""
    sums = (
        F.sum(
            (col("point")[dim] * _FIXED_POINT_SCALE)
            .cast("bigint")
            .cast("decimal(20,0)")
        )
        for dim in range(num_dims)
    )
    summaries = assigned.groupBy("cluster").agg(
        count("*").alias("members"),
        F.min("id").alias("lowest_id"),
        array(*sums).alias("sums"),
        *extra_aggs,
    )
    return sorted(summaries.collect())


def _compute_centroids(clusters: Sequence[Row]) -> Centroids:
    return [
        [int(total) / (c.members * _FIXED_POINT_SCALE) for total in c.sums]
        for c in clusters
    ]


def _with_centroids(points: DataFrame, centroids: Centroids) -> DataFrame:
    return points.withColumn("means", array_literal(centroids, "array<array<double>>"))


def _squared_distance(num_dims: int, cluster_expr: str) -> Column:
    terms = (
        f"pow(point[{dim}] - means[{cluster_expr}][{dim}], 2)"
        for dim in range(num_dims)
    )
    return expr(" + ".join(terms))
