"""K-means clustering of integer vectors, using only column expressions.

The centroids are embedded in the query plan as literals. Each row is assigned to its nearest
centroid, and per-component sums give the next centroids. An iteration therefore takes one scan and
shuffles one row per task and cluster, regardless of cluster skew. All arithmetic is on integers, so
the result is independent of partitioning and row order.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    floor,
    forall,
    get,
    lit,
    raise_error,
    sha2,
    size,
    struct,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from comarca.functions.literals import array_literal
from comarca.sizes import is_plain_scan
from comarca.storage import materialize

Centroids = list[list[int]]

# Sentinel for any squared distance that overflows 64 bits.
_OVERFLOW_DISTANCE = 2**63 - 1


def to_integer_vectors(
    embeddings: DataFrame, dimensions: int = 64, scale: int = 64
) -> DataFrame:
    """Quantize ``embedding`` with ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Rows are dropped if the embedding is null, has a length other than ``dimensions``, or contains a
    null or non-finite component. Other columns are ignored, regardless of their names.
    """

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        overflow_error = raise_error(
            "A component exceeds 64 bits; choose a smaller scale."
        )
        return when(F.abs(scaled) < 2.0**63, floor(scaled)).otherwise(overflow_error)

    # Spark orders NaN above infinity, and a null component makes the whole predicate null.
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    valid_embeddings = embeddings.where((size("embedding") == dimensions) & is_finite)
    return valid_embeddings.select(
        "vec_id", transform("embedding", quantize).alias("vector")
    )


def cluster_vectors(
    vectors: DataFrame, num_clusters: int = 16, rounds: int = 3, seed: int = 1
) -> DataFrame:
    """Fit k-means on the integer vectors and assign each row to a cluster.

    Returns ``vec_id``, ``cluster``, the squared ``distance``, its per-cluster sum
    ``cluster_inertia``, its overall sum ``inertia``, and the cluster's ``centroid``. Every row is
    used and returned, even if its id is null or duplicated. The number of clusters is capped at the
    row count, and empty input gives an empty result. A result that overflows 64 bits raises an
    error. The vectors are computed only once, regardless of the number of iterations.
    """
    vectors = (
        vectors
        if is_plain_scan(vectors)
        else materialize(vectors.select("vec_id", "vector"))
    )
    centroids = fit_centroids(vectors, num_clusters, rounds, seed)
    assignments = materialize(assign_clusters(vectors, centroids).drop("vector"))
    totals = assignments.groupBy("cluster").agg(
        F.sum(col("distance").cast("decimal(38,0)"))
    )
    inertia_by_cluster = dict(totals.collect())
    inertias = [
        int(inertia_by_cluster.get(cluster, 0)) for cluster in range(len(centroids))
    ]
    if sum(inertias) >= _OVERFLOW_DISTANCE:
        raise OverflowError(
            "The squared distances exceed 64 bits; choose a smaller scale."
        )
    cluster = col("cluster")
    return assignments.withColumns(
        {
            "cluster_inertia": get(array_literal(inertias, "array<bigint>"), cluster),
            "inertia": lit(sum(inertias)).cast("bigint"),
            "centroid": get(array_literal(centroids, "array<array<bigint>>"), cluster),
        }
    )


def fit_centroids(
    vectors: DataFrame, num_clusters: int, rounds: int, seed: int = 1
) -> Centroids:
    """Run up to ``rounds`` iterations, setting each centroid to the floor of its cluster's mean.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Null ids
    sort last, and duplicate ids are ordered by ascending vector. An empty cluster keeps its
    previous centroid.
    """
    id_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    candidates = vectors.select(id_hash.alias("lot"), "vector").orderBy(
        asc_nulls_last("lot"), "vector"
    )
    centroids = [row.vector for row in candidates.take(num_clusters)]
    for _ in range(rounds if centroids else 0):
        previous = centroids
        centroids = _update_centroids(vectors, centroids)
        if centroids == previous:
            break
    return centroids


def assign_clusters(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """Return each ``vec_id`` and ``vector`` with its nearest ``cluster`` and squared ``distance``.

    Ties go to the lower cluster index. Distances that overflow saturate at the maximum bigint.
    """
    centroid_array = array_literal(centroids, "array<array<bigint>>")

    def nearest_by(distance_fn: Callable[[Column], Column]) -> Column:
        def to_candidate(centroid: Column, index: Column) -> Column:
            return struct(
                distance_fn(centroid).alias("distance"), index.alias("cluster")
            )

        return array_min(transform(centroid_array, to_candidate))

    limit = _max_safe_component(centroids)
    is_safe = (array_min("vector") >= -limit) & (array_max("vector") <= limit)
    nearest = when(is_safe, nearest_by(_squared_distance)).otherwise(
        nearest_by(_saturating_squared_distance)
    )
    assignments = vectors.select("vec_id", "vector", nearest.alias("nearest"))
    return assignments.select("vec_id", "vector", "nearest.cluster", "nearest.distance")


def _max_safe_component(centroids: Centroids) -> int:
    """Return a component magnitude up to which no distance to a centroid can overflow 64 bits."""
    margins = (
        math.isqrt(_OVERFLOW_DISTANCE // len(c)) - max(map(abs, c))
        for c in centroids
        if c
    )
    return max(min(margins, default=0), -1)


def _squared_distance(centroid: Column) -> Column:
    diffs = zip_with("vector", centroid, lambda x, y: x - y)
    return aggregate(diffs, lit(0).cast("bigint"), lambda acc, diff: acc + diff * diff)


def _saturating_squared_distance(centroid: Column) -> Column:
    def add_square(acc: Column, diff: Column) -> Column:
        return try_add(acc, try_multiply(diff, diff))

    diffs = zip_with("vector", centroid, try_subtract)
    return coalesce(
        aggregate(diffs, lit(0).cast("bigint"), add_square), lit(_OVERFLOW_DISTANCE)
    )


def _update_centroids(vectors: DataFrame, centroids: Centroids) -> Centroids:
    sums = (F.sum(col("vector")[dim]) for dim in range(len(centroids[0])))
    totals = (
        assign_clusters(vectors, centroids).groupBy("cluster").agg(count("*"), *sums)
    )
    updated = list(centroids)
    for cluster, cluster_size, *component_sums in totals.collect():
        updated[cluster] = [total // cluster_size for total in component_sums]
    return updated
