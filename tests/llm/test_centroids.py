"""Test k-means built on column expressions against a pure-Python integer reference."""

import math
import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from comarca.llm.centroids import (
    assign_clusters,
    cluster_vectors,
    fit_centroids,
    to_integer_vectors,
)
from comarca.sources.tables import create_literal_df
from tests.support.plans import counted_scans, physical_plan, count_shuffled_rows


def embeddings(spark, rows):
    df = create_literal_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)
    conflicting_columns = (
        "vector",
        "cluster",
        "distance",
        "nearest",
        "lot",
        "centroid",
        "a.b",
    )
    return df.select("*", *(lit("own").alias(name) for name in conflicting_columns))


def run_clustering(spark, rows, dimensions, num_clusters):
    result_df = cluster_vectors(
        to_integer_vectors(embeddings(spark, rows), dimensions), num_clusters
    )
    return Counter((*row[:-1], tuple(row.centroid)) for row in result_df.collect())


def brute_force_kmeans(rows, num_clusters, iterations=3):
    def sampling_key(row):
        return row[0] is None, sha256(f"1:{row[0]}".encode()).hexdigest(), row[1]

    def find_nearest(vector):
        distances = (sum((a - b) ** 2 for a, b in zip(vector, c)) for c in centroids)
        return min((distance, cluster) for cluster, distance in enumerate(distances))

    vectors = [
        (vec_id, tuple(math.floor(64 * x) for x in vector)) for vec_id, vector in rows
    ]
    centroids = [
        vector for _, vector in sorted(vectors, key=sampling_key)[:num_clusters]
    ]
    for _ in range(iterations):
        groups = [
            [v for _, v in vectors if find_nearest(v)[1] == n]
            for n in range(len(centroids))
        ]
        centroids = [
            tuple(sum(axis) // len(group) for axis in zip(*group)) or centroid
            for group, centroid in zip(groups, centroids)
        ]
    assignments = [(vec_id, *find_nearest(vector)) for vec_id, vector in vectors]
    inertia = Counter()
    for _, distance, cluster in assignments:
        inertia[cluster] += distance
    return Counter(
        (
            vec_id,
            cluster,
            distance,
            inertia[cluster],
            inertia.total(),
            centroids[cluster],
        )
        for vec_id, distance, cluster in assignments
    )


def test_matches_reference_with_ties_duplicates_and_invalid_rows(split_spark):
    rng = random.Random(31)
    vectors = [
        [rng.gauss(rng.choice([-1, 1]), 0.4) for _ in range(3)] for _ in range(150)
    ]
    vectors += [[rng.randrange(-1, 2) / 64 for _ in range(3)] for _ in range(50)]
    vectors += [[9.5, -9.5, 0.25]] * 100
    rows = [*enumerate(vectors, -20), (None, [3.0, 0.0, 0.0]), (7, [-2.0, 1.0, 0.0])]
    rows += rows[:5]
    invalid = [
        None,
        [],
        [1.0],
        [1.0] * 4,
        [None, 1.0, 1.0],
        [math.nan] * 3,
        [0.0, 0.0, -math.inf],
    ]
    expected = brute_force_kmeans(rows, 12)
    assert len({cluster for _, cluster, *_ in expected}) < 12
    assert (
        run_clustering(split_spark, [*rows, *enumerate(invalid, 900)], 3, 12)
        == expected
    )


@pytest.mark.parametrize(
    "vectors", [[], [[-0.3]], [[0.2]] * 3, [[1e15], [-1e15], [0.0]]]
)
def test_handles_fewer_rows_than_clusters_at_any_distance(spark, vectors):
    rows = list(enumerate(vectors))
    assert run_clustering(spark, rows, 1, 16) == brute_force_kmeans(rows, 16)


@pytest.mark.parametrize("far", [1e15, 1e30])
def test_raises_on_int64_overflow(spark, far):
    with pytest.raises((OverflowError, PySparkException), match="smaller scale"):
        run_clustering(spark, [(1, [far]), (2, [-far])], 1, 1)


def test_iteration_shuffles_at_most_one_row_per_task_and_cluster_without_python_udfs(
    spark,
):
    vectors = spark.range(0, 9000, 1, 4).selectExpr(
        "id AS vec_id", "array(id, id % 7) AS vector"
    )
    assert (
        0
        < count_shuffled_rows(spark, lambda: fit_centroids(vectors, 5, rounds=1))
        <= 4 * 5
    )
    assert "Python" not in physical_plan(assign_clusters(vectors, [[0, 0], [9, 9]]))


def test_distances_are_exact_up_to_int64_max(spark):
    boundary = math.isqrt((2**63 - 1) // 2)
    centroids = [[-5, -5], [-9, -9]]
    points = [
        [sign * (boundary + offset)] * 2
        for offset in range(-12, 12)
        for sign in (1, -1)
    ]
    vectors = create_literal_df(
        spark, list(enumerate(points)), "vec_id bigint, vector array<bigint>"
    )
    for row in assign_clusters(vectors, centroids).collect():
        exact_distances = (
            sum((a - b) ** 2 for a, b in zip(row.vector, c)) for c in centroids
        )
        clamped = (
            (min(distance, 2**63 - 1), n) for n, distance in enumerate(exact_distances)
        )
        assert (row.distance, row.cluster) == min(clamped)


def test_embeddings_are_scanned_once_across_iterations(spark, tmp_path):
    path = str(tmp_path / "embeddings")
    spark.range(99).selectExpr(
        "id AS vec_id", "array(sqrt(id)) AS embedding"
    ).write.parquet(path)
    with counted_scans(spark) as scans:
        cluster_vectors(to_integer_vectors(spark.read.parquet(path), 1), 4).collect()
    assert scans["embeddings"] == 1
