"""Brute-force validation of nearest-neighbour and clustering results."""

from collections.abc import Hashable, Mapping, Sequence

import numpy as np
import pytest


def pairwise_distances_km(coordinates: Sequence[tuple[float, float]]) -> np.ndarray:
    """Return the pairwise haversine distance matrix in kilometres."""
    latitude, longitude = np.radians(coordinates).T
    haversine = (
        np.sin((latitude[:, None] - latitude) / 2) ** 2
        + np.outer(np.cos(latitude), np.cos(latitude))
        * np.sin((longitude[:, None] - longitude) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(haversine.clip(0, 1)))


def assert_nearest_neighbours(
    points: Mapping[Hashable, tuple[float, float]], actual: Sequence[tuple]
) -> None:
    """Assert that each point has one ``(id, nearest id, km)`` row and no closer neighbour."""
    index_by_id = {point_id: n for n, point_id in enumerate(points)}
    distance_matrix = pairwise_distances_km(list(points.values()))
    np.fill_diagonal(distance_matrix, np.inf)

    assert sorted(row[0] for row in actual) == sorted(points)
    for point_id, nearest_id, distance in actual:
        distances = distance_matrix[index_by_id[point_id]]
        assert distance == pytest.approx(distances.min(), rel=1e-9, abs=1e-10)
        assert distance == pytest.approx(
            distances[index_by_id[nearest_id]], rel=1e-9, abs=1e-10
        )


def assert_cluster_quality(
    points: Mapping[int, Sequence[float]], actual: Sequence[tuple], k: int = 4
) -> None:
    """Assert that the ``(id, cluster, distance)`` rows form a converged clustering.

    Its inertia must not exceed a baseline of equal-frequency bins along the last dimension.
    """
    ids, clusters, distances = map(np.array, zip(*sorted(actual)))
    assert ids.tolist() == sorted(points)
    features = np.array([points[point_id] for point_id in ids])
    labels = list(dict.fromkeys(clusters))
    assert labels == list(range(1, min(k, len(np.unique(features, axis=0))) + 1))

    centroids = np.array([features[clusters == label].mean(axis=0) for label in labels])
    centroid_distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(ids)), clusters - 1], abs=1e-12
    )
    assert (distances > centroid_distances.min(axis=1) + 1e-12).mean() <= 0.01

    baseline_clusters = np.array_split(
        features[np.argsort(features[:, -1], kind="stable")], min(k, len(ids))
    )
    baseline_inertia = sum(
        ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in baseline_clusters
    )
    assert (distances**2).sum() <= baseline_inertia + 1e-12
