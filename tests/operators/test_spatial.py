"""Tests that nearest-neighbour search matches brute-force pairwise haversine distances."""

import random

import pytest

from comarca.operators.spatial import k_nearest_neighbours, nearest_neighbours
from comarca.sources.tables import create_literal_df
from tests.support.geometry import assert_nearest_neighbours, pairwise_distances_km


def scattered():
    """Generate global points, a town-sized cluster, a metre-wide hotspot and duplicates.

    The hotspot contains a third of all points.
    """
    rng = random.Random(4)
    return [
        *((rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)),
        *((rng.gauss(-26, 0.1), rng.gauss(-68, 0.1)) for _ in range(150)),
        *((10 + rng.random() / 1e5, 20 + rng.random() / 1e5) for _ in range(160)),
        *[(5.0, 5.0)] * 20,
    ]


CASES = {
    "scattered": scattered(),
    "poles and date line": [
        (90.0, 10.0),
        (90.0, -70.0),
        (1.0, 180.0),
        (1.0, -180.0),
        (40.0, 179.99),
        (40.0, -179.99),
        (40.0, 179.0),
    ],
    "nearly opposite": [(10.0, 20.0), (-10.0, -159.0)],
    "all in one place": [(1.0, 2.0)] * 3,
}


def search(spark, points):
    rows = [(n, *point) for n, point in enumerate(points)]
    df = create_literal_df(spark, rows, "id int, latitude double, longitude double")
    return nearest_neighbours(df).collect()


@pytest.mark.parametrize("case", CASES)
def test_nearest_neighbours_are_exact(spark, case):
    assert_nearest_neighbours(dict(enumerate(CASES[case])), search(spark, CASES[case]))


def test_nearest_neighbours_are_exact_without_broadcasts(split_spark):
    points = CASES["scattered"]
    assert_nearest_neighbours(dict(enumerate(points)), search(split_spark, points))


def test_single_point_has_no_neighbour(spark):
    assert search(spark, [(1.0, 2.0)]) == [(0, None, None)]
    assert search(spark, []) == []


@pytest.mark.parametrize(("session", "landmarks"), [("split_spark", 400), ("spark", 3)])
def test_k_nearest_neighbours_are_exact_and_break_ties_by_lowest_id(
    request, session, landmarks
):
    points = scattered()
    random.Random(5).shuffle(points)
    rows = [(n, *point) for n, point in enumerate(points)]
    schema = "id bigint, latitude double, longitude double"
    df = create_literal_df(request.getfixturevalue(session), rows, schema)
    result_df = k_nearest_neighbours(
        df.where("id >= 400"), df.where(df.id < landmarks), 5
    )

    distances_km = pairwise_distances_km(points)
    assert sorted(
        result_df.select("id", "rank", "nearest_id", "distance_km").collect()
    ) == [
        (
            query_id,
            rank,
            neighbour_id,
            pytest.approx(distances_km[query_id, neighbour_id], abs=1e-9),
        )
        for query_id in range(400, len(points))
        for rank, neighbour_id in enumerate(
            distances_km[query_id, :landmarks].argsort(kind="stable")[:5], 1
        )
    ]
