"""Tests that deltas preserve duplicate row counts, including for rows with nulls."""

import random
from collections import Counter

import pytest

from comarca.operators.deltas import apply_deltas, compute_delta
from comarca.sources.tables import create_literal_df
from tests.support.plans import count_shuffled_rows


@pytest.mark.parametrize("session", ["spark", "split_spark"])
def test_successive_deltas_reproduce_latest_snapshot(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(42)
    values = [
        (number, text) for number in (None, 1, 2, 3) for text in (None, "", "a", "b")
    ]
    snapshots = [rng.choices(values, k=size) for size in (30, 12, 25)]
    first_df, second_df, third_df = (
        create_literal_df(spark, rows, "n bigint, text string") for rows in snapshots
    )
    deltas_df = compute_delta(first_df, second_df).union(
        compute_delta(second_df, third_df)
    )
    assert Counter(apply_deltas(first_df, deltas_df).collect()) == Counter(snapshots[2])
    assert compute_delta(first_df, first_df).isEmpty()


def test_small_delta_shuffles_only_changed_rows(spark):
    delta_df = create_literal_df(spark, [(7, -1), (-1, 2)], "id bigint, copies bigint")
    assert (
        count_shuffled_rows(spark, apply_deltas(spark.range(20_000), delta_df).collect)
        < 10
    )


def test_delta_too_large_to_broadcast_shuffles_few_unchanged_rows(split_spark):
    changes = [*((n, -1) for n in range(100)), (-1, 2)]
    delta_df = create_literal_df(split_spark, changes, "id bigint, copies bigint")
    result_ids = []

    def apply_and_collect():
        result_ids.extend(
            row.id
            for row in apply_deltas(split_spark.range(20_000), delta_df).collect()
        )

    assert count_shuffled_rows(split_spark, apply_and_collect) < 2000
    assert sorted(result_ids) == [-1, -1, *range(100, 20_000)]
