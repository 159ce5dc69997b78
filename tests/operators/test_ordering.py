"""Tests that order-dependent operators give the same result regardless of input partitioning."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import desc

from comarca.operators.ordering import (
    add_group_row_number,
    add_row_ordinal,
    add_running_totals,
    sort_and_number,
    add_surrogate_key,
    top_per_group_with_ties,
)
from comarca.operators.sections import forward_fill
from comarca.sources.tables import create_literal_df


@pytest.fixture(params=["spark", "split_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def make_shuffled_df(spark, rows, schema):
    return create_literal_df(
        spark, random.Random(0).sample(rows, len(rows)), schema
    ).repartition(5)


def make_grouped_amounts():
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["a", "z", None]
    return [(rng.choice(groups), n, rng.randrange(-3, 40)) for n in range(200)]


def make_raw_rows():
    rng = random.Random(2)
    return [
        (source_file, row_no, rng.choice([None] * 9 + [f"{source_file}{row_no}"]))
        for source_file in ("B", "a", "ñ")
        for row_no in sorted(rng.sample(range(-10, 120), 60))
    ]


def test_row_numbers_are_consecutive_and_follow_sort_order(session):
    rows = [(n * 7 % 50,) for n in range(150)]
    df = make_shuffled_df(session, rows, "n int")
    expected = [(key, *row) for key, row in enumerate(sorted(rows, reverse=True), 5)]
    assert sort_and_number(df, [desc("n")], "key", start=5).collect() == expected
    assert (
        sorted(add_surrogate_key(df, [desc("n")], "key", start=5).collect()) == expected
    )


def test_row_ordinal_follows_file_order(session):
    rows = make_raw_rows()
    df = make_shuffled_df(
        session, rows, "source_file string, row_no bigint, cell string"
    )
    assert sorted(add_row_ordinal(df, "id").collect()) == [
        (n, *row) for n, row in enumerate(rows)
    ]


def test_forward_fill_crosses_blocks_but_not_files(session):
    rows = make_raw_rows()
    last_value_by_file = {}
    expected = []
    for source_file, row_no, cell in rows:
        last_value_by_file[source_file] = cell or last_value_by_file.get(source_file)
        expected.append((source_file, row_no, last_value_by_file[source_file]))
    df = make_shuffled_df(
        session, rows, "source_file string, row_no bigint, cell string"
    )
    assert sorted(forward_fill(df, ["cell"]).collect()) == expected


def test_running_totals_and_row_numbers_within_groups(session):
    rows = make_grouped_amounts()
    df = make_shuffled_df(session, rows, "g string, n int, amount bigint")

    def get_amounts(group, stop=len(rows)):
        return [amount for g, n, amount in rows if g == group and n < stop]

    totals = add_running_totals(df, ["g"], ["n"], ["amount"]).collect()
    assert set(totals) == {
        (g, n, a, sum(get_amounts(g, n)), sum(get_amounts(g))) for g, n, a in rows
    }
    numbered_rows = add_group_row_number(df, ["g"], ["n"], "number").collect()
    assert set(numbered_rows) == {
        (g, n, a, len(get_amounts(g, n)) + 1) for g, n, a in rows
    }


def test_top_per_group_keeps_all_ties(spark):
    df = create_literal_df(
        spark, [("a", 3), ("a", 3), ("a", 2), ("b", 1)], "g string, score int"
    )
    top_df = top_per_group_with_ties(df, ["g"], [desc("score")], places=2)
    assert sorted(top_df.collect()) == [("a", 3, 1), ("a", 3, 1), ("b", 1, 1)]
