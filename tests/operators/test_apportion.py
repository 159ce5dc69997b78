"""Tests that apportionment matches allocating units one at a time."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import floor

from comarca.operators.apportion import apportion
from comarca.sources.tables import create_literal_df


def allocate_sequentially(claims, budget):
    allocations = {claim[0]: 0 for claim in claims}
    for _ in range(budget):
        top_claim = max(
            claims, key=lambda c: (Fraction(c[2], c[3] + allocations[c[0]] + 1), -c[0])
        )
        allocations[top_claim[0]] += 1
    return allocations


@pytest.mark.parametrize("session", ["spark", "split_spark"])
def test_apportion_matches_sequential_allocation(request, session):
    rng = random.Random(5)
    groups = {
        "mixed": [(rng.randrange(1, 900), rng.randrange(12)) for _ in range(30)],
        "tied": [(rng.choice([60, 120]), rng.randrange(4)) for _ in range(20)],
        "dominated": [(10**15, 0), (5, 90)],
        "no budget": [(7, 0)],
    }
    claims = [(group, *claim) for group, members in groups.items() for claim in members]
    claims = [(n, *claim) for n, claim in enumerate(claims)]
    expected = {}
    for group, members in groups.items():
        budget = sum(held for _, held in members) // 3
        expected |= allocate_sequentially(
            [claim for claim in claims if claim[1] == group], budget
        )

    schema = "id bigint, g string, weight bigint, held bigint"
    df = create_literal_df(request.getfixturevalue(session), claims, schema)
    result_df = apportion(df, "g", floor(F.sum("held") / 3))
    assert dict(result_df.select("id", "granted").collect()) == expected
