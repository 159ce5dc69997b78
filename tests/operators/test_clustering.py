"""Tests that k-means produces stable, non-empty clusters that improve on the initial assignment."""

import numpy as np
import pytest
from pyspark.sql.functions import element_at

from comarca.operators.clustering import k_means
from comarca.sources.tables import create_literal_df
from tests.support.geometry import assert_cluster_quality

CASES = {
    "cloud": np.random.default_rng(6).dirichlet([2, 3, 4], 203).tolist(),
    "mostly copies": [[0.5, 0.5]] * 40
    + [[0.1, 0.9], [0.2, 0.8], [0.3, 0.7], [0.4, 0.6]],
    "few distinct points": [[0.5, 0.5], [0.1, 0.9], [0.5, 0.5], [1.0, 0.0]] * 3,
    "one point": [[1.0, 0.0]],
}


def cluster(spark, points, partitions=1):
    df = create_literal_df(
        spark, list(enumerate(points)), "id bigint, point array<double>"
    )
    return sorted(
        k_means(df.repartition(partitions), 4, element_at("point", -1)).collect()
    )


@pytest.mark.parametrize("case", CASES)
def test_clusters_meet_quality_criteria(spark, case):
    assert_cluster_quality(dict(enumerate(CASES[case])), cluster(spark, CASES[case]))


def test_clusters_do_not_depend_on_partitioning(spark, split_spark):
    assert cluster(spark, CASES["cloud"]) == cluster(
        split_spark, CASES["cloud"], partitions=7
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster(spark, []) == []
