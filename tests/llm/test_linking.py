"""Test that connected components are exact even though most pairs within them are skipped."""

import random
from collections import Counter

from pyspark.sql.functions import col, explode, lit, sequence

from comarca.llm.linking import (
    connected_components,
    find_linked_components,
    posting_entry,
)
from comarca.sources.tables import create_literal_df
from tests.support.plans import count_shuffled_rows


def postings(spark, num_nodes, num_keys):
    keyed_df = spark.range(num_nodes).withColumn(
        "key", explode(sequence(lit(1), lit(num_keys)))
    )
    return keyed_df.select("key", posting_entry(col("id"), lit(1), lit(1), col("id")))


def make_recording_verifier(condition, pair_counts):
    def verify(pairs):
        pair_counts.update(pairs.collect())
        return pairs.where(condition)

    return verify


def test_large_component_needs_few_comparisons_even_with_unmatched_leader(spark):
    pair_counts = Counter()
    components = find_linked_components(
        postings(spark, 2000, 3), make_recording_verifier("high < 1999", pair_counts)
    )
    assert sorted(components.collect()) == [(node, 0) for node in range(1, 1999)]
    assert max(pair_counts.values()) == 1
    assert len(pair_counts) < 50 * 2000


def test_finds_single_edge_among_many_candidates(spark):
    pair_counts = Counter()
    components = find_linked_components(
        postings(spark, 150, 2),
        make_recording_verifier("low = 3 AND high = 7", pair_counts),
    )
    assert components.collect() == [(7, 3)]
    assert pair_counts.total() == len(pair_counts) == 150 * 149 // 2


def test_randomly_ordered_chain_has_minimum_node_as_root(spark):
    nodes = random.Random(3).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(101, 100)]
    components = connected_components(
        create_literal_df(spark, edges, "node bigint, root bigint")
    )
    assert sorted(components.collect()) == [
        *((node, 0) for node in range(1, 60)),
        (101, 100),
    ]


def test_leaf_nodes_are_not_shuffled_in_every_iteration(spark):
    edges = spark.range(1, 5000).selectExpr(
        "id AS node", "if(id < 16, id - 1, id % 16) AS root"
    )

    def check_components():
        assert sorted(connected_components(edges).collect()) == [
            (node, 0) for node in range(1, 5000)
        ]

    assert count_shuffled_rows(spark, check_components) < 2 * 5000


def test_small_parent_table_is_broadcast_despite_large_file_size_estimate(split_spark):
    edges = split_spark.range(1, 32).selectExpr("id AS node", "id - 1 AS root")

    def measure_shuffle(broadcast_threshold):
        def check_components():
            assert sorted(connected_components(edges).collect()) == [
                (n, 0) for n in range(1, 32)
            ]

        split_spark.conf.set(
            "spark.sql.autoBroadcastJoinThreshold", broadcast_threshold
        )
        return count_shuffled_rows(split_spark, check_components)

    split_spark.conf.set("spark.sql.sources.fileCompressionFactor", 100)
    assert measure_shuffle("4k") < 0.7 * measure_shuffle(-1)
