"""Tests that shards are balanced by byte size and range-partitioned on the metadata columns."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql.functions import col, length, lit, zeroifnull

from comarca.llm.sharding import assign_shards, write_shards
from comarca.sources.tables import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_edge_case_ids

SCHEMA = "source string, n_chars double, size bigint"


def test_shards_are_balanced_with_skew_nulls_and_duplicates(split_spark):
    rng = random.Random(14)
    lengths = [None, math.nan, math.inf, *map(float, range(50))]
    sources = [None, "a", "b", "c"]
    rows = [
        (rng.choice(sources), rng.choice(lengths), rng.randint(16, 99))
        for _ in range(600)
    ]
    rows += [("hot", 1.0, 50)] * 300
    df = create_literal_df(split_spark, rows, SCHEMA).withColumn("shard", lit("own"))
    rows_by_shard = defaultdict(list)
    for row in assign_shards(df, ["source", "n_chars"], shards=7).collect():
        rows_by_shard[row.shard].append(row)

    mean_shard_size = sum(size for _, _, size in rows) / 7
    assert sorted(rows_by_shard) == list(range(7))
    assert sum(map(len, rows_by_shard.values())) == len(rows)
    for shard_rows in rows_by_shard.values():
        assert abs(sum(row.size for row in shard_rows) - mean_shard_size) <= 99
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))


def test_splits_widest_dimension_at_weighted_median(spark):
    grid = [(x, y * 1000, 3 if x == 0 else 1) for x in range(4) for y in range(4)]
    df = create_literal_df(spark, grid, "x int, y int, size bigint")
    result = assign_shards(df, ["x", "y"], target_bytes=6).collect()
    assert all(row.shard == 2 * (row.x > 0) + (row.y >= 2000) for row in result)


def test_groups_are_colocated_unless_they_would_unbalance_shards(split_spark):
    rng = random.Random(16)
    groups = [*range(100)] * 3 + [None] * 300 + [-1] * 300
    rows = [
        (rng.choice([None, *"abc"]), rng.random(), rng.randint(16, 33), g)
        for g in groups
    ]
    rows += [("a", None, 99, 100), *[(None, None, 16, 101)] * 2]
    df = create_literal_df(split_spark, rows, f"{SCHEMA}, group int")
    result = assign_shards(
        df, ["source", "n_chars"], shards=4, together="group"
    ).collect()
    assert Counter(row[:4] for row in result) == Counter(rows)

    shards_per_group = Counter(
        group for group, _ in {(row.group, row.shard) for row in result}
    )
    assert {group for group, count in shards_per_group.items() if count > 1} == {
        None,
        -1,
    }
    for shard in range(4):
        shard_rows = [row for row in result if row.shard == shard]
        assert (
            abs(
                sum(row.size for row in shard_rows)
                - sum(row.size for row in result) / 4
            )
            <= 99
        )
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))


def test_duplicates_across_sources_are_written_to_same_shard(spark, tmp_path):
    rng = random.Random(17)
    texts = [prose(rng, 10) for _ in range(30)]
    rows = list(enumerate([*texts, *texts, prose(rng, 60), None]))
    docs_df = documents(spark, rows).withColumn("source", col("doc_id") < 30)
    assert (
        write_shards(docs_df, str(tmp_path / "out"), 3000, ["source"], "text").count()
        == 2
    )

    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert Counter(written_df.select("doc_id", "text").collect()) == Counter(rows)
    assert written_df.select("text", "shard").distinct().count() == len(texts) + 2


def test_written_shards_contain_all_rows_and_do_not_overlap(spark, tmp_path):
    rng = random.Random(15)
    rows = with_edge_case_ids(
        [*EDGE_CASE_TEXTS, *(prose(rng, rng.randrange(60)) for _ in range(80))]
    )
    metadata = {"lang": lit(None).cast("string"), "n_chars": zeroifnull(length("text"))}
    docs_df = documents(spark, rows).withColumns(metadata)
    shard_stats = write_shards(
        docs_df, str(tmp_path / "out"), 5000, ["lang", "n_chars"]
    ).collect()

    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert Counter(written_df.select("doc_id", "text").collect()) == Counter(rows)
    assert dict(written_df.groupBy("shard").count().collect()) == {
        s.shard: s.rows for s in shard_stats
    }
    assert len(shard_stats) == math.ceil(
        sum(stats.bytes for stats in shard_stats) / 5000
    )
    for left, right in combinations(sorted(shard_stats), 2):
        assert left.max_n_chars <= right.min_n_chars


def test_groups_up_to_shard_size_are_colocated_and_small_rows_are_rebalanced(spark):
    rng = random.Random(18)
    rows = [("a", rng.random(), rng.randint(16, 40), None) for _ in range(3000)]
    for group, (n_chars, row_count) in enumerate(
        [(0.12, 150), (0.49, 400), (0.74, 250), (0.9, 20)]
    ):
        rows += [("a", n_chars, 30, group)] * row_count
    df = create_literal_df(spark, rows, f"{SCHEMA}, group int")
    result = assign_shards(
        df, ["source", "n_chars"], shards=8, together="group"
    ).collect()
    assert len({(row.group, row.shard) for row in result if row.group is not None}) == 4
    shard_sizes = [
        sum(row.size for row in result if row.shard == shard) for shard in range(8)
    ]
    assert max(shard_sizes) - min(shard_sizes) <= 2 * 40


def reference_kd_tree(points, num_leaves, extents):
    """Return the leaves of a size-weighted k-d tree built over (x, y, size) points."""
    if num_leaves == 1:
        return [sorted(points)]
    widths = [
        (max(axis) - min(axis)) / extent for axis, extent in zip(zip(*points), extents)
    ]
    left, right, cumulative_size = [], [], 0
    target_size = sum(size for *_, size in points) * (num_leaves // 2 / num_leaves)
    for point in sorted(
        points, key=lambda point: (point[widths.index(max(widths))], point)
    ):
        (left if cumulative_size + point[2] / 2 < target_size else right).append(point)
        cumulative_size += point[2]
    return reference_kd_tree(left, num_leaves // 2, extents) + reference_kd_tree(
        right, num_leaves - num_leaves // 2, extents
    )


def test_shards_match_reference_kd_tree_with_oversized_row(split_spark):
    rng = random.Random(19)
    points = [
        (rng.randrange(50), rng.random(), rng.randint(16, 500)) for _ in range(400)
    ]
    points += [(0, 0.0, 16), (50, 1.0, 16), (20, 0.5, 30_000)]
    df = create_literal_df(split_spark, points, "x int, y double, size bigint")
    assert set(assign_shards(df, ["x", "y"], shards=11).collect()) == {
        (*point, shard, slot)
        for shard, leaf in enumerate(reference_kd_tree(points, 11, [50, 1]))
        for slot, point in enumerate(leaf)
    }
