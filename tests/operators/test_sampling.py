"""Tests that stratified samples have an exact size and do not depend on partitioning."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import ceil, col, count, lit, row_number, when, xxhash64

from comarca.operators.sampling import stratified_sample


def population(spark, partitions):
    stratum = when(col("id") < 1, "one").when(col("id") < 102, "101").otherwise("rest")
    return spark.range(0, 60_102, 1, partitions).withColumn("stratum", stratum)


def test_sample_sizes_weights_and_distribution(spark):
    sample = stratified_sample(
        population(spark, 3), ["stratum"], ["id"], one_in=100
    ).collect()
    assert Counter(row.stratum for row in sample) == {"one": 1, "101": 2, "rest": 600}
    assert sum(row.weight for row in sample) == pytest.approx(60_102)
    assert 0.4 < sum(row.id < 30_000 for row in sample) / len(sample) < 0.6


def test_sample_selects_lowest_hashes_regardless_of_partitioning(split_spark):
    df = population(split_spark, 7)
    stratum_window = Window.partitionBy("stratum")
    hash_rank = row_number().over(stratum_window.orderBy(xxhash64(lit(9), "id")))
    quota = ceil(count("*").over(stratum_window) / 100)
    expected_df = df.withColumn("wins", hash_rank <= quota).where("wins")
    sample_df = stratified_sample(df, ["stratum"], ["id"], one_in=100, seed=9)
    assert sorted(sample_df.select("id").collect()) == sorted(
        expected_df.select("id").collect()
    )
