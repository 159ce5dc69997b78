"""Tests that pair generation for a heavily skewed school name is distributed across tasks."""

from pyspark.sql.functions import spark_partition_id

from comarca.plans.quality.duplicates import find_near_duplicate_schools


def test_each_partition_holds_under_a_fifth_of_pairs(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    schools = session.range(0, 4000, 1, 1).selectExpr(
        "id AS school_id",
        "'Escuela' AS school_name",
        "'P' AS province",
        "'d' AS department",
    )
    partition_ids = find_near_duplicate_schools(schools).select(
        spark_partition_id().alias("task")
    )
    pair_counts = [
        row["count"] for row in partition_ids.groupBy("task").count().collect()
    ]
    assert sum(pair_counts) == 4000 * 3999 // 2
    assert max(pair_counts) < sum(pair_counts) / 5
