"""Tests that SparkSession defaults never override the caller's configuration."""

from comarca import session

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_local_shuffle_partitions_default_to_core_count_unless_configured(spark):
    original_value = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    try:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, 37)
        assert session.build_session().conf.get(SHUFFLE_PARTITIONS_KEY) == "37"
        spark.conf.unset(SHUFFLE_PARTITIONS_KEY)
        cores = spark.sparkContext.defaultParallelism
        assert session.build_session().conf.get(SHUFFLE_PARTITIONS_KEY) == str(cores)
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_value)
