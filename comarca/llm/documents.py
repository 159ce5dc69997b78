"""Helpers shared by all operators for locating inputs and assigning unique row ids."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from comarca.operators.ordering import add_surrogate_key


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(column: str = "text") -> Column:
    """Return the text with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``row`` struct and add a unique ``row_id`` ordered by ``doc_id``.

    The struct prevents name collisions between input columns and operator columns. ``doc_id`` is
    reused as the row id unless any value is null or duplicated. In that case a surrogate key is
    generated, with null ids last.
    """
    rows = docs.select(struct("*").alias("row"))
    id_counts = docs.groupBy("doc_id").count()
    if id_counts.where("doc_id IS NULL OR count > 1").count() == 0:
        return rows.select(col("row.doc_id").cast("bigint").alias("row_id"), "row")
    # The last key spreads large runs of identical rows across sort partitions to avoid skew.
    sort_keys = [asc_nulls_last("row.doc_id"), xxhash64(to_json("row")), "origin"]
    keyed_rows = add_surrogate_key(
        rows.withColumn("origin", spark_partition_id()), sort_keys, "row_id"
    )
    return keyed_rows.drop("origin")
