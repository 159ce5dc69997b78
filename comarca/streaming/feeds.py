"""Streaming readers for landing folders, and helpers shared by all streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from comarca.folders import Folder
from comarca.sources.delivered import relative_file_name
from comarca.sources.schemas import TABLE_SCHEMAS
from comarca.sources.sinks import sink_parquet
from comarca.sources.versioned import VersionedTable
from comarca.storage import scratch_scope

_LANDING_OPTIONS = {"recursiveFileLookup": True, "maxBytesPerTrigger": 16 * 2**30}
_DEDUP_SALT_BUCKETS = 256


@dataclass(frozen=True)
class StreamingTable:
    """A target table and the stream that writes to it. Start ``writer`` with any trigger."""

    table: VersionedTable
    writer: DataStreamWriter

    def catch_up(self) -> VersionedTable:
        """Process all data that has arrived since the last run, then stop."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.table


def read_landing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream Parquet files from a landing folder, using the named input table's schema."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**_LANDING_OPTIONS)
        .parquet(folder)
    )


def read_landing_files(spark: SparkSession, folder: str, file_kind: str) -> DataFrame:
    """Stream binary files from a landing folder as ``file_name``, ``file_kind`` and ``content``.

    ``file_name`` is the path relative to the folder.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files = spark.readStream.load(folder, "binaryFile", schema, **_LANDING_OPTIONS)
    name = relative_file_name(spark, folder, col("path"))
    return files.select(name, lit(file_kind).alias("file_kind"), "content")


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream, keeping the first row for each key.

    Unlike an aggregation, streaming ``dropDuplicates`` has no map-side combine. A salted first
    pass therefore reduces the skew caused by heavily duplicated keys.
    """
    salted_df = stream_df.withColumn(
        "_salt", spark_partition_id() % _DEDUP_SALT_BUCKETS
    )
    return (
        salted_df.dropDuplicates([*keys, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(keys))
    )


def stream_to_table(
    stream_df: DataFrame,
    table: VersionedTable,
    compute_changes: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch_df, _: batch_df,
) -> StreamingTable:
    """Apply ``compute_changes`` to each micro-batch and commit the result exactly once.

    The table version is derived from the batch id, so a batch replayed after a crash is detected.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if version in table.versions():
            # The state store only advances if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope(table.spark):
                table.commit(compute_changes(batch_df, version), version)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    return StreamingTable(
        table, writer.option("checkpointLocation", f"{table.path}/_stream")
    )


def backfill(
    history_df: DataFrame,
    name: str,
    batch_key: Column,
    out_dir: str,
    job: Callable[[DataFrame], StreamingTable],
) -> VersionedTable:
    """Replay an input table's historical rows through a streaming job and return the target table.

    Rows are moved to the landing folder in batches. The job starts and stops once per batch, like
    a scheduled run. An interrupted backfill resumes where it left off.
    """
    spark = history_df.sparkSession
    folder = Folder(spark, out_dir)
    if not folder.has("landing/_staged"):
        staged_df = history_df.withColumn("instalment", batch_key)
        sink_parquet(staged_df, f"{out_dir}/staged", ["instalment"])
        folder.write("landing/_staged")

    streaming_table = job(read_landing(spark, f"{out_dir}/landing", name))
    pending_paths = sorted(folder.sizes("staged/instalment=*"))
    for path in pending_paths:
        folder.rename(path, path.replace("staged/instalment=", "landing/"))
        streaming_table.catch_up()
    return streaming_table.table if pending_paths else streaming_table.catch_up()
