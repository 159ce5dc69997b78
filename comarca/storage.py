"""Materialize results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession

from comarca.folders import Folder
from comarca.memory import release_memory
from comarca.session import is_local, with_settings
from comarca.sizes import has_shuffle

# Between materialized tables, no shuffle is reused and no later step relies on its partitioning.
_STAGED_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark regenerates the plan description after every stage and retains the last 1,000 plans.
    "spark.sql.ui.explainMode": "simple",
}

# Hashes rarely repeat, so dictionary-encoding them only slows down the write.
NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}

_SCRATCH_NAME = f"comarca-scratch-{uuid.uuid4().hex}"
_scratch_roots: set[str] = set()
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_setup_lock = RLock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if checkpoint_dir is None and not is_local(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="comarca-"))
    return (checkpoint_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> str:
    """Return ``out_dir`` if set, otherwise a unique path under the shared folder."""
    return (
        out_dir
        or f"{get_shared_folder(spark)}/comarca-outputs/{job_name}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, preserving its partitioning and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize ``df`` as a scratch table that is retained until the application exits.

    Unlike a checkpoint, the table has a known size and supports column pruning.
    ``options`` are passed to the Parquet writer.
    """
    return _write_and_read_back(df, _new_scratch_path(df.sparkSession), options)


def materialize_if_shuffled(df: DataFrame) -> DataFrame:
    """Materialize ``df`` only if its plan contains a shuffle, so that it is cheap to reuse."""
    return materialize(df) if has_shuffle(df) else df


def staged(steps: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation that materializes its steps as scratch tables.

    Only the result is retained, as a scratch table. Shuffle files are deleted as soon as each step
    is written, and intermediate tables when the function returns. AQE handles skewed joins.

    These settings apply to the whole session while the function runs, so they also affect queries
    in other threads unless those use a ``newSession()``.
    """

    @wraps(steps)
    def wrapper(df: DataFrame, *args, **options) -> DataFrame:
        spark = df.sparkSession
        path = _new_scratch_path(spark)
        with scratch_scope(spark), with_settings(spark, _STAGED_SETTINGS):
            return _write_and_read_back(steps(df, *args, **options), path)

    return wrapper


def materialize_batches(df: DataFrame, batch_key: Column) -> list[DataFrame]:
    """Split ``df`` in one pass into a scratch table per ``batch_key`` value, in ascending order."""
    spark = df.sparkSession
    path = _new_scratch_path(spark)
    batched_df = df.withColumn("batch", batch_key)
    batched_df.write.partitionBy("batch").parquet(path)
    stored_df = spark.read.schema(batched_df.schema).parquet(path)
    batch_ids = sorted(
        row.batch for row in stored_df.select("batch").distinct().collect()
    )
    return [
        stored_df.where(stored_df.batch == batch_id).drop("batch")
        for batch_id in batch_ids
    ]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that the current thread created inside the block.

    Without this, long-running work such as a stream's micro-batches would fill the disk.
    """
    path = _new_scratch_path(spark)
    with Folder(spark, path).temporarily():
        token = _scratch_scope.set(path)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def _write_and_read_back(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    writer = df.write.options(**(options or {}))
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    release_memory(df.sparkSession)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _new_scratch_path(spark: SparkSession) -> str:
    root = f"{get_shared_folder(spark)}/{_SCRATCH_NAME}"
    with _setup_lock:
        if root not in _scratch_roots:
            Folder(spark, root).create_until_exit()
            _scratch_roots.add(root)
    return f"{_scratch_scope.get() or root}/{uuid.uuid4().hex}"
