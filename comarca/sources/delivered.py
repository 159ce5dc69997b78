"""Read the source files of one kind (centres, schools or census) from a data folder.

A standalone file is identified by its path relative to its kind's folder, so files with the same
name in different subfolders are distinct. Every file is either read or reported as skipped, with
a reason.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    struct,
    url_decode,
    when,
    xxhash64,
)

from comarca.folders import Folder
from comarca.operators.ordering import add_group_row_number
from comarca.sizes import estimate_size_bytes
from comarca.sources.tables import read_table
from comarca.storage import materialize

# Standalone CSV files above this size are read line by line, split across multiple tasks.
LARGE_CSV_BYTES = 128 * 2**20

EMPTY_FILE = "empty file"
HIDDEN_FILE = "named like a hidden or unfinished file; rename it to have it read"

_CSV_KIND = "centres"
_PACKED_BYTES_PER_TASK = 32 * 2**20


class SourceFiles:
    """Source files, either standalone in a subfolder named after their kind or packed in a table."""

    def __init__(self, spark: SparkSession, data_dir: str, kind: str):
        self.spark = spark
        self.kind = kind
        self._data_dir = data_dir
        self._folder = f"{data_dir}/{kind}"
        self._is_loose = Folder(spark, data_dir).has(kind)
        self._can_be_large = self._is_loose and kind == _CSV_KIND
        self._is_large = col("length") > LARGE_CSV_BYTES

    @cached_property
    def has_large(self) -> bool:
        """Whether any file must be read with :meth:`large_lines` instead of :meth:`whole`."""
        return self._can_be_large and not self._loose.where(self._is_large).isEmpty()

    @cached_property
    def unread(self) -> DataFrame | None:
        """The files reported by :func:`find_skipped_files`, or None if there are none."""
        return find_skipped_files(self.spark, self._folder) if self._is_loose else None

    def whole(self) -> DataFrame:
        """Return the ``file_name`` and ``content`` of each readable file, excluding large files."""
        if self._is_loose:
            files = (
                self._loose.where(~self._is_large) if self.has_large else self._loose
            )
            return files.select("file_name", "content")
        # One row group can hold thousands of files, and parsing costs far more than a shuffle.
        num_partitions = estimate_size_bytes(self._packed) // _PACKED_BYTES_PER_TASK
        parallelism = self.spark.sparkContext.defaultParallelism
        return self._packed.repartition(max(num_partitions, parallelism), "file_name")

    def large_lines(self) -> DataFrame:
        """Return each ``line`` of the large files with ``source_file`` and a ``position`` sort key."""
        return self._lines(above_bytes=LARGE_CSV_BYTES)

    def listing(self) -> DataFrame:
        """List each ``file_name`` with its ``bytes`` and, unless skipped, a content ``digest``."""
        if self._can_be_large:
            sizes = self._loose.select("file_name", col("length").alias("bytes"))
            listing_df = sizes.join(self._line_hashes(), "file_name", "left").select(
                *sizes.columns, concat("bytes", lit("/"), "hash").alias("digest")
            )
        else:
            listing_df = self.whole().select(
                "file_name",
                octet_length("content").cast("bigint").alias("bytes"),
                sha2("content", 256).alias("digest"),
            )
        if self.unread is None:
            return listing_df
        return listing_df.unionByName(
            self.unread.drop("reason"), allowMissingColumns=True
        )

    def _line_hashes(self) -> DataFrame:
        """Compute a ``hash`` of each file's numbered lines that is independent of input splits."""
        lines = self._lines(above_bytes=0, ignoreCorruptFiles=True)
        hashed_lines = lines.withColumn("line", xxhash64("line"))
        return (
            add_group_row_number(hashed_lines, ["source_file"], ["position"], "line_no")
            .groupBy(col("source_file").alias("file_name"))
            .agg(bit_xor(xxhash64("line_no", "line")).alias("hash"))
        )

    def _lines(self, above_bytes: int, **options: bool) -> DataFrame:
        reader = self.spark.read.options(recursiveFileLookup=True, **options)
        lines = reader.text(self._folder, lineSep="\n")
        path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
        position = struct("_metadata.file_block_start", monotonically_increasing_id())
        return lines.where(col("_metadata.file_size") > above_bytes).select(
            relative_file_name(self.spark, self._folder, path).alias("source_file"),
            position.alias("position"),
            col("value").alias("line"),
        )

    @cached_property
    def _loose(self) -> DataFrame:
        return _read_binary_files(self.spark, self._folder)

    @cached_property
    def _packed(self) -> DataFrame:
        if self.kind == _CSV_KIND:
            return read_table(self.spark, self._data_dir, "centre_files")
        workbooks = read_table(self.spark, self._data_dir, "workbook_files")
        return workbooks.where(col("file_kind") == self.kind).drop("file_kind")


def find_skipped_files(spark: SparkSession, folder: str) -> DataFrame | None:
    """Return the ``file_name``, ``bytes`` and ``reason`` of files Spark's readers skip, or None.

    A file is skipped if it is empty, or if its name or a subfolder's starts with ``_`` or ``.``.
    """
    reason = when(col("bytes") == 0, EMPTY_FILE).otherwise(HIDDEN_FILE).alias("reason")
    file_name = relative_file_name(spark, folder, col("path"))
    all_files = Folder(spark, folder).files().select(file_name, "bytes", reason)
    skipped_files = materialize(
        all_files.join(_read_binary_files(spark, folder), "file_name", "anti")
    )
    return None if skipped_files.isEmpty() else skipped_files


def relative_file_name(spark: SparkSession, folder: str, path: Column) -> Column:
    """Convert a column of full paths to a ``file_name`` column relative to ``folder``."""
    depth = Folder(spark, folder).depth()
    return regexp_replace(path, rf"\A(?:[^/]+/+){{{depth}}}", "").alias("file_name")


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True).where(
        "length > 0"
    )
    return files.select(
        relative_file_name(spark, folder, col("path")), "length", "content"
    )
