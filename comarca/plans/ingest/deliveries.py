"""Source file formats, their ingestion and the delivery manifest."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, nullif, zeroifnull

from comarca.operators.joins import lookup_dimension_id
from comarca.sources.csv_files import decode_csv_files
from comarca.sources.delivered import SourceFiles
from comarca.sources.large_csv import decode_csv_lines
from comarca.sources.schemas import CENSUS_CELLS, CENTRE_HEADERS, ROW_ID, SCHOOL_HEADERS
from comarca.sources.sinks import quarantine
from comarca.sources.workbooks import decode_workbooks
from comarca.storage import materialize


@dataclass(frozen=True)
class FileKind:
    """The name, quarantine folder and decoders for one kind of source file."""

    name: str
    rejects: str
    decode: Callable[[DataFrame], DataFrame]
    decode_lines: Callable[[DataFrame], DataFrame] | None = None

    def ingest(self, spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
        """Read files of this kind, quarantine unreadable input and return the valid raw rows."""
        decoded = self.decode_all(SourceFiles(spark, data_dir, self.name))
        return quarantine_unreadable(decoded, f"{out_dir}/quarantine/{self.rejects}")

    def decode_all(self, files: SourceFiles) -> DataFrame:
        """Decode both small and large files. Unreadable rows have a non-null ``reason``."""
        rows = self.decode(files.whole())
        if files.has_large:
            rows = rows.unionByName(self.decode_lines(files.large_lines()))
        if files.unread is None:
            return rows
        return rows.unionByName(
            to_quarantine_rows(files.unread), allowMissingColumns=True
        )


CENTRE_FILES = FileKind(
    "centres",
    "centre_files",
    partial(decode_csv_files, headers=CENTRE_HEADERS),
    partial(decode_csv_lines, headers=CENTRE_HEADERS),
)
SCHOOL_FILES = FileKind(
    "schools",
    "school_files",
    partial(decode_workbooks, columns=SCHOOL_HEADERS, skip_rows=6),
)
# Census workbooks start with twelve title rows and a blank header row.
CENSUS_FILES = FileKind(
    "census",
    "census_files",
    partial(decode_workbooks, columns=CENSUS_CELLS, skip_rows=13),
)

# Maps each raw table to the kind of source file it is loaded from.
FILE_KINDS = {
    "centre_rows": CENTRE_FILES,
    "school_rows": SCHOOL_FILES,
    "census_rows": CENSUS_FILES,
}


def to_quarantine_rows(skipped_files: DataFrame) -> DataFrame:
    """Convert a listing of skipped files to quarantine rows."""
    return skipped_files.selectExpr(
        "file_name AS source_file", "bigint(NULL) AS row_no", "reason"
    )


def quarantine_unreadable(decoded: DataFrame, quarantine_dir: str) -> DataFrame:
    """Quarantine unreadable files and records, and return the remaining rows."""
    # Materialize so that downstream steps do not decode the files again.
    return quarantine(materialize(decoded), quarantine_dir, ROW_ID)


def build_manifest(spark: SparkSession, data_dir: str, kind: FileKind) -> DataFrame:
    """List each file's size, read and rejected row counts, and any earlier file it duplicates."""
    files = SourceFiles(spark, data_dir, kind.name)
    reason = col("reason")
    file_stats = (
        kind.decode_all(files)
        .groupBy(col("source_file").alias("file_name"))
        .agg(
            count_if(reason.isNull()).alias("rows_read"),
            count_if(reason.isNotNull() & isnotnull("row_no")).alias("rows_rejected"),
            F.min(reason).alias("reason"),
        )
    )
    listing = materialize(files.listing())
    originals = listing.select("digest", col("file_name").alias("original"))
    return (
        lookup_dimension_id(listing, originals, ["digest"], "original")
        .join(file_stats, "file_name", "left")
        .select(
            lit(kind.name).alias("file_kind"),
            "file_name",
            "bytes",
            *(
                zeroifnull(column).alias(column)
                for column in ("rows_read", "rows_rejected")
            ),
            reason,
            nullif("original", "file_name").alias("copy_of"),
        )
    )
