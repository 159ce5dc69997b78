"""Ingestion jobs. Unreadable files and records go to ``quarantine`` in the output folder."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from comarca.plans.ingest import deliveries
from comarca.storage import resolve_output_folder


def ingest_centre_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the cultural centre CSV files into one raw table.

    Columns are matched by header, so their order may vary between files. Files that are not UTF-8
    or have an unterminated quote, and records with too many fields, are quarantined.
    """
    out_dir = resolve_output_folder(spark, out_dir, "ingest_centre_csv")
    return deliveries.CENTRE_FILES.ingest(spark, data_dir, out_dir)


def ingest_school_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the school workbooks into one raw table.

    Only the first sheet is read, skipping its banner and header rows. All cells are read as strings
    to preserve leading zeros in codes.
    """
    out_dir = resolve_output_folder(spark, out_dir, "ingest_school_workbooks")
    return deliveries.SCHOOL_FILES.ingest(spark, data_dir, out_dir)


def ingest_census_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the census workbooks into one raw table, preserving row order.

    Header, total and summary rows are kept, because a row's area can only be determined from its
    position in the sheet.
    """
    out_dir = resolve_output_folder(spark, out_dir, "ingest_census_workbooks")
    return deliveries.CENSUS_FILES.ingest(spark, data_dir, out_dir)


def delivery_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every source file with its ingestion statistics, to accept or reject a delivery.

    The manifest also exposes problems that are not quarantined: files with no rows, and duplicate
    files whose rows would be double-counted. Standalone files are identified by their path, and
    empty or hidden ones are included.
    """
    kinds = deliveries.FILE_KINDS.values()
    manifests = (deliveries.build_manifest(spark, data_dir, kind) for kind in kinds)
    return reduce(DataFrame.unionByName, manifests)
