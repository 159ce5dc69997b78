"""Streaming ingestion of census workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from comarca.conventions import EDUCATION_STAGES, Territory
from comarca.operators.aggregates import count_by
from comarca.operators.joins import lookup_join
from comarca.plans.cleaning.census import extract_department_ages
from comarca.plans.ingest.deliveries import (
    CENSUS_FILES,
    to_quarantine_rows,
    quarantine_unreadable,
)
from comarca.plans.model.geography import AREA_KEY_COLUMNS, aggregate_population
from comarca.sources.delivered import find_skipped_files
from comarca.sources.schemas import string_fields_ddl
from comarca.sources.sinks import sink_table
from comarca.sources.tables import create_literal_df
from comarca.sources.versioned import VersionedTable
from comarca.streaming.feeds import StreamingTable, stream_to_table

_FILE_KEY = ["file_name"]


def area_populations(
    files: DataFrame, territory: Territory, out_dir: str
) -> StreamingTable:
    """Maintain each area's population, in total and by education stage, deduplicating files by name.

    Processed file names are tracked in a separate table to avoid shuffling workbook contents.
    """
    spark = files.sparkSession
    measures = ["population", *(stage.population_column for stage in EDUCATION_STAGES)]
    schema = ", ".join(
        [
            string_fields_ddl(AREA_KEY_COLUMNS),
            *(f"{measure} bigint" for measure in measures),
        ]
    )
    table = VersionedTable(
        spark, f"{out_dir}/area_populations", schema, AREA_KEY_COLUMNS
    )
    seen_files = VersionedTable(
        spark, f"{out_dir}/files_seen", "file_name string, copies bigint", _FILE_KEY
    )

    def process_batch(batch_df: DataFrame, version: int) -> DataFrame:
        if version not in seen_files.versions():
            file_counts = seen_files.beside_stored(
                count_by(batch_df, _FILE_KEY, "copies"), lit(0)
            )
            seen_files.commit(file_counts.where(isnull("stored")), version)
        decoded_df = CENSUS_FILES.decode(
            _deduplicate_files(batch_df, seen_files.changes(version))
        )
        valid_df = quarantine_unreadable(decoded_df, _rejects_path(out_dir, version))
        increments = aggregate_population(
            extract_department_ages(valid_df, territory),
            AREA_KEY_COLUMNS,
            EDUCATION_STAGES,
        )
        return table.plus(increments, measures)

    return stream_to_table(
        files.where(col("file_kind") == CENSUS_FILES.name), table, process_batch
    )


def quarantine_skipped_files(
    spark: SparkSession, landing_dir: str, out_dir: str
) -> None:
    """Write a quarantine row for each file currently in the landing folder that the stream skips."""
    skipped_df = find_skipped_files(spark, landing_dir)
    if skipped_df is None:
        skipped_df = create_literal_df(spark, [], "file_name string, reason string")
    sink_table(to_quarantine_rows(skipped_df), _rejects_path(out_dir, 0))


def _deduplicate_files(batch_df: DataFrame, file_counts: DataFrame) -> DataFrame:
    duplicate_names = file_counts.where(col("copies") > 1)
    unique_files = lookup_join(
        batch_df, file_counts.where(col("copies") == 1), _FILE_KEY, "semi"
    )
    if duplicate_names.isEmpty():
        return unique_files
    return unique_files.union(
        lookup_join(batch_df, duplicate_names, _FILE_KEY, "semi").dropDuplicates(
            _FILE_KEY
        )
    )


def _rejects_path(out_dir: str, version: int) -> str:
    return f"{out_dir}/quarantine/{CENSUS_FILES.rejects}/version={version}"
