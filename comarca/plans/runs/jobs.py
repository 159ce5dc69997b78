"""Jobs that write a complete output folder. Rerunning a job overwrites its previous outputs."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from comarca.plans.cleaning.registers import Registers
from comarca.plans.runs.attempt import (
    CHARTS,
    HEADLINE_METRICS,
    MODEL_TABLES,
    REPORTS,
    RunAttempt,
    RunStopped,
)
from comarca.storage import resolve_output_folder


def export_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, resume: bool = False
) -> DataFrame:
    """Write the eight model tables as CSV and return size statistics for each."""
    out_dir = resolve_output_folder(spark, out_dir, "export_model")
    attempt = RunAttempt(Registers.from_folder(spark, data_dir), out_dir, resume)
    attempt.write(*MODEL_TABLES)
    return (
        attempt.describe()
        .withColumnRenamed("output_name", "table_name")
        .drop("attempt")
    )


def full_run_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, resume: bool = False
) -> DataFrame:
    """Build the model, reports and chart tables from the source files.

    Returns the stored department summary. Unreadable input is written to ``quarantine``. A resumed
    run parses only the files needed by its incomplete outputs.
    """
    out_dir = resolve_output_folder(spark, out_dir, "full_run_from_files")
    attempt = RunAttempt(
        Registers.from_delivery(spark, data_dir, out_dir), out_dir, resume
    )
    attempt.write(*MODEL_TABLES, *REPORTS, *CHARTS, *HEADLINE_METRICS)
    return attempt.read("department_summary")


def resume_stopped_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate a restart: stop a run at its first report, resume it and list the stored outputs.

    Use this to verify that runs can be resumed on a storage backend before relying on it.
    """
    out_dir = resolve_output_folder(spark, out_dir, "resume_stopped_run")
    registers = Registers.from_folder(spark, data_dir)
    with suppress(RunStopped):
        RunAttempt(registers, out_dir, stop_at="level_coverage").write(
            *MODEL_TABLES, "level_coverage"
        )

    resumed_attempt = RunAttempt(registers, out_dir, resume=True)
    resumed_attempt.write(*MODEL_TABLES, *REPORTS)
    return resumed_attempt.describe().select("output_name", "row_count", "attempt")
