"""Backfill job to run after editing a manually maintained list."""

from pyspark.sql import DataFrame, SparkSession

from comarca.plans.cleaning.registers import Registers
from comarca.plans.corrections.store import CorrectedModel
from comarca.plans.runs.attempt import write_reports
from comarca.sources.tables import MANUALLY_MAINTAINED_TABLES
from comarca.storage import resolve_output_folder


def backfill_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the stored model and reports with the current patches, aliases and extra departments.

    The first run stores the model with no lists applied as version 0 under ``corrected_model``,
    then applies each of the four lists as a separate version. Later runs never read the raw tables
    and add a version only for a list that has changed. The returned history shows how each version
    changed each table, and therefore the impact of each list.
    """
    out_dir = resolve_output_folder(spark, out_dir, "backfill_corrections")
    registers = Registers.from_folder(spark, data_dir)
    store = CorrectedModel(spark, f"{out_dir}/corrected_model")
    store.initialise(registers)
    for name in MANUALLY_MAINTAINED_TABLES:
        store.update(**{name: registers.table(name)})
    write_reports(store.model(), out_dir)
    return store.history()
