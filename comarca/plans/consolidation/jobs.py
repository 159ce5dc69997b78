"""Job that deduplicates the cultural centres."""

from pyspark.sql import DataFrame, SparkSession

from comarca.operators.joins import lookup_join
from comarca.plans.consolidation import masters
from comarca.plans.model.models import DerivedModel
from comarca.plans.runs.attempt import MODEL_TABLES, REPORTS, RunAttempt
from comarca.sources.sinks import sink_csv
from comarca.storage import resolve_output_folder


def consolidate_centres(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_edits: int = masters.MAX_NAME_EDITS,
) -> DataFrame:
    """Merge each cultural centre's records and write the deduplicated model and reports.

    Records in the same department match if they share an address or phone number and their
    accent-folded names are at most ``max_edits`` edits apart. Matches are grouped transitively, and
    each record is returned with its group's master record. The id mapping is written to
    ``centre_masters`` for consumers that still use the old ids.
    """
    out_dir = resolve_output_folder(spark, out_dir, "consolidate_centres")
    model = DerivedModel.from_folder(spark, data_dir, whole=True)
    mapping_df, centres_df = model.compute(
        lambda _: masters.assign_master_ids(
            masters.prepare_match_records(model.registers), max_edits
        ),
        lambda _: model.centres,
    )
    masters_df = masters.build_master_records(centres_df, mapping_df)
    consolidated_model = model.replacing(
        centres=masters_df.withColumnRenamed("master_id", "centre_id").drop("records"),
        centre_emails=masters.build_master_emails(model.centre_emails, mapping_df),
    )
    sink_csv(mapping_df, f"{out_dir}/centre_masters")
    RunAttempt(model.registers, out_dir, model=consolidated_model).write(
        *MODEL_TABLES, *REPORTS
    )
    return lookup_join(mapping_df, masters_df, ["master_id"]).select(
        "centre_id", *masters_df.columns
    )
