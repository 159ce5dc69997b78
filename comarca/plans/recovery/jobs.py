"""Jobs that assign departments to rows left unmatched by the model's exact name join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, isnull, transform

from comarca.plans.model.models import DerivedModel
from comarca.plans.recovery import evidence
from comarca.plans.recovery.recovered import RecoveredModel
from comarca.plans.runs.attempt import MODEL_TABLES, REPORTS, RunAttempt
from comarca.sources.sinks import sink_csv
from comarca.storage import resolve_output_folder


def place_centres_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each unmatched centre a department by a vote of its five nearest matched centres.

    ``votes`` and ``distance_km`` indicate confidence, and ``other_province`` flags a conflict with
    the centre's own province code. Centres without valid coordinates remain unmatched.
    """
    model = DerivedModel.from_folder(spark, data_dir)
    return evidence.vote_by_nearest_neighbours(evidence.centres_with_coordinates(model))


def recover_unmatched_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover unmatched schools and centres and include them in the model and reports.

    The first ``method`` that proposes a department is used, in this order: alias chain, source area
    code, unambiguous fuzzy match, nearest neighbours. The recovered model and its reports are
    written as CSV. Rows that are ``disputed`` or still unmatched are written to ``rows_to_review``.
    """
    out_dir = resolve_output_folder(spark, out_dir, "recover_unmatched_rows")
    model = RecoveredModel.from_folder(spark, data_dir, by_age=True)
    RunAttempt(model.registers, out_dir, model=model).write(*MODEL_TABLES, *REPORTS)

    rows_to_review = model.recoveries.where(col("disputed") | isnull("department_id"))
    proposal_labels = transform(
        "proposals",
        lambda proposal: concat_ws("=", proposal.method, proposal.department_id),
    )
    formatted = rows_to_review.withColumn("proposals", array_join(proposal_labels, " "))
    sink_csv(formatted, f"{out_dir}/rows_to_review")
    return model.recoveries.select(
        *evidence.UNMATCHED_ROW_KEY, "department_id", "method", "disputed"
    )
