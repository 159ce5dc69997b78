"""Streaming aggregation of cultural centre records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comarca.plans.model.entities import build_centre_facts
from comarca.plans.model.geography import CENTRE_PLACE_KEY, key_by_department
from comarca.plans.model.models import DerivedModel
from comarca.plans.reports.providers import leading_providers, provider_scores
from comarca.sources.versioned import VersionedTable
from comarca.streaming.feeds import StreamingTable, stream_to_table

_SCHEMA = "department_id bigint, provider string, centres bigint"
_DEPARTMENT_KEY = ["department_id"]
_SCORE_KEY = ["department_id", "provider"]


def top_email_providers(
    centre_rows: DataFrame, model: DerivedModel, out_dir: str
) -> StreamingTable:
    """Maintain each department's top email providers and the number of centres that use them.

    Scores for all providers are stored in a separate table. Records are cleaned per micro-batch so
    that the lookup joins can count and split hot keys, which is not possible on a streaming
    DataFrame. Patches and aliases are prepared once and reused across batches.
    """
    spark = centre_rows.sparkSession
    departments = model.department_keys
    scores = VersionedTable(spark, f"{out_dir}/provider_scores", _SCHEMA, _SCORE_KEY)
    top_providers = VersionedTable(
        spark, f"{out_dir}/top_email_providers", _SCHEMA, _DEPARTMENT_KEY
    )

    def update_scores(batch_df: DataFrame, version: int) -> None:
        centres = model.registers.clean_centres(batch_df)
        scores_by_place = provider_scores(build_centre_facts(centres), CENTRE_PLACE_KEY)
        increments = key_by_department(scores_by_place, departments, CENTRE_PLACE_KEY)
        scores.commit(scores.plus(increments, ["centres"]), version)

    def process_batch(batch_df: DataFrame, version: int) -> DataFrame:
        if version not in scores.versions():
            update_scores(batch_df, version)
        # Scores never decrease, so only current top providers and updated scores need ranking.
        updated_scores = scores.changes(version)
        candidates = (
            top_providers.recent(updated_scores)
            .drop("version")
            .unionByName(updated_scores)
        )
        max_scores = candidates.groupBy(*_SCORE_KEY).agg(
            F.max("centres").alias("centres")
        )
        return leading_providers(max_scores, _DEPARTMENT_KEY)

    return stream_to_table(centre_rows, top_providers, process_batch)
