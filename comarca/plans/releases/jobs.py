"""Job that audits candidate models and publishes those that pass."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from comarca.plans.cleaning.registers import Registers
from comarca.plans.model.models import DerivedModel
from comarca.plans.recovery.recovered import RecoveredModel
from comarca.plans.releases.audit import Thresholds
from comarca.plans.releases.folder import ReleaseFolder
from comarca.sources.tables import create_literal_df
from comarca.storage import resolve_output_folder


def publish_checked_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: Thresholds | None = None,
) -> DataFrame:
    """Audit three candidate models in sequence and atomically publish each one that passes.

    The candidates are built from the raw tables, the delivered files alone, and the raw tables with
    unmatched rows recovered. A candidate goes live only if each of these rates is at most 10%, or
    the threshold in ``limits``: unmatched schools and centres, duplicate school ids, and the drop
    in schools, centres and population relative to the live release. This prevents a partial
    delivery from replacing the full national dataset. Each audit result includes the release that
    was live after the attempt and its school count.
    """
    out_dir = resolve_output_folder(spark, out_dir, "publish_checked_release")
    releases = ReleaseFolder(spark, out_dir)
    registers = Registers.from_folder(spark, data_dir)
    candidates = (
        DerivedModel(registers, whole=True),
        DerivedModel(Registers.from_delivery(spark, data_dir, out_dir), whole=True),
        RecoveredModel(registers, by_age=True),
    )
    outcomes = [
        (releases.offer(model, limits), *_get_live_state(releases))
        for model in candidates
    ]
    live_states = create_literal_df(
        spark, outcomes, "attempt bigint, live_attempt bigint, live_schools bigint"
    )
    return releases.audits().drop("limit").join(live_states, "attempt")


def _get_live_state(releases: ReleaseFolder) -> tuple[int | None, int]:
    attempt = releases.live_attempt()
    if attempt is None:
        return None, 0
    summary = releases.read("department_summary", attempt)
    return attempt, summary.agg(zeroifnull(F.sum("schools"))).first()[0]
