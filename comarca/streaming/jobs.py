"""Jobs that bring a streaming table up to date and return its contents.

With a ``landing_dir``, a job processes data added since its last run with the same output folder,
which suits scheduled runs. Without one, it backfills its table from the data folder.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from comarca.conventions import Territory
from comarca.plans.model.models import DerivedModel
from comarca.plans.revisions.updates import arrival_period
from comarca.sources.schemas import ROW_ID
from comarca.sources.tables import read_table
from comarca.sources.versioned import VersionedTable
from comarca.storage import resolve_output_folder
from comarca.streaming import census, centres, updates
from comarca.streaming.feeds import (
    StreamingTable,
    backfill,
    read_landing,
    read_landing_files,
)

BACKFILL_BATCHES = 3


def stream_conform_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Validate and deduplicate a stream of school updates, and look up each one's department.

    Valid updates are appended to a stored table, once per ``update_id``. Those without a timestamp,
    a known change kind or a school id are written to ``quarantine/school_updates``.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_conform_updates")
    model = DerivedModel.from_folder(spark, data_dir)
    job = partial(updates.conformed_updates, model=model, out_dir=out_dir)
    return _backfill_updates(spark, data_dir, out_dir, landing_dir, job).changes()


def stream_latest_school_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Maintain each school's latest state from a stream with late and duplicate updates.

    The latest ``changed_at`` takes precedence, with ties broken by the highest ``update_id``.
    Closed schools are kept as tombstones so that an older update cannot reopen them.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_latest_school_state")
    job = partial(updates.latest_school_states, out_dir=out_dir)
    return _backfill_updates(spark, data_dir, out_dir, landing_dir, job).read()


def stream_daily_update_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Maintain daily counts of total and late-arriving school updates.

    Updates are grouped by the UTC date of their event time, regardless of arrival time. An update
    is late if it arrived more than 24 hours after the change.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_daily_update_counts")
    job = partial(updates.daily_update_counts, out_dir=out_dir)
    return _backfill_updates(spark, data_dir, out_dir, landing_dir, job).read()


def stream_top_email_providers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Maintain each department's top email providers as centre records arrive.

    Records are cleaned and matched to departments using the geography in the data folder. All
    providers tied for first place are kept, and a provider that is overtaken is removed.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_top_email_providers")
    model = DerivedModel.from_folder(spark, data_dir)
    job = partial(centres.top_email_providers, model=model, out_dir=out_dir)
    if landing_dir:
        return job(read_landing(spark, landing_dir, "centre_rows")).catch_up().read()
    history_df = model.registers.table("centre_rows")
    return backfill(
        history_df, "centre_rows", _assign_backfill_batch(*ROW_ID), out_dir, job
    ).read()


def stream_census_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest census workbooks as they arrive and update each area's population totals.

    The landing folder holds raw workbooks and is scanned recursively. Empty and hidden files are
    skipped; each run lists them in the quarantine's ``version=0`` partition.
    """
    out_dir = resolve_output_folder(spark, out_dir, "stream_census_workbooks")
    job = partial(
        census.area_populations,
        territory=Territory.from_session(spark),
        out_dir=out_dir,
    )
    if landing_dir:
        census.quarantine_skipped_files(spark, landing_dir, out_dir)
        return job(read_landing_files(spark, landing_dir, "census")).catch_up().read()
    files = read_table(spark, data_dir, "workbook_files").where(
        col("file_kind") == "census"
    )
    return backfill(
        files, "workbook_files", _assign_backfill_batch("file_name"), out_dir, job
    ).read()


def _backfill_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    landing_dir: str | None,
    job: Callable[[DataFrame], StreamingTable],
) -> VersionedTable:
    if landing_dir:
        return job(read_landing(spark, landing_dir, "school_updates")).catch_up()
    history_df = read_table(spark, data_dir, "school_updates")
    return backfill(
        history_df,
        "school_updates",
        arrival_period(history_df, BACKFILL_BATCHES),
        out_dir,
        job,
    )


def _assign_backfill_batch(*key: str) -> Column:
    """Hash rows that have no arrival time evenly across the backfill batches."""
    return pmod(xxhash64(*key), lit(BACKFILL_BATCHES))
