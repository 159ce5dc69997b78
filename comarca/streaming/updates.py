"""Streaming queries over school register updates, which are delivered at least once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    max_by,
    struct,
    unix_micros,
    when,
)

from comarca.functions.times import MICROS_PER_DAY, utc_date
from comarca.plans.model.models import DerivedModel
from comarca.plans.revisions.updates import (
    UPSERT,
    validate_updates,
    precedence,
    filter_valid_updates,
)
from comarca.sources.sinks import quarantine
from comarca.sources.versioned import VersionedTable
from comarca.storage import materialize
from comarca.streaming.feeds import StreamingTable, stream_to_table, deduplicate_stream


def conformed_updates(
    updates: DataFrame, model: DerivedModel, out_dir: str
) -> StreamingTable:
    """Deduplicate updates and add their department id. Invalid rows are quarantined per batch."""
    schema = (
        "update_id bigint, school_id bigint, changed_at timestamp, change_kind string, "
        "department_id bigint"
    )
    table = VersionedTable(updates.sparkSession, f"{out_dir}/conformed_updates", schema)

    def conform_batch(batch_df: DataFrame, version: int) -> DataFrame:
        quarantine_path = f"{out_dir}/quarantine/school_updates/version={version}"
        valid_df = quarantine(
            materialize(validate_updates(batch_df)), quarantine_path, updates.columns
        )
        conformed_df = model.conform_schools(valid_df)
        return conformed_df.withColumn(
            "department_id", when(col("change_kind") == UPSERT, col("department_id"))
        )

    return stream_to_table(
        deduplicate_stream(updates, ["update_id"]), table, conform_batch
    )


def latest_school_states(updates: DataFrame, out_dir: str) -> StreamingTable:
    """Maintain the latest state and update count for each school, including closed schools."""
    schema = (
        "school_id bigint, last_update_id bigint, changed_at timestamp, is_open boolean, "
        "school_name string, updates bigint"
    )
    table = VersionedTable(
        updates.sparkSession, f"{out_dir}/school_states", schema, ["school_id"]
    )
    is_open = col("change_kind") == UPSERT
    state = struct(
        col("update_id").alias("last_update_id"),
        "changed_at",
        is_open.alias("is_open"),
        when(is_open, col("school_name")).alias("school_name"),
    )
    required_columns = (
        "update_id",
        "school_id",
        "changed_at",
        "change_kind",
        "school_name",
    )
    states_df = (
        deduplicate_stream(
            filter_valid_updates(updates).select(*required_columns), ["update_id"]
        )
        .groupBy("school_id")
        .agg(max_by(state, precedence()).alias("state"), count("*").alias("updates"))
    )
    return stream_to_table(states_df.select("school_id", "state.*", "updates"), table)


def daily_update_counts(updates: DataFrame, out_dir: str) -> StreamingTable:
    """Count updates, distinct schools and updates over a day late, by UTC day and change kind."""
    group_keys = ["change_day", "change_kind"]
    schema = "change_day date, change_kind string, updates bigint, schools bigint, late_updates bigint"
    table = VersionedTable(
        updates.sparkSession, f"{out_dir}/daily_update_counts", schema, group_keys
    )
    valid_df = filter_valid_updates(updates).withColumn(
        "change_day", utc_date(col("changed_at"))
    )
    is_late = unix_micros("received_at") - unix_micros("changed_at") > MICROS_PER_DAY

    # Streaming does not support distinct counts, so deduplicate the ids per group and count them.
    ids_df = valid_df.select(
        *group_keys, "update_id", is_late.alias("is_late")
    ).unionByName(valid_df.select(*group_keys, "school_id"), allowMissingColumns=True)
    counts_df = (
        deduplicate_stream(ids_df, [*group_keys, "update_id", "school_id"])
        .groupBy(*group_keys)
        .agg(
            count("update_id").alias("updates"),
            count("school_id").alias("schools"),
            count_if("is_late").alias("late_updates"),
        )
    )
    return stream_to_table(counts_df, table)
