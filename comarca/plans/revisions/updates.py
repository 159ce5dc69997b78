"""Updates to the school register, which may arrive late, duplicated or out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    struct,
    unix_seconds,
    when,
    width_bucket,
    zeroifnull,
)

from comarca.functions.cells import is_set
from comarca.plans.cleaning.registers import Registers
from comarca.plans.cleaning.schools import (
    SCHOOL_STATE_COLUMNS,
    format_level_list,
    school_id,
)

UPSERT = "upsert"
CLOSE_ACTION = "close"


def validate_updates(updates: DataFrame) -> DataFrame:
    """Add ``school_id`` and a rejection ``reason``, which is null for valid updates."""
    reason = (
        when(isnull("changed_at"), "no time of change")
        .when(
            ~col("change_kind").isin(UPSERT, CLOSE_ACTION).eqNullSafe(True),
            "unknown kind of change",
        )
        .when(isnull("school_id"), "school code is no positive integer")
    )
    return updates.select("*", school_id()).withColumn("reason", reason)


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that pass validation, with their ``school_id``."""
    return validate_updates(updates).where(isnull("reason")).drop("reason")


def derive_school_states(valid_updates: DataFrame, registers: Registers) -> DataFrame:
    """Derive the school's ``state`` after each update; null if closed or not mainstream."""
    is_mainstream_upsert = (col("change_kind") == UPSERT) & is_set(col("mainstream"))
    return (
        registers.standardise_schools(valid_updates)
        .select("*", format_level_list())
        .withColumn("state", when(is_mainstream_upsert, struct(*SCHOOL_STATE_COLUMNS)))
        .select("school_id", "update_id", "changed_at", "received_at", "state")
    )


def precedence() -> Column:
    """Return the ordering key for a school's updates; the greatest wins in any arrival order."""
    return struct("changed_at", "update_id")


def arrival_period(updates: DataFrame, num_periods: int) -> Column:
    """Bucket updates by ``received_at`` into equal-width periods, numbered from 1."""
    received_seconds = unix_seconds("received_at")
    min_seconds, max_seconds = updates.agg(
        zeroifnull(F.min(received_seconds)), zeroifnull(F.max(received_seconds))
    ).first()
    return width_bucket(
        received_seconds, lit(min_seconds), lit(max_seconds + 1), num_periods
    )
