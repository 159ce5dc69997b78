"""The stored school register and its incrementally maintained counts per department."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from comarca.functions.times import utc_month
from comarca.plans.cleaning.schools import SCHOOL_STATE_COLUMNS
from comarca.plans.revisions.updates import precedence
from comarca.sources.schemas import string_fields_ddl
from comarca.sources.versioned import VersionedTable

_STATE_TYPE = f"struct<{string_fields_ddl(SCHOOL_STATE_COLUMNS)}>"
_PLACE_COLUMNS = ["province", "department"]


class SchoolRegister:
    """Stores each school's current state and the update that set it.

    A closed school keeps a tombstone row with a null state, so a late-arriving older update cannot
    reopen it. This makes merges idempotent and independent of batch order.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "school_id bigint, update_id bigint, changed_at timestamp, received_at timestamp, "
            f"state {_STATE_TYPE}, previous_state {_STATE_TYPE}"
        )
        self.table = VersionedTable(spark, path, schema, ["school_id"])

    def initialise(self, schools: DataFrame) -> None:
        """Write the initial snapshot, one row per school, unless it already exists."""
        self.table.initialise(
            schools.select("school_id", struct(*SCHOOL_STATE_COLUMNS).alias("state"))
        )

    def merge(self, states: DataFrame) -> None:
        """Upsert a batch of school states, applying only those newer than the stored ones."""
        stored_precedence = struct("stored.changed_at", "stored.update_id")
        self.table.commit(
            self.table.beside_stored(states, precedence())
            .where(isnull("stored.update_id") | (precedence() > stored_precedence))
            .withColumn("previous_state", col("stored.state"))
        )

    def schools(self) -> DataFrame:
        """Return the currently open schools, each with the id of its last applied update."""
        return (
            self.table.read()
            .where(isnotnull("state"))
            .select("school_id", "state.*", col("update_id").alias("last_update_id"))
        )


class SchoolCounts:
    """School counts by province and department name, maintained incrementally from a register.

    The table reuses the register's version numbers, so it can always identify unapplied changes.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{string_fields_ddl(_PLACE_COLUMNS)}, schools bigint, change bigint, batch_month date"
        self.table = VersionedTable(spark, path, schema, _PLACE_COLUMNS)

    def catch_up(self, register: SchoolRegister) -> None:
        """Apply the register's new versions, reading only the schools that each one changed."""
        initial_states = register.table.start().select("state.*")
        self.table.initialise(
            initial_states.groupBy(*_PLACE_COLUMNS).agg(count("*").alias("schools"))
        )
        for version in sorted(
            set(register.table.versions()) - set(self.table.versions())
        ):
            deltas = _net_count_changes(register.table.changes(version))
            self.table.commit(self.table.plus(deltas, ["schools"]), version)

    def changes(self) -> DataFrame:
        """Return the before and after values of every count changed by a batch."""
        return self.table.changes().select(
            "batch_month",
            *_PLACE_COLUMNS,
            (col("schools") - col("change")).alias("schools_before"),
            col("schools").alias("schools_after"),
        )


def _net_count_changes(changes: DataFrame) -> DataFrame:
    """Compute the net change in school count per place: additions minus removals."""
    delta_structs = (
        struct(
            *(col(state_column)[name].alias(name) for name in _PLACE_COLUMNS),
            lit(delta).alias("step"),
        )
        for state_column, delta in (("state", 1), ("previous_state", -1))
    )
    return (
        changes.select("received_at", inline(array(*delta_structs)))
        .dropna()
        .groupBy(*_PLACE_COLUMNS)
        .agg(
            F.sum("step").alias("change"),
            utc_month(F.max("received_at")).alias("batch_month"),
        )
        .where(col("change") != 0)
        .withColumn("schools", col("change"))
    )
