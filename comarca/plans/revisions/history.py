"""School register history: SCD Type 2 versions of each school and month-end counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_first,
    coalesce,
    col,
    date_from_unix_date,
    equal_null,
    explode,
    isnotnull,
    lag,
    last_day,
    lit,
    max_by,
    months_between,
    sequence,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from comarca.functions.times import utc_month
from comarca.operators.ordering import add_group_row_number, add_running_totals
from comarca.plans.cleaning.schools import SCHOOL_STATE_COLUMNS
from comarca.plans.revisions.updates import precedence
from comarca.storage import materialize


def build_school_history(schools: DataFrame, states: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per school version; closures leave gaps.

    Updates may be heavily skewed towards one school, so this avoids a per-school window. Rows are
    numbered across tasks instead, and adjacent rows are found by a self-join on that number.
    """
    initial_states = materialize(
        schools.select("school_id", struct(*SCHOOL_STATE_COLUMNS).alias("state"))
    )
    deduplicated_updates = materialize(
        states.groupBy("school_id", col("changed_at").alias("valid_from")).agg(
            max_by("state", "update_id").alias("state")
        )
    )
    updated_ids = deduplicated_updates.select("school_id").distinct()
    initial_with_updates = initial_states.join(updated_ids, "school_id", "semi")
    timeline = deduplicated_updates.unionByName(
        initial_with_updates, allowMissingColumns=True
    )
    initial_without_updates = initial_states.join(
        updated_ids, "school_id", "anti"
    ).withColumn("version", lit(1))
    return (
        _build_validity_periods(_drop_no_op_updates(timeline))
        .unionByName(initial_without_updates, allowMissingColumns=True)
        .select("school_id", "version", "state.*", "valid_from", "valid_to")
    )


def month_end_counts(schools: DataFrame, states: DataFrame) -> DataFrame:
    """Count schools per place at the end of every month from the first change to the last.

    Updates are first reduced to one per school and month, then aggregated into count deltas per
    place, so the partition size of both windows is bounded by the number of months.
    """
    place_columns = ["province", "department"]
    active_place = when(
        isnotnull("state"), struct(*(f"state.{name}" for name in place_columns))
    )
    monthly_places = materialize(
        states.groupBy("school_id", utc_month(col("changed_at")).alias("month")).agg(
            max_by(active_place, precedence()).alias("place")
        )
    )
    month_bounds = monthly_places.agg(
        unix_date(F.min("month")), unix_date(F.max("month"))
    ).first()
    first_month, last_month = (
        date_from_unix_date(lit(day).cast("int")) for day in month_bounds
    )

    initial_places = schools.select("school_id", struct(*place_columns).alias("place"))
    previous_place = lag("place").over(
        Window.partitionBy("school_id").orderBy(asc_nulls_first("month"))
    )
    deltas = (
        monthly_places.unionByName(initial_places, allowMissingColumns=True)
        .select(
            coalesce("month", first_month).alias("month"),
            "place",
            previous_place.alias("was"),
        )
        .selectExpr("month", "stack(2, place, 1, was, -1) AS (place, change)")
        .where(isnotnull("place"))
        .groupBy("place", "month")
        .agg(F.sum("change").alias("change"))
    )
    deltas = materialize(deltas)
    month_offsets = sequence(
        lit(0), months_between(last_month, first_month).cast("int")
    )
    place_offsets = (
        deltas.select("place").distinct().withColumn("later", explode(month_offsets))
    )
    date_spine = place_offsets.select(
        "place", add_months(first_month, "later").alias("month")
    )
    running_total = F.sum("change").over(Window.partitionBy("place").orderBy("month"))
    return date_spine.join(deltas, ["place", "month"], "left").select(
        last_day("month").alias("month_end"),
        "place.*",
        zeroifnull(running_total).alias("schools"),
    )


def _drop_no_op_updates(timeline: DataFrame) -> DataFrame:
    numbered = add_group_row_number(
        timeline, ["school_id"], [asc_nulls_first("valid_from")], "step"
    )
    previous_states = numbered.selectExpr(
        "school_id", "step + 1 AS step", "state AS was"
    )
    return (
        numbered.join(previous_states, ["school_id", "step"], "left")
        .where(~equal_null("state", "was"))
        .select(*timeline.columns)
    )


def _build_validity_periods(changes: DataFrame) -> DataFrame:
    with_increments = changes.withColumns(
        {"steps": lit(1), "versions": isnotnull("state").cast("int")}
    )
    numbered = add_running_totals(
        with_increments,
        ["school_id"],
        [asc_nulls_first("valid_from")],
        ["steps", "versions"],
    )
    next_changes = numbered.select(
        "school_id",
        (col("steps_before") - 1).alias("steps_before"),
        col("valid_from").alias("valid_to"),
    )
    return (
        numbered.where(isnotnull("state"))
        .join(next_changes, ["school_id", "steps_before"], "left")
        .withColumn("version", col("versions_before") + 1)
    )
