"""Compute the model deltas caused by a change to the manually maintained lists.

The lists affect only a small part of the raw data: seven centre columns, each school's place and
the census area names. These are stored with the model as :class:`CorrectionInputs` (``grounds``).
A delta is computed by applying the old and new lists to them side by side, which needs no shuffle
as long as the lists can be broadcast. Only rows whose results differ are processed further.
"""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from comarca.concurrency import computed_once
from comarca.operators.deltas import compute_delta
from comarca.operators.joins import lookup_join
from comarca.operators.ordering import add_row_ordinal
from comarca.plans.cleaning import centres, schools
from comarca.plans.cleaning.aliases import get_alias_lookup
from comarca.plans.cleaning.census import PLACE_COLUMNS
from comarca.plans.cleaning.registers import Registers
from comarca.plans.model import entities, geography
from comarca.plans.model.models import DerivedModel, Model
from comarca.storage import materialize

# The tables each list can affect. A patch may rename a province, which is a join key for schools.
AFFECTED_TABLES = {
    "centre_patches": ("provinces", "centres", "centre_emails", "schools"),
    "department_aliases": ("centres", "schools"),
    "province_aliases": ("schools",),
    "extra_departments": ("departments", "centres", "schools"),
}

_SIDES = ("before", "after")


class CorrectionInputs(NamedTuple):
    """The raw columns that the lists apply to. A school's raw ``place`` is a struct."""

    centres: DataFrame
    schools: DataFrame
    school_places: DataFrame
    areas: DataFrame


def get_correction_inputs(model: DerivedModel) -> CorrectionInputs:
    """Extract the correction inputs from a model's raw tables."""
    raw_centres_df, raw_schools_df = map(
        model.registers.table, ("centre_rows", "school_rows")
    )
    schools_df = schools.standardise_cells(schools.filter_mainstream(raw_schools_df))
    with_place_df = schools_df.withColumn("place", struct(*geography.SCHOOL_PLACE_KEY))
    return CorrectionInputs(
        add_row_ordinal(raw_centres_df, "centre_id").select(
            "centre_id", *centres.MODEL_COLUMNS
        ),
        entities.build_schools(with_place_df, ["place"]),
        with_place_df.select("place").distinct(),
        model.census.select(*PLACE_COLUMNS).distinct(),
    )


class Correction:
    """The changes to a stored model when the ``before`` lists are replaced by ``after``."""

    def __init__(
        self,
        grounds: CorrectionInputs,
        model: Model,
        before: Registers,
        after: Registers,
        changed_lists: Collection[str],
    ):
        self._grounds = grounds
        self._model = model
        self._lists = dict(zip(_SIDES, (before, after)))
        self.reach = {
            table for name in changed_lists for table in AFFECTED_TABLES[name]
        }

    def delta(self, table: str) -> DataFrame:
        """Return the rows added to and removed from one of the affected tables in ``reach``."""
        match table:
            case "provinces":
                return compute_delta(*self._provinces.values())
            case "departments":
                stored_df = self._model.departments
                return compute_delta(
                    stored_df, self._departments["after"].select(*stored_df.columns)
                )
            case "centres":
                return self._centre_delta(entities.build_centres)
            case "centre_emails":
                return self._centre_delta(entities.build_centre_emails)
            case "schools":
                return self._school_delta()
        raise ValueError(f"No list can change {table}.")

    @computed_once
    def _provinces(self) -> dict[str, DataFrame]:
        before_df = after_df = self._model.provinces
        if "provinces" in self.reach:
            cleaned_df = self._lists["after"].clean_centres(
                self._grounds.centres, keep=[]
            )
            after_df = materialize(geography.build_provinces(cleaned_df))
        return dict(zip(_SIDES, (before_df, after_df)))

    @computed_once
    def _departments(self) -> dict[str, DataFrame]:
        def build_departments_for(side: str) -> DataFrame:
            extras_df = self._lists[side].table("extra_departments")
            return geography.build_departments(self._grounds.areas, extras_df)

        before_df = build_departments_for("before")
        after_df = (
            build_departments_for("after") if "departments" in self.reach else before_df
        )
        return dict(zip(_SIDES, (before_df, after_df)))

    def _centre_delta(self, build_table: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return compute_delta(
            *(build_table(self._altered_centres.select(f"{side}.*")) for side in _SIDES)
        )

    @computed_once
    def _altered_centres(self) -> DataFrame:
        """Centres whose cleaned values or department change, as before and after structs."""
        df = self._grounds.centres.select(struct("*").alias("raw"))
        for side in _SIDES:
            passthrough_columns = [*df.columns, "centre_id"]
            cleaned_df = self._lists[side].clean_centres(
                df.select("*", "raw.*"), passthrough_columns
            )
            centre_struct = struct(
                "centre_id", "centre_name", "capacity", "email_text", "department_id"
            )
            resolved_df = geography.resolve_centre_departments(
                cleaned_df, self._departments[side]
            )
            df = resolved_df.select(*df.columns, centre_struct.alias(side))
        return materialize(df.where("before != after").drop("raw"))

    def _school_delta(self) -> DataFrame:
        """Compute the delta from all entries of any school with an entry that changed department.

        Unchanged entries are needed too, because two spellings of a school's place are
        deduplicated into one row if they resolve to the same department.
        """
        places_df = self._grounds.school_places
        for side in _SIDES:
            places_df = self._with_department(places_df, side)
        places_df = materialize(places_df)
        school_key = struct("school_id", "name").alias("school")
        entries_df = self._grounds.schools.select(school_key, "place")
        changed_df = lookup_join(
            entries_df, places_df.where("NOT before <=> after"), ["place"], "semi"
        )
        affected_df = lookup_join(
            entries_df, materialize(changed_df.select("school")), ["school"], "semi"
        )
        resolved_df = materialize(lookup_join(affected_df, places_df, ["place"]))
        snapshots = (
            resolved_df.select("school.*", col(side).alias("department_id"))
            for side in _SIDES
        )
        return compute_delta(*(snapshot_df.distinct() for snapshot_df in snapshots))

    def _with_department(self, places_df: DataFrame, side: str) -> DataFrame:
        registers = self._lists[side]
        table_names = ("department_aliases", "province_aliases")
        alias_dfs = (
            get_alias_lookup(registers.table(name), "schools") for name in table_names
        )
        raw_df = places_df.select("*", "place.*")
        standardised_df = schools.standardise_places(
            raw_df, *alias_dfs, registers.territory
        )
        departments_df = lookup_join(
            self._departments[side], self._provinces[side], ["province_id"]
        )
        resolved_df = geography.resolve_school_departments(
            standardised_df, departments_df
        )
        return resolved_df.select(*places_df.columns, col("department_id").alias(side))
