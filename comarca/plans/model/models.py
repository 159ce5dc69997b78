"""The data model used by reports, either derived from the registers or loaded from an export."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import attrgetter
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr

from comarca.concurrency import computed_once, once_per_name, run_concurrently
from comarca.conventions import LEVEL_LABELS, EDUCATION_STAGES, EducationStage
from comarca.operators.aggregates import count_by
from comarca.operators.joins import prepare_lookup, lookup_join
from comarca.plans.cleaning.census import PLACE_COLUMNS, extract_department_ages
from comarca.plans.cleaning.registers import Registers
from comarca.plans.cleaning.schools import filter_mainstream
from comarca.plans.model import entities, geography
from comarca.plans.model.geography import CENTRE_PLACE_KEY, SCHOOL_PLACE_KEY
from comarca.sizes import is_small
from comarca.sources.tables import build_dimension
from comarca.storage import materialize

MODEL_SCHEMAS = {
    "provinces": "province_id bigint, province string",
    "departments": "department_id bigint, department string, province_id bigint",
    "population": "department_id bigint, age bigint, population bigint",
    "centres": "centre_id bigint, name string, capacity bigint, department_id bigint",
    "centre_emails": "centre_id bigint, email string",
    "schools": "school_id bigint, name string, department_id bigint",
    "school_levels": "school_id bigint, level_id bigint",
    "levels": "level_id bigint, level string",
}

# Takes a DataFrame and the key columns that identify a department, and aggregates by those keys.
Summarise = Callable[[DataFrame, Sequence[str]], DataFrame]


class Model(ABC):
    """Base class exposing the eight model tables and the derived views used by reports."""

    provinces: DataFrame
    departments: DataFrame
    population: DataFrame
    centres: DataFrame
    centre_emails: DataFrame
    schools: DataFrame
    school_levels: DataFrame
    levels: DataFrame

    places: DataFrame
    """Departments with their province name, which is null if unknown."""

    head_counts: DataFrame
    """The ``population`` of each census department, in total and for each stage's age band."""

    def __init__(self, spark: SparkSession, stages: Sequence[EducationStage]):
        self.spark = spark
        self.stages = stages

    @abstractmethod
    def summarise_schools(self, summarise: Summarise) -> DataFrame:
        """Aggregate matched schools (``school_id``, ``name``) by ``department_id``."""

    @abstractmethod
    def offerings(self) -> DataFrame:
        """Count (school, level) pairs per stage for each department that has any."""

    @abstractmethod
    def summarise_centres(self, summarise: Summarise) -> DataFrame:
        """Aggregate matched centres (``capacity``, ``emails``) by ``department_id``."""

    def compute(self, *funcs: Callable[[Self], DataFrame]) -> list[DataFrame]:
        """Apply the functions to this model concurrently and return their results."""
        return run_concurrently(self.spark, (partial(func, self) for func in funcs))

    def tables(self, *names: str) -> list[DataFrame]:
        """Return the named tables, building them concurrently."""
        return self.compute(*map(attrgetter, names))

    def replacing(self, **tables: DataFrame) -> "StoredModel":
        """Return a copy of this model with the given tables overridden."""

        def get_table(name: str) -> DataFrame:
            return tables[name] if name in tables else getattr(self, name)

        return StoredModel(self.spark, get_table, self.stages)


class DerivedModel(Model):
    """A model derived from a set of registers. Each table is planned lazily on first access.

    The geography feeds several tables, so it is computed once and materialized. Summaries are
    pre-aggregated by place name concurrently, so only their few rows need to be joined to it.

    Reports only need the census totals computed with the geography. Set ``by_age`` if
    ``population`` will also be read, to materialize the flattened census instead of recomputing it.
    Set ``whole`` if all tables will be read, to also materialize the centres with their ids.
    """

    def __init__(
        self,
        registers: Registers,
        stages: Sequence[EducationStage] = EDUCATION_STAGES,
        by_age: bool = False,
        whole: bool = False,
    ):
        super().__init__(registers.spark, stages)
        self.registers = registers
        self._by_age = by_age or whole
        self._whole = whole

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str, **options) -> Self:
        """Create a model from the raw tables in a data folder."""
        return cls(Registers.from_folder(spark, data_dir), **options)

    def conform_schools(self, rows: DataFrame) -> DataFrame:
        """Clean raw school rows or corrections and add their ``department_id``."""
        department_lookup = self._school_place_ids
        add_department_id = partial(
            lookup_join, table=department_lookup, on=SCHOOL_PLACE_KEY
        )
        return self.registers.standardise_schools(
            rows, add_department_id, [department_lookup]
        )

    def summarise_schools(self, summarise: Summarise) -> DataFrame:
        def aggregate_by_place(model: Self) -> DataFrame:
            schools = entities.build_schools(model.registers.schools, SCHOOL_PLACE_KEY)
            return materialize(summarise(schools, SCHOOL_PLACE_KEY))

        summary, places = self.compute(aggregate_by_place, attrgetter("places"))
        return geography.key_by_department(summary, places, SCHOOL_PLACE_KEY)

    def offerings(self) -> DataFrame:
        def aggregate_by_place(model: Self) -> DataFrame:
            entries = entities.entries_with_levels(model.registers.schools)
            return materialize(
                entities.count_offerings(entries, SCHOOL_PLACE_KEY, self.stages)
            )

        summary, places = self.compute(aggregate_by_place, attrgetter("places"))
        return geography.key_by_department(summary, places, SCHOOL_PLACE_KEY)

    def summarise_centres(self, summarise: Summarise) -> DataFrame:
        def aggregate_by_place(model: Self) -> DataFrame:
            centres = entities.build_centre_facts(model.registers.centre_records)
            return materialize(summarise(centres, CENTRE_PLACE_KEY))

        summary, places = self.compute(aggregate_by_place, attrgetter("places"))
        return geography.key_by_department(summary, places, CENTRE_PLACE_KEY)

    @computed_once
    def census(self) -> DataFrame:
        """Census rows by age, with each department's codes and normalised name."""
        ages = extract_department_ages(
            self.registers.table("census_rows"), self.registers.territory
        )
        return materialize(ages) if self._by_age else ages

    @computed_once
    def department_keys(self) -> DataFrame:
        """Departments with their codes, ``match_name`` and the population totals for that name."""
        areas = geography.aggregate_population(self.census, PLACE_COLUMNS, self.stages)
        return geography.build_departments(
            areas, self.registers.table("extra_departments")
        )

    @computed_once
    def places(self) -> DataFrame:
        departments, provinces = self.tables("department_keys", "provinces")
        names = departments.select(
            "department_id", "department", "match_name", "province_id"
        )
        return lookup_join(names, provinces, ["province_id"])

    @computed_once
    def head_counts(self) -> DataFrame:
        measures = ["population", *(stage.population_column for stage in self.stages)]
        return geography.merge_renamed_areas(self.department_keys, measures)

    @computed_once
    def provinces(self) -> DataFrame:
        columns = ["province_code", "province"]
        # Many steps block on provinces, so use a dedicated scan unless that requires a shuffle.
        reuse_centres = self._whole and not is_small(
            self.registers.table("centre_patches")
        )
        centres = (
            self._numbered_centres
            if reuse_centres
            else self.registers.repaired_centres(columns)
        )
        return materialize(geography.build_provinces(centres))

    @computed_once
    def departments(self) -> DataFrame:
        return self.department_keys.select("department_id", "department", "province_id")

    @computed_once
    def population(self) -> DataFrame:
        return geography.build_population(self.census, self.department_keys)

    @computed_once
    def placed_centres(self) -> DataFrame:
        """Cleaned centres with their ``centre_id``, ``province_id`` and ``department_id``."""
        return geography.resolve_centre_departments(
            *self.tables("_numbered_centres", "department_keys")
        )

    @computed_once
    def centres(self) -> DataFrame:
        return entities.build_centres(self.placed_centres)

    @computed_once
    def centre_emails(self) -> DataFrame:
        return entities.build_centre_emails(self._numbered_centres)

    @computed_once
    def schools(self) -> DataFrame:
        rows, _ = self.compute(_mainstream_school_rows, attrgetter("_school_place_ids"))
        return entities.build_schools(self.conform_schools(rows), ["department_id"])

    @computed_once
    def school_levels(self) -> DataFrame:
        return entities.build_school_levels(self.registers.table("school_rows"))

    @computed_once
    def levels(self) -> DataFrame:
        return build_dimension(self.spark, LEVEL_LABELS, "level")

    @computed_once
    def _numbered_centres(self) -> DataFrame:
        return (
            materialize(self.registers.centres)
            if self._whole
            else self.registers.centres
        )

    @computed_once
    def _school_place_ids(self) -> DataFrame:
        return prepare_lookup(
            geography.build_department_lookup(self.places, SCHOOL_PLACE_KEY)
        )


class StoredModel(Model):
    """A model backed by prebuilt tables. ``table`` loads each one by name, at most once.

    ``parts`` optionally returns the schools and their levels as co-partitioned DataFrames, where
    each pair covers the same ids. Pairs are joined separately, so bucketed parts avoid a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: Callable[[str], DataFrame],
        stages: Sequence[EducationStage] = EDUCATION_STAGES,
        parts: Callable[[str], Sequence[DataFrame]] | None = None,
    ):
        super().__init__(spark, stages)
        self._table = once_per_name(table)
        self._parts = parts or (lambda name: [self._table(name)])

    def __getattr__(self, name: str) -> DataFrame:
        if name not in MODEL_SCHEMAS:
            raise AttributeError(name)
        return self._table(name)

    def keeping(self, *names: str) -> "StoredModel":
        """Return a copy of this model that materializes the named tables for reuse."""

        def get_table(name: str) -> DataFrame:
            return (
                materialize(self._table(name)) if name in names else self._table(name)
            )

        return StoredModel(self.spark, get_table, self.stages, self._parts)

    def summarise_schools(self, summarise: Summarise) -> DataFrame:
        return summarise(self.schools.dropna(subset="department_id"), ["department_id"])

    def offerings(self) -> DataFrame:
        joined = map(
            _entries_with_levels, self._parts("schools"), self._parts("school_levels")
        )
        entries = reduce(DataFrame.union, joined)
        return entities.count_offerings(entries, ["department_id"], self.stages)

    def summarise_centres(self, summarise: Summarise) -> DataFrame:
        # collect_list is bounded here because all of a centre's addresses come from one field.
        emails = self.centre_emails.groupBy("centre_id").agg(
            collect_list("email").alias("emails")
        )
        matched = self.centres.dropna(subset="department_id")
        return summarise(matched.join(emails, "centre_id", "left"), ["department_id"])

    @computed_once
    def places(self) -> DataFrame:
        return lookup_join(self.departments, self.provinces, ["province_id"])

    @computed_once
    def head_counts(self) -> DataFrame:
        return geography.aggregate_population(
            self.population, ["department_id"], self.stages
        )


def _entries_with_levels(schools: DataFrame, school_levels: DataFrame) -> DataFrame:
    """Join school entry counts to their level bitmasks.

    Both sides are pre-aggregated, so a heavily skewed id joins only once per department.
    """
    level_mask = expr("bit_or(shiftleft(1, int(level_id)))").alias("level_bits")
    matched = schools.dropna(subset="department_id")
    entries = count_by(matched, ["school_id", "department_id"], "entries")
    return entries.join(school_levels.groupBy("school_id").agg(level_mask), "school_id")


def _mainstream_school_rows(model: DerivedModel) -> DataFrame:
    return filter_mainstream(model.registers.table("school_rows"))
