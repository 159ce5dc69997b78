"""Per-department counts of schools and cultural centres compared with population."""

from collections.abc import Mapping, Sequence
from functools import partial
from operator import methodcaller

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull

from comarca.conventions import CAPACITY_LIMIT, EducationStage
from comarca.operators.aggregates import count_by
from comarca.operators.joins import join_totals
from comarca.plans.model.models import Model

PLACE_COLUMNS = ("department_id", "province", "department")


def known_places(model: Model) -> DataFrame:
    """Return the departments included in reports: those with a non-null province."""
    return model.places.where(isnotnull("province")).select(
        *PLACE_COLUMNS, "province_id"
    )


def school_counts(model: Model) -> DataFrame:
    """Count ``schools`` per department, omitting departments with none."""
    return model.summarise_schools(partial(count_by, name="schools"))


def centre_counts(model: Model) -> DataFrame:
    """Count ``centres`` per department, omitting departments with none."""
    return model.summarise_centres(partial(count_by, name="centres"))


def population_totals(model: Model) -> DataFrame:
    """Return the ``population`` of each department in the census."""
    return model.head_counts.select("department_id", "population")


def department_totals(model: Model) -> DataFrame:
    """Return school, centre and population totals per department, with its ``province_id``."""
    places, *totals = model.compute(
        known_places, school_counts, centre_counts, population_totals
    )
    return join_totals(places, "department_id", *totals)


def department_summary(model: Model) -> DataFrame:
    """Return school, centre and population totals per department, with 0 for missing totals."""
    return department_totals(model).drop("province_id")


def level_coverage(model: Model) -> DataFrame:
    """Return each stage's offerings and age group population for every department in the census."""
    places, offerings = model.compute(known_places, methodcaller("offerings"))
    places_with_population = places.join(model.head_counts, "department_id")
    totals = join_totals(places_with_population, "department_id", offerings)
    return totals.select(*coverage_columns(model.stages))


def coverage_columns(stages: Sequence[EducationStage]) -> list[str]:
    """Return the output column names of :func:`level_coverage`."""
    return [
        *PLACE_COLUMNS,
        *(c for s in stages for c in (s.offerings_column, s.population_column)),
    ]


def large_centres(model: Model, threshold: int = CAPACITY_LIMIT) -> DataFrame:
    """Count centres with a capacity above ``threshold``, by province and department name."""
    return aggregate_by_place_names(
        model, centres_above(model, {"large_centres": threshold})
    )


def centres_above(model: Model, limits: Mapping[str, int]) -> DataFrame:
    """Count centres above each named capacity threshold, for every department that has centres."""
    counts = [
        count_if(col("capacity") > limit).alias(name) for name, limit in limits.items()
    ]
    return model.summarise_centres(
        lambda centres, group_keys: centres.groupBy(*group_keys).agg(*counts)
    )


def aggregate_by_place_names(model: Model, counts: DataFrame) -> DataFrame:
    """Sum the per-department ``large_centres`` counts by province and department name."""
    return (
        join_totals(model.places, "department_id", counts)
        .groupBy("province", "department")
        .agg(F.sum("large_centres").alias("large_centres"))
    )
