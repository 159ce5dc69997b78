"""Build the shared geography dimensions and resolve each source's place names against them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, asc_nulls_last, col, isnotnull

from comarca.conventions import NO_DATA, EducationStage
from comarca.functions.cells import as_integer
from comarca.functions.text import title_case
from comarca.operators.aggregates import sum_by_band, most_frequent
from comarca.operators.joins import lookup_join, lookup_dimension_id
from comarca.operators.ordering import add_surrogate_key

AREA_KEY_COLUMNS = ("province_code", "department_code")

# Join keys that identify a department in each cleaned register. Distinct key values never resolve
# to the same department.
CENTRE_PLACE_KEY = ("province_id", "department")
SCHOOL_PLACE_KEY = ("province", "department")


def province_id() -> Column:
    """Parse the province code as an integer id, so ``06`` and ``6`` are the same province."""
    return as_integer(col("province_code")).alias("province_id")


def build_provinces(centres: DataFrame) -> DataFrame:
    """Build the provinces table from the centre register, using each one's most frequent name."""
    return (
        centres.groupBy(province_id(), "province")
        .count()
        .where(isnotnull("province_id") & (col("province") != NO_DATA))
        .groupBy("province_id")
        .agg(most_frequent("province", "count"))
    )


def aggregate_population(
    ages: DataFrame, keys: Sequence[str], stages: Sequence[EducationStage]
) -> DataFrame:
    """Sum ``population`` per key, in total and for each stage's age band."""
    band_sums = sum_by_band(
        "age", "population", {s.population_column: s.ages for s in stages}
    )
    return ages.groupBy(*keys).agg(F.sum("population").alias("population"), *band_sums)


def build_departments(areas: DataFrame, extras: DataFrame | None = None) -> DataFrame:
    """Assign ids to census areas in name order, then to the manually listed extra departments.

    ``areas`` has one row per province code, department code and ``department`` name. ``extras``
    lists departments that are missing from the census.
    """
    if extras is None:
        return assign_department_ids(areas)
    all_areas = areas.unionByName(extras, allowMissingColumns=True)
    return assign_department_ids(all_areas, asc_nulls_first("extra_id")).drop(
        "extra_id"
    )


def assign_department_ids(
    areas: DataFrame, *sort_prefix: Column, first_id: int = 1
) -> DataFrame:
    """Add ``department_id``, ``province_id`` and a display name to each area.

    The normalised name is kept as ``match_name`` for joining to the registers.
    """
    name = col("department")
    enriched = areas.withColumns(
        {
            "department": title_case(name),
            "match_name": name,
            "province_id": province_id(),
        }
    )
    sort_order = [*sort_prefix, asc_nulls_last("match_name"), *AREA_KEY_COLUMNS]
    return add_surrogate_key(enriched, sort_order, "department_id", first_id)


def build_population(ages: DataFrame, departments: DataFrame) -> DataFrame:
    """Sum population by department and age, including duplicate rows and sections.

    An area with multiple names has multiple ids, and its population is assigned to the highest.
    """
    joined = lookup_dimension_id(
        ages, departments, AREA_KEY_COLUMNS, "department_id", pick=F.max
    )
    return joined.groupBy("department_id", "age").agg(
        F.sum("population").alias("population")
    )


def merge_renamed_areas(departments: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum each census area's ``measures`` under its highest id, as in :func:`build_population`."""
    return (
        departments.where(isnotnull("department_code"))
        .groupBy(*AREA_KEY_COLUMNS)
        .agg(
            F.max("department_id").alias("department_id"),
            *(F.sum(c).alias(c) for c in measures)
        )
        .drop(*AREA_KEY_COLUMNS)
    )


def resolve_centre_departments(centres: DataFrame, departments: DataFrame) -> DataFrame:
    """Add ``province_id`` and look up ``department_id`` by province code and department name."""
    keyed = centres.select("*", province_id())
    return lookup_join(
        keyed, build_department_lookup(departments, CENTRE_PLACE_KEY), CENTRE_PLACE_KEY
    )


def resolve_school_departments(schools: DataFrame, places: DataFrame) -> DataFrame:
    """Look up ``department_id`` by exact province name and department name."""
    return lookup_join(
        schools, build_department_lookup(places, SCHOOL_PLACE_KEY), SCHOOL_PLACE_KEY
    )


def key_by_department(
    summary: DataFrame, places: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Replace a summary's ``join_keys`` with ``department_id``, dropping unmatched rows."""
    return summary.join(
        build_department_lookup(places, join_keys), list(join_keys)
    ).drop(*join_keys)


def build_department_lookup(
    departments: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Build a lookup from ``join_keys`` to ``department_id``, using the lowest id per key."""
    normalised = departments.withColumn("department", col("match_name"))
    return normalised.groupBy(*join_keys).agg(
        F.min("department_id").alias("department_id")
    )
