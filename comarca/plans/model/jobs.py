"""Jobs that each build one table of the data model."""

from pyspark.sql import DataFrame, SparkSession

from comarca.conventions import Territory
from comarca.operators.joins import lookup_join
from comarca.operators.ordering import add_surrogate_key
from comarca.plans.cleaning.census import PLACE_COLUMNS, extract_department_ages
from comarca.plans.model import geography
from comarca.plans.model.models import DerivedModel
from comarca.sources.sinks import sink_csv
from comarca.sources.tables import read_table
from comarca.storage import materialize, resolve_output_folder


def build_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the provinces table from the centre register. Provinces with no centres are omitted.

    The centre register is the only source with both province codes and names. If a code has
    multiple names, the most frequent one is used.
    """
    return DerivedModel.from_folder(spark, data_dir).provinces


def build_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids and display names to the census areas and manually listed extra departments.

    Ids are consecutive from 1: census areas ordered by normalised name and then code, followed by
    the extras in their listed order. An area with multiple names gets one row per name.
    """
    return DerivedModel.from_folder(spark, data_dir).departments


def build_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate population by department and year of age, using only the census.

    Duplicate rows and sections are summed. An area with multiple names is counted under its highest
    id.
    """
    rows = read_table(spark, data_dir, "census_rows")
    ages = materialize(extract_department_ages(rows, Territory.from_session(spark)))
    departments = geography.build_departments(ages.select(*PLACE_COLUMNS).distinct())
    return geography.build_population(ages, departments)


def build_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cultural centres table with a typed capacity and a department id.

    Departments are matched on province code and department name, never on the source's own area
    code. Unmatched centres are kept with a null department id. Zero capacity is treated as unknown.
    """
    return DerivedModel.from_folder(spark, data_dir).centres


def build_centre_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all email addresses from each centre's contact field.

    Case and duplicates are preserved. A centre with no address gets one row with a null ``email``.
    """
    return DerivedModel.from_folder(spark, data_dir).centre_emails


def build_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct mainstream schools with their department.

    The register has no province codes, so schools are matched on exact province name and then on
    department name. Unmatched schools are kept, and school ids may be duplicated or null.
    """
    return DerivedModel.from_folder(spark, data_dir).schools


def build_school_levels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the bridge table between schools and the education levels they offer.

    The full level dimension, including unused levels, is written to ``levels`` in the output
    folder.
    """
    model = DerivedModel.from_folder(spark, data_dir)
    sink_csv(
        model.levels,
        f"{resolve_output_folder(spark, out_dir, 'build_school_levels')}/levels",
    )
    labelled = lookup_join(model.school_levels, model.levels, ["level_id"])
    return labelled.select("school_id", "level_id", "level")


def school_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to schools in name order.

    Source ids may be duplicated or null, so they cannot serve as keys. Ties are broken by id and
    then department, which makes the keys independent of input order and partitioning.
    """
    schools = DerivedModel.from_folder(spark, data_dir).schools
    sort_order = [
        schools[name].asc_nulls_last()
        for name in ("name", "school_id", "department_id")
    ]
    return add_surrogate_key(schools, sort_order, "school_key")
