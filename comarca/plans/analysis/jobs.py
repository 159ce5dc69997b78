"""Jobs that analyse coverage, age structure, contacts and locations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from comarca.conventions import Territory
from comarca.plans.analysis import contacts, demography, facilities, supply
from comarca.plans.analysis.scenarios import SCENARIOS, Scenario, compare_scenarios
from comarca.plans.cleaning.census import extract_department_ages
from comarca.plans.cleaning.registers import Registers
from comarca.plans.model.jobs import build_population
from comarca.plans.model.models import DerivedModel
from comarca.plans.reports import coverage
from comarca.plans.reports.jobs import per_capita_rates
from comarca.sources.tables import read_table
from comarca.storage import resolve_output_folder


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up schools, centres, population and rates by department, province and country.

    Rates are computed from each area's totals rather than by averaging rates, so small departments
    do not distort them.
    """
    model = DerivedModel.from_folder(spark, data_dir)
    return supply.coverage_rollup(coverage.department_totals(model))


def underserved_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each province's three departments with the most children per school, by age group.

    Departments with children but no school for that stage rank first. Tied departments share a rank
    and are all included.
    """
    model = DerivedModel.from_folder(spark, data_dir)
    return supply.underserved_departments(coverage.level_coverage(model))


def compare_planning_scenarios(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scenarios: Sequence[Scenario] = SCENARIOS,
) -> DataFrame:
    """Compare each department's need rank under different age bands and capacity limits.

    Departments are ranked within their province, for each education stage and for large centres.
    ``rank_change`` is relative to the first scenario. Each scenario's ``level_coverage`` and
    ``large_centres`` reports are written to a subfolder named after the scenario.
    """
    out_dir = resolve_output_folder(spark, out_dir, "compare_planning_scenarios")
    return compare_scenarios(Registers.from_folder(spark, data_dir), scenarios, out_dir)


def service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List populated departments with no school for an education stage or no cultural centre.

    ``people`` is the affected population: children in the stage's age range or, for centres, the
    total population.
    """
    return supply.service_gaps(DerivedModel.from_folder(spark, data_dir))


def supply_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how unevenly schools and centres are distributed across each province's population.

    The metric is the population-weighted Gini index of per-capita supply across departments: 0 if
    all have the same rate, and close to 1 if one small department has the entire supply.
    """
    model = DerivedModel.from_folder(spark, data_dir)
    return supply.supply_inequality(coverage.department_summary(model))


def rate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate schools per capita with centres per capita across departments.

    Returns the Pearson correlation of ``per_capita_rates`` for each segment and overall (``all``).
    The correlation is null if either rate is constant.
    """
    return supply.rate_correlation(per_capita_rates(spark, data_dir))


def capacity_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the capacity of each province's cultural centres.

    Many centres report no capacity, so ``with_capacity`` counts those included in the total, the
    exact median and the rate per 1,000 people.
    """
    return supply.capacity_by_province(DerivedModel.from_folder(spark, data_dir))


def allocate_new_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate 5% more primary schools across each province's departments, by children per school.

    Each school in turn is assigned to the department with the most children per school, counting
    the new one. Ties are broken by the lowest id, and each province's budget is rounded up.
    """
    model = DerivedModel.from_folder(spark, data_dir)
    return supply.allocate_new_schools(coverage.level_coverage(model))


def age_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province's population in five-year age bands.

    Ages 100 and over form one band. Shares are computed from the counts rather than read from the
    census report.
    """
    census_rows = read_table(spark, data_dir, "census_rows")
    return demography.age_pyramid(
        extract_department_ages(census_rows, Territory.from_session(spark))
    )


def department_age_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's median age, mean age and school-age share of the population.

    The median is the lowest age at which the cumulative population reaches half the total. School
    age is 3 to 18.
    """
    return demography.age_indicators(build_population(spark, data_dir))


def cluster_departments_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group departments into four clusters by age structure.

    Departments in a cluster have similar shares of infants, pupils, adults and seniors, so their
    supply is comparable. ``distance`` is the distance to the cluster centroid.
    """
    return demography.cluster_by_age(build_population(spark, data_dir))


def email_provider_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the e-mail providers in each raw register by address count.

    ``addresses`` counts every match, while ``row_count`` counts each register row once.
    """
    return contacts.count_email_providers(
        read_table(spark, data_dir, "school_rows"),
        read_table(spark, data_dir, "centre_rows"),
    )


def shared_email_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find e-mail addresses shared by multiple schools or cultural centres.

    These usually belong to an office that manages several facilities. Matching is case-insensitive,
    and a school with duplicate rows is counted once.
    """
    registers = Registers.from_folder(spark, data_dir)
    return contacts.find_shared_addresses(
        registers.table("school_rows"), registers.repaired_centres(["email_text"])
    )


def centre_contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cultural centres linked directly or transitively by shared e-mail addresses.

    A group is likely to be a single organisation. Its id is its lowest ``centre_id``, and a centre
    with no shared address forms its own group.
    """
    return contacts.build_contact_groups(
        DerivedModel.from_folder(spark, data_dir).centre_emails
    )


def level_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schools by the combination of levels they offer, for each sector and setting.

    A school's levels are the union across its mainstream rows. Its sector and setting come from the
    latest of those rows.
    """
    return facilities.count_level_combinations(
        read_table(spark, data_dir, "school_rows")
    )


def nearest_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each cultural centre's isolation as the distance to its nearest neighbour.

    Distances are exact great-circle distances with no maximum radius. Records without valid
    coordinates are excluded, and records with identical coordinates are 0 km apart.
    """
    return facilities.find_nearest_centres(read_table(spark, data_dir, "centre_rows"))
