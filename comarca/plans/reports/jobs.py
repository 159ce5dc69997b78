"""Jobs that compute a report or chart dataset from the raw tables.

The four standard reports are also written to the output folder as CSV, sorted for display.
"""

from pyspark.sql import DataFrame, SparkSession

from comarca.conventions import (
    AGE_BANDS,
    CAPACITY_LIMIT,
    AgeBands,
    stages_with_age_bands,
)
from comarca.plans.model.models import DerivedModel
from comarca.plans.reports import charts, coverage, providers
from comarca.plans.reports.positions import in_reading_order
from comarca.sources.sinks import sink_csv
from comarca.storage import resolve_output_folder


def level_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    age_bands: AgeBands = AGE_BANDS,
) -> DataFrame:
    """Report each department's school offerings and the population of the matching age groups.

    Kindergarten is levels 1 and 2 and ages 3 to 5, primary level 3 and ages 6 to 12, and secondary
    levels 4 and 5 and ages 13 to 18. A school counts once for each of its levels. Departments
    missing from the census are excluded. ``age_bands`` overrides the three stages' age ranges.
    """
    model = DerivedModel.from_folder(
        spark, data_dir, stages=stages_with_age_bands(age_bands)
    )
    return _publish_report(coverage.level_coverage(model), "level_coverage", out_dir)


def large_centres(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    capacity_limit: int = CAPACITY_LIMIT,
) -> DataFrame:
    """Report how many cultural centres in each department have a capacity above 100.

    Every pair of province and department name has a row, even if its count is 0. Centres with
    unknown capacity are not counted. ``capacity_limit`` overrides the default threshold of 100.
    """
    model = DerivedModel.from_folder(spark, data_dir)
    return _publish_report(
        coverage.large_centres(model, capacity_limit), "large_centres", out_dir
    )


def department_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the schools, cultural centres and population of each department.

    Every department with a known province has a row, with 0 for missing totals, sorted by school
    count descending. See ``unmatched_places`` for records excluded from the counts.
    """
    model = DerivedModel.from_folder(spark, data_dir)
    return _publish_report(
        coverage.department_summary(model), "department_summary", out_dir
    )


def top_email_providers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the most common e-mail providers among each department's centres.

    A provider is the first label of the host, and a centre counts once per provider. Ties for first
    place are all kept. Departments without any e-mail address are omitted.
    """
    model = DerivedModel.from_folder(spark, data_dir)
    return _publish_report(
        providers.top_email_providers(model), "top_email_providers", out_dir
    )


def dominant_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the e-mail provider that ranks first in the most departments.

    Its share is relative to all rows of ``top_email_providers``, where a department with a tie has
    multiple rows.
    """
    model = DerivedModel.from_folder(spark, data_dir)
    return providers.dominant_provider(providers.top_email_providers(model))


def centres_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cultural centres of each province, for a bar chart.

    Centres are joined to provinces through their department, so unmatched centres are excluded.
    Long province names are shortened using the ``charts`` aliases.
    """
    model = DerivedModel.from_folder(spark, data_dir)
    province_counts = charts.centres_per_province(
        model, model.registers.table("province_aliases")
    )
    return in_reading_order(province_counts, "centres_per_province")


def supply_vs_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair school offerings with the population of each age group, for a scatter plot.

    This is ``level_coverage`` in long format, with three rows per department.
    """
    model = DerivedModel.from_folder(spark, data_dir)
    return charts.supply_vs_population(coverage.level_coverage(model))


def school_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distribution of schools per department in each province, for a box plot.

    Quartiles are exact and interpolated, and whiskers extend to the furthest value within 1.5 IQR
    of the box. The capital and departments without schools are excluded. Provinces are ordered by
    their median.
    """
    province_stats = charts.school_distribution(_school_observations(spark, data_dir))
    return in_reading_order(province_stats, "school_distribution")


def school_count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the departments whose school count is an outlier within their province.

    These are the points beyond the whiskers of ``school_distribution``, with the IQR fence that
    each one crosses.
    """
    return charts.school_count_outliers(_school_observations(spark, data_dir))


def per_capita_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's schools and centres per 1,000 people, for a scatter plot.

    ``segment`` distinguishes the capital and the largest province from the rest. Rates are null
    where the population is zero.
    """
    model = DerivedModel.from_folder(spark, data_dir)
    return charts.per_capita_rates(
        coverage.department_summary(model), model.registers.territory
    )


def _school_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    model = DerivedModel.from_folder(spark, data_dir)
    aliases = model.registers.table("province_aliases")
    return charts.school_observations(model, aliases, model.registers.territory)


def _publish_report(df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    report = in_reading_order(df, name)
    sink_csv(report, f"{resolve_output_folder(df.sparkSession, out_dir, name)}/{name}")
    return report
