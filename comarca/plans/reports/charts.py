"""Chart datasets, ready for any plotting tool."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from comarca.conventions import EDUCATION_STAGES, EducationStage, Territory
from comarca.functions.ratios import rate
from comarca.operators.joins import lookup_join
from comarca.operators.quantiles import box_stats
from comarca.operators.reshape import unpivot_measures
from comarca.plans.cleaning.aliases import apply_aliases
from comarca.plans.model.models import Model
from comarca.plans.reports.coverage import (
    PLACE_COLUMNS,
    centre_counts,
    known_places,
    school_counts,
)
from comarca.storage import materialize


def centres_per_province(model: Model, province_aliases: DataFrame) -> DataFrame:
    """Count centres per province name, including zero counts, and apply short province labels."""
    department_counts = centre_counts(model).join(known_places(model), "department_id")
    zero_counts = model.provinces.select("province", lit(0).alias("centres"))
    totals = (
        department_counts.select("province", "centres")
        .unionByName(zero_counts)
        .groupBy("province")
        .agg(F.sum("centres").alias("centres"))
    )
    return apply_aliases(totals, "province", province_aliases, "charts")


def supply_vs_population(
    coverage: DataFrame,
    id_columns: Sequence[str] = ("department_id",),
    stages: Sequence[EducationStage] = EDUCATION_STAGES,
) -> DataFrame:
    """Unpivot level coverage to long format, with one row per department and age group."""
    measures_by_stage = {
        stage.label: {
            "population": stage.population_column,
            "schools": stage.offerings_column,
        }
        for stage in stages
    }
    return unpivot_measures(coverage, id_columns, "age_group", measures_by_stage)


def school_observations(
    model: Model, province_aliases: DataFrame, territory: Territory
) -> DataFrame:
    """Return school counts for departments that have schools, with short province labels.

    The capital is excluded because a single department has no distribution.
    """
    department_counts = (
        school_counts(model)
        .join(known_places(model), "department_id")
        .where(col("province") != territory.capital_province)
    )
    return apply_aliases(department_counts, "province", province_aliases, "charts")


def school_distribution(observations: DataFrame) -> DataFrame:
    """Compute box plot statistics of schools per department for each province."""
    return box_stats(observations, ["province"], "schools").select(
        "province",
        col("observations").alias("departments"),
        *("whisker_low", "q1", "median", "q3", "whisker_high", "outliers"),
    )


def school_count_outliers(observations: DataFrame) -> DataFrame:
    """Return departments outside their province's IQR fences, with the fence each one crosses."""
    observations = materialize(observations)
    province_stats = box_stats(observations, ["province"], "schools")
    fences = province_stats.select("province", "fence_low", "fence_high")
    is_low = col("schools") < col("fence_low")
    is_high = col("schools") > col("fence_high")
    return (
        lookup_join(observations, fences, ["province"], "inner")
        .where(is_low | is_high)
        .select(
            *PLACE_COLUMNS,
            "schools",
            when(is_low, "low").otherwise("high").alias("side"),
            when(is_low, col("fence_low")).otherwise(col("fence_high")).alias("fence"),
        )
    )


def rates_per_thousand() -> list[Column]:
    """Return columns for schools and centres per 1,000 people; null if the population is zero."""
    return [
        rate(col(measure), col("population"), 1000).alias(f"{measure}_per_1000")
        for measure in ("schools", "centres")
    ]


def per_capita_rates(summary: DataFrame, territory: Territory) -> DataFrame:
    """Compute per capita rates by department, segmented into capital, main province and other."""
    segment = (
        when(col("province") == territory.capital_province, "capital")
        .when(col("province") == territory.main_province, "main_province")
        .otherwise("other")
    )
    return summary.select(
        "department_id",
        segment.alias("segment"),
        "province",
        "department",
        *rates_per_thousand(),
    )
