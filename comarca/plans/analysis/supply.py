"""Supply of schools and cultural centres relative to population."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    explode,
    greatest,
    isnotnull,
    lit,
    stddev_pop,
    when,
    zeroifnull,
)

from comarca.conventions import EDUCATION_STAGES
from comarca.functions.ratios import exact_product, floor_divide, rate, ratio_sort_keys
from comarca.operators.aggregates import has_distinct_values
from comarca.operators.apportion import apportion
from comarca.operators.joins import join_totals
from comarca.operators.ordering import add_running_totals, top_per_group_with_ties
from comarca.operators.quantiles import group_quantiles
from comarca.operators.reshape import unpivot_measures
from comarca.plans.model.models import Model
from comarca.plans.reports import charts, coverage
from comarca.sources.tables import create_literal_df
from comarca.storage import materialize

# Maps each service to its supply column and target population column.
SERVICES = {
    **{
        s.label: {"supply": s.offerings_column, "people": s.population_column}
        for s in EDUCATION_STAGES
    },
    "Centros": {"supply": "centres", "people": "population"},
}

_MEASURE_COLUMNS = ("schools", "centres", "population")


def coverage_rollup(totals: DataFrame) -> DataFrame:
    """Aggregate totals and compute rates at department, province and country level."""
    country_columns = {
        "country_id": lit(0).cast("bigint"),
        "country": lit(None).cast("string"),
    }
    area_levels = {
        level: {"area_id": f"{level}_id", "area_name": level}
        for level in ("department", "province", "country")
    }
    # Ensure the country row is present even when there are no departments.
    country_placeholder = create_literal_df(
        totals.sparkSession, [("country", 0)], "area_level string, area_id bigint"
    )
    return (
        unpivot_measures(
            totals.withColumns(country_columns),
            _MEASURE_COLUMNS,
            "area_level",
            area_levels,
        )
        .unionByName(country_placeholder, allowMissingColumns=True)
        .groupBy("area_level", "area_id", "area_name")
        .agg(
            *(zeroifnull(F.sum(measure)).alias(measure) for measure in _MEASURE_COLUMNS)
        )
        .select("*", *charts.rates_per_thousand())
    )


def need_sort_keys(population: Column, supply: Column) -> list[Column]:
    """Return sort keys that increase with need.

    Zero supply is the highest need, followed by the exact ratio of population to supply.
    """
    return [supply == 0, *ratio_sort_keys(population, greatest(supply, lit(1)))]


def underserved_departments(level_coverage: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the departments with the most children per offering, by province and age group.

    Departments with no offerings rank first, ordered by number of children. Ties are included.
    """
    population = col("population")
    schools = col("schools")
    age_group_supply = charts.supply_vs_population(
        level_coverage, ["province", "department_id"]
    )
    sort_keys = need_sort_keys(population, schools)
    underserved_df = top_per_group_with_ties(
        age_group_supply.where(population > 0),
        ["province", "age_group"],
        [k.desc() for k in sort_keys],
        top_n,
    )
    return underserved_df.select(
        "province",
        "age_group",
        "department_id",
        population,
        schools,
        rate(population, schools).alias("people_per_school"),
        col("rank").cast("bigint").alias("need_rank"),
    )


def service_gaps(model: Model) -> DataFrame:
    """Return populated departments with no school for an education stage or no cultural centre."""
    stage_coverage, *totals = model.compute(
        coverage.level_coverage, coverage.centre_counts, coverage.population_totals
    )
    departments = join_totals(stage_coverage, "department_id", *totals)
    return (
        unpivot_measures(departments, coverage.PLACE_COLUMNS, "service", SERVICES)
        .where((col("supply") == 0) & (col("people") > 0))
        .select("department_id", "service", "province", "department", "people")
    )


def supply_inequality(summary: DataFrame) -> DataFrame:
    """Compute each province's population-weighted Gini indexes of schools and centres per capita.

    Sorting departments by rate allows the pairwise sum to be computed from running totals.
    """
    supply = col("supply")
    population = col("population")
    gini_measures = {
        "school_gini": {"supply": "schools"},
        "centre_gini": {"supply": "centres"},
    }
    unpivoted_df = unpivot_measures(
        summary.where(population > 0),
        ["province", "department_id", "population"],
        "index",
        gini_measures,
    )
    sort_keys = [rate(supply, population), "department_id"]
    running_totals = add_running_totals(
        unpivoted_df, ["province", "index"], sort_keys, ["supply", "population"]
    )
    supply_before = col("supply_before")
    population_before = col("population_before")
    pairwise_diff = exact_product(supply, population_before) - exact_product(
        population, supply_before
    )
    gini = rate(
        F.abs(F.sum(pairwise_diff)), exact_product(F.sum(supply), F.sum(population))
    )
    return (
        running_totals.groupBy("province", "index")
        .agg(F.count("*").alias("departments"), gini.alias("gini"))
        .groupBy("province", "departments")
        .agg(
            *(
                F.max(when(col("index") == name, col("gini"))).alias(name)
                for name in gini_measures
            )
        )
    )


def rate_correlation(rates: DataFrame) -> DataFrame:
    """Compute the mean school and centre rates and their correlation, per segment and overall."""
    school_rate = "schools_per_1000"
    centre_rate = "centres_per_1000"
    overall_placeholder = create_literal_df(
        rates.sparkSession, [("all",)], "segment string"
    )
    correlation = rate(
        covar_pop(school_rate, centre_rate),
        stddev_pop(school_rate) * stddev_pop(centre_rate),
    )
    return (
        rates.dropna(subset=school_rate)
        .select(
            school_rate,
            centre_rate,
            explode(array("segment", lit("all"))).alias("segment"),
        )
        .unionByName(overall_placeholder, allowMissingColumns=True)
        .groupBy("segment")
        .agg(
            F.count(school_rate).alias("departments"),
            avg(school_rate).alias("mean_school_rate"),
            avg(centre_rate).alias("mean_centre_rate"),
            when(
                has_distinct_values(school_rate) & has_distinct_values(centre_rate),
                correlation,
            ).alias("correlation"),
        )
    )


def capacity_by_province(model: Model) -> DataFrame:
    """Compute each province's cultural centre capacity: total, median and per 1,000 people."""
    valid_capacity = when(col("capacity") > 0, col("capacity")).alias("capacity")
    capacity_counts = model.summarise_centres(
        lambda centres, place_keys: centres.groupBy(*place_keys, valid_capacity).count()
    )
    province_lookup = model.departments.select("department_id", "province_id")
    capacity_counts = materialize(
        capacity_counts.join(province_lookup, "department_id")
    )
    count = col("count")
    centre_totals = capacity_counts.groupBy("province_id").agg(
        F.sum(count).alias("centres"),
        F.sum(when(isnotnull("capacity"), count)).alias("with_capacity"),
        F.sum(col("capacity") * count).alias("total_capacity"),
    )
    province_population = (
        coverage.population_totals(model)
        .join(province_lookup, "department_id")
        .groupBy("province_id")
        .agg(F.sum("population").alias("population"))
    )
    medians = group_quantiles(
        capacity_counts, ["province_id"], "capacity", {"median_capacity": 0.5}, "count"
    )
    return (
        join_totals(model.provinces, "province_id", centre_totals, province_population)
        .join(medians, "province_id", "left")
        .withColumn(
            "capacity_per_1000", rate(col("total_capacity"), col("population"), 1000)
        )
        .drop("population", "observations")
    )


def allocate_new_schools(
    level_coverage: DataFrame, growth_percent: int = 5
) -> DataFrame:
    """Allocate each province's new primary schools across its departments, by children per school.

    The budget is ``growth_percent`` of the existing primary schools in departments with
    primary-age children, rounded up.
    """
    eligible_df = level_coverage.where(col("primary_population") > 0).select(
        "department_id", "province", "primaries", "primary_population"
    )
    budget = floor_divide(F.sum("held") * growth_percent + 99, lit(100))
    allocations = apportion(
        eligible_df.toDF("id", "province", "held", "weight"), "province", budget
    )
    return allocations.toDF(*eligible_df.columns, "new_schools")
