"""Age structure of provinces and departments."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, element_at, least, lit, when

from comarca.conventions import EDUCATION_STAGES
from comarca.functions.ratios import rate
from comarca.operators.aggregates import sum_by_band
from comarca.operators.clustering import k_means

SCHOOL_AGES = (EDUCATION_STAGES[0].ages[0], EDUCATION_STAGES[-1].ages[1])

# Age bands used as clustering features, in ascending order with inclusive bounds.
PROFILE_BANDS = {
    "infants": (0, 5),
    "pupils": (6, 18),
    "young_adults": (19, 39),
    "older_adults": (40, 64),
    "seniors": (65, math.inf),
}


def age_pyramid(
    census: DataFrame, band_width: int = 5, top_band_start: int = 100
) -> DataFrame:
    """Return the population, share and cumulative share for each province and age band."""
    age = col("age")
    band_totals = census.groupBy(
        "province_code",
        least(age - age % band_width, lit(top_band_start)).alias("age_from"),
    ).agg(F.sum("population").alias("population"))
    province_window = Window.partitionBy("province_code")
    total = F.sum("population").over(province_window)
    running_total = F.sum("population").over(province_window.orderBy("age_from"))
    return band_totals.withColumns(
        {
            "share": rate(col("population"), total),
            "cumulative_share": rate(running_total, total),
        }
    )


def age_indicators(population: DataFrame) -> DataFrame:
    """Return each department's population, median age, mean age and school-age share."""
    age = col("age")
    head_count = col("population")
    # A department has one row per year of age, so window partitions stay small.
    department_window = Window.partitionBy("department_id")
    running_total = F.sum(head_count).over(department_window.orderBy(age))
    total = F.sum(head_count).over(department_window)
    school_age_total = F.sum(when(age.between(*SCHOOL_AGES), head_count).otherwise(0))
    return (
        population.withColumn(
            "past_half", (total > 0) & (running_total >= total - running_total)
        )
        .groupBy("department_id")
        .agg(
            F.sum(head_count).alias("population"),
            F.min(when(col("past_half"), age)).alias("median_age"),
            rate(F.sum(age.cast("double") * head_count), F.sum(head_count)).alias(
                "mean_age"
            ),
            rate(school_age_total, F.sum(head_count)).alias("school_age_share"),
        )
    )


def cluster_by_age(population: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster populated departments with k-means on their population shares in five age bands."""
    total = F.sum("population").alias("total")
    shares = array(*(col(band) / col("total") for band in PROFILE_BANDS))
    profiles = (
        population.groupBy(col("department_id").alias("id"))
        .agg(total, *sum_by_band("age", "population", PROFILE_BANDS))
        .where(col("total") > 0)
        .select("id", shares.alias("point"))
    )
    clustered_df = k_means(profiles, num_clusters, start_by=element_at("point", -1))
    return clustered_df.withColumnRenamed("id", "department_id")
