"""Regressions of school and centre supply on population."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    lit,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from comarca.functions.ratios import rate
from comarca.operators.aggregates import has_distinct_values
from comarca.operators.joins import join_totals
from comarca.plans.model.models import Model
from comarca.plans.reports.coverage import (
    centre_counts,
    known_places,
    population_totals,
)
from comarca.storage import materialize


def fit_supply_regressions(observations: DataFrame) -> DataFrame:
    """Fit a least-squares regression of school offerings on population for each age group."""
    y, x = "schools", "population"
    return observations.groupBy("age_group").agg(
        count("*").alias("departments"),
        when(has_distinct_values(x), regr_slope(y, x)).alias("slope"),
        when(has_distinct_values(x), regr_intercept(y, x)).alias("intercept"),
        when(has_distinct_values(x) & has_distinct_values(y), regr_r2(y, x)).alias(
            "r_squared"
        ),
    )


def inhabited_departments(model: Model) -> DataFrame:
    """Return ``population`` and ``centres`` for reported departments with a positive population."""
    places, *totals = model.compute(known_places, population_totals, centre_counts)
    departments = places.select("department_id")
    return join_totals(departments, "department_id", *totals).where(
        col("population") > 0
    )


def expected_centres(departments: DataFrame) -> DataFrame:
    """Add the expected centre count and the ratio of actual to expected centres.

    The expected count comes from a Poisson regression on log population.
    """
    departments = materialize(departments)
    predictions = departments.withColumn("expected_centres", _fit_poisson(departments))
    return predictions.withColumn(
        "supply_ratio", rate(col("centres"), col("expected_centres"))
    )


def _fit_poisson(departments: DataFrame) -> Column:
    served_population = when(col("centres") > 0, col("population"))
    stats = departments.agg(
        F.min("population").alias("smallest"),
        F.max("population").alias("largest"),
        F.min(served_population).alias("smallest_served"),
        F.max(served_population).alias("largest_served"),
        avg("centres").alias("mean_centres"),
    ).first()
    if stats.mean_centres and stats.smallest == stats.largest:
        return lit(stats.mean_centres)
    # No finite maximum likelihood estimate exists if there are no centres, or if they all occur at
    # the minimum or all at the maximum population (separation).
    is_separated = (
        stats.smallest == stats.largest_served or stats.largest == stats.smallest_served
    )
    if not stats.mean_centres or is_separated:
        return lit(None).cast("double")

    log_size = log(col("population") / stats.smallest)
    assembler = VectorAssembler(inputCols=["log_size"], outputCol="features")
    regression = GeneralizedLinearRegression(
        family="poisson", labelCol="centres", maxIter=100, tol=1e-9
    )
    glm_model = regression.fit(
        assembler.transform(departments.withColumn("log_size", log_size))
    )
    return exp(glm_model.intercept + float(glm_model.coefficients[0]) * log_size)
