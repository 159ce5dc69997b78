"""Jobs that fit a model and return its coefficients or estimates."""

from pyspark.sql import DataFrame, SparkSession

from comarca.plans.estimates import imputation, trends
from comarca.plans.model.models import DerivedModel
from comarca.plans.reports.jobs import supply_vs_population
from comarca.sources.tables import read_table


def fit_supply_on_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of school offerings on population for each age group.

    ``slope`` is the average increase in offerings per additional child, and ``r_squared`` is the
    share of the variance in supply explained by population alone.
    """
    return trends.fit_supply_regressions(supply_vs_population(spark, data_dir))


def expected_centre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each department's expected centre count from its population to identify shortages.

    Uses a Poisson regression on log population, which suits counts that are often zero. A
    ``supply_ratio`` below 1 indicates a shortage. The expected count and the ratio are both null if
    no maximum likelihood estimate exists.
    """
    model = DerivedModel.from_folder(spark, data_dir)
    return trends.expected_centres(trends.inhabited_departments(model))


def impute_centre_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the capacity of every cultural centre, since many do not report one.

    Rows flagged as ``held_out`` are excluded from training, so their ``known_capacity`` can be used
    to evaluate the estimates.
    """
    return imputation.impute_capacity(read_table(spark, data_dir, "centre_rows"))


def predict_school_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each school's lowest level, to impute it where all level flags are blank.

    Rows flagged as ``held_out`` are excluded from training, so their ``known_level`` can be used to
    evaluate the predictions.
    """
    return imputation.predict_lowest_level(read_table(spark, data_dir, "school_rows"))
