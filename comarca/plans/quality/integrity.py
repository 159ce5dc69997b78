"""Key integrity checks and row count reconciliation for the model."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from comarca.functions.cells import is_set
from comarca.operators.joins import lookup_join
from comarca.plans.model.geography import resolve_centre_departments
from comarca.plans.model.models import DerivedModel


def reconcile_row_counts(model: DerivedModel) -> DataFrame:
    """Count each source's rows by outcome; the counts sum to the raw table's row count.

    Each step adds its rows to an outcome, and the next step subtracts the rows it receives from
    that outcome, so every row is counted once.
    """
    get_table = model.registers.table
    schools, population = model.tables("schools", "population")
    centres = resolve_centre_departments(
        model.registers.centre_records, model.department_keys
    )
    row_count = F.count("*")
    matched_count = F.count("department_id")
    mainstream_count = count_if(is_set(col("mainstream")))
    match_outcomes = {"modelled": matched_count, "unmatched": row_count - matched_count}
    filter_outcomes = {
        "not_mainstream": row_count - mainstream_count,
        "repeat": mainstream_count,
    }
    steps = [
        ("centres", centres, match_outcomes),
        ("schools", get_table("school_rows"), filter_outcomes),
        ("schools", schools, {"repeat": -row_count, **match_outcomes}),
        ("census", get_table("census_rows"), {"not_detail": row_count}),
        ("census", model.census, {"not_detail": -row_count, "merged": row_count}),
        ("census", population, {"merged": -row_count, "modelled": row_count}),
    ]
    step_counts = (
        df.agg(
            lit(source).alias("source"),
            *(count.alias(name) for name, count in outcomes.items())
        ).unpivot("source", list(outcomes), "outcome", "rows")
        for source, df, outcomes in steps
    )
    all_counts = reduce(DataFrame.unionByName, step_counts)
    return all_counts.groupBy("source", "outcome").agg(F.sum("rows").alias("row_count"))


def find_key_violations(model: DerivedModel) -> DataFrame:
    """Return key and referential integrity violations, each with its ``rule`` and offending id."""
    violations = model.compute(
        _school_violations, _department_violations, _centre_violations
    )
    return reduce(DataFrame.unionByName, violations)


def _school_violations(model: DerivedModel) -> DataFrame:
    level_counts = model.school_levels.groupBy("school_id").agg(
        F.count("*").alias("levels")
    )
    schools = (
        model.schools.groupBy("school_id")
        .count()
        .dropna()
        .join(level_counts, "school_id", "left")
    )
    rules = {
        "repeated_school_id": col("count") > 1,
        "school_without_level": isnull("levels"),
    }
    return _collect_violations(schools, "school_id", rules)


def _department_violations(model: DerivedModel) -> DataFrame:
    natural_key = ["province_id", "match_name"]
    key_counts = model.department_keys.groupBy(*natural_key).count()
    with_population = model.places.join(model.head_counts, "department_id", "left")
    departments = lookup_join(with_population, key_counts, natural_key)
    rules = {
        "repeated_place": col("count") > 1,
        "unknown_province": isnull("province"),
        "nameless_department": isnull("department"),
        "no_population": isnull("population"),
    }
    return _collect_violations(departments, "department_id", rules)


def _centre_violations(model: DerivedModel) -> DataFrame:
    email_counts = model.centre_emails.dropna().groupBy("centre_id", "email").count()
    return _collect_violations(
        email_counts, "centre_id", {"repeated_email": col("count") > 1}
    ).distinct()


def _collect_violations(
    df: DataFrame, id_column: str, rules: Mapping[str, Column]
) -> DataFrame:
    violated_rules = array(
        *(when(is_violated, rule) for rule, is_violated in rules.items())
    )
    exploded = df.select(
        explode(violated_rules).alias("rule"), col(id_column).alias("offender_id")
    )
    return exploded.where(isnotnull("rule"))
