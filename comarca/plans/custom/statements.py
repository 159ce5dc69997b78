"""Run a sequence of SQL statements against named DataFrames."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from comarca.plans.model.models import MODEL_SCHEMAS, Model


def run_sql_on_dataframes(
    spark: SparkSession, text: str, /, **dfs: DataFrame
) -> DataFrame:
    """Run a query with each DataFrame exposed as a CTE, leaving session views unchanged."""
    if not dfs:
        return spark.sql(text)
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{t{i}}})" for i, name in enumerate(dfs)
    )
    query = text.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    bindings = {f"t{i}": df for i, df in enumerate(dfs.values())}
    return spark.sql(f"WITH {ctes} (\n{query}\n)", **bindings)


def run_statements(
    spark: SparkSession, model: Model, statements: Mapping[str, str]
) -> DataFrame:
    """Run named queries in order and return the result of the last one.

    Each query can reference model tables and earlier results by name. The queries compose into a
    single plan, and tables that no statement references are not built.
    """
    if not statements:
        raise ValueError("There is no statement to run.")
    results: dict[str, DataFrame] = {}
    for name, text in statements.items():
        tokens = set(re.findall(r"\w+", text.lower()))
        referenced_tables = [table for table in MODEL_SCHEMAS if table in tokens]
        tables = dict(zip(referenced_tables, model.tables(*referenced_tables)))
        results[name] = run_sql_on_dataframes(spark, text, **(tables | results))
    return results[name]
