"""Jobs that run user-supplied SQL or functions. The defaults serve as usage examples."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from comarca.plans.custom.search import (
    compatibility_fold,
    letter_runs,
    add_search_forms,
)
from comarca.plans.custom.statements import run_statements
from comarca.plans.model.models import DerivedModel
from comarca.sources.tables import read_table

LEVEL_SHARE_STATEMENTS = {
    "offered": """
        SELECT province_id, level_id, province, level,
               sum(offerings) AS offerings, count(*) AS departments
        FROM (
            SELECT department_id, level_id, sum(entries) AS offerings
            FROM (SELECT school_id, department_id, count(*) AS entries FROM schools GROUP BY ALL)
            JOIN school_levels USING (school_id)
            GROUP BY ALL
        )
        JOIN departments USING (department_id)
        JOIN provinces USING (province_id)
        JOIN levels USING (level_id)
        GROUP BY ALL
    """,
    "shares": """
        SELECT *, offerings / sum(offerings) OVER (PARTITION BY province_id) AS share
        FROM offered
    """,
}


def sql_over_model(
    spark: SparkSession,
    data_dir: str,
    statements: Mapping[str, str] = LEVEL_SHARE_STATEMENTS,
) -> DataFrame:
    """Run SQL statements over the model; the default computes each level's share per province.

    ``statements`` maps names to queries, in execution order. Each query may reference the eight
    model tables and any earlier result by name. The last result is returned.
    """
    return run_statements(spark, DerivedModel.from_folder(spark, data_dir), statements)


def apply_user_function(
    spark: SparkSession,
    data_dir: str,
    normalise: Callable = compatibility_fold,
    split: Callable = letter_runs,
    result_types: Sequence[str | DataType] = ("string", "array<string>"),
    column: str = "school_name",
) -> DataFrame:
    """Normalise and tokenise the school names for search using two user-defined functions.

    ``split`` receives the output of ``normalise``; neither is called with a null. Their return
    types are declared in ``result_types``, and ``column`` may be any column of the school register.
    """
    schools_df = read_table(spark, data_dir, "school_rows")
    return add_search_forms(schools_df, column, normalise, split, result_types)
