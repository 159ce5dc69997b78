"""Helpers for creating, reading and comparing DataFrames in tests."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from comarca.operators import apportion, hot_keys, joins, ordering, spatial
from comarca.sources.schemas import TABLE_SCHEMAS
from comarca.sources.tables import create_literal_df
from comarca.sql_specs import build_spec_sql
from tests.support.files import make_arrow_table
from tests.support.plans import only_scalable_plans


@contextmanager
def as_if_huge(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield a session that simulates large-scale execution on small inputs.

    Automatic broadcast joins and partition coalescing are disabled, and operator chunk sizes are
    tiny. The session time zone is far from UTC, and every executed plan must be scalable.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 4)
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    with pytest.MonkeyPatch.context() as patch, only_scalable_plans():
        patch.setattr(hot_keys, "ROWS_PER_SALT", 10)
        patch.setattr(ordering, "FILE_BLOCK_ROWS", 4)
        patch.setattr(joins, "ROWS_PER_TILE_SIDE", 3)
        patch.setattr(spatial, "BOX_FAN_OUT", 4)
        patch.setattr(apportion, "BIDS_PER_CHUNK", 3)
        yield session


def make_input_df(
    spark: SparkSession, name: str, records: Iterable[Mapping] = ()
) -> DataFrame:
    """Create a DataFrame with the named input table's schema; missing fields are null."""
    return spark.createDataFrame(make_arrow_table(name, records))


def evaluate_column_function(
    spark: SparkSession, function: Callable[[Column], Column], values: Iterable
) -> list:
    """Apply a column function to each input string and collect the results."""
    df = create_literal_df(spark, [(text,) for text in values], "text string")
    return [value for (value,) in df.select(function(col("text"))).collect()]


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries, with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def read_input_records(data_dir: str, name: str) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql_spec(name: str, data_dir: str) -> list[dict]:
    """Run the named SQL spec in DuckDB against a data directory and return its rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.execute(build_spec_sql(name))
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_same_records(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to nine digits."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} are not {list(expected_row)}"
        assert all(
            map(_values_equal, actual_row.values(), expected_row.values())
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_equal(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs


def _sort_key(record: Mapping) -> list:
    return [
        (v is None, round(v, 6) if isinstance(v, float) else v) for v in record.values()
    ]
