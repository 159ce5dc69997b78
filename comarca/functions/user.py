"""Helpers for applying user-defined Python functions to columns."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def apply_scalar_udf(
    column: Column, function: Callable[[Any], Any], return_type: str | DataType
) -> Column:
    """Apply a scalar function as an Arrow UDF. Nulls propagate without calling the function."""
    if isinstance(return_type, str):
        return_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def apply(values: pa.Array) -> pa.Array:
        results = [
            None if value is None else function(value) for value in values.to_pylist()
        ]
        return pa.array(results, arrow_type)

    return apply(column)
