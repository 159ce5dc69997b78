"""Small helpers for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, lit, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating it once even if used repeatedly or in a loop."""
    return transform(array(value), func)[0]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division. The result must fit in a 32-bit int, such as an array index."""
    return call_function("div", dividend, lit(divisor)).cast("int")
