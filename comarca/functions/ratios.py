"""Column expressions for ratios of counts."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, lit, try_divide, when

_EXACT_INTEGER_TYPE = "decimal(19,0)"


def rate(numerator: Column, denominator: Column, per: int = 1) -> Column:
    """Return the ratio scaled by ``per`` as a double, or null if the denominator is zero."""
    return try_divide(numerator * float(per), denominator)


def format_percent(part: Column, total: Column) -> Column:
    """Format the exact ratio like ``62.50%``, rounded half up; null if the total is zero."""
    basis_points = floor_divide(exact_product(part, lit(20_000)) + total, total * 2)
    percent = (basis_points.cast(_EXACT_INTEGER_TYPE) / 100).cast("decimal(19,2)")
    return when(total != 0, concat(percent.cast("string"), lit("%")))


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts without overflow or rounding."""
    return left.cast(_EXACT_INTEGER_TYPE) * right.cast(_EXACT_INTEGER_TYPE)


def ratio_sort_keys(numerator: Column, denominator: Column) -> list[Column]:
    """Return sort keys that order ratios of counts exactly, avoiding floating-point ties.

    The keys are the integer part and the first 36 decimal places. The denominator must be positive.
    """
    keys = [floor_divide(numerator, denominator)]
    for _ in range(2):
        numerator = exact_product(numerator % denominator, lit(10**18))
        keys.append(floor_divide(numerator, denominator))
    return keys


def floor_divide(numerator: Column, denominator: Column) -> Column:
    """Return the integer quotient of two counts."""
    return call_function("div", numerator, denominator)
