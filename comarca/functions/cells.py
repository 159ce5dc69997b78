"""Parsers for the string cells of the raw tables. None of them raise on malformed values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import octet_length, substring_index, when

from comarca.conventions import NO_DATA

# Representations of a missing value in the source registers.
BLANKS = ("", " ")
PLACEHOLDERS = ("0", "-", NO_DATA)

_NUMBER_PATTERN = r"\A *-?[0-9]{1,15}(?:\.[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *-?[0-9]{1,15}(?:\.0+)? *\z"
_POSITIVE_INTEGER_PATTERN = r"\A *(?=0*[1-9])[0-9]{1,15}(?:\.0+)? *\z"
_ONE = r"\A *0{0,14}1(?:\.0+)? *\z"


def blank_to_null(cell: Column) -> Column:
    """Convert an empty string or a single space to null. Values are not trimmed."""
    return when(~cell.isin(*BLANKS), cell)


def missing_to_null(cell: Column) -> Column:
    """Convert blanks and placeholders to null."""
    return when(~cell.isin(*BLANKS, *PLACEHOLDERS), cell)


def mark_missing(
    cell: Column, tokens: Sequence[str] = BLANKS + PLACEHOLDERS, marker: str = NO_DATA
) -> Column:
    """Replace nulls and any value in ``tokens`` with ``marker``."""
    return when(~cell.isin(*tokens), cell).otherwise(marker)


def as_number(cell: Column) -> Column:
    """Parse a plain decimal such as ``-12.5`` as a double; return null otherwise."""
    return when(cell.rlike(_NUMBER_PATTERN), cell.try_cast("double"))


def as_integer(cell: Column) -> Column:
    """Parse an integer, including forms like ``06`` and ``150.0``; return null otherwise."""
    return when(cell.rlike(_INTEGER_PATTERN), _integer_part(cell))


def as_positive_integer(cell: Column) -> Column:
    """Parse a positive integer, such as an id; return null otherwise."""
    return when(cell.rlike(_POSITIVE_INTEGER_PATTERN), _integer_part(cell))


def as_rounded_integer(cell: Column) -> Column:
    """Round a numeric string half away from zero using its decimal digits; null if invalid."""
    carry = when(~cell.rlike(r"\.[5-9]"), 0).when(cell.contains("-"), -1).otherwise(1)
    return when(cell.rlike(_NUMBER_PATTERN), _integer_part(cell) + carry)


def is_set(flag: Column) -> Column:
    """Return whether a flag cell holds the integer 1. The result is never null."""
    # Fast path: nearly all flags are at most one character long and can skip the regex.
    return when(octet_length(flag) > 1, flag.rlike(_ONE)).otherwise(
        flag.eqNullSafe("1")
    )


def _integer_part(number: Column) -> Column:
    return substring_index(number, ".", 1).try_cast("bigint")
