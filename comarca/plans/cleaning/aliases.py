"""Manually maintained alias tables for place names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from comarca.operators.joins import prepare_lookup, remap_values


def get_alias_lookup(aliases: DataFrame, used_for: str) -> DataFrame:
    """Return the aliases matching ``used_for`` as a lookup table."""
    return prepare_lookup(aliases.where(col("used_for") == used_for).drop("used_for"))


def apply_aliases(
    df: DataFrame, column: str, aliases: DataFrame, used_for: str
) -> DataFrame:
    """Remap ``column`` using the aliases matching ``used_for``. Aliases are not applied recursively."""
    return remap_values(df, column, get_alias_lookup(aliases, used_for))
