"""Normalise and tokenise names for search using scalar Python UDFs."""

import unicodedata
from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from comarca.functions.user import apply_scalar_udf
from comarca.sources.schemas import ROW_ID


def compatibility_fold(name: str) -> str:
    """Apply NFKC normalisation and case folding, e.g. ``N`` followed by U+00BA becomes ``no``."""
    return unicodedata.normalize("NFKC", name).casefold()


def letter_runs(name: str) -> list[str]:
    """Tokenise a name into runs of consecutive letters."""
    return ["".join(run) for is_letter, run in groupby(name, str.isalpha) if is_letter]


def add_search_forms(
    df: DataFrame,
    column: str,
    normalise: Callable,
    tokenise: Callable,
    return_types: Sequence[str | DataType],
) -> DataFrame:
    """Compute ``search_name`` and ``words`` for each raw row using the given functions as UDFs."""
    name_type, words_type = return_types
    return (
        df.select(*ROW_ID, column)
        .withColumn("search_name", apply_scalar_udf(col(column), normalise, name_type))
        .withColumn("words", apply_scalar_udf(col("search_name"), tokenise, words_type))
        .drop(column)
    )
