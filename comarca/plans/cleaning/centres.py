"""Clean the register of cultural centres."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    elt,
    lit,
    sha2,
    to_json,
    unhex,
)

from comarca.functions.cells import PLACEHOLDERS, mark_missing
from comarca.functions.text import fold_accents
from comarca.operators.joins import lookup_join, remap_values
from comarca.operators.ordering import add_row_ordinal
from comarca.operators.patches import apply_patches, resolve_patch_conflicts
from comarca.sources.schemas import CENTRE_HEADERS, ROW_ID

MODEL_COLUMNS = (
    "province_code",
    "department_code",
    "province",
    "department",
    "centre_name",
    "email_text",
    "capacity",
)


def normalise_missing_cell(column: str) -> Column:
    """Normalise a column's missing values. Patches join on the centre name in this form."""
    # Unlike in the school register, a single space counts as a value here.
    return mark_missing(col(column), ("", *PLACEHOLDERS))


def content_hash(columns: Iterable[str] = CENTRE_HEADERS) -> Column:
    """Hash raw columns to avoid shuffling long notes. All missing values hash the same."""
    normalised_values = array(*(mark_missing(col(column)) for column in columns))
    return unhex(sha2(to_json(normalised_values), 256))


def repair_cells(
    raw_df: DataFrame,
    patches_by_name: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = ROW_ID,
) -> DataFrame:
    """Normalise missing values and patch the name and ``columns``, passing ``keep`` through."""
    target_columns = dict.fromkeys([*columns, "centre_name"])
    normalised_df = raw_df.select(
        *keep,
        *(normalise_missing_cell(column).alias(column) for column in target_columns)
    )
    return apply_patches(normalised_df, "centre_name", patches_by_name)


def standardise_departments(repaired_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Map department names to their census spelling using the centre aliases."""
    folded_df = repaired_df.withColumn("department", fold_accents(col("department")))
    return remap_values(folded_df, "department", aliases_df)


def assign_centre_ids(records_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Replace the row id with ``centre_id``, the position in ``raw_df``; the source has no id."""
    return add_row_ordinal(records_df, "centre_id", raw_df).drop(*ROW_ID)


def list_patched_cells(raw_df: DataFrame, patches_df: DataFrame) -> DataFrame:
    """Return every cell that a patch overwrites, with its old and new values."""
    columns = list(CENTRE_HEADERS)
    resolved_df = resolve_patch_conflicts(
        patches_df, "centre_name", columns
    ).withColumnRenamed("centre_name", "key")
    keyed_df = raw_df.withColumn("key", normalise_missing_cell("centre_name"))
    matched_df = lookup_join(keyed_df, resolved_df, ["key"], "inner")
    old_value = elt(
        array_position(lit(columns), col("field_name")).cast("int"), *columns
    )
    return matched_df.join(
        add_row_ordinal(raw_df.select(*ROW_ID), "centre_id"), list(ROW_ID)
    ).select(
        "centre_id", "field_name", "patch_id", old_value.alias("old_value"), "new_value"
    )
