"""Manual cell-level corrections.

A patch table contains the key of the rows to update, ``field_name``, ``new_value`` and
``patch_id``. If several patches target the same cell, the highest ``patch_id`` takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, when

from comarca.operators.joins import prepare_lookup, lookup_join


def resolve_patch_conflicts(
    patches: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Return the patch with the highest ``patch_id`` for each key and each of ``fields``."""
    return (
        patches.where(col("field_name").isin(*fields))
        .groupBy(key, "field_name")
        .agg(
            F.max("patch_id").alias("patch_id"),
            max_by("new_value", "patch_id").alias("new_value"),
        )
    )


def pivot_patches_by_key(
    patches: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Pivot patches to one row per key, in the format :func:`apply_patches` expects."""
    field_name = col("field_name")
    patch_id = col("patch_id")
    new_values = (
        max_by("new_value", when(field_name == field, patch_id)).alias(f"_new_{field}")
        for field in fields
    )
    return prepare_lookup(
        patches.where(field_name.isin(*fields)).groupBy(key).agg(*new_values)
    )


def apply_patches(df: DataFrame, key: str, patches_by_key: DataFrame) -> DataFrame:
    """Overwrite patched fields in every row with a matching key. The key itself may be patched."""
    fields = [
        field for field in df.columns if f"_new_{field}" in patches_by_key.columns
    ]
    return (
        lookup_join(df, patches_by_key, [key])
        .withColumns({field: coalesce(f"_new_{field}", field) for field in fields})
        .select(*df.columns)
    )


def patch_rows(
    df: DataFrame, key: str, patches: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Pivot the patches for ``fields`` and apply them to ``df``."""
    return apply_patches(df, key, pivot_patches_by_key(patches, key, fields))
