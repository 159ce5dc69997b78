"""Reshape tables from wide to long format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode_outer,
    inline,
    lit,
    struct,
    when,
)


def flags_to_bridge(
    df: DataFrame, id_column: str, flag_ids: Mapping[str, int], name: str
) -> DataFrame:
    """Build a bridge table with one row per id and boolean flag set in any of that id's rows.

    Flags are aggregated before they are exploded, so only one row per id is shuffled.
    """
    active_ids = (
        when(bool_or(flag), flag_id).cast("bigint")
        for flag, flag_id in flag_ids.items()
    )
    return (
        df.groupBy(id_column)
        .agg(array(*active_ids).alias(name))
        .select(id_column, explode_outer(name).alias(name))
        .dropna()
    )


def unpivot_measures(
    df: DataFrame,
    id_columns: Sequence[str],
    label_column: str,
    groups: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Unpivot to one row per input row and group.

    Each group maps output measure names to input columns.
    """
    group_structs = (
        struct(
            lit(group).alias(label_column),
            *(col(source).alias(measure) for measure, source in measures.items()),
        )
        for group, measures in groups.items()
    )
    return df.select(*id_columns, inline(array(*group_structs)))
