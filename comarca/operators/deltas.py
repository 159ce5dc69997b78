"""Compute and apply changes to tables that have no primary key and may contain duplicate rows.

A delta is a table of distinct rows whose ``copies`` column is the number of copies inserted or, if
negative, deleted. Rows are compared on all columns with null-safe equality.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, lit, struct

from comarca.operators.bloom import split_by_bloom_filter
from comarca.operators.hot_keys import key_hash
from comarca.operators.joins import prepare_lookup, lookup_join
from comarca.sizes import is_small


def compute_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the delta that transforms ``before`` into ``after``."""
    return merge_deltas(
        _with_multiplicity(before, -1).unionByName(_with_multiplicity(after, 1))
    )


def merge_deltas(deltas: DataFrame) -> DataFrame:
    """Collapse a union of deltas into a single net delta."""
    net_df = deltas.groupBy(*deltas.drop("copies").columns).agg(
        F.sum("copies").alias("copies")
    )
    return net_df.where(col("copies") != 0)


def apply_deltas(df: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply deltas to a table, shuffling little more than the affected rows.

    Large deltas select the affected rows with a Bloom filter. False positives are counted and
    emitted unchanged, so no exact join is needed afterwards.
    """
    row_struct = struct(*df.columns).alias("row")
    existing = df.select(row_struct)
    changes = prepare_lookup(deltas.select(row_struct, "copies"))
    if is_small(changes):
        affected = lookup_join(existing, changes, ["row"], "semi")
        unaffected = lookup_join(existing, changes, ["row"], "anti")
    else:
        affected, unaffected = split_by_bloom_filter(
            existing, changes, key_hash(existing, ["row"])
        )
    net_counts = merge_deltas(_with_multiplicity(affected, 1).unionByName(changes))
    exploded = net_counts.select(
        explode(array_repeat("row", col("copies").cast("int")))
    )
    return unaffected.union(exploded).select("row.*")


def _with_multiplicity(df: DataFrame, multiplicity: int) -> DataFrame:
    return df.withColumn("copies", lit(multiplicity).cast("bigint"))
