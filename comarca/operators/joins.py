"""Lookup joins that handle tables of any size and skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from comarca.operators.bloom import apply_bloom_filter
from comarca.operators.hot_keys import (
    HotKeys,
    count_hot_keys,
    key_hash,
    materialize_with_hot_keys,
)
from comarca.sizes import has_shuffle, is_small, is_plain_scan
from comarca.sources.tables import create_literal_df
from comarca.storage import materialize_if_shuffled, materialize

# In a many-to-many join, a task pairs about this many rows from each side at a time.
ROWS_PER_TILE_SIDE = 256

# A semi join emits no pairs, so it can use larger tiles and replicate fewer rows.
_SEMI_TILE_SCALE = 8


def prepare_lookup(table: DataFrame) -> DataFrame:
    """Prepare a table for repeated lookups, materializing it unless it is small or a plain scan.

    Spark greatly overestimates the size of derived tables; materializing gives the actual size.
    """
    return table if is_small(table) or is_plain_scan(table) else materialize(table)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` on columns with the same names. Null keys never match.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. If the table can have many rows per key,
    use :func:`fan_out_join`.

    The table is broadcast if its size is within the session's broadcast threshold. Otherwise both
    sides are shuffled, with inner and semi joins first pruning ``rows`` using a Bloom filter.
    The hot keys of ``rows`` are salted. Unless ``hot_keys`` supplies them from an earlier write,
    they are estimated while materializing the rows, or counted on the key columns of a plain scan.
    """
    on = list(on)
    if how in ("semi", "anti") and not is_small(table):
        table = table.select(*on).distinct()
    table = prepare_lookup(table)
    if is_small(table):
        return rows.join(broadcast(table), on, how)
    if how in ("inner", "semi"):
        rows = apply_bloom_filter(rows, table, key_hash(rows, on))
    if hot_keys is None and has_shuffle(rows):
        rows, hot_keys = materialize_with_hot_keys(rows, on)
    elif hot_keys is None:
        hot_keys = count_hot_keys(rows, on, lit(1))
    return (
        _salted_join(rows, table, on, how, hot_keys)
        if hot_keys
        else rows.join(table, on, how)
    )


def resolve_on_distinct_values(
    rows: DataFrame, columns: Sequence[str], resolve: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a chain of lookups to the distinct values of ``columns``, then join back once.

    ``resolve`` may modify those columns and add new ones, but must pass all others through.
    """
    raw_key = struct(*columns).alias("_raw")
    counts = materialize(rows.groupBy(*columns).count()).select("*", raw_key)
    keyed = rows.select("*", raw_key).drop(*columns)
    hot_keys = count_hot_keys(counts, ["_raw"], col("count"))
    joined = lookup_join(
        keyed, resolve(counts.drop("count")), ["_raw"], hot_keys=hot_keys
    )
    return joined.select(*dict.fromkeys([*rows.columns, *joined.columns])).drop("_raw")


def fan_out_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join in which a single key may produce a very large output.

    Each key's pairs are split into tiles, so tasks are balanced by output rather than input size.
    Neither side may contain duplicate rows. Both sides are read twice.
    """
    left, right, join_keys = _tile_join_inputs(left, right, on, ROWS_PER_TILE_SIDE)
    return left.join(right, join_keys).drop(*join_keys[len(on) :])


def fan_out_semi_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], condition: Column
) -> DataFrame:
    """Return the distinct left rows with a :func:`fan_out_join` match that meets ``condition``."""
    left_tiled, right_tiled, join_keys = _tile_join_inputs(
        left, right, on, ROWS_PER_TILE_SIDE * _SEMI_TILE_SCALE
    )
    renamed = right_tiled.withColumnsRenamed(
        {name: f"_right_{name}" for name in join_keys}
    )
    key_conditions = [col(name) == col(f"_right_{name}") for name in join_keys]
    return (
        left_tiled.join(renamed, [*key_conditions, condition], "semi")
        .select(*left.columns)
        .distinct()
    )


def lookup_dimension_id(
    rows: DataFrame,
    dimension: DataFrame,
    natural_key: Sequence[str],
    id_column: str,
    pick: Callable[[str], Column] = F.min,
) -> DataFrame:
    """Add the dimension id by natural key, or null if unmatched. ``pick`` resolves duplicates."""
    ids = dimension.groupBy(*natural_key).agg(pick(id_column).alias(id_column))
    return lookup_join(rows, ids, natural_key)


def remap_values(rows: DataFrame, column: str, aliases: DataFrame) -> DataFrame:
    """Replace values matching a ``spelling`` in ``aliases`` with its ``replacement``, only once."""
    keyed = rows.select(col(column).alias("spelling"), "*")
    remapped = lookup_join(keyed, aliases, ["spelling"])
    return remapped.withColumn(column, coalesce("replacement", column)).select(
        *rows.columns
    )


def join_totals(dimension: DataFrame, key: str, *totals: DataFrame) -> DataFrame:
    """Left join measures that are already aggregated per ``key``, filling missing values with 0.

    Aggregating each fact table before the join prevents fan-out between them.
    """
    for table in totals:
        dimension = dimension.join(table, key, "left")
    return dimension.fillna(
        0, [name for table in totals for name in table.columns if name != key]
    )


def _tile_join_inputs(
    left: DataFrame, right: DataFrame, on: Sequence[str], width: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Split large keys into tiles and return both sides along with the join keys to use."""
    left = materialize_if_shuffled(left)
    right = materialize_if_shuffled(right)
    tagged_keys = left.select(*on, lit(True).alias("_is_left")).union(
        right.select(*on, lit(False))
    )
    grid_sizes = materialize(
        tagged_keys.groupBy(*on)
        .agg(
            ceil(count_if("_is_left") / width).alias("_rows"),
            ceil(count_if(~col("_is_left")) / width).alias("_columns"),
        )
        .where(col("_rows") * col("_columns") > 1)
    )
    if grid_sizes.isEmpty():
        return left, right, list(on)

    join_keys = [*on, "_row", "_column"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_tiles(side: DataFrame, bucket_axis: str, replica_axis: str) -> DataFrame:
        num_buckets, num_replicas = (
            coalesce(f"{axis}s", lit(1)) for axis in (bucket_axis, replica_axis)
        )
        tiled = lookup_join(side, grid_sizes, on).select(
            *side.columns,
            pmod(xxhash64(*side.columns), num_buckets).alias(bucket_axis),
            explode(sequence(lit(0), num_replicas - 1)).alias(replica_axis),
        )
        return tiled.repartition(num_partitions, *join_keys)

    return (
        assign_tiles(left, "_row", "_column"),
        assign_tiles(right, "_column", "_row"),
        join_keys,
    )


def _salted_join(
    rows: DataFrame, table: DataFrame, on: list[str], how: str, hot_keys: HotKeys
) -> DataFrame:
    """Run a shuffle join that salts each hot key of ``rows`` in proportion to its row count."""
    hot_keys_df = create_literal_df(
        rows.sparkSession, list(hot_keys.items()), "_hash bigint, _salts bigint"
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        hashed = side.withColumn("_hash", key_hash(rows, on))
        joined = hashed.join(broadcast(hot_keys_df), "_hash", "left")
        return joined.withColumn("_salt", salt).drop("_hash", "_salts")

    num_salts = coalesce("_salts", lit(1))
    # Salting by input partition also spreads duplicate rows, and is stable across task retries.
    salted_rows = add_salt(rows, spark_partition_id() % num_salts)
    replicated_table = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(replicated_table, [*on, "_salt"], how).drop("_salt")
