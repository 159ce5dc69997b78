"""Graph algorithms whose iteration count is logarithmic in the path length."""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from comarca.operators.joins import lookup_join
from comarca.storage import materialize

# With the default Arrow batch size, a task contracts a million edges at a time.
_BATCHES_PER_CONTRACTION = 100


def resolve_chains(
    edges: DataFrame, scope_cols: Sequence[str], source_col: str, target_col: str
) -> DataFrame:
    """Follow each edge to the ``end`` of its chain and count the ``hops``.

    Each source must have one outgoing edge per scope. Both columns are null for chains that lead
    into a cycle. Uses pointer jumping, so each iteration doubles the distance covered.
    """
    paths = edges.select(
        *scope_cols,
        source_col,
        col(target_col).alias("end"),
        lit(1).cast("bigint").alias("hops"),
        lit(False).alias("ended"),
    )
    num_resolved = 0
    while True:
        successors = paths.select(
            *scope_cols,
            col(source_col).alias("end"),
            struct("end", "hops", "ended").alias("onward"),
        )
        extended = lookup_join(paths, successors, [*scope_cols, "end"]).select(
            *scope_cols,
            source_col,
            coalesce("onward.end", "end").alias("end"),
            (col("hops") + zeroifnull("onward.hops")).alias("hops"),
            coalesce("onward.ended", lit(True)).alias("ended"),
        )
        progress = Observation()
        paths = materialize(
            extended.observe(
                progress, count_if("ended").alias("ended"), count("*").alias("all")
            )
        )
        # A chain has subchains of every shorter length, so if none was resolved, only cycles remain.
        if progress.get["ended"] in (num_resolved, progress.get["all"]):
            result_cols = (
                when(col("ended"), col(name)).alias(name) for name in ("end", "hops")
            )
            return paths.select(*scope_cols, source_col, *result_cols)
        num_resolved = progress.get["ended"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in pairs of bigint ids to its ``root``, the lowest id in its component.

    Roots themselves are omitted. Each task contracts its local edges; the large-star and
    small-star steps of Kiveris et al. (2014) then merge components across partitions.
    """
    parents = edges.toDF("node", "root")
    while True:
        parents = materialize(
            parents.mapInArrow(_contract_edges, "node bigint, root bigint")
        )
        if _is_star_forest(parents):
            return parents
        parents = _small_star(materialize(_large_star(parents)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has a single edge, to a root with no outgoing edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_node", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("is_node").alias("is_node"), count("*").alias("links")
    )
    return degrees.where((col("is_node") == 1) & (col("links") > 1)).isEmpty()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum root of its current root."""
    joined = lookup_join(
        edges, _min_root_per_node(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other roots to the node's minimum root."""
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = lookup_join(edges, _min_root_per_node(edges), ["node"], "inner")
    return joined.select(node.alias("node"), col("lowest").alias("root")).distinct()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace edges with direct edges to the lowest node of each local component."""
    for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
        ids, indexes = np.unique(endpoints, return_inverse=True)
        left, right = np.split(indexes, 2)
        root = np.arange(len(ids))
        while (left != right).any():
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root != root[root]).any():
                root = root[root]
            left, right = root[left], root[right]
        is_non_root = ids != ids[root]
        yield pa.record_batch(
            {"node": ids[is_non_root], "root": ids[root[is_non_root]]}
        )
