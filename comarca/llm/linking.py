"""Connected components of a similarity join, without enumerating the pairs within a component.

The input is a table of postings: a ``key`` and an ``entry``. Only entries that share a key can be
similar. A million near-duplicates share many keys, so a self-join would produce half a trillion
pairs, nearly all between entries that are already connected. The join therefore runs in passes:

1. For each key, the leader (the highest-priority entry) is paired with all other entries.
2. Each outlier (an entry outside its key's largest component) is paired with all other entries. In
   a crowded key it is first paired with only a sample, which is enough to connect most outliers.
3. The remaining outliers in crowded keys are paired with all other entries.

A pair is skipped only if it is already connected or verified, so the components match those of the
full join exactly. When many dissimilar entries share a key, as with fingerprint keys,
:func:`neighbour_groups` finds the same components without materializing or shuffling the outlier
pairs. Everything is implemented as DataFrame operations on materialized tables.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from comarca.operators.aggregates import has_distinct_values
from comarca.operators.bloom import apply_bloom_filter
from comarca.operators.joins import fan_out_join, fan_out_semi_join, lookup_join
from comarca.session import with_settings
from comarca.sizes import fits_broadcast
from comarca.storage import NO_DICTIONARY_OPTIONS, materialize

# A key is crowded if pairing its outliers with all its entries would exceed this many pairs.
CROWDED_PAIRS = 2000
PROBES_PER_KEY = 8

# A key's outliers are salted into buckets of this size to spread the join across tasks.
STRAYS_PER_SALT = 64

# Bucket sizes for the linear passes: entries per leader, and entries sorted to find neighbours.
ENTRIES_PER_LEADER = 50_000
ENTRIES_PER_SORT_BUCKET = 500
NEIGHBOURS = 6

# Keys up to this size are self-joined directly, without the neighbour pass or tiling.
MAX_SMALL_KEY_ENTRIES = 128

# Maximum size, in words, of the broadcast bitmap that prefilters rows before a selective join.
_BITMAP_WORDS = 1 << 20

# Upper bound on the size of a (node, parent) row, assuming each is one or two numbers.
_PARENT_BYTES = 72

# When nearly every grouping key is unique, Spark's small first-level hash map only adds a miss.
_HIGH_CARDINALITY_SETTINGS = {
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false"
}

_SIZE_FILTER_SQL = "entry.size <= other.reach AND other.size <= entry.reach"


def posting_entry(
    node: Column, size: Column, reach: Column, priority: Column, **extra_fields
) -> Column:
    """Build an ``entry`` struct. Two can link only if each ``size`` is within the other's ``reach``.

    ``priority`` should be highest for a component's likely original. It affects only performance.
    """
    fields = {
        "priority": priority,
        "node": node,
        "size": size,
        "reach": reach,
        **extra_fields,
    }
    return struct(*(value.alias(name) for name, value in fields.items())).alias("entry")


def find_linked_components(
    postings: DataFrame,
    verify_pairs: Callable[[DataFrame], DataFrame],
    candidate_filter: Callable[[Column, Column], Column] = lambda left, right: lit(
        True
    ),
) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the component's smallest node. Roots are omitted.

    ``candidate_filter`` filters pairs of entries within the join. ``verify_pairs`` takes the
    remaining node pairs, as ``low`` and ``high``, and returns the ``link`` column of those that are
    similar. Each pair is verified at most once.
    """
    is_candidate = candidate_filter(col("entry"), col("other"))
    leader_pairs = materialize(_pair_with_leaders(postings))
    seen_pairs = materialize(_candidate_pairs(leader_pairs.where(is_candidate)))
    components = _merge_verified_edges(
        seen_pairs.select("link.*").limit(0), seen_pairs, verify_pairs
    )
    pending = leader_pairs.where(col("entries") > 2)
    for is_crowded in (col("strays") > CROWDED_PAIRS / col("entries"), lit(False)):
        if pending.isEmpty():
            break
        mixed_postings = materialize(
            _multi_component_postings(pending.select("key", "entry"), components)
        )
        paired = _pair_with_outliers(mixed_postings, is_crowded).where(is_candidate)
        new_pairs = _candidate_pairs(paired, ("group", "other_group")).join(
            seen_pairs, ["low", "high"], "anti"
        )
        pairs = materialize(new_pairs)
        components = _merge_verified_edges(components, pairs, verify_pairs)
        seen_pairs = seen_pairs.union(pairs)
        pending = mixed_postings.where(is_crowded)
    return components


def neighbour_groups(
    postings: DataFrame,
    verify_pairs: Callable[[DataFrame], DataFrame],
    candidate_filter: Callable[[Column, Column], Column],
    sort_key: Column,
    add_details: Callable[[DataFrame], DataFrame],
    match_condition: Callable[[Column, Column], Column],
) -> DataFrame:
    """Like :func:`find_linked_components`, but materializes a fixed number of pairs per posting.

    Each entry is first paired with its key's leader. The entries of a large key are then sorted by
    ``sort_key``, which should place similar entries together, and each is paired with the
    neighbours it is not yet connected to. Large keys are split into buckets, hashed differently for
    each key so that the buckets of two keys overlap.

    These passes connect most entries, but are only an optimization. In keys that still span several
    components, each entry is then checked against all entries of the other components with
    ``candidate_filter``. ``add_details`` adds the ``details`` column to the few that have a
    candidate, and ``match_condition`` evaluates all their pairs within the join. It must agree with
    ``verify_pairs``.
    """
    with with_settings(postings.sparkSession, _HIGH_CARDINALITY_SETTINGS):
        shared_keys = materialize(
            postings.groupBy("key").count().where(col("count") > 1)
        )
    hot_keys = materialize(shared_keys.where(col("count") > ENTRIES_PER_LEADER))
    shared_postings = lookup_join(
        apply_bloom_filter(postings, shared_keys, xxhash64("key")), hot_keys, ["key"]
    )
    unbucketed = shared_postings.withColumns(
        {"cell": lit(0), "is_hot": isnotnull("count")}
    )
    bucket_window = Window.partitionBy("key", "cell")
    bucket_stats = {
        "other": F.max("entry").over(bucket_window),
        "count": count("*").over(bucket_window),
    }
    bucketed = _split_into_buckets(unbucketed, ENTRIES_PER_LEADER).withColumns(
        bucket_stats
    )

    is_candidate = expr(_SIZE_FILTER_SQL) & candidate_filter(col("entry"), col("other"))
    is_large = col("is_hot") | (col("count") > MAX_SMALL_KEY_ENTRIES)
    is_follower = expr("entry.node != other.node")
    edge = when(is_follower & is_candidate, _link("entry.node", "other.node"))
    # A small key's leader is paired with all its entries here, so later passes need only the rest.
    entry = when(is_large | (is_follower & (col("count") > 2)), col("entry"))
    output_columns = {"link": edge, "entry": entry}
    filtered = bucketed.withColumns(output_columns).where(
        "entry IS NOT NULL OR link IS NOT NULL"
    )
    leader_pass = materialize(filtered.drop("other"), NO_DICTIONARY_OPTIONS)
    edges = leader_pass.where(isnotnull("link")).select("link").distinct()
    seen_pairs = materialize(
        edges.selectExpr("link.root AS low", "link.node AS high", "link")
    )
    components = _merge_verified_edges(
        seen_pairs.select("link.*").limit(0), seen_pairs, verify_pairs
    )

    pending = leader_pass.where(isnotnull("entry")).drop("link")
    if pending.isEmpty():
        return components
    small = pending.where(~is_large)
    large = pending.where(is_large)
    is_unresolved = (col("group") != col("other_group")) & is_candidate
    unresolved = large.select("key", "entry").limit(0)
    if not large.isEmpty():
        paired = _pair_with_neighbours(large, components, sort_key).where(is_candidate)
        new_pairs = _candidate_pairs(paired, ("group", "other_group")).join(
            seen_pairs, ["low", "high"], "anti"
        )
        components = _merge_verified_edges(
            components, materialize(new_pairs), verify_pairs
        )
        unresolved = _unresolved_in_large_keys(
            _multi_component_postings(large, components), is_unresolved
        )
    unresolved = materialize(
        unresolved.union(
            _unresolved_in_small_keys(
                _with_component_ids(small, components), is_unresolved
            )
        )
    )

    def verify_remaining(remaining: DataFrame) -> DataFrame:
        is_match = is_candidate & match_condition(col("details"), col("other_details"))
        return _cross_component_edges(
            materialize(add_details(_multi_component_postings(remaining, components))),
            is_match,
        )

    return _merge_verified_edges(components, unresolved, verify_remaining)


def all_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Return every pair that :func:`find_linked_components` would verify if it skipped none."""
    paired = fan_out_join(
        postings, postings.withColumnRenamed("entry", "other"), ["key"]
    )
    return materialize(_candidate_pairs(paired.where("entry.node < other.node")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's smallest, given edges from ``node`` to a smaller ``root``.

    Each node takes its smallest neighbour as parent. That edge is then shortcut to the grandparent
    and all other edges move up to the parents, so long chains halve in every iteration (Liu and
    Tarjan, 2019). Most nodes are leaves, connected only to their parent. They are excluded from the
    iterations and inherit their parent's root at the end.
    """
    root, parent = col("root"), col("parent")
    endpoints = when(root == parent, col("node")).otherwise(parent), coalesce(
        "above", root
    )
    nodes = _with_parents(edges)
    leaves = nodes.where("NOT is_unsettled").select("node", parent.alias("root"))
    nodes = nodes.where("is_unsettled")
    if nodes.isEmpty():
        return leaves
    parents = materialize(nodes.select("node", "parent"))
    while True:
        edges = materialize(
            edges.join(parents, "node")
            .join(parents.toDF("root", "above"), "root", "left")
            .where(endpoints[0] != endpoints[1])
            .select(greatest(*endpoints).alias("node"), least(*endpoints).alias("root"))
        )
        nodes = _with_parents(edges)
        num_nodes, num_unconverged = nodes.agg(
            count("*"), count_if("is_unsettled")
        ).first()
        parents = nodes.select("node", "parent")
        # Spark overestimates the size of a few rows in many files and would shuffle them every time.
        if fits_broadcast(edges.sparkSession, num_nodes * _PARENT_BYTES):
            parents = broadcast(parents)
        if not num_unconverged:
            return _update_roots(leaves, parents.toDF("node", "root"))


def prefilter_by_bitmap(
    rows: DataFrame, lookup_df: DataFrame, column: str
) -> DataFrame:
    """Keep rows whose integer ``column`` is in ``lookup_df``, without shuffling ``rows``.

    The result may include false positives.
    """
    word_index = pmod(shiftright(column, 6), lit(_BITMAP_WORDS)).alias("bitmap_word")
    bit_mask = expr(f"shiftleft(1L, int({column} & 63))")
    bitmap = broadcast(
        lookup_df.groupBy(word_index).agg(bit_or(bit_mask).alias("marks"))
    )
    joined = rows.select("*", word_index).join(bitmap, "bitmap_word")
    return joined.where(bit_mask.bitwiseAND(col("marks")) != 0).select(*rows.columns)


def _split_into_buckets(postings: DataFrame, size: int) -> DataFrame:
    """Hash each ``cell`` into buckets of about ``size`` entries, or into one if ``count`` is null."""
    bucket = pmod(xxhash64("key", "cell", "entry.node"), ceil(col("count") / size))
    return postings.withColumn("cell", xxhash64("cell", bucket))


def _merge_verified_edges(
    components: DataFrame,
    pairs: DataFrame,
    verify_pairs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge components along verified edges. These connect roots, so other nodes can be skipped."""
    if pairs.isEmpty() or (edges := materialize(verify_pairs(pairs))).isEmpty():
        return components
    merged = connected_components(edges.select("link.*"))
    return merged if components.isEmpty() else _update_roots(components, merged)


def _with_parents(edges: DataFrame) -> DataFrame:
    """Return nodes with a smaller ``parent``. ``is_unsettled`` flags those with other neighbours."""
    endpoints = edges.selectExpr("stack(2, node, root, root, NULL) AS (node, root)")
    has_other_neighbours = has_distinct_values("root") | (count("root") < count("*"))
    aggregates = F.min("root").alias("parent"), has_other_neighbours.alias(
        "is_unsettled"
    )
    return materialize(
        endpoints.groupBy("node").agg(*aggregates).where(isnotnull("parent"))
    )


def _update_roots(components: DataFrame, merged: DataFrame) -> DataFrame:
    """Remap the components to the new roots in ``merged``, and append the ``merged`` rows."""
    joined = components.join(merged.toDF("root", "above"), "root", "left")
    return materialize(merged.union(joined.select("node", coalesce("above", "root"))))


def _candidate_pairs(
    paired: DataFrame, endpoints: Sequence[str] = ("entry.node", "other.node")
) -> DataFrame:
    """Return the distinct node pairs that pass the size filter, each with its candidate ``link``."""
    node_columns = "entry.node", "other.node"
    return (
        paired.where(_SIZE_FILTER_SQL)
        .groupBy(
            least(*node_columns).alias("low"), greatest(*node_columns).alias("high")
        )
        .agg(any_value(_link(*endpoints)).alias("link"))
    )


def _link(*endpoints: str) -> Column:
    return struct(greatest(*endpoints).alias("node"), least(*endpoints).alias("root"))


def _with_component_ids(postings: DataFrame, components: DataFrame) -> DataFrame:
    # Lead the join key with a hash: Spark sorts by a number much faster than by a struct.
    join_condition = expr("xxhash64(entry.node) = xxhash64(node) AND entry.node = node")
    joined = postings.join(components, join_condition, "left")
    return joined.select(
        *postings.columns, coalesce("root", "entry.node").alias("group")
    )


def _pair_with_neighbours(
    postings: DataFrame, components: DataFrame, sort_key: Column
) -> DataFrame:
    """Pair each entry with its preceding neighbours in the bucket, if their components differ."""
    member = struct(col("entry").alias("other"), col("group").alias("other_group"))
    window = Window.partitionBy("key", "cell").orderBy(sort_key, "entry")
    preceding = (lag("member", offset + 1).over(window) for offset in range(NEIGHBOURS))
    unconnected = F.filter(
        "before", lambda neighbour: neighbour["other_group"] != col("group")
    )
    return (
        _with_component_ids(
            _split_into_buckets(postings, ENTRIES_PER_SORT_BUCKET), components
        )
        .withColumn("member", member)
        .withColumn("before", array(*preceding))
        .select("entry", "group", inline(unconnected))
    )


def _unresolved_in_small_keys(labelled: DataFrame, is_unresolved: Column) -> DataFrame:
    """Return the postings that belong to an unresolved pair within their key."""
    others = labelled.select("key", "entry", "group").toDF(
        "other_key", "other", "other_group"
    )
    return labelled.join(
        others, expr("key = other_key") & is_unresolved, "semi"
    ).select("key", "entry")


def _unresolved_in_large_keys(
    mixed_postings: DataFrame, is_unresolved: Column
) -> DataFrame:
    """Return the outliers in unresolved pairs, and their partners in the key's largest component."""

    def semi_join_partners(postings: DataFrame, partners: DataFrame) -> DataFrame:
        columns = "key", "entry", "group"
        others = partners.select(*columns).toDF("key", "other", "other_group")
        return fan_out_semi_join(
            postings.select(*columns), others, ["key"], is_unresolved
        )

    outliers = materialize(
        semi_join_partners(mixed_postings.where("group != largest"), mixed_postings)
    )
    return outliers.union(
        semi_join_partners(mixed_postings.where("group = largest"), outliers)
    ).drop("group")


def _cross_component_edges(mixed_postings: DataFrame, is_match: Column) -> DataFrame:
    """Return every ``link`` between two components of a key. The join is tiled for large keys."""
    columns = ["key", "entry", "group", "details"]
    outliers = mixed_postings.where("group != largest").select(*columns)
    others = mixed_postings.select(*columns, "largest").withColumnsRenamed(
        {"entry": "other", "group": "other_group", "details": "other_details"}
    )
    is_cross_component = expr("other_group = largest OR group < other_group")
    matches = fan_out_join(outliers, others, ["key"]).where(
        is_cross_component & is_match
    )
    return matches.select(_link("group", "other_group").alias("link")).distinct()


def _pair_with_leaders(postings: DataFrame) -> DataFrame:
    """Pair each key's entries with its leader, dropping those whose size rules out any match."""
    key_stats = postings.groupBy("key").agg(
        count("*").alias("entries"),
        F.max("entry").alias("other"),
        F.min("entry.size").alias("least_size"),
        F.max("entry.reach").alias("most_reach"),
    )
    return (
        postings.join(materialize(key_stats.where(col("entries") > 1)), "key")
        .where("entry.node != other.node")
        .where("entry.reach >= least_size AND entry.size <= most_reach")
        .select("key", "entry", "other", "entries")
    )


def _multi_component_postings(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Return the postings of keys that span several components.

    ``largest`` is the key's largest component, and ``strays`` counts the entries outside it.
    """
    labelled = materialize(
        _with_component_ids(postings.select("key", "entry"), components)
    )
    component_sizes = labelled.groupBy("key", "group").count()
    key_stats = component_sizes.groupBy("key").agg(
        F.sum("count").alias("entries"),
        (F.sum("count") - F.max("count")).alias("strays"),
        F.max(struct("count", "group")).getField("group").alias("largest"),
    )
    return labelled.join(materialize(key_stats.where(col("strays") > 0)), "key")


def _pair_with_outliers(mixed_postings: DataFrame, is_crowded: Column) -> DataFrame:
    """Pair each key's outliers with its entries in other components, using a salted join.

    In a crowded key, the partners are limited to the highest-priority entries plus a small hash
    sample of the outliers, which lets a second large component merge too.
    """
    outliers = mixed_postings.where(col("group") != col("largest"))
    priority_rank = row_number().over(Window.partitionBy("key").orderBy(desc("entry")))
    ranked = mixed_postings.where(is_crowded).withColumn("place", priority_rank)
    uniform_hash = pmod(xxhash64("entry.node"), lit(1 << 40)) / (1 << 40)
    partners = (
        mixed_postings.where(~is_crowded)
        .union(ranked.where(col("place") <= PROBES_PER_KEY).drop("place"))
        .union(
            outliers.where(is_crowded & (uniform_hash * col("strays") < PROBES_PER_KEY))
        )
    )

    num_salts = ceil(col("strays") / STRAYS_PER_SALT)
    salted = outliers.withColumn("salt", pmod(xxhash64("entry.node"), num_salts))
    replicated = partners.select(
        "key",
        explode(sequence(lit(0), num_salts - 1)).alias("salt"),
        col("entry").alias("other"),
        col("group").alias("other_group"),
    )
    return salted.join(replicated, ["key", "salt"]).where(
        col("group") != col("other_group")
    )
