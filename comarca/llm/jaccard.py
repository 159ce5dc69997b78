"""Near-duplicate detection by Jaccard similarity of word n-grams, using prefix filtering.

Under a global shingle ordering, two sets with enough overlap must share a shingle in their
prefixes. The rarest shingles sort first, so prefixes seldom match by chance. Documents are joined
on their prefix shingles, and candidate pairs go through length, positional and suffix filters
before their overlap is computed (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). There are no false negatives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    size,
    struct,
)

from comarca.llm.batches import SMALL_BATCH_SETTINGS
from comarca.llm.documents import text_or_empty, with_row_ids
from comarca.llm.linking import (
    all_candidate_pairs,
    find_linked_components,
    posting_entry,
    prefilter_by_bitmap,
)
from comarca.llm.shingles import frequency_level, build_shingle_sets
from comarca.session import with_settings
from comarca.storage import materialize, staged

_SUFFIX_FILTER_DEPTH = 3
_EDGE_SCHEMA = "link struct<node: bigint, root: bigint>, similarity double"


def find_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 75
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Each document is a set of shingles of ``words`` words, split on ASCII whitespace and with A-Z
    lowercased. A shorter document is a single shingle; a null, empty or blank one matches nothing.
    Two documents match if their Jaccard similarity is at least ``percent`` percent.
    ``component_id`` is the smallest id in the connected component, and that row is the one kept.
    Null ids sort last, and identical rows are duplicates of each other. Texts are never truncated,
    empty input gives an empty result, and other columns are ignored.
    """
    return _assign_components(with_row_ids(docs), words, percent).drop("row_id")


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 75
) -> DataFrame:
    """Return the input rows that :func:`find_near_duplicates` marks as kept, unchanged."""
    rows = with_row_ids(docs)
    duplicate_ids = materialize(
        _assign_components(rows, words, percent).where(~col("kept")).select("row_id")
    )
    return rows.join(duplicate_ids, "row_id", "anti").select("row.*")


def find_similar_pairs(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Return the matching pairs that :func:`find_near_duplicates` groups into components.

    The columns are ``doc_id``, ``other_id`` and ``similarity``. Among rows with identical shingle
    sets, the first is the representative and the others are paired only with it. Every match
    between distinct sets is returned, so the output is quadratic in the number of near duplicates.
    """
    return _build_similar_pairs(with_row_ids(docs), words, percent)


@staged
def _build_similar_pairs(rows: DataFrame, words: int, percent: int) -> DataFrame:
    _, sets = _sets_with_prefix_lengths(rows, words, percent)
    fully_shared = sets.where("size = size(shared)")
    representatives = materialize(
        fully_shared.groupBy("shared").agg(F.min("row_id").alias("root"))
    )
    duplicates = fully_shared.join(representatives, "shared").where("row_id > root")
    duplicate_edges = materialize(duplicates.select("row_id", "root"))
    postings = _prefix_postings(sets.join(duplicate_edges, "row_id", "anti"), percent)
    edges = _verify_candidates(sets, percent, all_candidate_pairs(postings)).select(
        "link.*", "similarity"
    )

    ids = rows.select("row_id", "row.doc_id")
    return (
        edges.union(duplicate_edges.withColumn("similarity", lit(1.0)))
        .join(ids.toDF("root", "doc_id"), "root")
        .join(ids.toDF("node", "other_id"), "node")
        .select("doc_id", "other_id", "similarity")
    )


@staged
def _assign_components(rows: DataFrame, words: int, percent: int) -> DataFrame:
    sizes, sets = _sets_with_prefix_lengths(rows, words, percent)
    with with_settings(rows.sparkSession, SMALL_BATCH_SETTINGS):
        components = find_linked_components(
            _prefix_postings(sets, percent), partial(_verify_candidates, sets, percent)
        )

    ids = rows.select("row_id", "row.doc_id")
    roots = components.toDF("row_id", "root").join(ids.toDF("root", "root_id"), "root")
    return (
        ids.join(sizes, "row_id")
        .join(roots, "row_id", "left")
        .select(
            "row_id",
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("root_id", "doc_id").alias("component_id"),
            col("root").isNull().alias("kept"),
        )
    )


def _sets_with_prefix_lengths(
    rows: DataFrame, words: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the size of every shingle set, and the candidate sets with their ``prefix`` length."""
    texts = rows.select("row_id", text_or_empty("row.text").alias("text"))
    # A prefix starts with the shingles unique to the document. Count only the shared ones after.
    prefix_length = expr(f"int(size(shared) - (size * {percent:d} + 99) DIV 100 + 1)")
    with with_settings(rows.sparkSession, SMALL_BATCH_SETTINGS):
        sizes, candidate_sets = build_shingle_sets(texts, words, percent)
        return sizes, materialize(candidate_sets.withColumn("prefix", prefix_length))


def _prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Return one posting for each shared shingle in a set's prefix.

    If a shingle is the first that two sets have in common, their overlap cannot exceed the number
    of shingles remaining in either. This positional filter bounds the size of the other set; at
    position 0 it is equivalent to the length filter.
    """
    prefix = F.slice("shared", 1, col("prefix"))
    # The original document in a group has no edits, so its prefix shingles are the most frequent.
    priority = aggregate(
        prefix, lit(0.0), lambda acc, key: acc + frequency_level(key)
    ) / (col("size") - size("shared") + col("prefix"))
    exploded = sets.withColumns({"priority": priority, "count": size("shared")}).select(
        "row_id",
        "size",
        "count",
        "priority",
        posexplode(prefix).alias("position", "key"),
    )
    max_match_size = expr(
        f"(count - position) * {100 + percent:d}L DIV {percent:d} - size"
    )
    entry = posting_entry(col("row_id"), col("size"), max_match_size, col("priority"))
    return exploded.select("key", entry)


def _verify_candidates(sets: DataFrame, percent: int, pairs: DataFrame) -> DataFrame:
    joined = pairs
    for side in ("low", "high"):
        side_sets = sets.select(
            col("row_id").alias(side), struct("*").alias(f"{side}_set")
        )
        joined = joined.join(prefilter_by_bitmap(side_sets, pairs, side), side)
    return joined.selectExpr(
        "link",
        "low_set.size + high_set.size AS total",
        "low_set.prefix",
        "low_set.shared AS first",
        "high_set.shared AS second",
    ).mapInArrow(partial(_filter_by_similarity, percent), _EDGE_SCHEMA)


def _filter_by_similarity(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total_sizes = batch["total"].to_numpy()
        prefix_lengths = batch["prefix"].to_numpy()
        min_overlaps = -(-total_sizes * percent // (100 + percent))
        sets = (
            (keys.values.to_numpy() for keys in batch[side])
            for side in ("first", "second")
        )
        overlaps = np.fromiter(
            map(_suffix_filtered_overlap, *sets, prefix_lengths, min_overlaps), np.int64
        )
        columns = {
            "link": batch["link"],
            "similarity": overlaps / (total_sizes - overlaps),
        }
        yield pa.record_batch(columns).filter(overlaps >= min_overlaps)


def _suffix_filtered_overlap(
    first: np.ndarray, second: np.ndarray, prefix: int, needed: int
) -> int:
    """Return the overlap of two sets, or 0 if the suffix filter proves it is below ``needed``."""
    split_idx = second.searchsorted(first[prefix - 1], "right")
    prefix_overlap = _intersection_size(first[:prefix], second[:split_idx])
    suffixes = (first[prefix:], second[split_idx:])
    if prefix_overlap + overlap_upper_bound(*suffixes, _SUFFIX_FILTER_DEPTH) < needed:
        return 0
    return prefix_overlap + _intersection_size(*suffixes)


def overlap_upper_bound(first: np.ndarray, second: np.ndarray, depth: int) -> int:
    """Return the suffix filter's upper bound on the overlap of two sorted sets.

    Both sets are split recursively at a pivot. On each side, the smaller part bounds the overlap.
    """
    if depth == 0 or not len(first) or not len(second):
        return min(len(first), len(second))
    mid = len(first) // 2
    split_idx = second.searchsorted(first[mid])
    pivot_match = int(split_idx < len(second) and second[split_idx] == first[mid])
    left_bound = overlap_upper_bound(first[:mid], second[:split_idx], depth - 1)
    return (
        left_bound
        + pivot_match
        + overlap_upper_bound(
            first[mid + 1 :], second[split_idx + pivot_match :], depth - 1
        )
    )


def _intersection_size(first: np.ndarray, second: np.ndarray) -> int:
    return len(np.intersect1d(first, second, assume_unique=True))
