"""Exact and near-duplicate line removal across a corpus, using only DataFrame operations.

Lines are tokenized into lowercase words, and exact duplicates are collapsed to their first
occurrence. Each distinct line gets a SimHash fingerprint. Lines that share a fingerprint block are
verified by word-level edit similarity, unless they provably share too few words. Only the first
occurrence in each connected component is kept. The result is applied as a per-document keep mask,
which avoids a skewed join between a very frequent line and all of its copies.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    array_repeat,
    bitwise_not,
    char_length,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from comarca.llm import simhash, word_edits
from comarca.llm.documents import with_row_ids
from comarca.llm.line_segments import may_be_similar, segment_postings
from comarca.llm.linking import find_linked_components, neighbour_groups, posting_entry
from comarca.llm.word_edits import BITMAP_COLUMNS, WORD_PATTERN, tokenize_words
from comarca.operators.bloom import apply_bloom_filter
from comarca.operators.hot_keys import count_hot_keys
from comarca.operators.joins import lookup_join
from comarca.session import with_settings
from comarca.storage import NO_DICTIONARY_OPTIONS, materialize, staged

_LINE_KEY_COLUMNS = ["line_hash", "second_hash", "size"]
_POSITION_COLUMNS = ["row_id", "number"]
_MAX_LINES_PER_ROW = 2**31

# Pivot filtering pays off once a key has this many lines both inside and outside its largest group.
_MIN_LINES_FOR_PIVOT = 8

# Whole-stage codegen fuses the code that builds or compares fingerprints and bitmaps into a method
# too large to JIT-compile. These settings make Spark split it, which is several times faster.
_SHORT_METHOD_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and candidate search settings for near-duplicate lines.

    Two lines are near-duplicates if their edit similarity (1 - word edit distance / word count of
    the longer line) is at least ``percent``. Pairs below this threshold never cause a removal.

    Two lines are compared if they share one of their fingerprint ``blocks``, with no cap on bucket
    size. This misses a few similar pairs, mostly near the threshold; more blocks improve recall.
    An ``exhaustive`` search finds those pairs too, at several times the cost.

    ``radius`` is the maximum Hamming distance over 64 bits sampled from all blocks. Lowering it
    skips pairs that are further apart.
    """

    percent: int = 80
    blocks: int = 12
    radius: int = 64
    exhaustive: bool = False


DEFAULT_SIMILARITY = LineSimilarity()


def find_repeated_lines(
    docs: DataFrame, similarity: LineSimilarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each row's ``doc_id``, zero-based ``removed_lines`` and deduplicated ``text``.

    Text is split on line feeds. Lines without a letter or digit are always kept, so null and empty
    texts are unchanged. Texts and lines are never truncated for comparison. The first occurrence is
    the one with the smallest ``doc_id``, nulls last; of duplicate rows, only one keeps its lines.
    Empty input gives an empty result, and other columns are not read.
    """
    deduplicated = _apply_keep_mask(_with_keep_mask(docs, similarity))
    return deduplicated.select("row.doc_id", "removed_lines", "text")


def drop_repeated_lines(
    docs: DataFrame, similarity: LineSimilarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the documents with duplicate lines removed, as in :func:`find_repeated_lines`.

    Documents that lose all their words are dropped. If ``n_chars`` is present, it is recomputed for
    changed texts. All other columns are preserved.
    """
    is_changed = F.size("removed_lines") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = char_length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_changed, length).otherwise(col("row.n_chars"))
        )
    is_fully_duplicate = isnull("marks") & col("row.text").rlike(
        WORD_PATTERN
    ).eqNullSafe(True)
    deduplicated = _apply_keep_mask(
        _with_keep_mask(docs, similarity).where(~is_fully_duplicate)
    )
    return deduplicated.select(row.alias("row")).select("row.*")


def _with_keep_mask(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    rows = with_row_ids(docs)
    with with_settings(docs.sparkSession, _SHORT_METHOD_SETTINGS):
        keep_masks = _first_occurrences(rows, similarity)
    return rows.join(keep_masks.hint("shuffle_hash"), "row_id", "left")


def _apply_keep_mask(marked: DataFrame) -> DataFrame:
    def null_if_duplicate(line: Column, index: Column) -> Column:
        return when(isnotnull(get("marks", index)) | ~line.rlike(WORD_PATTERN), line)

    removed_indexes = transform("left", lambda line, index: when(line.isNull(), index))
    text = when(F.size("removed_lines") > 0, array_join("left", "\n"))
    return (
        marked.withColumn("left", transform(split("row.text", "\n"), null_if_duplicate))
        .withColumn("removed_lines", coalesce(array_compact(removed_indexes), array()))
        .select("row", "removed_lines", text.otherwise(col("row.text")).alias("text"))
    )


@staged
def _first_occurrences(rows: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return a keep mask (``marks``) for each document that has the first line of any component."""
    lines = _distinct_lines(rows, similarity)
    size = col("size")
    eligible_lines = lines.where(word_edits.reach(size, similarity.percent) > size)
    verify = partial(_verify_candidates, rows, similarity.percent)
    if similarity.exhaustive:
        postings = segment_postings(eligible_lines, similarity.percent)
        duplicates = find_linked_components(
            postings, verify, partial(may_be_similar, similarity.percent)
        )
    else:
        postings = _block_postings(eligible_lines, similarity)
        is_candidate = partial(_is_candidate_pair, similarity)
        exact_check_fns = partial(_with_line_details, rows), partial(
            _are_similar, similarity.percent
        )
        duplicates = neighbour_groups(
            postings, verify, is_candidate, col("entry.bits"), *exact_check_fns
        )
    retained_lines = _line_numbers_excluding(
        lines.select(*_POSITION_COLUMNS), duplicates.select("node.*")
    )
    return retained_lines.select(
        "row_id", _mask_from_line_numbers(col("numbers")).alias("marks")
    )


def _line_numbers_excluding(places: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Collect each row's sorted non-duplicate line ``numbers`` in one shuffle, omitting empty rows."""
    combined = places.unionByName(
        duplicates.withColumnRenamed("number", "later"), allowMissingColumns=True
    )
    line_numbers = sort_array(
        array_except(collect_list("number"), collect_list("later"))
    )
    # Repartition first: a row's lines are scattered across partitions, so map-side aggregation
    # would only build single-element lists.
    aggregated = (
        combined.repartition("row_id")
        .groupBy("row_id")
        .agg(line_numbers.alias("numbers"))
    )
    return aggregated.where(F.size("numbers") > 0)


def _distinct_lines(rows: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the first position, ``copies`` count and search features of each distinct word sequence."""
    lines = (
        _lines(rows)
        .where(octet_length("line") > 0)
        .withColumn("words", tokenize_words(col("line")))
        .withColumn("hashes", transform("words", lambda word: xxhash64(word)))
        .select(
            *_POSITION_COLUMNS,
            "hashes",
            xxhash64("hashes"),
            F.hash("hashes"),
            F.size("hashes")
        )
        .toDF(*_POSITION_COLUMNS, "hashes", *_LINE_KEY_COLUMNS)
    )
    if not similarity.exhaustive:
        lines = lines.withColumn("vocabulary", sort_array(array_distinct("hashes")))
        lines = word_edits.with_word_bitmaps(
            simhash.with_fingerprints(lines, similarity.blocks)
        )
    # Pack the position into one number so min() uses hash aggregation; a struct would force a sort.
    offset = col("row_id").cast("decimal(20, 0)") * _MAX_LINES_PER_ROW
    distinct = lines.groupBy(*lines.drop(*_POSITION_COLUMNS).columns).agg(
        F.min("row_id").alias("row_id"),
        F.min(offset + col("number")).alias("number"),
        count("*").alias("copies"),
    )
    unpacked = distinct.withColumn("number", (col("number") - offset).cast("int"))
    materialized = materialize(
        unpacked.drop("line_hash", "second_hash"), NO_DICTIONARY_OPTIONS
    )
    return materialized.where(col("size") > 0)


def _lines(rows: DataFrame) -> DataFrame:
    return rows.select(
        "row_id", posexplode(split("row.text", "\n")).alias("number", "line")
    )


def _block_postings(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    # Prefer the most frequent line, then the earliest, as it is most likely the group's original.
    priority = struct("copies", bitwise_not("row_id").alias("age"))
    size = col("size")
    bits = simhash.summary_bits(col("fingerprint"), similarity.blocks)
    max_match_size = word_edits.reach(size, similarity.percent)
    bitmaps = {name: col(name) for name in BITMAP_COLUMNS}
    entry = posting_entry(
        struct(*_POSITION_COLUMNS), size, max_match_size, priority, bits=bits, **bitmaps
    )
    entries = lines.select("fingerprint", entry)
    return entries.select(explode(array_distinct("fingerprint")).alias("key"), "entry")


def _is_candidate_pair(
    similarity: LineSimilarity, one: Column, other: Column
) -> Column:
    is_within_radius = (
        simhash.hamming_distance(one["bits"], other["bits"]) <= similarity.radius
    )
    return is_within_radius & word_edits.passes_bitmap_filter(
        one, other, similarity.percent
    )


def _verify_candidates(rows: DataFrame, percent: int, pairs: DataFrame) -> DataFrame:
    """Return the links of candidate pairs that meet the word edit similarity threshold."""
    positions = pairs.select(inline(array("low", "high")))
    lines = materialize(_fetch_lines(rows, positions))
    enriched_pairs = pairs
    for side in ("low", "high"):
        hot_keys = count_hot_keys(pairs, [side], lit(1))
        keyed = enriched_pairs.withColumnRenamed(side, "node")
        joined = lookup_join(keyed, lines, ["node"], hot_keys=hot_keys)
        enriched_pairs = joined.drop("node").withColumnRenamed("words", side)
    word_arrays = split("low", " "), split("high", " ")
    return enriched_pairs.where(word_edits.are_similar(*word_arrays, percent)).select(
        "link"
    )


def _with_line_details(rows: DataFrame, contested: DataFrame) -> DataFrame:
    """Add ``details`` with each line's words and its ``outline``, including the pivot distance.

    A key's pivot is the leader of its largest group.
    """
    symbols = word_edits.encode_words_as_chars(split("words", " ")).alias("symbols")
    lines = materialize(
        _fetch_lines(rows, contested.select("entry.node.*")).select("*", symbols)
    )
    join_condition = col("entry.node") == col("node")
    outline = word_edits.outline(col("entry"), col("symbols"))
    should_use_pivot = (
        least("strays", col("entries") - col("strays")) >= _MIN_LINES_FOR_PIVOT
    )
    largest_groups = (
        contested.where(should_use_pivot).where("group = largest").groupBy("key")
    )
    pivots = largest_groups.agg(F.max("entry").alias("entry")).join(
        lines, join_condition
    )
    outline_with_distance = word_edits.with_pivot_distance(outline, col("pivot"))
    return (
        contested.join(lines, join_condition)
        .join(materialize(pivots.select("key", outline.alias("pivot"))), "key", "left")
        .select(
            *contested.columns,
            struct("words", outline_with_distance.alias("outline")).alias("details")
        )
    )


def _are_similar(percent: int, one: Column, other: Column) -> Column:
    is_candidate = word_edits.passes_pivot_filter(
        one["outline"], other["outline"], percent
    )
    word_arrays = split(one["words"], " "), split(other["words"], " ")
    return is_candidate & word_edits.are_similar(*word_arrays, percent)


def _fetch_lines(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Look up the words of the lines at the given positions, shuffling almost no other text."""
    places = materialize(places.distinct())
    candidate_rows = apply_bloom_filter(rows, places, xxhash64("row_id"))
    matched_lines = lookup_join(
        _lines(candidate_rows), places, _POSITION_COLUMNS, "inner", hot_keys={}
    )
    words = array_join(tokenize_words(col("line")), " ").alias("words")
    return matched_lines.select(struct(*_POSITION_COLUMNS).alias("node"), words)


def _mask_from_line_numbers(line_numbers: Column) -> Column:
    """Build a mask that is true at the sorted line numbers and null elsewhere, for O(1) lookups."""
    gaps = zip_with(
        line_numbers,
        array_prepend(line_numbers, -1),
        lambda curr, prev: curr - prev - 1,
    )

    def build_mask_segment(gap: Column) -> Column:
        return array_append(array_repeat(lit(None).cast("boolean"), gap), True)

    return flatten(transform(array_compact(gaps), build_mask_segment))
