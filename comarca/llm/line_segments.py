"""Blocking keys for exhaustive line similarity search: every similar pair shares at least one key.

Lines are split into segments of a few words. An edit affects at most one segment, so with k edits
allowed, at least one of any k + 1 segments appears unchanged in every similar line of equal or
shorter length. The rarest segments are selected (Qin et al., "Efficient Exact Edit Similarity Query
Processing with the Asymmetric Signature Scheme", 2011), which requires counting the n-grams at
every word position in the corpus.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bitwise_not,
    bool_or,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from comarca.llm.expressions import integer_divide
from comarca.llm.linking import posting_entry, prefilter_by_bitmap
from comarca.llm.word_edits import max_allowed_edits, reach
from comarca.storage import materialize

_POSITION_COLUMNS = ["row_id", "number"]

# Every word starts an n-gram, so count them in several passes to limit shuffle data on disk.
_COUNTING_PASSES = 4


def segment_postings(lines: DataFrame, percent: int) -> DataFrame:
    """Build postings from each probe segment to all lines whose word ``hashes`` contain it.

    ``seeks`` is true for lines that selected the segment as one of their probes.
    """
    max_match_size = reach(col("size"), percent)
    match_sizes = sequence("size", max_match_size)
    widths = array_distinct(
        transform(match_sizes, lambda n: _segment_width(n, percent))
    )
    ngrams = _word_ngrams(lines, explode(widths), lit(1))
    probes = materialize(_rarest_segments(lines, _count_repeated_keys(ngrams), percent))
    # Avoid a semi join: Spark would push it below the prefilter and shuffle every n-gram.
    matches = prefilter_by_bitmap(ngrams, probes, "key").join(
        probes.select("key").distinct(), "key"
    )
    start_bounds = F.min("start").alias("first"), F.max("start").alias("last")
    occurrences = (
        matches.withColumn("seeks", lit(False))
        .unionByName(probes.withColumn("seeks", lit(True)))
        .groupBy("key", *_POSITION_COLUMNS, "size")
        .agg(*start_bounds, bool_or("seeks").alias("seeks"))
    )
    extra_fields = {name: col(name) for name in ("first", "last", "seeks")}
    # Prefer the earliest document, as it is most likely to contain the original line.
    priority = bitwise_not("row_id")
    entry = posting_entry(
        struct(*_POSITION_COLUMNS),
        col("size"),
        max_match_size,
        priority,
        **extra_fields
    )
    return materialize(occurrences.select("key", entry))


def may_be_similar(percent: int, one: Column, other: Column) -> Column:
    """Check whether two entries that share a key pass the position filter in either direction."""
    return _passes_position_filter(one, other, percent) | _passes_position_filter(
        other, one, percent
    )


def _segment_width(size: Column, percent: int) -> Column:
    """Return the largest segment width, in words, that yields more segments than allowed edits."""
    return integer_divide(size, max_allowed_edits(size, percent) + 1)


def _word_ngrams(lines: DataFrame, width: Column, step: Column) -> DataFrame:
    """Return the ``start`` and hash ``key`` of each ``width``-word n-gram, with stride ``step``."""
    starts = sequence(lit(0), col("size") - col("width"), step)
    key = xxhash64(F.slice("hashes", col("start") + 1, col("width")))
    exploded = lines.withColumn("width", width).withColumn("start", explode(starts))
    return exploded.select(*_POSITION_COLUMNS, "size", "start", key.alias("key"))


def _count_repeated_keys(ngrams: DataFrame) -> DataFrame:
    """Return the ``count`` of each key that occurs more than once."""
    buckets = (
        ngrams.where(pmod("key", _COUNTING_PASSES) == n)
        for n in range(_COUNTING_PASSES)
    )
    counts = (
        materialize(bucket.groupBy("key").count().where("count > 1"))
        for bucket in buckets
    )
    return reduce(DataFrame.union, counts)


def _rarest_segments(
    lines: DataFrame, key_counts: DataFrame, percent: int
) -> DataFrame:
    """Select each line's k + 1 rarest segments for k allowed edits, keeping only repeated ones."""
    size = col("size")
    width = _segment_width(size, percent)
    segments = _word_ngrams(lines, width, width)
    num_to_skip = integer_divide(size, width) - max_allowed_edits(size, percent) - 1
    frequency_window = Window.partitionBy(*_POSITION_COLUMNS).orderBy(
        desc("count"), "start"
    )
    return (
        prefilter_by_bitmap(segments, key_counts, "key")
        .join(key_counts, "key")
        .withColumn("rank", row_number().over(frequency_window))
        .where(col("rank") > num_to_skip)
        .select(*segments.columns)
    )


def _passes_position_filter(probe: Column, candidate: Column, percent: int) -> Column:
    """Check whether the allowed edits can shift a probe segment to its position in the candidate.

    The candidate must not be longer than the probe line. A shift of n words costs n edits before
    the segment, and the remaining length difference costs edits after it.
    """
    size_diff = probe["size"] - candidate["size"]
    max_edits = max_allowed_edits(probe["size"], percent)
    return (
        probe["seeks"]
        & (size_diff >= 0)
        & (2 * (probe["last"] - candidate["first"]) >= size_diff - max_edits)
        & (2 * (probe["first"] - candidate["last"]) <= size_diff + max_edits)
    )
