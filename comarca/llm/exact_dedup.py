"""Collision-free exact deduplication of texts using block ids.

Texts are split into fixed-size blocks, and sorting assigns equal blocks the same integer id (the
``name`` column). Adjacent ids are then paired and assigned new ids in the same way, until each text
has a single id (Karp, Miller and Rosenberg, 1972). Hashes are used only for partitioning, so a
collision can never merge two texts. The text is shuffled once, in rows of bounded size, and each
later pass halves the row count.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    char_length,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    first,
    greatest,
    length,
    lit,
    pmod,
    posexplode,
    replace,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from comarca.llm.documents import with_row_ids
from comarca.storage import materialize, staged

BLOCK_BYTES = 4096

# Sample one in this many documents to detect hot values that would cause skew. They get their ids
# from a broadcast lookup table of bounded size. This affects the plan, never the result.
SKEW_SAMPLE_DIVISOR = 64
MAX_HOT_VALUES = 2000

# Number of hash buckets that values are sorted within. It exceeds the task count of any job.
_NUM_BUCKETS = 1 << 22


def remove_whitespace(column: str = "text") -> Column:
    """Normalize text for comparison: treat null as empty and remove all ASCII whitespace."""
    text = coalesce(col(column).cast("string"), lit(""))
    return reduce(lambda acc, char: replace(acc, lit(char)), " \t\n\v\f\r", text)


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return every row without ``text``, adding ``keep_id``, ``group_size`` and ``kept``.

    Texts are duplicates if they differ only in ASCII whitespace, so null, empty and blank texts
    form one group. Exactly one row per group is kept: the one with the most code points, then the
    smallest ``doc_id``, nulls last. Identical rows are all counted, and at most one is kept. Input
    columns with the same names as the added columns are overwritten. Very long texts need more
    passes, and empty input gives an empty result.
    """
    marked = _mark_duplicates(with_row_ids(docs), block_bytes)
    result_cols = ["keep_id", "group_size", "kept"]
    without_conflicts = marked.withColumn("row", col("row").dropFields(*result_cols))
    return without_conflicts.select("row.*", *result_cols)


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the input rows that :func:`find_exact_duplicates` marks as kept, unchanged."""
    rows = with_row_ids(docs)
    duplicate_ids = (
        _mark_duplicates(rows, block_bytes).where(~col("kept")).select("row_id")
    )
    return rows.join(duplicate_ids, "row_id", "anti").select("row.*")


@staged
def _mark_duplicates(rows: DataFrame, block_bytes: int) -> DataFrame:
    dedup_keys = ["blocks", "name"]
    text_ids = _assign_text_ids(rows, block_bytes).select(
        "row_id", *dedup_keys, "facts.*"
    )
    sort_key = struct(-col("characters"), "row_id", "row.doc_id")
    groups = text_ids.groupBy(*dedup_keys).agg(
        F.min(sort_key).alias("best"), count("*").alias("rows")
    )
    return text_ids.join(materialize(groups), dedup_keys).select(
        "row_id",
        "row",
        col("best.doc_id").alias("keep_id"),
        col("rows").alias("group_size"),
        (col("row_id") == col("best.row_id")).alias("kept"),
    )


def _assign_text_ids(rows: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per text. Texts are equal if and only if ``blocks`` and ``name`` match."""
    is_sampled = pmod(xxhash64("row_id"), lit(SKEW_SAMPLE_DIVISOR)) == 0
    level = _assign_value_ids(
        _split_into_blocks(rows, block_bytes),
        _split_into_blocks(rows.where(is_sampled), block_bytes),
    )
    max_blocks = level.agg(F.max("blocks")).first()[0] or 1
    finished = level.where(col("blocks") == 1)
    blocks_per_id = 1
    while blocks_per_id < max_blocks:
        pending = level.where(col("blocks") > blocks_per_id)
        level = _assign_value_ids(
            _pair_adjacent_ids(pending), _pair_adjacent_ids(pending.where(is_sampled))
        )
        blocks_per_id *= 2
        finished = finished.union(level.where(col("blocks") <= blocks_per_id))
    return finished


def _split_into_blocks(rows: DataFrame, block_bytes: int) -> DataFrame:
    """Split texts into blocks. The first holds ``facts``, the metadata for choosing a survivor."""
    metadata = struct(
        zeroifnull(char_length("row.text")).alias("characters"),
        col("row").dropFields("text").alias("row"),
    )
    content = remove_whitespace("row.text").cast("binary")
    texts = rows.select("row_id", metadata.alias("facts"), content.alias("content"))
    num_blocks = greatest(ceil(length("content") / block_bytes).cast("int"), lit(1))
    return texts.withColumn(
        "position", explode(sequence(lit(0), num_blocks - 1))
    ).select(
        "row_id",
        num_blocks.alias("blocks"),
        "position",
        when(col("position") == 0, col("facts")).alias("facts"),
        substring("content", col("position") * block_bytes + 1, block_bytes).alias(
            "value"
        ),
    )


def _pair_adjacent_ids(level: DataFrame) -> DataFrame:
    """Pair adjacent ids. A trailing unpaired id is padded with 0, which is never a valid id."""
    pair_ids = (
        F.max(when(col("position") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    position = shiftright("position", 1).alias("position")
    return level.groupBy("row_id", "blocks", position).agg(
        first("facts", ignorenulls=True).alias("facts"),
        array(*map(zeroifnull, pair_ids)).alias("value"),
    )


def _assign_value_ids(items: DataFrame, sample: DataFrame) -> DataFrame:
    """Replace each ``value`` with an id (``name``) built from its bucket and its rank within it."""
    frequent_values = sample.groupBy("value").count().where(col("count") > 2)
    hot_values = (
        frequent_values.orderBy(desc("count"), "value")
        .limit(MAX_HOT_VALUES)
        .agg(sort_array(collect_list("value")).alias("values"))
        .select(posexplode("values").alias("hot_rank", "value"))
    )
    is_hot = col("hot_rank").isNotNull()
    bucket_hash = when(is_hot, xxhash64("row_id", "position")).otherwise(
        xxhash64("value")
    )
    bucketed = items.join(broadcast(hot_values), "value", "left").withColumns(
        {
            "lot": pmod(bucket_hash, lit(_NUM_BUCKETS)),
            "value": when(~is_hot, col("value")),
        }
    )
    rank = dense_rank().over(Window.partitionBy("lot").orderBy("value")).cast("bigint")
    value_id = coalesce(-1 - col("hot_rank"), rank * _NUM_BUCKETS + col("lot"))
    return materialize(
        bucketed.select("row_id", "blocks", "position", "facts", value_id.alias("name"))
    )
