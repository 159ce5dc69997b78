"""Ranked keyword search over a corpus, with exact integer BM25 scores.

Scoring statistics are computed over the whole corpus. Each index shard then finds its local top-k
documents for a block of queries, and only those results are merged. Only the posting lists of the
query terms are shuffled, and there is no limit on the number of queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    isnull,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from comarca.llm.batches import concat_bytes
from comarca.llm.documents import text_or_empty
from comarca.llm.lexical.best_position import ImpactLists, top_k_documents
from comarca.llm.lexical.index import POSTING_DTYPE, extract_terms
from comarca.operators.joins import lookup_join
from comarca.operators.ordering import add_surrogate_key
from comarca.storage import materialize

# A tile pairs one shard with a block of queries containing about this many terms in total.
TERMS_PER_BLOCK = 200_000
TILES_PER_TASK = 16

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: k1 controls term frequency saturation and b length normalization."""

    k1_tenths: int = 12
    b_percent: int = 25

    def weight(self, doc_freq: Column, documents: int) -> Column:
        """Return a term's inverse document frequency (IDF), scaled by 1000."""
        return floor(1000 * log((2.0 * documents + 2) / (2 * doc_freq + 1)))

    def dampings(
        self, doc_lengths: np.ndarray, documents: int, occurrences: int
    ) -> np.ndarray:
        """Return each document's length norm (the term frequency at half impact), times 1000."""
        # In a large corpus the intermediate product overflows 64 bits, though the quotient fits.
        relative_lengths = (
            doc_lengths.astype(object) * self.b_percent * documents // occurrences
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )

    def impacts(self, term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency, in millionths of the term's weight."""
        return 10**9 * term_freqs // (1000 * term_freqs + length_norms)


DEFAULT_BM25 = Bm25Params()


def rank_documents(
    index: DataFrame, queries: DataFrame, k: int = 20, bm25: Bm25Params = DEFAULT_BM25
) -> DataFrame:
    """Return the top ``k`` indexed documents for each integer ``query_id`` and its ``text``.

    The columns are ``query_id``, a 1-based ``rank``, ``doc_id`` and a positive ``score``. A term
    counts once per occurrence in the query. Ties go to the smaller ``doc_id``, nulls last, and
    duplicate rows are ranked separately. Neither queries nor documents are truncated.

    Duplicate query ids are reduced to the one with the maximum text, and a null id is treated like
    any other. A query with no indexed terms returns no rows, as does an empty index or an empty
    query table. Other columns are ignored.
    """
    headers = index.where(isnull("term"))
    sums = (zeroifnull(F.sum(name)) for name in ("documents", "occurrences"))
    num_shards, documents, occurrences = headers.agg(count("*"), *sums).first()
    terms = materialize(_weight_query_terms(index, queries, bm25, documents))
    num_parts = max(num_shards, 1)
    num_blocks = math.ceil(max(terms.count(), 1) / TERMS_PER_BLOCK)

    block_terms = terms.withColumn(
        "block", pmod(xxhash64("query_id"), num_blocks).cast("int")
    )
    block_queries = block_terms.groupBy("block", "query_id").agg(
        collect_list(struct("term", "weight")).alias("terms")
    )
    posting_lists = lookup_join(
        index, block_terms.select("term", "block").distinct(), ["term"], "inner"
    )
    index_rows = posting_lists.unionByName(
        headers.withColumn("block", _explode_partition_ids(num_blocks))
    )
    shard_to_part = add_surrogate_key(
        headers.select("shard"), ["shard"], "part", start=0
    )

    # Tiles are CPU-heavy relative to their size, so don't let Spark size the tasks by bytes.
    num_cores = index.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        num_parts * num_blocks,
        max(4 * num_cores, num_parts * num_blocks // TILES_PER_TASK),
    )

    def group_by_tile(df: DataFrame) -> GroupedData:
        tile_id = (col("part") * num_blocks + col("block")).cast("int")
        tiled = df.withColumn("tile", tile_id).drop("part", "block")
        return tiled.repartitionById(num_tasks, "tile").groupBy("tile")

    search_fn = partial(_search_tile, k, bm25, documents, occurrences)
    matches = (
        group_by_tile(lookup_join(index_rows, shard_to_part, ["shard"], hot_keys={}))
        .cogroup(
            group_by_tile(
                block_queries.withColumn("part", _explode_partition_ids(num_parts))
            )
        )
        .applyInArrow(search_fn, "query_id bigint, doc_id bigint, score bigint")
    )
    window = Window.partitionBy("query_id").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    ranked = matches.select(
        "query_id", row_number().over(window).alias("rank"), "doc_id", "score"
    )
    return ranked.where(col("rank") <= k)


def _weight_query_terms(
    index: DataFrame, queries: DataFrame, bm25: Bm25Params, documents: int
) -> DataFrame:
    """Return each query's distinct indexed terms and their ``weight``, where it is positive."""
    texts = queries.groupBy(col("query_id").cast("bigint")).agg(F.max(text_or_empty()))
    tokens = texts.toDF("query_id", "text").withColumn(
        "term", explode(extract_terms(col("text")))
    )
    term_counts = materialize(tokens.groupBy("query_id", "term").count())
    shard_doc_freqs = lookup_join(
        index.select("term", "documents"), term_counts, ["term"], "semi"
    )
    doc_freqs = shard_doc_freqs.groupBy("term").agg(F.sum("documents").alias("holders"))
    weight = col("count") * bm25.weight(col("holders"), documents)
    weighted = lookup_join(term_counts, doc_freqs, ["term"], "inner").withColumn(
        "weight", weight
    )
    return weighted.where(col("weight") > 0).select("query_id", "term", "weight")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _search_tile(
    k: int,
    bm25: Bm25Params,
    documents: int,
    occurrences: int,
    lists: pa.Table,
    queries: pa.Table,
) -> pa.Table:
    term_rows = lists.filter(pc.field("term").is_valid())
    if not len(term_rows):
        return _MATCH_SCHEMA.empty_table()
    (header,) = lists.filter(pc.field("term").is_null()).to_pylist()
    doc_lengths = np.frombuffer(header["postings"], POSTING_DTYPE)["count"]
    postings = np.frombuffer(
        concat_bytes(term_rows["postings"].combine_chunks()), POSTING_DTYPE
    )
    doc_idx, term_freqs = (
        postings[field].astype(np.int64) for field in POSTING_DTYPE.names
    )
    impacts = bm25.impacts(
        term_freqs, bm25.dampings(doc_lengths, documents, occurrences)[doc_idx]
    )
    impact_lists = ImpactLists(term_rows["documents"].to_numpy(), doc_idx, impacts)
    doc_ids = pa.array(header["doc_ids"], pa.int64())
    matches = _search_shard(k, impact_lists, term_rows["term"], doc_ids, queries)
    return (
        pa.Table.from_batches(matches, _MATCH_SCHEMA)
        .combine_chunks()
        .filter(pc.field("score") > 0)
    )


def _search_shard(
    k: int,
    lists: ImpactLists,
    terms: pa.ChunkedArray,
    doc_ids: pa.Array,
    queries: pa.Table,
) -> Iterator[pa.RecordBatch]:
    query_terms = pc.list_flatten(queries["terms"]).combine_chunks()
    all_term_ids = (
        pc.index_in(query_terms.field("term"), terms)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    end_offsets = np.cumsum(pc.list_value_length(queries["terms"]).to_numpy())
    per_query = (
        np.split(values, end_offsets)
        for values in (all_term_ids, query_terms.field("weight").to_numpy())
    )
    for query_id, term_ids, weights in zip(queries["query_id"], *per_query):
        top_docs, scores = top_k_documents(
            lists, term_ids[term_ids >= 0], weights[term_ids >= 0], k
        )
        columns = [pa.repeat(query_id, len(top_docs)), doc_ids.take(top_docs), scores]
        yield pa.record_batch(columns, _MATCH_SCHEMA)
