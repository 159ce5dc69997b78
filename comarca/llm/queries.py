"""Corpus jobs, each of which applies one operator with standard settings to a full table.

When an operator's output is as large as the corpus, the job returns digests instead, so that runs
or implementations can be compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    char_length,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    xxhash64,
    zeroifnull,
)

from comarca.llm import packing, top_k
from comarca.llm.bpe import decode_documents, encode_documents
from comarca.llm.bpe.vocabulary import read_vocabulary
from comarca.llm.centroids import cluster_vectors, to_integer_vectors
from comarca.llm.documents import (
    read_corpus_table,
    text_or_empty,
    resolve_tokenizer_path,
)
from comarca.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from comarca.llm.jaccard import find_near_duplicates
from comarca.llm.lexical import rank_documents
from comarca.llm.lexical.index import build_inverted_index
from comarca.llm.licenses import scan_licenses
from comarca.llm.line_dedup import find_repeated_lines
from comarca.llm.pages import extract_main_text, train_block_labeller
from comarca.llm.quality import (
    MIN_QUALITY,
    is_held_out,
    quality_score,
    train_quality_model,
)
from comarca.llm.sharding import DIMENSIONS, assign_shards, stored_size
from comarca.llm.token_counts import count_tokens, read_word_pieces
from comarca.llm.tokenizing import tokenize_documents

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity of 5-word shingles (threshold 0.75)."""
    return find_near_duplicates(read_corpus_table(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document and classify how restrictive they are."""
    return scan_licenses(read_corpus_table(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and score every document."""
    docs = read_corpus_table(spark, data_dir)
    model = train_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), quality_score(model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE and return digests of both outputs."""
    vocabulary = read_vocabulary(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    encoded = encode_documents(read_corpus_table(spark, data_dir), vocabulary)
    ids_csv = concat_ws(",", col("token_ids").cast("array<string>"))
    return decode_documents(encoded.select("doc_id", "token_ids"), vocabulary).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of a line in an earlier document."""
    return find_repeated_lines(read_corpus_table(spark, data_dir))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for one in ``query_every`` embeddings."""
    vectors = top_k.quantise(read_corpus_table(spark, data_dir, "embeddings"))
    queries = vectors.where(col("vec_id") % query_every == 0)
    return top_k.search(top_k.build_index(vectors), queries, k)


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedy word pieces of each document, to budget a training run."""
    vocabulary = read_word_pieces(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return count_tokens(read_corpus_table(spark, data_dir), vocabulary)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and flag the one to keep."""
    digest = sha2(remove_whitespace(), 256).alias("text_sha256")
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", digest)
    flagged = find_exact_duplicates(docs)
    return flagged.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Partition documents into shards of near-equal byte size by source, language and length.

    Identical texts are co-located unless they exceed a shard's capacity. ``law`` names the metric
    being balanced. ``grown_shard`` is always null: changing the shard count rebuilds the tree, so
    rows have no incremental resharding target.
    """
    checksum = zeroifnull(crc32(col("text").cast("binary")))
    metadata = read_corpus_table(spark, data_dir).select(
        "doc_id",
        *DIMENSIONS,
        stored_size().alias("size"),
        checksum.alias("text_crc32"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    return assign_shards(metadata, shards=shards, together="text_hash").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    tokenized = tokenize_documents(
        read_corpus_table(spark, data_dir), path, END_OF_DOCUMENT_ID
    )
    plan = packing.plan_packing(tokenized, SEQUENCE_TOKENS)
    pieces = packing.split_into_pieces(tokenized, plan).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_pieces_to_sequences(pieces, plan)


def embedding_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 16, rounds: int = 3
) -> DataFrame:
    """Cluster the embeddings with ``rounds`` iterations of k-means, for topic balancing."""
    vectors = to_integer_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    digest = sha2(concat_ws(",", col("centroid").cast("array<string>")), 256)
    clustered = cluster_vectors(vectors, clusters, rounds)
    return clustered.withColumn("centroid_sha256", digest).drop("centroid")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing boilerplate such as menus, ads and comments."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, train_block_labeller(pages))
    return extracted.withColumn("n_chars", char_length("text").cast("bigint"))


def benchmark_matches(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` documents by lexical relevance for each benchmark item."""
    index = build_inverted_index(read_corpus_table(spark, data_dir))
    items = read_corpus_table(spark, data_dir, "benchmark").select("item_id", "text")
    ranked = rank_documents(index, items.toDF("query_id", "text"), k)
    return ranked.withColumnRenamed("query_id", "item_id")
