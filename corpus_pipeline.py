"""Four-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUT

Each stage takes a session, the previous stage's output and the data folder. Its result is written
to Parquet before the next stage starts, so losing an executor only recomputes part of one stage.
The first three stages preserve all input columns. Each row is treated as a separate document, null
text is treated as empty, and empty input produces empty output. Deduplication keeps the first
occurrence of a row. Very long texts are scored, compared and tokenised without truncation, and
then span as many sequences as needed.
"""

import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from comarca.llm.documents import read_corpus_table, resolve_tokenizer_path
from comarca.llm.jaccard import drop_near_duplicates
from comarca.llm.line_dedup import drop_repeated_lines
from comarca.llm.packing import pack_documents
from comarca.llm.quality import drop_low_quality, train_quality_model
from comarca.llm.queries import END_OF_DOCUMENT_ID, PACKING_TOKENIZER, SEQUENCE_TOKENS
from comarca.session import build_session
from comarca.storage import staged


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on ``labels``."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return drop_low_quality(docs, train_quality_model(docs, labels))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents left empty."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ids, each with a position in a 2,048-token sequence."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    chunks = pack_documents(docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS)
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the data folder's ``documents`` table and return the packed chunks."""
    return _run_stages(
        read_corpus_table(spark, sf_dir), [stage for _, stage in STAGES], sf_dir
    )


@staged
def _run_stages(
    docs: DataFrame, stages: Sequence[Callable[..., DataFrame]], sf_dir: str
) -> DataFrame:
    """Run the stages in order, deleting each intermediate result once the next is materialized."""
    *upstream_stages, last_stage = stages
    return last_stage(
        docs.sparkSession,
        _run_stages(docs, upstream_stages, sf_dir) if upstream_stages else docs,
        sf_dir,
    )


if __name__ == "__main__":
    data_dir, out_dir = sys.argv[1:]
    run(build_session(), data_dir).write.parquet(out_dir)
