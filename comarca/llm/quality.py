"""Score document quality with a byte-level CNN trained on labelled documents."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    concat,
    crc32,
    greatest,
    inline,
    length,
    lit,
    pmod,
    rpad,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from comarca.llm.batches import concat_bytes, iter_sub_batches
from comarca.llm.byte_cnn import (
    CHUNK_BYTES,
    CHUNKS_PER_TEXT,
    PADDING,
    TEXTS_PER_UPDATE,
    ByteCnn,
    predict_probabilities,
    train,
)
from comarca.llm.documents import text_or_empty
from comarca.storage import materialize

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
MIN_QUALITY = 0.3


def is_held_out(column: str = "doc_id") -> Column:
    """Return true for the 20% of ids held out for evaluation. Null ids are never held out."""
    return (crc32(col(column).cast("string").cast("binary")) % 5).eqNullSafe(0)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 8000, updates: int = 600
) -> ByteCnn:
    """Train the model to predict ``labels.quality`` from text alone, excluding held-out ids.

    Uses at most ``max_documents`` labelled rows, sampled by id hash. Each update uses new chunks
    from anywhere in the full texts. Chunks are sampled on the executors, so the driver collects
    32 KB per update regardless of text length. Null labels are ignored and duplicate labels are
    averaged. With no labels, as with an empty table, the model scores every document 0.5.
    """
    targets = (
        labels.where(~is_held_out())
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
    )
    sampled_targets = (
        targets.dropna()
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    train_docs = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_targets), "doc_id")
        .groupBy("doc_id", "target")
        .agg(F.min(_padded_bytes("text")).alias("content"))
    )
    examples = (
        _sample_examples(train_docs, updates * TEXTS_PER_UPDATE)
        .toArrow()
        .sort_by("lot")
    )
    content = concat_bytes(examples["chunks"].combine_chunks())
    inputs = np.frombuffer(content, np.uint8).reshape(-1, CHUNKS_PER_TEXT, CHUNK_BYTES)
    return train(inputs, examples["target"].to_numpy(), updates)


def quality_score(model: ByteCnn, column: str = "text") -> Column:
    """Return the probability that the full text is high quality. Null is scored as empty text."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(predict_probabilities(model, texts))
            for texts in iter_sub_batches(batches)
        )

    return score(_padded_bytes(column))


def drop_low_quality(
    docs: DataFrame, model: ByteCnn, min_quality: float = MIN_QUALITY
) -> DataFrame:
    """Return rows scoring at least ``min_quality``, unchanged. Rows are scored independently."""
    return docs.where(quality_score(model) >= min_quality)


def _sample_examples(docs: DataFrame, num_examples: int) -> DataFrame:
    """Sample the same number of examples from each text, with new ``chunks`` in every epoch."""
    epochs = sequence(lit(1), lit(math.ceil(num_examples / (docs.count() or 1))))

    def build_example(epoch: Column) -> Column:
        num_offsets = length("content") - CHUNK_BYTES + 1
        hashes = (xxhash64("doc_id", epoch, lit(n)) for n in range(CHUNKS_PER_TEXT))
        starts = (
            pmod(chunk_hash, num_offsets).cast("int") + 1 for chunk_hash in hashes
        )
        chunks = concat(*(substring("content", start, CHUNK_BYTES) for start in starts))
        return struct(xxhash64("doc_id", epoch), chunks)

    return docs.select(
        "target", inline(transform(epochs, build_example)).alias("lot", "chunks")
    )


def _padded_bytes(column: str) -> Column:
    content = text_or_empty(column).cast("binary")
    return rpad(content, greatest(length(content), lit(CHUNK_BYTES)), lit(PADDING))
