"""Build a document-partitioned inverted index without a shuffle.

Each shard stores its own posting list per term. A term that appears in every document therefore
produces many short lists instead of one too large for a task, and each shard can be searched
independently.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, regexp_extract_all, translate

from comarca.llm.batches import (
    EncodedWords,
    binary_array_from_offsets,
    concat_bytes,
    lengths_to_offsets,
    split_words,
)
from comarca.llm.documents import text_or_empty
from comarca.session import with_settings
from comarca.storage import materialize

# Target bytes of text per shard. A shard may exceed this by one document.
SHARD_BYTES = 16 << 20

# A posting is a shard-local document number and the term frequency in that document.
POSTING_DTYPE = np.dtype([("document", "<u4"), ("count", "<u4")])

_INDEX_SCHEMA = (
    "shard bigint, term string, documents bigint, occurrences bigint, postings binary, "
    "doc_ids array<bigint>"
)
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Byte-level equivalent of extract_terms: lowercase ASCII and map non-alphanumeric ASCII to spaces.
_TERM_TRANSLATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()


def extract_terms(text: Column) -> Column:
    """Tokenize text into runs of letters, digits and non-ASCII characters, lowercasing only A-Z."""
    lowercased = translate(text, ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_TERM_PATTERN), 0)


def build_inverted_index(docs: DataFrame) -> DataFrame:
    """Build an inverted index over the full text of each document. It can be saved and reloaded.

    Each row holds the ``postings`` of one ``term`` in one ``shard``, with its document frequency
    (``documents``) and total term frequency (``occurrences``). Each shard also has a summary row
    with a null term, which aggregates all terms and lists the ``doc_ids`` ascending, nulls last.

    Every input row with at least one term is indexed, even if its ID is null or duplicated. Null
    and empty texts have no terms, and empty input gives an empty index. Other columns are not read.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    one_shard_per_batch = {
        "spark.sql.execution.arrow.maxBytesPerBatch": f"{SHARD_BYTES}b",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "0",
    }
    with with_settings(docs.sparkSession, one_shard_per_batch):
        return materialize(texts.mapInArrow(_build_shard_indexes, _INDEX_SCHEMA))


def extend_index(index: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the rows to append to an existing index to add new documents.

    Existing rows need no update because statistics are summed at query time, so rankings match
    those of a full rebuild. There is no deduplication: an already indexed document counts twice.
    """
    max_shard = index.where(isnull("term")).agg(F.max("shard")).first()[0]
    shard_offset = 0 if max_shard is None else max_shard + 1
    return build_inverted_index(docs).withColumn("shard", col("shard") + shard_offset)


def _build_shard_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
        yield from _build_posting_lists(
            shard, batch["doc_id"], _split_terms(batch["text"])
        )
        pa.default_memory_pool().release_unused()


def _split_terms(texts: pa.Array) -> EncodedWords:
    normalised = bytes(concat_bytes(texts)).translate(_TERM_TRANSLATION_TABLE)
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    return split_words(
        binary_array_from_offsets(normalised, offsets).view(pa.large_string())
    )


def _build_posting_lists(
    shard: int, doc_ids: pa.Array, terms: EncodedWords
) -> Iterator[pa.RecordBatch]:
    doc_lengths = np.diff(terms.offsets)
    sort_order = pc.sort_indices(doc_ids).to_numpy()
    rows = sort_order[doc_lengths[sort_order] > 0]
    if not len(rows):
        return
    doc_numbers = np.zeros(len(doc_lengths), np.int64)
    doc_numbers[rows] = np.arange(len(rows))
    sorted_ids = pa.ListArray.from_arrays([0, len(rows)], doc_ids.take(rows))
    yield _lists(
        shard,
        pa.nulls(1),
        [len(rows)],
        doc_numbers[rows],
        doc_lengths[rows],
        sorted_ids,
    )

    term_doc_keys = np.repeat(doc_numbers, doc_lengths)
    term_doc_keys += terms.indexes * np.int64(len(rows))
    unique_keys, counts = np.unique(term_doc_keys, return_counts=True)
    posting_terms, posting_docs = np.divmod(unique_keys, len(rows))
    null_ids = pa.nulls(len(terms.distinct), sorted_ids.type)
    yield _lists(
        shard,
        terms.distinct,
        np.bincount(posting_terms),
        posting_docs,
        counts,
        null_ids,
    )


def _lists(
    shard: int,
    terms: pa.Array,
    doc_freqs: np.ndarray,
    documents: np.ndarray,
    term_freqs: np.ndarray,
    doc_ids: pa.Array,
) -> pa.RecordBatch:
    postings = np.rec.fromarrays([documents, term_freqs], dtype=POSTING_DTYPE)
    offsets = lengths_to_offsets(doc_freqs)
    return pa.record_batch(
        {
            "shard": np.full(len(terms), shard),
            "term": terms.cast(pa.string()),
            "documents": doc_freqs,
            "occurrences": np.add.reduceat(term_freqs, offsets[:-1], dtype=np.int64),
            "postings": binary_array_from_offsets(
                postings.tobytes(), offsets * POSTING_DTYPE.itemsize
            ).cast(pa.binary()),
            "doc_ids": doc_ids,
        }
    )
