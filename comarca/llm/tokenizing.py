"""Encode text with the ``tokenizers`` library into the flat binary token IDs used for training."""

import math
import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    length,
    lit,
    monotonically_increasing_id,
)
from tokenizers import Tokenizer

from comarca.llm.batches import (
    SMALL_BATCH_SETTINGS,
    binary_array_from_offsets,
    concat_bytes,
    lengths_to_offsets,
    iter_sub_batches,
    split_words,
)
from comarca.llm.documents import text_or_empty
from comarca.session import with_settings
from comarca.sizes import estimate_size_bytes
from comarca.storage import materialize

ID_BYTES = 4

# Each task caches token IDs per word, up to this size. The cache only pays off if the task reads
# enough data, so small partitions are coalesced as long as every core stays busy.
MEMORY_BYTES = 24 << 20
TASK_BYTES = 128 << 20

_TEXTS_PER_CALL = 512

# Latin letters, excluding the dotted capital I, which lowercases to a letter plus a combining mark.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180)))).replace("İ", "")
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_PUNCTUATION}]?$"


def token_id_to_bytes(token_id: int) -> bytes:
    """Serialize a token ID as an unsigned 32-bit little-endian integer."""
    return token_id.to_bytes(ID_BYTES, "little")


def tokenize_documents(
    docs_df: DataFrame, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Materialize each row's ``doc_id`` and the token ``ids`` of its full text plus ``end_id``.

    ``doc_tokens`` is the token count (1 for null or empty text), and ``serial`` uniquely identifies
    each stored row. No other special tokens are added, and truncation and padding are disabled.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    @arrow_udf("binary")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Each Spark task gets one core, so the library's own threads would only add contention.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        word_encoder = _WordLevelEncoder(tokenizer)
        encode = (
            word_encoder.encode
            if word_encoder.is_faithful()
            else partial(_encode_texts, tokenizer)
        )
        return map(encode, iter_sub_batches(batches))

    num_cores = docs_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        max(num_cores, math.ceil(estimate_size_bytes(docs_df) / TASK_BYTES)), 2**31 - 1
    )
    ids = concat(tokenize(text_or_empty()), lit(token_id_to_bytes(end_id)))
    tokenized_df = docs_df.coalesce(num_partitions).select("doc_id", ids.alias("ids"))
    doc_tokens = (length("ids") / ID_BYTES).cast("bigint")
    serial = monotonically_increasing_id()
    with with_settings(docs_df.sparkSession, SMALL_BATCH_SETTINGS):
        return materialize(
            tokenized_df.withColumns({"doc_tokens": doc_tokens, "serial": serial})
        )


class _WordLevelEncoder:
    """A fast path for tokenizers that encode each word independently and discard whitespace.

    Each distinct word is encoded once. Plain words (Latin letters with an optional trailing
    punctuation mark) are normalized through a per-character lookup table built from the tokenizer,
    then passed directly to its model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._spellings = {ord(letter): self._spell(letter) for letter in _LETTERS}
        self._spellings |= {
            ord(punct): f" {self._spell(punct)}" for punct in _PUNCTUATION
        }
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())

    def is_faithful(self) -> bool:
        """Return whether the fast path matches the tokenizer on a sample of every word type."""
        words = [
            f"The{letter}{punct}"
            for letter in _LETTERS
            for punct in ["", *_PUNCTUATION]
        ]
        sample = pa.array(
            [f" One  two,\t3\n\nfour's\v(five)\f66\r\n{_LETTERS} {' '.join(words)}"]
        )
        return self.encode(sample) == _encode_texts(self._tokenizer, sample)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token IDs for each text."""
        words = split_words(texts)
        ids = self._recall(words.distinct.cast(pa.large_string())).take(words.indexes)
        offsets = lengths_to_offsets(pc.binary_length(ids).to_numpy())
        return binary_array_from_offsets(concat_bytes(ids), offsets[words.offsets])

    def _recall(self, words: pa.Array) -> pa.Array:
        hits = pc.index_in(self._known, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[hits.drop_null().to_numpy()] = np.flatnonzero(hits.is_valid())
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(words.take(misses), _PLAIN_WORD_PATTERN)
        )
        plain_words = words.take(misses[is_plain])
        other_words = words.take(misses[~is_plain])
        cache_indices[np.append(misses[is_plain], misses[~is_plain])] = len(
            self._known
        ) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [
                self._known_ids,
                _encode_and_pack(self._encode_plain, plain_words),
                _encode_texts(self._tokenizer, other_words),
            ]
        )
        if self._known.nbytes + ids.nbytes < MEMORY_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, plain_words, other_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_plain(self, words: list[str]) -> list[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        pre_tokenized = (word.translate(self._spellings).split(" ") for word in words)
        return [
            [token.id for part in parts for token in tokenize(part)]
            for parts in pre_tokenized
        ]

    def _spell(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer is not None else text
        parts = (
            pre_tokenizer.pre_tokenize_str(text)
            if pre_tokenizer is not None
            else [(text, None)]
        )
        return "".join(part for part, _ in parts)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    def encode(batch: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]

    return _encode_and_pack(encode, texts)


def _encode_and_pack(
    encode: Callable[[list[str]], list[list[int]]], texts: pa.Array
) -> pa.Array:
    """Encode texts in small chunks, because Python lists use far more memory than packed IDs."""
    chunks = [pa.array([], pa.large_binary())]
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        id_lists = encode(
            texts.slice(start, _TEXTS_PER_CALL).to_numpy(zero_copy_only=False).tolist()
        )
        ids = np.fromiter(chain.from_iterable(id_lists), np.int64).astype("<u4")
        chunks.append(
            binary_array_from_offsets(
                ids.tobytes(), ID_BYTES * lengths_to_offsets(list(map(len, id_lists)))
            )
        )
    return pa.concat_arrays(chunks)
