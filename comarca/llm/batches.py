"""Helpers for processing Arrow batches of texts in size-bounded sub-batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PORTION_BYTES = 4 << 20

# Spark keeps several off-heap copies of each batch, so concurrent steps use smaller batches.
SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": f"{PORTION_BYTES}b"
}


class EncodedWords(NamedTuple):
    """Dictionary-encoded words; text ``i`` is ``distinct[indexes[offsets[i] : offsets[i + 1]]]``."""

    distinct: pa.Array
    indexes: np.ndarray
    offsets: np.ndarray


def iter_sub_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices that each exceed ``PORTION_BYTES`` by at most one text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    starts = np.flatnonzero(np.diff(offsets // PORTION_BYTES, prepend=-1)).tolist()
    for start, stop in pairwise([*starts, len(texts)]):
        yield slice(start, stop)
        # Arrow's memory pool would otherwise retain freed memory, even while the worker is idle.
        pa.default_memory_pool().release_unused()


def iter_sub_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split each batch into size-bounded sub-batches, preserving row order."""
    return (
        texts[row_slice]
        for texts in batches
        for row_slice in iter_sub_batch_slices(texts)
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split on ASCII whitespace and dictionary-encode, to process each word once per sub-batch."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_bytes(values: pa.Array) -> memoryview:
    """Return the concatenated bytes of a binary or string array, which must have no nulls."""
    binary = values.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    start, stop = np.frombuffer(offsets, np.int64)[
        [binary.offset, binary.offset + len(binary)]
    ]
    return memoryview(data or b"")[start:stop]


def binary_array_from_offsets(
    data: bytes | memoryview, offsets: np.ndarray
) -> pa.Array:
    """Build a binary array by slicing ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
