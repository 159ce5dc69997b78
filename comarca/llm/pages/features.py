"""Build a feature vector for each block from its tag path, hashed words and text statistics."""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from comarca.llm.batches import split_words
from comarca.llm.pages.blocks import NON_CONTENT_MASK, PART_BITS, PATH_BITS, Block

WORD_BUCKETS = 96

_BLOCKS_PER_STEP = 4096
_LEVEL_STEPS = np.arange(4)


def iter_block_features(pages: Sequence[Sequence[Block]]) -> Iterator[np.ndarray]:
    """Yield feature matrices of bounded size, with one row per block in input order."""
    blocks_with_shares = (
        pair for page in pages for pair in zip(page, _sibling_shares(page))
    )
    for batch in batched(blocks_with_shares, _BLOCKS_PER_STEP):
        blocks, shares = zip(*batch)
        columns = Block(*zip(*blocks))
        features = [
            _bits(columns.path, PATH_BITS),
            _bits(columns.holder, PATH_BITS),
            _bits(columns.nearest, len(PART_BITS)),
            np.array(columns.closed)[:, None] > _LEVEL_STEPS,
            np.array(columns.opened)[:, None] > _LEVEL_STEPS,
            _hashed_word_frequencies(columns.text),
            np.tanh(
                np.array([len(text) for text in columns.text])[:, None] / [30, 200]
            ),
            [text[-1] in ".!?…。" for text in columns.text],
            columns.link_share,
            shares,
        ]
        yield np.column_stack([np.asarray(feature, np.float32) for feature in features])


def _sibling_shares(page: Sequence[Block]) -> list[float]:
    """Return, for each block, the fraction of the page's non-link text in it and its siblings."""
    chars_by_parent: Counter[int] = Counter()
    for block in page:
        chars_by_parent[block.parent] += len(block.text) * (1 - block.link_share)
    total_chars = chars_by_parent.total() or 1
    return [chars_by_parent[block.parent] / total_chars for block in page]


def _bits(masks: Sequence[int], num_bits: int) -> np.ndarray:
    """Unpack bitmasks, adding a shared flag so non-content sections are learned as one class."""
    packed = np.array(masks, "<u8")[:, None]
    bits = np.unpackbits(
        packed.view(np.uint8), axis=1, count=num_bits, bitorder="little"
    )
    return np.column_stack([bits, (packed & NON_CONTENT_MASK) > 0])


def _hashed_word_frequencies(texts: Sequence[str]) -> np.ndarray:
    """Return the relative word frequency per hash bucket for each text (feature hashing)."""
    words = split_words(pc.ascii_lower(pa.array(texts, pa.large_string())))
    vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    buckets = (
        np.fromiter(map(xxhash.xxh32_intdigest, vocabulary), np.int64) % WORD_BUCKETS
    )
    lengths = np.diff(words.offsets)
    flat_indexes = (
        np.repeat(np.arange(len(texts)) * WORD_BUCKETS, lengths)
        + buckets[words.indexes]
    )
    counts = np.bincount(flat_indexes, minlength=len(texts) * WORD_BUCKETS).reshape(
        len(texts), -1
    )
    # Smooth the denominator so a single word, which may be a hash collision, cannot dominate.
    return counts / (lengths[:, None] + 1)
