"""Streaming conversion between bytes and BPE tokens, with bounded buffering between chunks."""

import codecs
import heapq
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from comarca.llm.batches import (
    binary_array_from_offsets,
    concat_bytes,
    lengths_to_offsets,
)
from comarca.llm.bpe.vocabulary import Vocabulary

# Vectorized merging is quadratic in word length, so longer words use a heap.
SHORT_WORD_BYTES = 32

_MERGED_SLOT = -1


def iter_windows(values: Sequence, size: int) -> Iterator[Sequence]:
    """Yield consecutive slices of at most ``size`` values."""
    return (values[start : start + size] for start in range(0, len(values), size))


def encode_stream(
    vocabulary: Vocabulary, chunks: Iterable[bytes]
) -> Iterator[np.ndarray]:
    """Yield the newly stable token ids after each UTF-8 chunk, then flush the rest at the end.

    A token is stable once its word has ended or the vocabulary's lookahead has been consumed. Only
    the bytes after the last stable token are buffered, which is a few hundred at most.
    """
    context = vocabulary.splitter.context
    buffered, pending_ids = b"", np.empty(0, np.int32)
    for chunk in chunks:
        window = buffered + chunk
        starts = vocabulary.splitter.word_starts(window)
        words = binary_array_from_offsets(
            window, np.append(starts, len(window))
        ).dictionary_encode()
        ids = (
            _encode_words(vocabulary, words.dictionary)
            .take(words.indices)
            .flatten()
            .to_numpy()
        )

        context_start = len(window) - context
        last_word_start = starts[starts <= context_start].max(initial=0)
        stable_until = max(
            last_word_start, context_start - max(vocabulary.lookahead, context)
        )
        token_offsets = lengths_to_offsets(vocabulary.lengths[ids])
        num_stable = np.searchsorted(token_offsets, stable_until, "right") - 1
        buffered = window[token_offsets[num_stable] :]
        pending_ids = ids[num_stable:]
        yield ids[:num_stable]
    yield pending_ids


def decode_stream(
    vocabulary: Vocabulary, chunks: Iterable[Sequence[int]]
) -> Iterator[str]:
    """Incrementally decode chunks of token ids, yielding the characters each chunk completes.

    A token may end mid-character, so the decoder buffers up to three bytes between chunks.
    """
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    for ids in map(np.asarray, chunks):
        valid_ids = ids[(ids >= 0) & (ids < vocabulary.end_of_text)].astype(np.int32)
        yield decoder.decode(concat_bytes(vocabulary.tokens.take(valid_ids)))
    yield decoder.decode(b"", final=True)


def _encode_words(vocabulary: Vocabulary, words: pa.Array) -> pa.Array:
    """Return each word's token ids. Merges are applied in place, using one slot per input byte."""
    lengths = pc.binary_length(words).to_numpy()
    offsets = lengths_to_offsets(lengths)
    slots = vocabulary.byte_ids[np.frombuffer(concat_bytes(words), np.uint8)]
    is_short = lengths <= SHORT_WORD_BYTES
    _merge_vectorized(vocabulary, slots, offsets[:-1][is_short], lengths[is_short])
    for word_idx in np.flatnonzero(~is_short):
        span = slice(offsets[word_idx], offsets[word_idx + 1])
        slots[span] = _merge_with_heap(vocabulary, slots[span].tolist())
    for token, token_id in vocabulary.special_ids.items():
        if (word_idx := words.index(token).as_py()) >= 0:
            slots[offsets[word_idx] : offsets[word_idx + 1]] = _MERGED_SLOT
            slots[offsets[word_idx]] = token_id
    is_token = slots != _MERGED_SLOT
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(is_token)[offsets], slots[is_token]
    )


def _merge_vectorized(
    vocabulary: Vocabulary, slots: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> None:
    """Apply BPE merges in place, batching words by token count from longest to shortest.

    Each pass applies every word's lowest-rank merge, moving it into the next, shorter batch.
    """
    max_width = lengths.max(initial=0)
    no_merge = len(vocabulary.pairs)
    tokens = np.empty((0, max_width), np.int64)
    offsets = np.empty((0, 1), np.int64)
    for width in range(max_width, 0, -1):
        columns = np.arange(width)
        new_offsets = starts[lengths == width, None]
        tokens = np.vstack([tokens, slots[new_offsets + columns]])
        offsets = np.vstack([offsets, new_offsets])
        slots[new_offsets + columns] = _MERGED_SLOT

        pair_ranks = pc.index_in(
            (tokens[:, :-1] << 32 | tokens[:, 1:]).ravel(), vocabulary.pairs
        )
        ranks = np.full(tokens.shape, no_merge, np.int32)
        ranks[:, :-1] = (
            pair_ranks.fill_null(no_merge).to_numpy().reshape(len(tokens), width - 1)
        )
        best_pos = ranks.argmin(axis=1)
        best_rank = ranks[np.arange(len(best_pos)), best_pos]
        done = best_rank == no_merge
        slots[offsets[done] + columns] = tokens[done]

        tokens = tokens[~done]
        offsets = offsets[~done]
        best_pos = best_pos[~done]
        tokens[np.arange(len(best_pos)), best_pos] = vocabulary.merged_ids[
            best_rank[~done]
        ]
        tokens = tokens[columns != best_pos[:, None] + 1].reshape(
            len(best_pos), width - 1
        )


def _merge_with_heap(vocabulary: Vocabulary, slots: list[int]) -> list[int]:
    """Apply BPE merges to one word via a heap and linked list, ordered by rank, then position."""
    slots = [_MERGED_SLOT, *slots, _MERGED_SLOT]
    prev_pos = list(range(-1, len(slots)))
    next_pos = list(range(1, len(slots) + 1))
    heap: list[tuple[int, int]] = []

    def get_rank(pos: int) -> int | None:
        return vocabulary.ranks.get((slots[pos], slots[next_pos[pos]]))

    def push_candidates(positions: Iterable[int]) -> None:
        for pos in positions:
            if (rank := get_rank(pos)) is not None:
                heapq.heappush(heap, (rank, pos))

    push_candidates(range(1, len(slots) - 1))
    while heap:
        rank, pos = heapq.heappop(heap)
        if get_rank(pos) == rank:
            right = next_pos[pos]
            slots[pos], slots[right] = int(vocabulary.merged_ids[rank]), _MERGED_SLOT
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            push_candidates((prev_pos[pos], pos))
    return slots[1:-1]
