"""Count WordPiece tokens in linear time without materializing them.

Greedy longest-match tokenization backtracks after every piece, which is quadratic in word length.
Adding failure links to the vocabulary trie removes the backtracking (Song et al., "Fast WordPiece
Tokenization", 2021). The paper stores the pieces emitted on each failure transition; this module
only needs their count.
"""

from collections import deque
from collections.abc import Collection, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from comarca.llm.batches import lengths_to_offsets, iter_sub_batches, split_words
from comarca.llm.documents import text_or_empty

_WORD_START, _WITHIN_WORD, _NO_MATCH = 0, 1, -1


class WordPieceVocabulary(NamedTuple):
    """A vocabulary split into word-initial pieces and continuation pieces."""

    initial: Collection[str]
    continuing: Collection[str]


def read_word_pieces(path: str) -> WordPieceVocabulary:
    """Read a SentencePiece ``.model``, or a vocabulary file in which ``##`` marks continuations.

    For SentencePiece models, every single-character piece is also treated as word-initial.
    """
    if not path.endswith(".model"):
        entries = set(Path(path).read_text(encoding="utf-8").split("\n"))
        continuing = {piece for piece in entries if piece.startswith("##")}
        return WordPieceVocabulary(
            entries - continuing, {piece[2:] for piece in continuing}
        )
    model = SentencePieceProcessor(model_file=path)
    pieces = {
        model.id_to_piece(piece_id)
        for piece_id in range(model.get_piece_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    }
    initial = {
        piece.removeprefix("▁")
        for piece in pieces
        if piece[0] == "▁" or len(piece) == 1
    }
    return WordPieceVocabulary(initial, {piece for piece in pieces if piece[0] != "▁"})


def count_tokens(docs_df: DataFrame, vocabulary: WordPieceVocabulary) -> DataFrame:
    """Return each row's ``doc_id`` with ``n_words`` and ``n_tokens`` for its full text.

    Words are split on ASCII whitespace and are not normalized. A word that cannot be tokenized with
    the vocabulary counts as one unknown token, and ``n_unknown`` reports how many there are. Null
    or empty text yields zeros, and empty input yields an empty result. No shuffle is needed, and
    other columns are not read.
    """
    automaton = PieceAutomaton(vocabulary)

    @arrow_udf("n_words bigint, n_tokens bigint, n_unknown bigint")
    def compute_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in map(split_words, iter_sub_batches(batches)):
            distinct_words = words.distinct.to_numpy(zero_copy_only=False)
            piece_counts = np.fromiter(map(automaton.count, distinct_words), np.int64)[
                words.indexes
            ]
            n_known, n_unknown = (
                np.diff(lengths_to_offsets(n)[words.offsets])
                for n in (piece_counts, piece_counts == 0)
            )
            yield pa.StructArray.from_arrays(
                [
                    np.diff(words.offsets).astype(np.int64),
                    n_known + n_unknown,
                    n_unknown,
                ],
                ["n_words", "n_tokens", "n_unknown"],
            )

    counts_df = docs_df.select(
        "doc_id", compute_counts(text_or_empty()).alias("counts")
    )
    return counts_df.select("doc_id", "counts.*")


class PieceAutomaton:
    """A vocabulary trie with failure links, which are followed when no edge matches.

    For each state, ``pops`` is the number of longest-match pieces emitted on failure, and
    ``failure`` is the state representing the remaining suffix of the characters read.
    """

    def __init__(self, vocabulary: WordPieceVocabulary):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_states = {
            self._insert(root, piece)
            for root, pieces in zip((_WORD_START, _WITHIN_WORD), vocabulary)
            for piece in pieces
        }
        self.failure = [_NO_MATCH] * len(self.edges)
        self.pops = [0] * len(self.edges)
        queue = deque([_WORD_START, _WITHIN_WORD])
        while queue:
            parent = queue.popleft()
            for character, state in self.edges[parent].items():
                link = (
                    (_WITHIN_WORD, 1)
                    if state in terminal_states
                    else self._link(parent, character)
                )
                self.failure[state], self.pops[state] = link
                queue.append(state)

    def count(self, word: str) -> int:
        """Return the number of longest-match pieces in a word, or 0 if it cannot be tokenized."""
        edges = self.edges
        failure = self.failure
        pops = self.pops
        state, num_pieces = _WORD_START, 0
        for character in word:
            while character not in edges[state]:
                num_pieces = num_pieces + pops[state]
                state = failure[state]
                if state == _NO_MATCH:
                    return 0
            state = edges[state][character]
        while state > _WITHIN_WORD:
            num_pieces = num_pieces + pops[state]
            state = failure[state]
        return num_pieces if state == _WITHIN_WORD else 0

    def _insert(self, state: int, piece: str) -> int:
        for character in piece:
            state = self.edges[state].setdefault(character, len(self.edges))
            if state == len(self.edges):
                self.edges.append({})
        return state

    def _link(self, parent: int, character: str) -> tuple[int, int]:
        """Follow the parent's failure links until a state has an edge for ``character``."""
        num_pieces = self.pops[parent]
        state = self.failure[parent]
        while state != _NO_MATCH and character not in self.edges[state]:
            num_pieces = num_pieces + self.pops[state]
            state = self.failure[state]
        return (
            (_NO_MATCH, 0)
            if state == _NO_MATCH
            else (self.edges[state][character], num_pieces)
        )
