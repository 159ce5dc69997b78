"""Tests that the automaton's token counts match greedy longest-match tokenisation."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from comarca.llm import batches, queries
from comarca.llm.token_counts import (
    PieceAutomaton,
    WordPieceVocabulary,
    count_tokens,
    read_word_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    vocabulary_path,
    with_edge_case_ids,
)
from tests.support.frames import read_input_records

pieces = st.sets(st.text("abc", max_size=4), max_size=14)


def greedy_token_count(word, vocabulary):
    count = 0
    while word:
        candidates = vocabulary.continuing if count else vocabulary.initial
        match_length = max(
            (len(piece) for piece in candidates if word.startswith(piece)), default=0
        )
        if not match_length:
            return 0
        word, count = word[match_length:], count + 1
    return count


@settings(max_examples=300)
@given(pieces, pieces, st.lists(st.text("abc", max_size=12), min_size=10))
def test_counts_match_greedy_reference(initial, continuing, words):
    vocabulary = WordPieceVocabulary(initial | {"a"}, continuing | {"a", "b"})
    automaton = PieceAutomaton(vocabulary)
    assert list(map(automaton.count, words)) == [
        greedy_token_count(word, vocabulary) for word in words
    ]


def test_counts_backtracking_worst_case_in_single_pass():
    near_match = "a" * 5000 + "b"
    automaton = PieceAutomaton(
        WordPieceVocabulary({"a", near_match}, {"a", near_match})
    )
    assert automaton.count("a" * 500_000) == 500_000


def test_parses_continuation_prefix_in_text_vocabulary(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##able\n#\n")
    automaton = PieceAutomaton(read_word_pieces(str(tmp_path / "vocab.txt")))
    assert [automaton.count(word) for word in ("unable", "able", "#", "##able")] == [
        2,
        0,
        1,
        0,
    ]


@pytest.fixture(scope="module")
def vocabulary():
    return read_word_pieces(vocabulary_path("piece_bpe_32k.model"))


def reference_token_counts(rows, vocabulary):
    all_pieces = [
        "",
        *vocabulary.initial - {""},
        *(f" {piece}" for piece in vocabulary.continuing),
    ]
    piece_to_id = {piece: index for index, piece in enumerate(all_pieces)}
    tokenizer = WordPiece(piece_to_id, unk_token="", continuing_subword_prefix=" ")
    expected = Counter()
    for doc_id, text in rows:
        words = (text or "").encode().split()
        token_ids = [
            token.id for word in words for token in tokenizer.tokenize(word.decode())
        ]
        expected[doc_id, len(words), len(token_ids), token_ids.count(0)] += 1
    return expected


def test_document_token_counts_match_reference_tokenizer(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(batches, "PORTION_BYTES", 500)
    rng = random.Random(12)
    rows = with_edge_case_ids(
        [*EDGE_CASE_TEXTS, *(prose(rng, 40) for _ in range(30)), prose(rng, 100_000)]
    )
    counts_df = count_tokens(documents(spark, rows), vocabulary)
    assert Counter(counts_df.collect()) == reference_token_counts(rows, vocabulary)


def test_sample_token_counts_match_reference_tokenizer(spark, vocabulary, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_input_records(sample_dir, "documents")
    ]
    counts_df = queries.word_piece_counts(spark, sample_dir)
    assert Counter(counts_df.collect()) == reference_token_counts(rows, vocabulary)
