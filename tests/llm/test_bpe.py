"""Test that the BPE transducer matches the ``tokenizers`` library regardless of input chunking."""

import random
from itertools import chain, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from comarca.llm.bpe import decode_documents, encode_documents
from comarca.llm.bpe.transducer import decode_stream, encode_stream, iter_windows
from comarca.llm.bpe.vocabulary import Vocabulary, read_vocabulary, required_lookahead
from comarca.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    vocabulary_path,
    with_edge_case_ids,
)
from tests.support.plans import physical_plan

TEXT_FRAGMENTS = [
    *"  \n\t''stdm1.!é漢🎭 　\x1ć",
    "re",
    "ll",
    "the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(vocabulary_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))


def encode(vocabulary, text, window):
    return list(
        chain.from_iterable(
            encode_stream(vocabulary, iter_windows(text.encode(), window))
        )
    )


@pytest.mark.parametrize("window", [1, 7, 100, 10**6])
def test_encoding_is_independent_of_window_size(vocabulary, library, window):
    rng = random.Random(window)
    size = min(400 * window, 20_000)
    runs = [
        "".join(rng.choices(alphabet, k=size // 2))
        for alphabet in ("aeéth漢", "-='", " \n")
    ]
    for text in [
        "".join(rng.choices(TEXT_FRAGMENTS, k=size)),
        "s".join(runs),
        *EDGE_CASE_TEXTS[1:],
    ]:
        assert encode(vocabulary, text, window) == library.encode(text).ids


def test_unicode_character_classes_match_reference(vocabulary, library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000, 3)]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert encode(vocabulary, text, 1 << 16) == library.encode(text).ids


def test_long_word_is_encoded_incrementally(vocabulary):
    word = "".join(random.Random(9).choices("acgt", k=50_000)).encode()
    emitted_bytes = 0
    for step, ids in enumerate(encode_stream(vocabulary, iter_windows(word, 1000)), 1):
        emitted_bytes += vocabulary.lengths[ids].sum()
        assert min(step * 1000, len(word)) - emitted_bytes < vocabulary.lookahead + 40
    assert emitted_bytes == len(word)


def test_lookahead_covers_merge_chain_where_last_byte_determines_first_token():
    letters = [
        bytes([letter])
        for letter in b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXY"
    ]
    merges = list(pairwise(letters))[::-1]
    tokens = [*(bytes([byte]) for byte in range(256)), *map(b"".join, merges)]
    chain_vocab = Vocabulary(
        {token: index for index, token in enumerate(tokens)}, merges, {}
    )
    assert chain_vocab.lookahead == len(merges)

    word = b"".join(letters).decode()
    assert [tokens[encode(chain_vocab, text, 1)[0]] for text in (word, word[:-1])] == [
        b"a",
        b"ab",
    ]
    assert encode(chain_vocab, word * 5, 1) == encode(chain_vocab, word, 99) * 5


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="out of order"):
        required_lookahead([(b"ab", b"c"), (b"a", b"b")])
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_vocabulary(vocabulary_path("word_bpe_49k.json"))


@pytest.mark.parametrize("window", [1, 3, 1000])
def test_invalid_utf8_decoding_matches_reference(vocabulary, library, window):
    ids = np.random.default_rng(10).integers(90, 260, 600).tolist()
    decoded = "".join(decode_stream(vocabulary, iter_windows(ids, window)))
    assert decoded == library.decode(ids, skip_special_tokens=False)


def test_dataframe_encode_decode_round_trip(spark, vocabulary, library):
    rng = random.Random(11)
    rows = with_edge_case_ids([*EDGE_CASE_TEXTS, prose(rng, 200_000), "ab" * 50_000])
    encoded_df = encode_documents(documents(spark, rows), vocabulary, window=30_000)
    decoded_df = decode_documents(encoded_df, vocabulary, window=999).withColumn(
        "n", F.size("token_ids")
    )
    assert physical_plan(decoded_df).count("[encode(") == 1
    results = decoded_df.collect()
    assert len(results) == len(rows)
    for row in results:
        assert row.token_ids == library.encode(row.text or "").ids
        assert row.decoded == (row.text or "")


def test_handles_invalid_bytes_and_token_ids(spark, vocabulary):
    # The text is deliberately invalid UTF-8.
    encoded_df = encode_documents(
        spark.sql("SELECT string(X'61FF62') AS text"), vocabulary
    )
    assert decode_documents(encoded_df, vocabulary).first().decoded == "a�b"
    rows = [(None,), ([],), ([64, None, -1, 10**6, 65],)]
    ids_df = create_literal_df(spark, rows, "token_ids array<int>")
    assert [row.decoded for row in decode_documents(ids_df, vocabulary).collect()] == [
        "",
        "",
        "ab",
    ]
