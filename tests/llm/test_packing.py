"""Test sequence packing: token preservation, padding overhead and the cutting-stock LP solver."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from comarca.llm import batches, cutting_stock, tokenizing
from comarca.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    vocabulary_path,
    with_edge_case_ids,
)


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_knapsack_finds_optimal_pattern():
    lengths = np.array([3, 4, 7, 11])
    rng = np.random.default_rng(16)
    feasible = np.array(
        [pattern for pattern in product(range(9), repeat=4) if lengths @ pattern <= 25]
    )
    for prices in rng.normal(0.5, 1, (100, 4)):
        solution = cutting_stock.solve_knapsack(lengths, prices, 25)
        assert lengths @ solution <= 25
        assert prices @ solution == pytest.approx((feasible @ prices).max())


def test_column_generation_finds_optimum_missed_by_greedy_packing():
    # Greedy longest-first packing needs 11,000,000 sequences for this demand.
    demand = {23: 12_000_000, 26: 6_000_000, 27: 6_000_000, 51: 6_000_000}
    assert cutting_stock.solve_cutting_stock(demand, 100) == {
        (23, 26, 51): 6_000_000,
        (23, 23, 27, 27): 3_000_000,
    }


@settings(max_examples=100)
@given(st.dictionaries(st.integers(1, 40), st.integers(0, 5) | st.integers(0, 10**12)))
def test_patterns_satisfy_demand_exactly(demand):
    slot_counts = Counter()
    for pattern, num_uses in cutting_stock.solve_cutting_stock(demand, 40).items():
        assert sum(pattern) <= 40
        slot_counts.update(
            {length: pattern.count(length) * num_uses for length in pattern}
        )
    assert slot_counts == Counter(demand)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_tokenizers_library(spark, monkeypatch, name):
    monkeypatch.setattr(batches, "PORTION_BYTES", 400)
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 6000)
    path = vocabulary_path(name)
    rng = random.Random(17)
    random_texts = (
        "".join(rng.choices("aAbéßİŉº'sΣ1.,!   \ń", k=150)) for _ in range(90)
    )
    texts = [*EDGE_CASE_TEXTS, *random_texts]
    tokenizer = Tokenizer.from_file(path)
    tokenized_df = tokenizing.tokenize_documents(
        documents(spark, enumerate(texts)), path, 1
    )
    assert [unpack_token_ids(row.ids) for row in sorted(tokenized_df.collect())] == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def test_sequences_contain_each_token_once_with_edge_case_rows(split_spark):
    path = vocabulary_path("word_bpe_49k.json")
    rng = random.Random(18)
    texts = [prose(rng, rng.randrange(130)) for _ in range(300)]
    rows = with_edge_case_ids(
        [*texts, *EDGE_CASE_TEXTS, "a " * 299, "a " * 300, prose(rng, 50_000)]
    )
    packed_df = pack_documents(
        documents(split_spark, rows), path, end_id=1, capacity=300
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 0, 300).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))

    actual = Counter()
    sequence_lengths = defaultdict(int)
    for chunk in sorted(packed_df.collect(), key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
        ids = unpack_token_ids(sequences[chunk.sequence_id].ids)[chunk.offset :][
            : chunk.length
        ]
        actual.update((chunk.doc_id, *token) for token in enumerate(ids, chunk.start))
    tokenizer = Tokenizer.from_file(path)
    assert actual == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        )
    )
    assert sum(300 - length for length in sequence_lengths.values()) < 600
    for row in sequences.values():
        padding = 0 if row.length.bit_count() == 1 else 300 - row.length
        assert unpack_token_ids(row.ids)[row.length :] == [0] * padding


def test_documents_just_over_half_capacity_are_split_to_fit(spark):
    docs = documents(spark, enumerate(["a " * 1099] * 100))
    chunks = pack_documents(
        docs, vocabulary_path("word_bpe_49k.json"), end_id=1
    ).collect()
    assert Counter(chunk.length for chunk in chunks) == {1024: 100, 76: 100}
    assert len({chunk.sequence_id for chunk in chunks}) == 54


def brute_force_min_sequences(lengths, capacity, free_capacities=()):
    """Return the minimum number of sequences by trying every chunk in every sequence."""
    if not lengths:
        return len(free_capacities)
    first, *rest = lengths
    next_states = {
        tuple(sorted([*free_capacities[:i], free - first, *free_capacities[i + 1 :]]))
        for i, free in enumerate([*free_capacities, capacity])
        if free >= first
    }
    return min(
        brute_force_min_sequences(rest, capacity, state) for state in next_states
    )


@settings(max_examples=100)
@given(st.lists(st.integers(1, 40), max_size=9))
def test_cutting_stock_is_within_one_sequence_of_optimal(lengths):
    num_sequences = cutting_stock.solve_cutting_stock(Counter(lengths), 40).total()
    assert (
        0
        <= num_sequences - brute_force_min_sequences(sorted(lengths, reverse=True), 40)
        <= 1
    )
