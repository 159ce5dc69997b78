"""Test the prefix-filtered Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comarca.llm import jaccard, linking, shingles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    brute_force_components,
    prose,
    with_edge_case_ids,
)


def shingle_set(text, words):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - words + 1, bool(tokens)))
    return {tuple(tokens[start : start + words]) for start in starts}


def brute_force_dedup(rows, words=5, percent=75):
    sets = [shingle_set(text, words) for _, text in rows]
    roots = brute_force_components(
        sets, lambda a, b: a and 100 * len(a & b) >= percent * len(a | b)
    )
    return Counter(
        (doc_id, len(sets[index]), rows[root][0], root == index)
        for index, ((doc_id, _), root) in enumerate(zip(rows, roots))
    )


def make_adversarial_texts():
    """Generate near-duplicates, an edit chain, shared-passage and two-word-vocabulary texts."""
    rng = random.Random(1)
    original = prose(rng, 90)
    passage = prose(rng, 60)
    chain = [prose(rng, 70)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    long_text = prose(rng, 120_000)
    return [
        *(apply_random_edits(rng, original, rng.randrange(6)) for _ in range(70)),
        *(f"{prose(rng, rng.randrange(25))} {passage}" for _ in range(40)),
        *(" ".join(rng.choices("aAb", k=rng.randrange(30))) for _ in range(50)),
        *chain,
        *[long_text, apply_random_edits(rng, long_text, 500), long_text[:400_000]],
        *EDGE_CASE_TEXTS * 2,
    ]


def test_groups_match_brute_force_with_edge_case_rows(spark):
    rows = with_edge_case_ids(make_adversarial_texts())
    result_df = jaccard.find_near_duplicates(documents(spark, rows))
    assert Counter(result_df.collect()) == brute_force_dedup(rows)


def test_groups_match_brute_force_with_hot_shingles_and_skewed_keys(
    split_spark, monkeypatch
):
    monkeypatch.setattr(shingles, "HOT_DOCUMENTS", 6)
    monkeypatch.setattr(shingles, "MAX_HOT_SHINGLES", 100)
    monkeypatch.setattr(linking, "PROBES_PER_KEY", 1)
    monkeypatch.setattr(linking, "STRAYS_PER_SALT", 4)
    monkeypatch.setattr(linking, "CROWDED_PAIRS", 6)
    rows = list(enumerate(make_adversarial_texts()))
    result_df = jaccard.find_near_duplicates(
        documents(split_spark, rows), words=3, percent=85
    )
    assert Counter(result_df.collect()) == brute_force_dedup(rows, words=3, percent=85)


def test_each_similar_pair_of_distinct_sets_is_returned_once(split_spark):
    texts = make_adversarial_texts()
    sets = [shingle_set(text, 5) for text in texts]
    first_ids = [sets.index(doc_shingles) for doc_shingles in sets]
    expected = [
        (first_id, n, 1.0)
        for n, first_id in enumerate(first_ids)
        if first_id != n and sets[n]
    ]
    for left, right in combinations(sorted(set(first_ids)), 2):
        overlap = len(sets[left] & sets[right])
        if (
            similarity := overlap / (len(sets[left]) + len(sets[right]) - overlap)
        ) >= 0.75:
            expected.append((left, right, similarity))
    result_df = jaccard.find_similar_pairs(documents(split_spark, enumerate(texts)))
    assert sorted(result_df.collect()) == sorted(expected)


def test_threshold_is_inclusive_and_first_document_per_group_is_kept(spark):
    words = prose(random.Random(2), 208).split()
    texts = [words[:104], words[:79], words[104:], words[104:182]]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    assert sorted(jaccard.drop_near_duplicates(docs).collect()) == sorted(
        docs.where("doc_id != 1").collect()
    )


@pytest.mark.parametrize("depth", [0, 1, 3, 9])
@settings(max_examples=200)
@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)))
def test_suffix_filter_never_underestimates_overlap(depth, left, right):
    bound = jaccard.overlap_upper_bound(
        np.array(sorted(left)), np.array(sorted(right)), depth
    )
    assert bound >= len(left & right)
    assert depth < 9 or bound == len(left & right)
