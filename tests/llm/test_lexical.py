"""Test BM25 search against brute-force scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comarca.llm import lexical
from comarca.llm.lexical import Bm25Params, index, rank_documents
from comarca.llm.lexical.best_position import ImpactLists, top_k_documents
from comarca.llm.lexical.index import build_inverted_index, extend_index
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_edge_case_ids


def extract_terms(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force_bm25(rows, queries, k, k1=12, b=25):
    docs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in rows
        if extract_terms(text)
    ]
    total_terms = sum(c.total() for _, c in docs)
    doc_freqs = Counter(t for _, c in docs for t in c)
    matches = Counter()
    for query_id, text in queries:
        scored = []
        for doc_id, term_freqs in docs:
            length_norm = k1 * (
                100 - b + b * term_freqs.total() * len(docs) // total_terms
            )
            score = sum(
                math.floor(
                    1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
                )
                * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + length_norm))
                for term in extract_terms(text)
                if term in term_freqs
            )
            scored += [(-score, doc_id is None, doc_id)] if score else []
        top_k = enumerate(sorted(scored)[:k], 1)
        matches.update(
            (query_id, rank, doc_id, -score) for rank, (score, _, doc_id) in top_k
        )
    return matches


def run_search(spark, index_df, queries, *ranking_args):
    queries_df = documents(spark, queries).withColumnRenamed("doc_id", "query_id")
    return Counter(
        map(tuple, rank_documents(index_df, queries_df, *ranking_args).collect())
    )


def test_matches_brute_force_across_shards_and_blocks_with_ties_and_edge_cases(
    split_spark, monkeypatch
):
    monkeypatch.setattr(index, "SHARD_BYTES", 4000)
    monkeypatch.setattr(lexical, "TERMS_PER_BLOCK", 500)
    rng = random.Random(32)
    texts = [f"The {prose(rng, rng.randint(1, 60))}." for _ in range(200)]
    long_text = prose(rng, 100_000) + " finis"
    rows = with_edge_case_ids(
        [*texts, *EDGE_CASE_TEXTS, long_text, *["the same; THE_same"] * 100]
    )
    query_texts = [
        *texts[:15],
        *EDGE_CASE_TEXTS,
        "same same",
        "finis",
        "unheard",
        "ÑANDÚ",
        long_text[-9000:],
    ]
    queries = [*enumerate(query_texts), (None, "the")]

    index_df = build_inverted_index(documents(split_spark, rows))
    assert index_df.select("shard").distinct().count() > 8
    duplicate_queries = [queries[0], (1, ""), (2, None)]
    assert run_search(
        split_spark, index_df, queries + duplicate_queries, 7
    ) == brute_force_bm25(rows, queries, 7)


def test_incremental_index_matches_full_corpus_ranking(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(index, "SHARD_BYTES", 500)
    rng = random.Random(39)
    path = str(tmp_path / "index")
    rows = with_edge_case_ids(
        [*(prose(rng, rng.randint(1, 30)) for _ in range(90)), *EDGE_CASE_TEXTS]
    )
    build_inverted_index(documents(spark, [])).write.parquet(path)
    for batch in (rows[40:], [], rows[:40]):
        increment_df = extend_index(spark.read.parquet(path), documents(spark, batch))
        increment_df.write.parquet(path, "append")
    queries = list(enumerate(text for _, text in rows[35:45]))
    assert run_search(spark, spark.read.parquet(path), queries, 5) == brute_force_bm25(
        rows, queries, 5
    )


def test_stored_index_supports_custom_bm25_params(spark, tmp_path):
    rng = random.Random(33)
    rows = [
        (n, " ".join(rng.choices("abcdefg", k=rng.randint(1, 30)))) for n in range(300)
    ]
    build_inverted_index(documents(spark, rows)).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    queries = rows[:10]
    assert run_search(
        spark, index_df, queries, 400, Bm25Params(20, 75)
    ) == brute_force_bm25(rows, queries, 400, 20, 75)


@pytest.mark.parametrize(
    ("rows", "queries"),
    [([], [(1, "a")]), ([(1, None), (2, "?")], [(1, "a")]), ([(1, "a")], [])],
)
def test_empty_index_or_query_set_returns_no_results(spark, rows, queries):
    assert not run_search(spark, build_inverted_index(documents(spark, rows)), queries)


class RecordingPostingLists(ImpactLists):
    """Posting lists built from a term-document impact matrix that record document lookups."""

    def __init__(self, impacts):
        terms, doc_ids = np.nonzero(impacts)
        super().__init__(
            np.count_nonzero(impacts, axis=1), doc_ids, impacts[terms, doc_ids]
        )
        self.scored = []

    def places_of(self, terms, doc_ids):
        self.scored += doc_ids.tolist()
        return super().places_of(terms, doc_ids)


@settings(max_examples=200)
@given(st.integers(0, 10**6), st.integers(1, 6), st.integers(1, 5))
def test_early_termination_returns_exact_top_k_with_ties(seed, k, num_terms):
    rng = np.random.default_rng(seed)
    impacts = rng.integers(0, 4, (num_terms, 40))
    weights = rng.integers(1, 3, num_terms)
    postings = RecordingPostingLists(impacts)
    top_docs, scores = top_k_documents(postings, np.arange(num_terms), weights, k)
    ranking = sorted((-score, n) for n, score in enumerate(weights @ impacts) if score)
    assert list(zip(-scores, top_docs)) == ranking[:k]
    assert len(set(postings.scored)) == len(postings.scored)


def test_best_position_bound_terminates_earlier_than_sorted_access_bound():
    # The last positions read by sorted access (the head of each list) still allow a score of 182.
    postings = RecordingPostingLists(np.array([[91, 90, 5, 5, 5], [90, 91, 5, 5, 5]]))
    top_docs, scores = top_k_documents(postings, np.arange(2), np.ones(2, int), 1)
    assert (top_docs.tolist(), scores.tolist(), postings.scored) == ([0], [181], [0, 1])
