"""Tests for the quality classifier: gradients, full-text coverage and held-out accuracy."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from comarca.llm import byte_cnn
from comarca.llm.quality import drop_low_quality, quality_score, train_quality_model
from comarca.sources.tables import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, junk, prose, with_edge_case_ids

LABELS_SCHEMA = "doc_id bigint, quality int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(19)
    texts = (
        (prose if doc_id % 3 else junk)(rng, rng.randint(30, 200))
        for doc_id in range(400)
    )
    return documents(spark, enumerate(texts))


@pytest.fixture(scope="module")
def model(spark, docs):
    labels_df = create_literal_df(
        spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(400)], LABELS_SCHEMA
    )
    return train_quality_model(docs, labels_df, updates=200)


def test_classifies_held_out_documents_correctly(docs, model):
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert {row.doc_id for row in filtered_df.collect() if is_held_out(row.doc_id)} == {
        doc_id for doc_id in range(400) if is_held_out(doc_id) and doc_id % 3
    }


def test_model_is_independent_of_held_out_or_invalid_labels_and_partitioning(
    spark, docs, model
):
    rows = [(n, int((n % 3 > 0) != is_held_out(n))) for n in range(400)]
    labels_df = create_literal_df(
        spark, [*rows, *rows[:50], (1, None), (None, 0), (999, 0)], LABELS_SCHEMA
    )
    retrained_model = train_quality_model(
        docs.union(docs.limit(9)).repartition(5), labels_df, updates=200
    )
    assert all(map(np.array_equal, retrained_model, model))


def test_scores_edge_case_and_very_long_texts(spark, model):
    rng = random.Random(20)
    mostly_junk_text = prose(rng, 2000) + junk(rng, 200_000)
    rows = with_edge_case_ids([*EDGE_CASE_TEXTS, mostly_junk_text])
    scored_rows = documents(spark, rows).select("text", quality_score(model)).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows)
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == pytest.approx(scores[""])
    assert scores[mostly_junk_text] < 0.3


def test_corruption_at_any_offset_changes_score(model):
    text = prose(random.Random(21), 200).encode()
    corrupted_texts = [
        text[:start] + b"!! |" * 4 + text[start + 16 :]
        for start in range(len(text) - 15)
    ]
    original_score, *corrupted_scores = byte_cnn.predict_probabilities(
        model, pa.array([text, *corrupted_texts])
    )
    assert original_score not in corrupted_scores


def test_empty_labels_give_neutral_scores(spark, docs):
    untrained_model = train_quality_model(
        docs, create_literal_df(spark, [], LABELS_SCHEMA)
    )
    assert docs.select(quality_score(untrained_model)).distinct().collect() == [(0.5,)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(22)
    chunks = rng.integers(97, 123, (6, 1, byte_cnn.CHUNK_BYTES), np.uint8)
    labels = np.arange(6) % 2
    texts = pa.array([chunk.tobytes() for chunk in chunks])
    network = byte_cnn.train(chunks, labels, updates=5)

    def loss(name, delta):
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        return -np.log(
            np.abs(1 - labels - byte_cnn.predict_probabilities(perturbed, texts))
        ).mean()

    for name, grad in (
        byte_cnn.compute_gradients(network, chunks, labels)._asdict().items()
    ):
        step = 1e-4 * np.sign(grad)
        assert loss(name, step) - loss(name, -step) == pytest.approx(
            2 * (grad * step).sum(), 0.02
        )


def test_training_chunks_cover_entire_long_text(spark, monkeypatch):
    monkeypatch.setattr(
        "comarca.llm.quality.train", lambda chunks, *_: chunks.tobytes()
    )
    markers = [f"<{number:05}>" for number in range(2000)]
    docs = documents(spark, [(1, "".join(markers))])
    training_bytes = train_quality_model(
        docs, create_literal_df(spark, [(1, 1)], LABELS_SCHEMA)
    )
    assert all(marker.encode() in training_bytes for marker in markers)


def test_probabilities_match_reference_forward_pass(model):
    chunk_size = byte_cnn.CHUNK_BYTES
    kernel_size = byte_cnn.FILTER_BYTES

    def compute_chunk_logit(chunk):
        windows = (
            chunk[start : start + kernel_size]
            for start in range(chunk_size - kernel_size + 1)
        )
        activations = [
            sum(model.filters[n, byte] for n, byte in enumerate(window))
            for window in windows
        ]
        pooled = np.max(activations, axis=0) + model.filter_bias
        return np.maximum(pooled @ model.hidden + model.hidden_bias, 0) @ model.output

    def compute_probability(text):
        starts = [
            *range(0, len(text) - chunk_size, byte_cnn.CHUNK_STRIDE),
            len(text) - chunk_size,
        ]
        logit = (
            np.mean(
                [
                    compute_chunk_logit(text[start : start + chunk_size])
                    for start in starts
                ]
            )
            + model.output_bias[0]
        )
        return 1 / (1 + np.exp(-logit))

    rng = random.Random(23)
    texts = [
        make_text(rng, 400).encode()[:n]
        for make_text in (prose, junk)
        for n in (128, 129, 248, 900)
    ]
    actual = byte_cnn.predict_probabilities(model, pa.array(texts))
    assert actual == pytest.approx(list(map(compute_probability, texts)), rel=1e-4)
