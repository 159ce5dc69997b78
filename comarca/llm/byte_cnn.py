"""A small byte-level convolutional neural network (CNN), implemented in NumPy.

Each text is split into overlapping chunks. Every chunk passes through a convolution, max pooling
and a hidden layer, and the chunk logits are averaged to give one probability. Pooling per chunk
also lets the model detect absent features: in a repetitive passage, few filters activate.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from comarca.llm.batches import concat_bytes, lengths_to_offsets

CHUNK_BYTES = 128
CHUNK_STRIDE = 120
FILTER_BYTES = 4
NUM_FILTERS = 32
HIDDEN_UNITS = 32
TEXTS_PER_UPDATE = 64
CHUNKS_PER_TEXT = 4

# Texts shorter than one chunk are padded with a byte that never occurs in UTF-8.
PADDING = b"\xff"

_CONV_POSITIONS = CHUNK_BYTES - FILTER_BYTES + 1
_CHUNKS_PER_STEP = 1024
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.05


class ByteCnn(NamedTuple):
    """Model weights. ``filters`` is indexed by kernel offset, byte value and filter."""

    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def predict_probabilities(model: ByteCnn, texts: pa.Array) -> np.ndarray:
    """Return the probability of label 1 per text. Texts must be padded to at least one chunk."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    chunk_counts = (lengths - CHUNK_BYTES + CHUNK_STRIDE - 1) // CHUNK_STRIDE + 1
    first_chunks = lengths_to_offsets(chunk_counts)[:-1]
    text_idx = np.repeat(np.arange(len(texts)), chunk_counts)
    offsets = (np.arange(len(text_idx)) - first_chunks[text_idx]) * CHUNK_STRIDE
    starts = lengths_to_offsets(lengths)[text_idx] + np.minimum(
        offsets, lengths[text_idx] - CHUNK_BYTES
    )

    windows = sliding_window_view(
        np.frombuffer(concat_bytes(texts), np.uint8), CHUNK_BYTES
    )
    chunk_logits = [
        _hidden_layer(model, _max_pool(model, windows[batch_starts])) @ model.output
        for batch_starts in np.split(
            starts, range(_CHUNKS_PER_STEP, len(starts), _CHUNKS_PER_STEP)
        )
    ]
    logit_sums = np.add.reduceat(np.concatenate(chunk_logits), first_chunks)
    return _sigmoid(logit_sums / chunk_counts + model.output_bias)


def train(
    chunks: np.ndarray, labels: np.ndarray, updates: int, seed: int = 0
) -> ByteCnn:
    """Train a model with Adam on labeled examples, each a set of chunks from one text.

    Mini-batches cycle through the examples in order. With no examples, the model predicts 0.5.
    """
    rng = np.random.default_rng(seed)
    model = ByteCnn(
        rng.normal(0, 0.3, (FILTER_BYTES, 256, NUM_FILTERS)).astype(np.float32),
        np.zeros(NUM_FILTERS),
        rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.zeros(1),
    )
    if not len(labels):
        return model
    model.filter_bias[:] = -_max_pool(model, chunks[:_CHUNKS_PER_STEP, 0]).mean(axis=0)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in model]
    for step in range(1, updates + 1):
        batch_idx = (step * TEXTS_PER_UPDATE + np.arange(TEXTS_PER_UPDATE)) % len(
            labels
        )
        grads = compute_gradients(model, chunks[batch_idx], labels[batch_idx])
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / updates))
        for weights, grad, (avg, avg_sq) in zip(model, grads, moments):
            avg += 0.1 * (grad - avg)
            avg_sq += 0.01 * (grad**2 - avg_sq)
            adam_update = (
                avg / (1 - 0.9**step) / (np.sqrt(avg_sq / (1 - 0.99**step)) + 1e-6)
            )
            weights -= learning_rate * (adam_update + _WEIGHT_DECAY * weights)
    return model


def compute_gradients(
    model: ByteCnn, chunks: np.ndarray, labels: np.ndarray
) -> ByteCnn:
    """Compute the gradient of the mean cross-entropy loss with respect to every weight."""
    num_texts, chunks_per_text, _ = chunks.shape
    windows = sliding_window_view(chunks.reshape(-1, CHUNK_BYTES), FILTER_BYTES, axis=1)
    activations = _convolve(model, windows)
    max_idx = activations.argmax(axis=1)
    pooled = (
        np.take_along_axis(activations, max_idx[:, None], 1)[:, 0] + model.filter_bias
    )
    hidden = _hidden_layer(model, pooled)
    logits = (hidden @ model.output).reshape(num_texts, chunks_per_text).mean(axis=1)

    grad_logits = np.repeat(
        (_sigmoid(logits + model.output_bias) - labels) / len(hidden), chunks_per_text
    )
    grad_hidden = np.outer(grad_logits, model.output) * (hidden > 0)
    grad_pooled = grad_hidden @ model.hidden.T
    # With max pooling, only the window with a filter's maximum activation receives a gradient.
    grad_filters = np.zeros_like(model.filters)
    max_windows = np.take_along_axis(windows, max_idx[:, :, None], 1)
    for offset in range(FILTER_BYTES):
        np.add.at(
            grad_filters[offset],
            (max_windows[:, :, offset], np.arange(NUM_FILTERS)),
            grad_pooled,
        )
    return ByteCnn(
        grad_filters,
        grad_pooled.sum(axis=0),
        pooled.T @ grad_hidden,
        grad_hidden.sum(axis=0),
        grad_logits @ hidden,
        grad_logits.sum(keepdims=True),
    )


def _convolve(model: ByteCnn, windows: np.ndarray) -> np.ndarray:
    """Convolve one-hot encoded bytes, which reduces to summing one row of weights per byte."""
    activations = model.filters[0].take(windows[..., 0], axis=0)
    for offset in range(1, FILTER_BYTES):
        activations += model.filters[offset].take(windows[..., offset], axis=0)
    return activations


def _max_pool(model: ByteCnn, chunks: np.ndarray) -> np.ndarray:
    max_activations = np.full((len(chunks), NUM_FILTERS), -np.inf, np.float32)
    for start in range(_CONV_POSITIONS):
        activations = _convolve(model, chunks[:, start : start + FILTER_BYTES])
        np.maximum(max_activations, activations, out=max_activations)
    return max_activations + model.filter_bias


def _hidden_layer(model: ByteCnn, pooled: np.ndarray) -> np.ndarray:
    return np.maximum(pooled @ model.hidden + model.hidden_bias, 0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
