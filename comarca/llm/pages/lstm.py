"""A bidirectional LSTM for sequence labelling, implemented in NumPy.

Sequences are concatenated without padding. Each time step advances only the active sequences, in
both directions at once, so a very long sequence adds no work for the others.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from comarca.llm.batches import lengths_to_offsets

EMBEDDING_UNITS = 32
LSTM_UNITS = 16

# Each mini-batch contains one randomly positioned window from each sampled sequence.
_SEQUENCES_PER_UPDATE, _WINDOW = 24, 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.015, 0.05


class Labeller(NamedTuple):
    """Model weights. The first axis of ``gates``, ``gate_bias`` and ``output`` is the direction."""

    embedding: np.ndarray
    gates: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class _StepState(NamedTuple):
    """Activations of one time step, indexed by direction and sequence."""

    rows: np.ndarray
    inputs: np.ndarray
    gates: list[np.ndarray]
    earlier_cell: np.ndarray
    squashed_cell: np.ndarray
    state: np.ndarray


def predict_probabilities(
    model: Labeller, feature_batches: Iterable[np.ndarray], lengths: np.ndarray
) -> np.ndarray:
    """Return the probability of label 1 for each item. Feature batches may have any size."""
    if not lengths.any():
        return np.zeros(0)
    embedded = np.concatenate(
        [np.tanh(batch @ model.embedding) for batch in feature_batches]
    )
    return _output_layer(model, _forward_steps(model, embedded, lengths), len(embedded))


def train(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: Sequence[int],
    updates: int,
    seed: int = 0,
) -> Labeller:
    """Train with Adam. Items with NaN labels provide context but are excluded from the loss."""
    rng = np.random.default_rng(seed)
    model = _init_labeller(features.shape[1], rng)
    lengths, offsets = np.array(lengths), lengths_to_offsets(lengths)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in model]
    for update in range(1, updates + 1):
        seq_ids = rng.integers(len(lengths), size=_SEQUENCES_PER_UPDATE)
        widths = lengths[seq_ids].clip(max=_WINDOW)
        starts = offsets[seq_ids] + rng.integers(lengths[seq_ids] - widths + 1)
        rows = np.concatenate(
            [start + np.arange(width) for start, width in zip(starts, widths)]
        )
        grads = compute_gradients(model, features[rows], labels[rows], widths)
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - update / updates))
        for weights, grad, (avg, avg_sq) in zip(model, grads, moments):
            avg += 0.1 * (grad - avg)
            avg_sq += 0.01 * (grad**2 - avg_sq)
            step = (
                avg / (1 - 0.9**update) / (np.sqrt(avg_sq / (1 - 0.99**update)) + 1e-5)
            )
            weights -= learning_rate * (step + _WEIGHT_DECAY * weights)
    return model


def compute_gradients(
    model: Labeller, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
) -> Labeller:
    """Compute the gradients of the mean cross-entropy loss by backpropagation through time."""
    embedded = np.tanh(features @ model.embedding)
    steps = list(_forward_steps(model, embedded, lengths))
    d_logits = np.nan_to_num(_output_layer(model, steps, len(labels)) - labels) / len(
        labels
    )
    d_logits = d_logits.astype(embedded.dtype)

    grads = Labeller(*map(np.zeros_like, model))
    d_embedded = np.zeros((2, *embedded.shape), embedded.dtype)
    d_states, d_cells = np.zeros((2, 2, len(lengths), LSTM_UNITS), embedded.dtype)
    for step in reversed(steps):
        input_gate, forget_gate, output_gate, candidate = step.gates
        num_active = step.rows.shape[1]
        d_logit = d_logits[step.rows][..., None]
        d_state = d_states[:, :num_active] + d_logit * model.output.mT
        d_cell = d_cells[:, :num_active] + d_state * output_gate * (
            1 - step.squashed_cell**2
        )
        d_per_gate = [
            d_cell * candidate * input_gate * (1 - input_gate),
            d_cell * step.earlier_cell * forget_gate * (1 - forget_gate),
            d_state * step.state * (1 - output_gate),
            d_cell * input_gate * (1 - candidate**2),
        ]
        d_gates = np.concatenate(d_per_gate, axis=2)
        d_inputs = d_gates @ model.gates.mT
        d_embedded[[[0], [1]], step.rows] = d_inputs[..., :EMBEDDING_UNITS]
        d_states[:, :num_active] = d_inputs[..., EMBEDDING_UNITS:]
        d_cells[:, :num_active] = d_cell * forget_gate
        grads.gates[:] += step.inputs.mT @ d_gates
        grads.gate_bias[:] += d_gates.sum(axis=1, keepdims=True)
        grads.output[:] += step.state.mT @ d_logit
    grads.embedding[:] = features.T @ (d_embedded.sum(axis=0) * (1 - embedded**2))
    grads.output_bias[:] = d_logits.sum()
    return grads


def _init_labeller(num_features: int, rng: np.random.Generator) -> Labeller:
    fan_in = EMBEDDING_UNITS + LSTM_UNITS
    # Initialise the forget gate bias to 1 so cells retain their state early in training.
    gate_bias = np.tile(np.repeat([0, 1, 0, 0], LSTM_UNITS), (2, 1, 1))
    weights = (
        rng.normal(0, 0.05, (num_features, EMBEDDING_UNITS)),
        rng.normal(0, fan_in**-0.5, (2, fan_in, 4 * LSTM_UNITS)),
        gate_bias,
        rng.normal(0, LSTM_UNITS**-0.5, (2, LSTM_UNITS, 1)),
        np.zeros(1),
    )
    return Labeller(*(array.astype(np.float32) for array in weights))


def _forward_steps(
    model: Labeller, embedded: np.ndarray, lengths: np.ndarray
) -> Iterator[_StepState]:
    longest_first = np.argsort(-lengths)
    starts = lengths_to_offsets(lengths)[longest_first]
    lengths = lengths[longest_first]
    start_rows = np.stack([starts, starts + lengths - 1])
    directions = np.array([[1], [-1]])
    state, cell = np.zeros((2, 2, len(lengths), LSTM_UNITS), embedded.dtype)
    for time_step, num_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths[0]))
    ):
        rows = start_rows[:, :num_active] + time_step * directions
        inputs = np.concatenate([embedded[rows], state[:, :num_active]], axis=2)
        gate_logits = (inputs @ model.gates + model.gate_bias).reshape(
            2, num_active, 4, -1
        )
        input_gate, forget_gate, output_gate = _sigmoid(
            gate_logits[:, :, :3]
        ).transpose(2, 0, 1, 3)
        candidate = np.tanh(gate_logits[:, :, 3])
        prev_cell = cell[:, :num_active]
        cell = forget_gate * prev_cell + input_gate * candidate
        tanh_cell = np.tanh(cell)
        state = output_gate * tanh_cell
        yield _StepState(
            rows,
            inputs,
            [input_gate, forget_gate, output_gate, candidate],
            prev_cell,
            tanh_cell,
            state,
        )


def _output_layer(
    model: Labeller, steps: Iterable[_StepState], num_items: int
) -> np.ndarray:
    logits = np.zeros((2, num_items, 1))
    for step in steps:
        logits[[[0], [1]], step.rows] = step.state @ model.output
    return _sigmoid(logits.sum(axis=(0, 2)) + model.output_bias)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
