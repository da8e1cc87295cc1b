"""A bidirectional LSTM with a conditional random field (CRF) layer, over fixed-length windows.

Based on Huang, Xu and Yu, "Bidirectional LSTM-CRF models for sequence tagging" (2015). Gates and
cells use hard sigmoid and hard tanh (clipped linear) activations, since the smooth versions would
dominate the runtime. Arrays have time as their first axis and windows as their last, and both
directions are computed together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from plumewatch.llm.training import Weights

Step = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def init_weights(
    embeddings: np.ndarray, hidden_size: int, num_tags: int, rng: np.random.Generator
) -> Weights:
    """Initialize the model weights. Gate order is input, forget, output, candidate."""
    gates = rng.normal(
        0, 0.06, (2, 4, hidden_size, embeddings.shape[1] + hidden_size + 1)
    )
    gates[:, 3] *= 3
    gates[..., -1] = np.c_[[0.4, 0.7, 0.6, 0.0]]
    weights = {
        "embeddings": embeddings.T,
        "gates": gates.reshape(2, 4 * hidden_size, -1),
        "output": rng.normal(0, 0.3, (2, num_tags, hidden_size)),
        "transitions": np.eye(num_tags),
    }
    return {
        name: np.array(array, np.float32, order="C") for name, array in weights.items()
    }


def decode(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return the most likely tag sequence for each window."""
    scores = np.zeros(_score_shape(weights, symbols), weights["output"].dtype)
    for t, (*_, hidden) in enumerate(_steps(weights, symbols)):
        forward_scores, backward_scores = weights["output"] @ hidden
        scores[t] += forward_scores
        scores[-1 - t] += backward_scores
    return viterbi(scores, weights["transitions"])


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the path with the best total emission and transition score. Overwrites ``scores``."""
    for t in range(1, len(scores)):
        scores[t] += (scores[t - 1, :, None] + transitions[:, :, None]).max(axis=0)
    tags = np.empty(scores[:, 0].shape, np.uint8)
    tags[-1] = scores[-1].argmax(axis=0)
    for t in reversed(range(len(scores) - 1)):
        tags[t] = (scores[t] + transitions.take(tags[t + 1], axis=1)).argmax(axis=0)
    return tags


def loss_and_gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Return the negative log-likelihood of ``tags`` and its gradient for each weight."""
    steps = [[array.copy() for array in step] for step in _steps(weights, symbols)]
    inputs, gates, cells, hidden = map(np.stack, zip(*steps, strict=True))
    emissions = weights["output"] @ hidden
    scores = emissions[:, 0] + emissions[::-1, 1]
    loss, grad_scores, grad_transitions = _crf_loss(
        scores, weights["transitions"], tags
    )

    grad_emissions = np.stack([grad_scores, grad_scores[::-1]], axis=1).astype(
        hidden.dtype
    )
    grad_gates, grad_inputs = _backprop_through_time(
        weights, gates, cells, weights["output"].mT @ grad_emissions
    )
    bidirectional_symbols = np.stack([symbols, symbols[::-1]], axis=1).ravel()
    embedding_dim, vocab_size = weights["embeddings"].shape
    grad_embeddings = [
        np.bincount(bidirectional_symbols, grad_inputs[:, :, dim].ravel(), vocab_size)
        for dim in range(embedding_dim)
    ]
    return loss, {
        "embeddings": np.array(grad_embeddings),
        "gates": (grad_gates @ inputs.mT).sum(axis=0),
        "output": (grad_emissions @ hidden.mT).sum(axis=0),
        "transitions": grad_transitions,
    }


def _score_shape(weights: Weights, symbols: np.ndarray) -> tuple[int, int, int]:
    return len(symbols), len(weights["transitions"]), symbols.shape[1]


def _steps(weights: Weights, symbols: np.ndarray) -> Iterator[Step]:
    """Yield each step's inputs, gates, cell and hidden state. The next step overwrites them."""
    embeddings = weights["embeddings"]
    hidden_size = weights["output"].shape[-1]
    inputs, gates, cell, hidden = (
        np.zeros((2, rows, symbols.shape[1]), embeddings.dtype)
        for rows in (
            len(embeddings) + hidden_size + 1,
            4 * hidden_size,
            hidden_size,
            hidden_size,
        )
    )
    inputs[:, -1] = 1
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
    sigmoid_gates = gates[:, : 3 * hidden_size]
    for forward_symbols, backward_symbols in zip(symbols, symbols[::-1], strict=True):
        inputs[0, : len(embeddings)] = embeddings.take(forward_symbols, axis=1)
        inputs[1, : len(embeddings)] = embeddings.take(backward_symbols, axis=1)
        inputs[:, len(embeddings) : -1] = hidden
        np.matmul(weights["gates"], inputs, out=gates)
        sigmoid_gates.clip(0, 1, out=sigmoid_gates)
        candidate.clip(-1, 1, out=candidate)
        cell *= forget_gate
        cell += input_gate * candidate
        cell.clip(-1, 1, out=cell)
        np.multiply(output_gate, cell, out=hidden)
        yield inputs, gates, cell, hidden


def _backprop_through_time(
    weights: Weights, gates: np.ndarray, cells: np.ndarray, grad_hidden: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate each step's hidden state gradient to the gate pre-activations and inputs."""
    hidden_size = cells.shape[2]
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
    lower_bounds = np.c_[np.repeat([0, -1], [3 * hidden_size, hidden_size])].astype(
        gates.dtype
    )
    grad_gates = np.concatenate([candidate, prev_cells, cells, input_gate], axis=2)
    grad_gates *= (gates > lower_bounds) & (gates < 1)
    cell_is_unsaturated = np.abs(cells) < 1

    grad_inputs, grad_recurrent, grad_cell = [], 0, 0
    for t in reversed(range(len(gates))):
        grad_output = grad_hidden[t] + grad_recurrent
        grad_cell = (grad_cell + grad_output * output_gate[t]) * cell_is_unsaturated[t]
        grad_gates[t] *= np.concatenate(
            [grad_cell, grad_cell, grad_output, grad_cell], axis=1
        )
        grad_inputs.append(weights["gates"].mT @ grad_gates[t])
        grad_recurrent = grad_inputs[-1][:, -1 - hidden_size : -1]
        grad_cell = grad_cell * forget_gate[t]
    return grad_gates, np.stack(grad_inputs[::-1])


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its score and transition gradients using scaled forward-backward."""
    exp_scores = np.exp(scores, dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scale = np.empty_like(exp_scores[:, :1])
    for t in range(len(exp_scores)):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        scale[t] = forward[t].sum(axis=0)
        forward[t] /= scale[t]
    exp_scores /= scale
    for t in reversed(range(1, len(exp_scores))):
        backward[t - 1] = exp_transitions @ (exp_scores[t] * backward[t])

    one_hot_tags = (tags[:, None] == np.c_[: len(exp_transitions)]).astype(np.float64)
    observed_counts = (one_hot_tags[:-1] @ one_hot_tags[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scale).sum()
        - (scores * one_hot_tags).sum()
        - (transitions * observed_counts).sum()
    )
    return loss, forward * backward - one_hot_tags, expected_counts - observed_counts
