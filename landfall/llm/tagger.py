"""A character-level bidirectional LSTM with a linear-chain CRF output layer, in NumPy.

Uses BIO tags: outside, plus begin and inside for each entity kind (Lample et al., "Neural
architectures for named entity recognition", 2016). Scores are relative to the all-outside path,
which scores 0. The activation is softsign, x / (1 + |x|), at a fifth of the cost of tanh. Arrays
are laid out as (time, features, windows), so each step is vectorised over windows and directions.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from landfall.llm.adam import Weights, init_weight_matrix

# The vocabulary is ASCII, plus OTHER for any non-ASCII character and EDGE for padding.
OTHER, EDGE = 128, 129

_EMBEDDING, _HIDDEN = 7, 8


class Detection(NamedTuple):
    window: int
    kind: int
    start: int
    end: int
    score: float


def init_weights(rng: np.random.Generator, num_kinds: int) -> Weights:
    """Initialise weights with similar embeddings among digits and among letters.

    Forget gate biases vary to cover a range of timescales. Each entity kind has four transitions:
    O -> B, B -> I, I -> I and I -> O.
    """
    embedding = rng.standard_normal((_EMBEDDING, EDGE + 1)).astype(np.float32)
    for in_char_class in (str.isdigit, str.isalpha):
        group = [code for code in range(OTHER) if in_char_class(chr(code))]
        embedding[:, group] = embedding[:, group[:1]] + 0.1 * embedding[:, group]
    cell_weights = (
        2 * init_weight_matrix(rng, 2, _EMBEDDING + 1 + _HIDDEN, 4 * _HIDDEN).mT.copy()
    )
    cell_weights[:, :_HIDDEN, _EMBEDDING] = np.geomspace(0.5, 8, _HIDDEN)
    return {
        "embedding": embedding,
        "cells": cell_weights,
        "output": init_weight_matrix(rng, 2, _HIDDEN, 2 * num_kinds).mT.copy(),
        "transitions": np.full((4, num_kinds, 1), -1, np.float32),
    }


def decode(weights: Weights, char_ids: np.ndarray) -> Iterator[Detection]:
    """Yield the spans on each window's Viterbi path, with their contributions to the path score.

    `char_ids` has shape (time, windows). A window's first and last positions are always tagged O.
    """
    _, b_to_i, i_to_i, i_to_o = weights["transitions"]
    begin, inside = np.split(_compute_tag_scores(weights, char_ids), 2, axis=1)
    outside = _viterbi(weights["transitions"], begin, inside)
    for window in np.flatnonzero(outside[-1] > 0):
        best = outside[:, window]
        while best[-1] > 0:
            end = int(best.argmax())
            kind = int((inside[end - 1, :, window] + i_to_o[:, 0]).argmax())
            prefix = slice(end - 1), kind, window
            from_begin = begin[prefix] + b_to_i[kind] >= inside[prefix] + i_to_i[kind]
            start = int(np.flatnonzero(from_begin)[-1])
            yield Detection(
                int(window), kind, start, end, float(best[end] - best[start - 1])
            )
            best = best[:start]


def spans_to_tags(
    length: int, spans: list[tuple[int, int, int]], num_kinds: int
) -> np.ndarray:
    """Convert (kind, start, end) spans to BIO tags.

    Spans shorter than two characters, or overlapping or adjacent to a tagged span, are skipped.
    """
    tags = np.zeros(length, np.uint8)
    for kind, start, end in spans:
        if end - start > 1 and not tags[start - 1 : end + 1].any():
            tags[start], tags[start + 1 : end] = 1 + kind, 1 + num_kinds + kind
    return tags


def compute_loss_and_gradients(
    weights: Weights, char_ids: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Return the tags' negative log-likelihood, averaged over windows, and its gradients."""
    cache: list[tuple[np.ndarray, ...]] = []
    inputs = _rnn_forward(weights, char_ids, cache)
    loss, d_emissions, d_transitions = _crf_loss_and_gradients(
        _compute_emissions(weights, inputs), weights["transitions"], tags
    )
    d_emissions = np.stack([d_emissions, d_emissions[::-1]], axis=1)
    d_gates = _rnn_backward(weights, cache, weights["output"].mT @ d_emissions)
    d_embedded = weights["cells"][:, :, :_EMBEDDING].mT @ d_gates
    d_embedded = (d_embedded[:, 0] + d_embedded[::-1, 1]).swapaxes(0, 1)
    d_embedding = [
        np.bincount(char_ids.ravel(), row.ravel(), EDGE + 1) for row in d_embedded
    ]
    return loss, {
        "embedding": np.array(d_embedding, inputs.dtype),
        "cells": (d_gates @ inputs[:-1].mT).sum(axis=0),
        "output": (d_emissions @ inputs[1:, :, -_HIDDEN:].mT).sum(axis=0),
        "transitions": d_transitions,
    }


def _compute_tag_scores(weights: Weights, char_ids: np.ndarray) -> np.ndarray:
    """Fuse `_rnn_forward` and `_compute_emissions` for inference, without storing activations.

    Every step reuses the same few buffers, which stay in the CPU cache. Their shape is
    (features, directions, windows), so each gate is contiguous in memory.
    """
    embedding = weights["embedding"]
    cell_weights = weights["cells"]
    output_weights = weights["output"]
    num_steps, num_windows = char_ids.shape
    inputs, gates, scale, cell, cell_act = (
        np.zeros((num_features, 2, num_windows), embedding.dtype)
        for num_features in (
            _EMBEDDING + 1 + _HIDDEN,
            4 * _HIDDEN,
            4 * _HIDDEN,
            _HIDDEN,
            _HIDDEN,
        )
    )
    inputs[_EMBEDDING] = 1
    embedded = inputs[:_EMBEDDING]
    hidden = inputs[-_HIDDEN:]
    control_gates = gates[: 3 * _HIDDEN]
    forget_gate, in_gate, out_gate, candidate = np.split(gates, 4)
    one = np.array(1, embedding.dtype)
    half = np.array(0.5, embedding.dtype)
    scores = np.zeros(
        (num_steps, output_weights.shape[1], num_windows), embedding.dtype
    )
    bidirectional_ids = np.stack([char_ids, char_ids[::-1]], axis=1)
    for step_ids, forward_scores, backward_scores in zip(
        bidirectional_ids, scores, scores[::-1]
    ):
        embedding.take(step_ids, axis=1, out=embedded, mode="clip")
        np.matmul(cell_weights, inputs.swapaxes(0, 1), out=gates.swapaxes(0, 1))
        np.abs(gates, out=scale)
        scale += one
        gates /= scale
        control_gates += one
        cell *= forget_gate
        candidate *= in_gate
        cell += candidate
        cell *= half
        np.abs(cell, out=cell_act)
        cell_act += one
        np.divide(cell, cell_act, out=cell_act)
        np.multiply(out_gate, cell_act, out=hidden)
        emissions = output_weights @ hidden.swapaxes(0, 1)
        forward_scores += emissions[0]
        backward_scores += emissions[1]
    return scores


def _viterbi(
    transitions: np.ndarray, begin: np.ndarray, inside: np.ndarray
) -> np.ndarray:
    """Overwrite `begin` and `inside` with best-path scores and return those for the O tag."""
    # Repeat across windows up front: on arrays this small, broadcasting costs more than adding.
    o_to_b, b_to_i, i_to_i, i_to_o = np.repeat(transitions, begin.shape[2], axis=2)
    outside = np.zeros((len(begin), begin.shape[2]), begin.dtype)
    begin[0] = inside[0] = -np.inf
    for (prev_o, prev_b, prev_i), (curr_o, curr_b, curr_i) in pairwise(
        zip(outside, begin, inside)
    ):
        curr_b += prev_o + o_to_b
        curr_i += np.maximum(prev_b + b_to_i, prev_i + i_to_i)
        np.maximum(prev_o, np.maximum.reduce(prev_i + i_to_o), out=curr_o)
    return outside


def _rnn_forward(
    weights: Weights, char_ids: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Run the LSTM and return [embedding, 1, previous hidden state] per step and direction."""
    num_steps, num_windows = char_ids.shape
    embedded = weights["embedding"].take(char_ids, axis=1, mode="clip").swapaxes(0, 1)
    inputs = np.empty(
        (num_steps + 1, 2, _EMBEDDING + 1 + _HIDDEN, num_windows), embedded.dtype
    )
    inputs[:-1, 0, :_EMBEDDING], inputs[:-1, 1, :_EMBEDDING] = embedded, embedded[::-1]
    inputs[:, :, _EMBEDDING], inputs[0, :, -_HIDDEN:] = 1, 0
    cell = np.zeros((2, _HIDDEN, num_windows), embedded.dtype)
    for t in range(num_steps):
        gates = weights["cells"] @ inputs[t]
        scale = np.abs(gates)
        scale += 1
        gates /= scale
        # Shift the forget, input and output gates to (0, 2); halve the cell state to compensate.
        gates[:, : 3 * _HIDDEN] += 1
        forget_gate, in_gate, out_gate, candidate = gates.reshape(
            2, 4, _HIDDEN, num_windows
        ).swapaxes(0, 1)
        prev_cell = cell
        cell = 0.5 * (forget_gate * cell + in_gate * candidate)
        cell_act = cell / (1 + np.abs(cell))
        np.multiply(out_gate, cell_act, out=inputs[t + 1, :, -_HIDDEN:])
        if cache is not None:
            cache.append(
                (forget_gate, in_gate, out_gate, candidate, prev_cell, cell_act, scale)
            )
    return inputs


def _rnn_backward(weights: Weights, cache: list, d_outputs: np.ndarray) -> np.ndarray:
    """Compute the gradients of the gate pre-activations by backpropagation through time."""
    recurrent_weights = weights["cells"][:, :, -_HIDDEN:].mT.copy()
    d_gates = np.empty((len(cache), *cache[0][-1].shape), d_outputs.dtype)
    d_cell = d_recurrent = 0
    for t in reversed(range(len(cache))):
        forget_gate, in_gate, out_gate, candidate, prev_cell, cell_act, scale = cache[t]
        d_hidden = d_outputs[t] + d_recurrent
        d_cell = 0.5 * (d_cell + d_hidden * out_gate * (1 - np.abs(cell_act)) ** 2)
        parts = (
            d_cell * prev_cell,
            d_cell * candidate,
            d_hidden * cell_act,
            d_cell * in_gate,
        )
        np.divide(np.concatenate(parts, axis=1), scale**2, out=d_gates[t])
        d_cell = d_cell * forget_gate
        d_recurrent = recurrent_weights @ d_gates[t]
    return d_gates


def _compute_emissions(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    forward_weights, backward_weights = weights["output"]
    emissions = forward_weights @ inputs[1:, 0, -_HIDDEN:]
    emissions += backward_weights @ inputs[:0:-1, 1, -_HIDDEN:]
    return emissions


def _crf_loss_and_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and gradients (expected minus observed counts) by forward-backward."""
    num_steps, num_windows = tags.shape
    num_kinds = transitions.shape[1]
    outside, begin, inside = np.zeros(num_kinds, int), *np.arange(
        1, 1 + 2 * num_kinds
    ).reshape(2, -1)
    allowed = np.array([outside, begin, inside, inside]), np.array(
        [begin, inside, inside, outside]
    )
    trans_matrix = np.zeros((1 + 2 * num_kinds,) * 2)
    trans_matrix[0, 0], trans_matrix[allowed] = 1, np.exp(transitions[..., 0])
    potentials = np.exp(np.pad(emissions, [(0, 0), (1, 0), (0, 0)])).astype(np.float64)
    potentials[[0, -1], 1:] = 0

    alpha = potentials.copy()
    beta = np.ones_like(potentials)
    scales = np.ones((num_steps, 1, num_windows))
    for t in range(1, num_steps):
        alpha[t] *= trans_matrix.T @ alpha[t - 1]
        scales[t] = alpha[t].sum(axis=0)
        alpha[t] /= scales[t]
    potentials /= scales
    for t in reversed(range(1, num_steps)):
        beta[t - 1] = trans_matrix @ (potentials[t] * beta[t])

    one_hot_tags = (tags[:, None] == np.arange(len(trans_matrix))[:, None]).astype(
        np.float64
    )
    observed_counts = (one_hot_tags[:-1] @ one_hot_tags[1:].mT).sum(axis=0)[allowed][
        ..., None
    ]
    expected_counts = trans_matrix * (alpha[:-1] @ (potentials * beta)[1:].mT).sum(
        axis=0
    )
    gold_score = (one_hot_tags[:, 1:] * emissions).sum() + (
        observed_counts * transitions
    ).sum()
    d_emissions = (alpha * beta - one_hot_tags)[:, 1:] / num_windows
    d_transitions = (
        expected_counts[allowed][..., None] - observed_counts
    ) / num_windows
    loss = (np.log(scales).sum() - gold_score) / num_windows
    return (
        loss,
        d_emissions.astype(emissions.dtype),
        d_transitions.astype(emissions.dtype),
    )
