"""A hidden Markov model over integer symbols, vectorized across sequences.

Uses the scaled recursions from Rabiner, "A tutorial on hidden Markov models", 1989.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from landfall.llm.arrays import Ragged, ragged_arange


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with `transitions` indexed by (from, to) state and `emissions` by (symbol, state)."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        """Run the M-step: estimate a model from the output of `expected_counts`."""
        num_states = counts.shape[1]
        transitions = counts[: num_states + 1]
        emissions = counts[num_states + 1 :]
        transitions = transitions / transitions.sum(axis=1, keepdims=True)
        return cls(transitions[0], transitions[1:], emissions / emissions.sum(axis=0))

    def log10_likelihoods(self, sequences: Ragged) -> np.ndarray:
        """Return each sequence's exact log10 likelihood, marginalized over all state paths."""
        steps, sequence_ids = _to_time_major(sequences)
        scales = Ragged.of_rows(
            (scale for _, scale in self._forward(steps)), np.float64
        )
        return np.bincount(sequence_ids, np.log10(scales.values), len(sequences))

    def expected_counts(self, sequences: Ragged) -> np.ndarray:
        """Run the E-step: return a row of start counts, then a row per state and per symbol."""
        steps = _to_time_major(sequences)[0]
        num_symbols, num_states = self.emissions.shape
        step_bounds = list(pairwise(steps.offsets.tolist()))
        # This is the only (states, tokens) array: the backward pass updates it in place.
        occupancy = np.empty((num_states, len(steps.values)), self.emissions.dtype)
        scales = []
        for (begin, end), (alpha, scale) in zip(step_bounds, self._forward(steps)):
            occupancy[:, begin:end] = alpha
            scales.append(scale)
        transition_weights = np.zeros((num_states, num_states))
        weighted_beta = np.empty((num_states, 0), self.emissions.dtype)
        for begin, end in reversed(step_bounds):
            state_probs = occupancy[:, begin:end]
            num_continuing = weighted_beta.shape[1]
            beta = np.empty(state_probs.shape, state_probs.dtype)
            np.matmul(self.transitions, weighted_beta, out=beta[:, :num_continuing])
            beta[:, num_continuing:] = 1
            transition_weights += state_probs[:, :num_continuing] @ weighted_beta.T
            state_probs *= beta
            weighted_beta = self._evidence(steps.values[begin:end])
            weighted_beta *= beta
            weighted_beta /= scales.pop()
        counts = np.empty((1 + num_states + num_symbols, num_states), order="F")
        counts[0] = occupancy[:, : weighted_beta.shape[1]].sum(axis=1)
        counts[1 : 1 + num_states] = transition_weights * self.transitions
        for state, weights in enumerate(occupancy):
            counts[1 + num_states :, state] = np.bincount(
                steps.values, weights, num_symbols
            )
        return counts

    def _forward(self, steps: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each step's scaled forward probabilities (states, sequences) and scale factors."""
        ones = np.ones_like(self.start)
        transitions_t = self.transitions.T.copy()
        predicted = self.start[:, None]
        for symbols in steps:
            alpha = self._evidence(symbols)
            alpha *= predicted[:, : len(symbols)]
            scale = ones @ alpha
            alpha /= scale
            yield alpha, scale
            predicted = transitions_t @ alpha

    def _evidence(self, symbols: np.ndarray) -> np.ndarray:
        """Return the emission probabilities of `symbols`, with shape (states, symbols)."""
        return self.emissions.take(symbols, axis=0).T.copy()


def _to_time_major(sequences: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the symbols grouped by time step, longest sequence first, and their sequence ids."""
    lengths = sequences.lengths
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    ranks = ragged_arange(0, active_counts)
    sequence_ids = np.argsort(-lengths, kind="stable")[ranks.values]
    symbols = sequences.values[sequences.offsets[sequence_ids] + ranks.owners()]
    return ranks.holding(symbols.astype(np.intp)), sequence_ids
