"""Batched forward-backward algorithm for a hidden Markov model over symbol sequences (Rabiner, 1989).

Sequences are packed longest first, so each time step is one matrix product for the whole batch. Each step is
scaled to sum to 1, and the likelihood is the product of the scale factors, computed in log space to avoid underflow.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tickloom.llm import arrays

# Smoothing pseudo-counts. The symbol prior is split across states in proportion to their occupancy.
_SYMBOL_PRIOR = 0.5
_TRANSITION_PRIOR = 0.1
_LEAK = 1e-4


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM parameters, indexed as ``initial[state]``, ``transition[from, to]`` and ``emission[state, symbol]``.

    Expected counts are stored in one matrix with a column per state: a row of emission counts per symbol, then
    a row of transition counts per source state, then one row of initial state counts.
    """

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        """Estimate parameters from counts (M-step). Transitions keep a minimum probability so training can still learn them."""
        states = counts.shape[1]
        emission_counts = counts[: -states - 1].T
        transition_counts = counts[-states - 1 : -1]
        initial_counts = counts[-1]
        occupancy = _normalize_rows(emission_counts.sum(axis=1) + 1)
        transition = (1 - _LEAK) * _normalize_rows(
            transition_counts + _TRANSITION_PRIOR
        ) + _LEAK / states
        # Taking columns from a matrix that is not C-contiguous would copy the whole matrix at every time step.
        emission = np.ascontiguousarray(
            _normalize_rows(emission_counts + _SYMBOL_PRIOR * occupancy[:, None])
        )
        return cls(
            _normalize_rows(initial_counts + _TRANSITION_PRIOR), transition, emission
        )

    def in_single_precision(self) -> "HiddenMarkovModel":
        """Return a float32 copy, which halves memory traffic and is precise enough for counts over short sequences."""
        return HiddenMarkovModel(
            *(
                param.astype(np.float32)
                for param in (self.initial, self.transition, self.emission)
            )
        )

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each full sequence."""
        order, packed_symbols, step_offsets = _pack_sequences(symbols, offsets)
        log_likelihoods = np.zeros(len(order))
        for _, scale in self._forward(packed_symbols, step_offsets):
            log_likelihoods[: len(scale)] += np.log10(scale)
        return log_likelihoods[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute expected counts with the forward-backward algorithm (E-step)."""
        order, packed_symbols, step_offsets = _pack_sequences(symbols, offsets)
        states, n_symbols = self.emission.shape
        forward = list(self._forward(packed_symbols, step_offsets))
        beta = np.ones((states, len(order)), self.emission.dtype)
        transition_weights = np.zeros((states, states))
        posterior = np.empty((states, len(symbols)), self.emission.dtype)
        for step in reversed(range(len(forward))):
            alpha, scale = forward.pop()
            step_slice = slice(step_offsets[step], step_offsets[step + 1])
            batch_size = len(scale)
            np.multiply(alpha, beta[:, :batch_size], out=posterior[:, step_slice])
            if step:
                weighted_beta = (
                    self.emission.take(packed_symbols[step_slice], axis=1)
                    * beta[:, :batch_size]
                    * (1 / scale)
                )
                transition_weights += forward[-1][0][:, :batch_size] @ weighted_beta.T
                beta[:, :batch_size] = self.transition @ weighted_beta
        emission_counts = np.stack(
            [np.bincount(packed_symbols, weights, n_symbols) for weights in posterior],
            axis=1,
        )
        return np.vstack(
            [
                emission_counts,
                transition_weights * self.transition,
                posterior[:, : len(order)].sum(axis=1),
            ]
        )

    def _forward(
        self, packed_symbols: np.ndarray, step_offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the active sequences' state probabilities and scale factors (symbol probabilities) at each time step."""
        predicted = self.initial[:, None]
        for start, end in zip(step_offsets[:-1], step_offsets[1:], strict=True):
            alpha = self.emission.take(packed_symbols[start:end], axis=1)
            alpha *= predicted[:, : end - start]
            scale = alpha.sum(axis=0)
            alpha *= 1 / scale
            yield alpha, scale
            predicted = self.transition.T @ alpha


def seed_counts(
    states: int, n_symbols: int, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Initialize counts from a heuristic state assignment, which needs far fewer iterations than random initialization.

    Symbols are numbered by frequency. A sequence's most frequent symbol, a proxy for its language or topic,
    selects a pair of states, and each symbol's parity selects one of the two.
    """
    sequence_ids = arrays.offsets_to_row_indices(offsets)
    pair_keys = np.sort(sequence_ids * n_symbols + symbols)
    run_offsets = arrays.run_offsets(pair_keys)
    run_sequence_ids, run_symbols = np.divmod(pair_keys[run_offsets[:-1]], n_symbols)
    top_symbol_keys = np.minimum.reduceat(
        run_symbols - np.diff(run_offsets) * n_symbols,
        arrays.run_offsets(run_sequence_ids)[:-1],
    )
    state = (2 * (top_symbol_keys % n_symbols)[sequence_ids] + symbols % 2) % states

    prev_state = np.roll(state, 1)
    prev_state[offsets[:-1]] = states
    flat_indices = np.concatenate(
        [symbols * states + state, (n_symbols + prev_state) * states + state]
    )
    return (
        np.bincount(flat_indices, minlength=(n_symbols + states + 1) * states)
        .reshape(-1, states)
        .astype(float)
    )


def _pack_sequences(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sequence indices by descending length, the symbols in time-major order, and the time step offsets."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = arrays.lengths_to_offsets(batch_sizes)
    return (
        order,
        symbols[
            offsets[order][arrays.ranges(0, batch_sizes)]
            + arrays.offsets_to_row_indices(step_offsets)
        ],
        step_offsets,
    )


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
