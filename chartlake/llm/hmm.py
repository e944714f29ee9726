"""A hidden Markov model of symbol sequences: expected counts, re-estimation and exact likelihoods.

Every sequence ends in the symbol ``END``, which only state 0 emits. That state's transitions are
therefore the initial state distribution, and concatenated sequences form a single Markov chain.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from chartlake.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
)

END = 0
# Approximate number of symbols per vectorized batch. Sequences are never split across batches.
BATCH_SYMBOLS = 400_000
_ACCUMULATION_BATCH_SIZE = 4096
# Pseudocount per distinct observed symbol, used to smooth each state's emissions.
_EMISSION_PRIOR = 0.1
_TRANSITION_PRIOR = 0.1


@dataclass(frozen=True)
class Counts:
    """Expected counts: transitions indexed by (state, next state), emissions by (symbol, state)."""

    transitions: np.ndarray
    emissions: np.ndarray


@dataclass(frozen=True)
class Totals:
    """Vocabulary-wide totals: non-``END`` emissions per state, ``END`` count and vocabulary size."""

    by_state: np.ndarray
    ends: float
    n_symbols: int
    n_seen: int

    @classmethod
    def of(cls, emissions: np.ndarray) -> "Totals":
        n_seen = np.count_nonzero(emissions.sum(axis=1))
        return cls(
            emissions[END + 1 :].sum(axis=0),
            emissions[END].sum(),
            len(emissions),
            n_seen,
        )


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Transition and emission probabilities, with the same array layout as ``Counts``."""

    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def estimate(
        cls, counts: Counts, totals: Totals | None = None
    ) -> "HiddenMarkovModel":
        """Run the M-step. Unigram smoothing gives every sequence a nonzero probability.

        If ``totals`` covers the full vocabulary, ``counts`` may cover just ``END`` and a subset.
        """
        totals = totals or Totals.of(counts.emissions)
        total_mass = totals.by_state.sum() + totals.ends + totals.n_symbols
        prior = _EMISSION_PRIOR * max(totals.n_seen, 1) / total_mass
        symbol_counts = counts.emissions.sum(axis=1, keepdims=True, dtype=float)
        emissions = counts.emissions + prior * (symbol_counts + 1)
        state_totals = totals.by_state + prior * (total_mass - totals.ends - 1)
        emissions[END, :], emissions[:, 0] = 0, 0
        emissions[END, 0] = state_totals[0] = totals.ends + 1
        emissions /= state_totals
        transitions = counts.transitions + _TRANSITION_PRIOR
        transitions /= transitions.sum(axis=1, keepdims=True)
        return cls(transitions, emissions)

    def expected_counts(
        self, observations: np.ndarray, batch_size: int = BATCH_SYMBOLS
    ) -> Counts:
        """Run the E-step over concatenated sequences, without splitting or truncating any.

        Sequences are batched by length. The counts are independent of sequence order and
        ``batch_size``, up to floating-point rounding.
        """
        lengths = np.diff(np.flatnonzero(observations == END), prepend=-1)
        order = np.argsort(-lengths, kind="stable")
        starts = lengths_to_offsets(lengths)
        batch_starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(lengths[order])[:-1] // batch_size)
        )
        transitions = np.zeros(self.transitions.shape)
        emissions = np.zeros(self.emissions.size)
        emission_probs = self.emissions.astype(np.float32)
        n_states = len(transitions)
        for batch in np.split(order, batch_starts)[1:]:
            n_active = len(batch) - np.cumsum(np.bincount(lengths[batch]))[:-1]
            positions = starts[batch][
                concat_ranges(0, n_active)
            ] + lengths_to_segment_ids(n_active)
            symbols = observations[positions].astype(np.intp)
            posteriors, batch_transitions = self._forward_backward(
                emission_probs.take(symbols, axis=0), n_active
            )
            transitions += batch_transitions
            for start in range(0, len(symbols), _ACCUMULATION_BATCH_SIZE):
                chunk = slice(start, start + _ACCUMULATION_BATCH_SIZE)
                flat_indices = symbols[chunk, None] * n_states + np.arange(n_states)
                np.add.at(
                    emissions,
                    flat_indices.ravel(),
                    posteriors[chunk].ravel().astype(float),
                )
        return Counts(transitions, emissions.reshape(-1, n_states))

    def _forward_backward(
        self, emission_probs: np.ndarray, n_active: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute state posteriors and expected transition counts with scaled forward-backward.

        ``emission_probs`` is time-major: each step has one row for each of its ``n_active[step]``
        unfinished sequences, longest first. It is scaled in place.
        """
        transitions = self.transitions.astype(np.float32)
        offsets = lengths_to_offsets(n_active).tolist()
        forward = np.empty_like(emission_probs)
        predicted = transitions[:1]
        ones = np.ones_like(transitions)
        for start, end in pairwise(offsets):
            predicted = predicted[: end - start]
            scaled = emission_probs[start:end]
            scaled /= (predicted * scaled).dot(ones)
            predicted = np.multiply(predicted, scaled, out=forward[start:end]).dot(
                transitions
            )
        backward = np.ones_like(forward[: n_active[0]])
        transition_counts = np.zeros(transitions.shape)
        transitions_t = transitions.T.copy()
        for step in range(len(n_active) - 1, 0, -1):
            prev_start, start, end = offsets[step - 1 : step + 2]
            prev_alpha = forward[prev_start : prev_start + end - start]
            beta = backward[: end - start]
            weighted_beta = emission_probs[start:end] * beta
            transition_counts += prev_alpha.T.dot(weighted_beta)
            prev_alpha *= weighted_beta.dot(transitions_t, out=beta)
        transition_counts *= self.transitions
        transition_counts[0] += forward[: n_active[0]].sum(axis=0, dtype=float)
        return forward, transition_counts

    def log10_likelihoods(
        self, observations: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each sequence's exact log10 likelihood, using the scaled forward algorithm."""
        order = np.argsort(-lengths, kind="stable")
        starts = lengths_to_offsets(lengths)[order]
        ones = np.ones(len(self.transitions))
        n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        predicted = self.transitions[:1]
        log_probs = np.zeros(len(lengths))
        for step, count in enumerate(n_active.tolist()):
            forward = predicted[:count] * self.emissions.take(
                observations[starts[:count] + step], axis=0
            )
            scale = forward @ ones
            log_probs[:count] += np.log10(scale)
            predicted = (forward @ self.transitions) / scale[:, None]
        return log_probs[np.argsort(order)]


def initialize_counts(
    observations: np.ndarray,
    n_symbols: int,
    n_states: int,
    ranks: np.ndarray | None = None,
) -> Counts:
    """Build initial EM counts. Symbol ids, or ``ranks`` if given, must follow descending frequency.

    Each sequence is assigned a state based on its most frequent symbol, which tends to separate
    languages and registers. All transitions get some mass, since EM cannot learn them from zero.
    """
    ends = np.flatnonzero(observations == END)
    lengths = np.diff(ends, prepend=-1)
    ranks = np.arange(n_symbols) if ranks is None else ranks
    sequences = np.split(observations, ends + 1)[:-1]
    rank_counts = (
        np.unique(ranks[sequence], return_counts=True) for sequence in sequences
    )
    sequence_states = [
        1 + int(values[counts.argmax()]) % (n_states - 1)
        for values, counts in rank_counts
    ]
    states = np.repeat(np.array(sequence_states, dtype=np.int32), lengths)
    states[ends] = 0
    pair_counts = np.bincount(
        np.roll(states, 1) * n_states + states, minlength=n_states**2
    )
    emissions = np.bincount(
        observations.astype(int) * n_states + states, minlength=n_symbols * n_states
    )
    transitions = pair_counts.reshape(n_states, n_states)
    smoothing = 0.1 * transitions.mean(axis=1, keepdims=True)
    return Counts(
        transitions + smoothing, emissions.reshape(n_symbols, n_states).astype(float)
    )
