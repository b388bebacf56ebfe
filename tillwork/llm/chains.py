"""Forward, backward and Viterbi algorithms, vectorised over batches of sequences.

They support both hidden Markov models, whose weights are probabilities, and linear-chain conditional
random fields, whose weights are any positive numbers. Scaling follows Rabiner's tutorial (1989).
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillwork.llm.batches import expand_counts, lengths_to_offsets


class HmmWeights(NamedTuple):
    """Weights indexed by state, (state, next state) and (symbol, state). A path's weight is the product of those it uses."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


class BoundaryVectors(NamedTuple):
    """Boundary conditions for chunks of longer sequences, indexed by (sequence, state).

    ``before`` is the scaled forward vector of the preceding symbol, or zeros if there is none.
    ``after`` is the arbitrarily scaled backward vector of the last symbol, which is constant if no symbol follows.
    """

    before: np.ndarray
    after: np.ndarray


class SequenceBatch:
    """Sequences of ``symbols`` with the given ``lengths``, packed time-major so each step is one matrix operation."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        steps, ranks = expand_counts(active_counts)
        self._count = len(lengths)
        self._chain = np.argsort(-lengths, kind="stable")[ranks]
        self._source = lengths_to_offsets(lengths)[self._chain] + steps
        self._symbols = symbols[self._source].astype(np.intp)
        self._steps = [
            slice(*bounds)
            for bounds in pairwise(lengths_to_offsets(active_counts).tolist())
        ]

    def log_totals(
        self, weights: HmmWeights, boundaries: BoundaryVectors | None = None
    ) -> np.ndarray:
        """Return the natural log of each sequence's total path weight, conditioned on any preceding context."""
        scales = np.empty(len(self._symbols))
        initial = None
        if boundaries:
            before = boundaries.before[self._chain[self._steps[0]]]
            initial = np.where(
                before.any(axis=1, keepdims=True),
                before @ weights.transitions,
                weights.start,
            )
        for step, _, scale in self._forward(weights, initial):
            scales[step] = scale
        return np.bincount(self._chain, np.log(scales), self._count)

    def expected_counts(
        self, weights: HmmWeights, boundaries: BoundaryVectors | None = None
    ) -> HmmWeights:
        """Compute expected start, transition and emission counts with forward-backward, summed over all sequences.

        With ``boundaries``, a sequence that continues another counts a transition instead of a start.
        Only the longest sequences in the batch may have a continuation.
        """
        n_symbols, n_states = weights.emissions.shape
        first_step = self._steps[0] if self._steps else slice(0)
        start_indices, initial = first_step, None
        if boundaries:
            before, after = (vectors[self._chain[first_step]] for vectors in boundaries)
            start_indices = np.flatnonzero(~before.any(axis=1))
            initial = before @ weights.transitions
            initial[start_indices] = weights.start
        posteriors = np.empty((n_states, len(self._symbols)))
        transition_sums = np.zeros((n_states, n_states))
        weighted_beta = np.empty((0, n_states))
        for step, alpha, scale in reversed(list(self._forward(weights, initial))):
            n_continuing = len(weighted_beta)
            beta = weighted_beta @ weights.transitions.T
            transition_sums += alpha[:n_continuing].T @ weighted_beta
            if boundaries and not n_continuing:
                n_continuing = len(alpha)
                beta = after[:n_continuing] / (alpha * after[:n_continuing]).sum(
                    axis=1, keepdims=True
                )
            alpha[:n_continuing] *= beta
            posteriors[:, step] = alpha.T
            weighted_beta = weights.emissions.take(self._symbols[step], axis=0)
            weighted_beta[:n_continuing] *= beta
            weighted_beta /= scale[:, None]
        if boundaries:
            transition_sums += before.T @ weighted_beta
        emission_counts = np.stack(
            [
                np.bincount(self._symbols, posterior, n_symbols)
                for posterior in posteriors
            ],
            axis=1,
        )
        return HmmWeights(
            posteriors[:, start_indices].sum(axis=1),
            transition_sums * weights.transitions,
            emission_counts,
        )

    def transfers(self, weights: HmmWeights) -> np.ndarray:
        """Return transfer matrices: total path weight by (sequence, first state, last state), up to a per-sequence factor."""
        n_states = len(weights.start)
        ones = np.ones(len(weights.start))
        transfer_matrices = np.zeros((self._count, n_states, n_states))
        path_weights = np.repeat(np.eye(n_states)[:, None], self._count, axis=1)
        for step, next_step in pairwise([*self._steps, slice(0, 0)]):
            emissions = weights.emissions.take(self._symbols[step], axis=0)
            n_continuing = next_step.stop - next_step.start
            path_weights = path_weights[:, : len(emissions)]
            path_weights *= emissions / (path_weights.sum(axis=0) @ ones)[:, None]
            if n_continuing < len(emissions):
                transfer_matrices[self._chain[step][n_continuing:]] = path_weights[
                    :, n_continuing:
                ].swapaxes(0, 1)
            path_weights = path_weights[:, :n_continuing] @ weights.transitions
        return transfer_matrices

    def best_paths(self, weights: HmmWeights) -> np.ndarray:
        """Return each symbol's state on the Viterbi path of its sequence. Ties resolve to the lowest state index."""
        log_start, log_transitions, log_emissions = map(np.log, weights)
        best_scores, incoming_scores = [], log_start[None]
        for step in self._steps:
            best_scores.append(
                log_emissions[self._symbols[step]]
                + incoming_scores[: step.stop - step.start]
            )
            incoming_scores = (best_scores[-1][:, :, None] + log_transitions).max(
                axis=1
            )
        states = np.empty(len(self._symbols), np.intp)
        next_states = np.empty(0, np.intp)
        for step, scores in zip(reversed(self._steps), reversed(best_scores)):
            scores[: len(next_states)] += log_transitions.T[next_states]
            states[self._source[step]] = next_states = scores.argmax(axis=1)
        return states

    def _forward(
        self, weights: HmmWeights, initial: np.ndarray | None = None
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each step's slice, its forward vectors normalised to sum to one, and their scaling factors."""
        predicted = weights.start[None] if initial is None else initial
        ones = np.ones(len(weights.start))
        for step in self._steps:
            alpha = weights.emissions.take(self._symbols[step], axis=0)
            alpha *= predicted[: len(alpha)]
            scale = alpha @ ones
            alpha /= scale[:, None]
            predicted = alpha @ weights.transitions
            yield step, alpha, scale
