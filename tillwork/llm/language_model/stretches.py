"""HMM forward-backward algorithm for texts of any length, split into segments that are processed in lockstep.

Transfer matrices propagate the forward and backward vectors across segment boundaries, so counts and likelihoods
match those of the unsplit texts while memory use and the number of steps stay bounded.
"""

from collections.abc import Iterator

import numpy as np

from tillwork.llm.batches import expand_counts, lengths_to_offsets, slice_by_budget
from tillwork.llm.chains import SequenceBatch, BoundaryVectors, HmmWeights

_SEGMENT_TOKENS = 1024
_MAX_BATCH_TOKENS = 250_000
_BOUNDARY_TOKENS = 64
_ROUNDING_TOLERANCE = 1e-13


def compute_expected_counts(
    symbols: np.ndarray, lengths: np.ndarray, model: HmmWeights
) -> np.ndarray:
    """Return the expected start, transition and emission counts, stacked in one matrix with a column per state."""
    total = np.zeros((1 + len(model.start) + len(model.emissions), len(model.start)))
    for batch, boundaries, _ in _iter_segment_batches(symbols, lengths, model):
        total += np.vstack(batch.expected_counts(model, boundaries))
    return total


def compute_log_likelihoods(
    symbols: np.ndarray, lengths: np.ndarray, model: HmmWeights
) -> np.ndarray:
    """Return the log10 probability of each text, marginalized over all state paths."""
    total = np.zeros(len(lengths))
    for batch, boundaries, text_indices in _iter_segment_batches(
        symbols, lengths, model
    ):
        total += np.bincount(
            text_indices, batch.log_totals(model, boundaries), len(lengths)
        )
    return total / np.log(10)


def _iter_segment_batches(
    symbols: np.ndarray, lengths: np.ndarray, model: HmmWeights
) -> Iterator[tuple[SequenceBatch, BoundaryVectors, np.ndarray]]:
    """Yield size-bounded batches of segments, with the boundary vectors and text index of each segment."""
    text_indices, segment_indices = expand_counts(
        (lengths + _SEGMENT_TOKENS - 1) // _SEGMENT_TOKENS
    )
    segment_lengths = np.minimum(
        lengths[text_indices] - segment_indices * _SEGMENT_TOKENS, _SEGMENT_TOKENS
    )
    offsets = lengths_to_offsets(segment_lengths)
    forward, backward = _compute_boundary_vectors(
        symbols, segment_lengths, segment_indices > 0, model
    )
    for batch_slice in slice_by_budget(segment_lengths, _MAX_BATCH_TOKENS):
        batch = SequenceBatch(
            symbols[offsets[batch_slice.start] : offsets[batch_slice.stop]],
            segment_lengths[batch_slice],
        )
        yield batch, BoundaryVectors(
            forward[batch_slice], backward[batch_slice]
        ), text_indices[batch_slice]


def _compute_boundary_vectors(
    symbols: np.ndarray,
    segment_lengths: np.ndarray,
    is_continuation: np.ndarray,
    model: HmmWeights,
) -> BoundaryVectors:
    """Compute the forward and backward vectors at the boundaries of each segment.

    ``is_continuation`` is true for every segment except the first of each text.
    """
    shape = (len(segment_lengths), len(model.start))
    continuations = np.flatnonzero(is_continuation)
    forward = np.zeros(shape)
    backward = np.ones(shape)
    boundaries = lengths_to_offsets(segment_lengths)[continuations]
    for i, transfer in zip(
        continuations,
        _compute_transfer_matrices(
            symbols, boundaries, -segment_lengths[continuations - 1], model
        ),
    ):
        prior = (
            forward[i - 1] @ model.transitions
            if is_continuation[i - 1]
            else model.start
        )
        alpha = prior @ transfer
        forward[i] = alpha / alpha.sum()
    for i, transfer in zip(
        continuations[::-1],
        _compute_transfer_matrices(
            symbols, boundaries, segment_lengths[continuations], model
        )[::-1],
    ):
        beta = model.transitions @ (transfer @ backward[i])
        backward[i - 1] = beta / beta.sum()
    return BoundaryVectors(forward, backward)


def _compute_transfer_matrices(
    symbols: np.ndarray, boundaries: np.ndarray, spans: np.ndarray, model: HmmWeights
) -> np.ndarray:
    """Compute a transfer matrix for the span of tokens after each boundary, or before it if the span is negative.

    The Markov chain usually mixes quickly. Once the matrix of the nearest tokens has rank one, within rounding error,
    more distant tokens cannot change the boundary vector. The full span is multiplied out only where this check fails.
    """

    def multiply_spans(positions: np.ndarray, signed_lengths: np.ndarray) -> np.ndarray:
        span_indices, token_offsets = expand_counts(abs(signed_lengths))
        return SequenceBatch(
            symbols[
                np.minimum(positions, positions + signed_lengths)[span_indices]
                + token_offsets
            ],
            abs(signed_lengths),
        ).transfers(model)

    matrices = multiply_spans(
        boundaries, spans.clip(-_BOUNDARY_TOKENS, _BOUNDARY_TOKENS)
    )
    row_sums, column_sums, total = (
        matrices.sum(axis, keepdims=True) for axis in (2, 1, (1, 2))
    )
    needs_full_span = ~np.isclose(
        row_sums * column_sums / total, matrices, _ROUNDING_TOLERANCE, 0
    ).all(axis=(1, 2))
    matrices[needs_full_span] = multiply_spans(
        boundaries[needs_full_span], spans[needs_full_span]
    )
    return matrices
