"""Baum-Welch training: tasks compute expected counts, Spark sums them, and only the sums are collected."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwork.llm.batches import rebatch_by_size
from tillwork.llm.chains import HmmWeights
from tillwork.llm.language_model.stretches import compute_expected_counts
from tillwork.llm.language_model.vocabulary import CHUNK_BYTES, SYMBOL_TYPE

_NEIGHBOUR_BUCKETS = 24
_CLUSTERING_STEPS = 20


def train(
    encoded_df: DataFrame, n_symbols: int, n_states: int, passes: int
) -> HmmWeights:
    """Fit a hidden Markov model to the ``symbols`` column with ``passes`` EM iterations, each a full scan."""
    model = _initialize_model(_count_neighbours(encoded_df, n_symbols), n_states)
    for _ in range(passes):
        model = _estimate_weights(expected_counts(encoded_df, model))
    return model


def expected_counts(encoded_df: DataFrame, model: HmmWeights) -> np.ndarray:
    """Return the expected start, transition and emission counts, stacked in one matrix with a column per state."""

    def accumulate(total: np.ndarray, symbols: np.ndarray, lengths: np.ndarray) -> None:
        total += compute_expected_counts(symbols, lengths, model)

    return _sum_over_partitions(encoded_df, np.vstack(model).shape, accumulate)


def unpack_symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols of all texts and the number of symbols in each text."""
    lengths = pc.binary_length(column).to_numpy() // SYMBOL_TYPE.itemsize
    return np.frombuffer(b"".join(column.to_pylist()), SYMBOL_TYPE), lengths


def estimate_transitions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimate start and transition probabilities from their stacked counts, smoothed with one pseudocount per row."""
    probabilities = counts + 1 / counts.shape[1]
    probabilities /= probabilities.sum(axis=1, keepdims=True)
    return probabilities[0], probabilities[1:]


def _sum_over_partitions(
    encoded_df: DataFrame,
    shape: tuple[int, int],
    accumulate: Callable[[np.ndarray, np.ndarray, np.ndarray], None],
) -> np.ndarray:
    """Sum per-partition count matrices. ``accumulate`` updates a partition's matrix in place for each batch."""
    columns = [f"count{column}" for column in range(shape[1])]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in rebatch_by_size(batches, "symbols", CHUNK_BYTES):
            accumulate(total, *unpack_symbols(batch["symbols"]))
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *total[nonzero_rows].T], names=["event", *columns]
        )

    partial_counts = encoded_df.select("symbols").mapInArrow(
        count_partition, ", ".join(["event long", *map("{} double".format, columns)])
    )
    events, *sums = partial_counts.groupBy("event").sum(*columns).toArrow().columns
    counts = np.zeros(shape)
    counts[events.to_numpy()] = np.column_stack(sums)
    return counts


def _count_neighbours(encoded_df: DataFrame, n_symbols: int) -> np.ndarray:
    """Count the left and right neighbours of each symbol, hashed into a small number of buckets."""

    def accumulate(total: np.ndarray, symbols: np.ndarray, _: np.ndarray) -> None:
        # Every text ends with the same end token, so the order of the texts does not affect the counts.
        previous = np.roll(symbols, 1)
        for side, (symbol, neighbour) in enumerate(
            [(symbols, previous), (previous, symbols)]
        ):
            flat_indices = (
                symbol.astype(np.intp) * 2 + side
            ) * _NEIGHBOUR_BUCKETS + neighbour % _NEIGHBOUR_BUCKETS
            total += np.bincount(flat_indices, minlength=total.size).reshape(
                total.shape
            )

    return _sum_over_partitions(
        encoded_df, (n_symbols, 2 * _NEIGHBOUR_BUCKETS), accumulate
    )


def _initialize_model(neighbour_counts: np.ndarray, n_states: int) -> HmmWeights:
    """Cluster symbols by their neighbour distributions with spherical k-means and bias each state to one cluster.

    Random initialization would need dozens of passes to converge.
    """
    frequency = neighbour_counts.sum(axis=1, keepdims=True)
    features = np.sqrt(neighbour_counts / np.maximum(frequency, 1))
    centroids = np.zeros((n_states, features.shape[1]))
    for state in range(n_states):
        centroids[state] = features[
            (frequency * (1 - features @ centroids.T)).min(axis=1).argmax()
        ]
    for _ in range(_CLUSTERING_STEPS):
        weighted_assignments = (
            np.eye(n_states)[(features @ centroids.T).argmax(axis=1)] * frequency
        )
        centroids = weighted_assignments.T @ features
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1)
    emissions = weighted_assignments + (frequency + 1) / (10 * n_states)
    transitions = 0.2 * np.eye(n_states) + 0.8 / n_states
    return HmmWeights(
        np.full(n_states, 1 / n_states), transitions, emissions / emissions.sum(axis=0)
    )


def _estimate_weights(counts: np.ndarray) -> HmmWeights:
    """Re-estimate the model weights from expected counts (the M-step).

    To limit overfitting, each state gets an average of one pseudocount per symbol, distributed in proportion
    to the emission counts pooled over all states.
    """
    transition_counts, emission_counts = np.split(counts, [counts.shape[1] + 1])
    pooled_counts = emission_counts.sum(axis=1, keepdims=True) + 1
    emissions = emission_counts + pooled_counts / pooled_counts.mean()
    return HmmWeights(
        *estimate_transitions(transition_counts), emissions / emissions.sum(axis=0)
    )
