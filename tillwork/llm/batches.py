"""Helpers for tasks that process Arrow batches of text."""

import pickle
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text ``i`` consists of ``distinct[codes[offsets[i] : offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


class _PickleByValue(NamedTuple):
    """Wrapper that unpickles as ``value``, even where the value's class cannot be imported."""

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size together with its code. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def split_words(texts: pa.Array) -> EncodedWords:
    """Split on runs of ASCII whitespace. Empty text and leading or trailing whitespace yield an empty word."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    return EncodedWords(
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy(),
        word_lists.offsets.to_numpy(),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``j < counts[i]``, as two arrays."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - lengths_to_offsets(counts)[group_ids]


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split the items into consecutive slices, each costing at most ``budget`` plus the cost of its last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(costs)[:-1] // budget, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(costs)])
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = 8 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` of ``column``, bounding a task's working memory."""
    for batch in batches:
        for row_slice in slice_by_budget(
            pc.binary_length(batch[column]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of each segment of ``values`` delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
