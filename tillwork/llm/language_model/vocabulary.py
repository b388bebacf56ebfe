"""Count the tokens of a corpus and encode texts as symbol sequences.

A text is tokenized into words, with A-Z lowercased, followed by an end token represented by the empty
string. The full token counts stay in a Spark table. Tasks receive only a bounded number of the most frequent
tokens, and the remaining counts are joined in. Long words are replaced by a digest to bound the token size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log2, right

from tillwork.llm.batches import (
    EncodedWords,
    to_binary_array,
    rebatch_by_size,
    lengths_to_offsets,
    split_words,
)
from tillwork.plans.scratch import materialize

CHUNK_BYTES = 2 << 20
SYMBOL_TYPE = np.dtype("<u2")
ENCODED_SCHEMA = "symbols binary, n_tokens long, log_counts double, log_within_class double, unlisted array<string>"

_N_TOKEN_CLASSES = 256
_SUFFIX_CHARS = 2
_MAX_TOKEN_BYTES = 64
_LEVELS_PER_DOUBLING = 16


@dataclass(frozen=True)
class Vocabulary:
    """The token statistics sent to tasks: the ``listed`` tokens, most frequent first, and their ``counts``.

    The first ``n_own`` tokens each have a dedicated symbol. Every other token, seen or unseen, maps to the
    symbol of its class, which is a hash of its suffix. Its probability within the class is
    ``(count + 1) / class_mass``, where ``class_mass`` reserves one count for unseen tokens.
    """

    listed: pa.Array
    counts: np.ndarray
    n_own: int
    class_mass: np.ndarray
    n_tokens: int
    n_distinct: int

    @property
    def n_symbols(self) -> int:
        return self.n_own + _N_TOKEN_CLASSES

    def encode(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Encode texts into the :data:`ENCODED_SCHEMA` columns. Both log sums treat ``unlisted`` tokens as unseen."""
        distinct_tokens, codes, offsets = tokenize(texts)
        ranks, classes, symbols = self._look_up(distinct_tokens)
        log_counts = np.log10(np.append(self.counts, 0)[ranks] + 1)
        log_within_class = np.where(
            ranks < self.n_own, 0, log_counts - np.log10(self.class_mass)[classes]
        )
        is_unlisted = (ranks == len(self.listed))[codes]
        return {
            "symbols": to_binary_array(symbols[codes], offsets),
            "n_tokens": np.diff(offsets).astype(np.int64),
            "log_counts": np.add.reduceat(log_counts[codes], offsets[:-1]),
            "log_within_class": np.add.reduceat(log_within_class[codes], offsets[:-1]),
            "unlisted": pa.ListArray.from_arrays(
                lengths_to_offsets(is_unlisted)[offsets],
                distinct_tokens.take(codes[is_unlisted]),
            ),
        }

    def symbols_of(self, tokens: pa.Array) -> np.ndarray:
        return self._look_up(tokens)[-1]

    def _look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rank, class and symbol of each token. Unlisted tokens get rank ``len(self.listed)``."""
        ranks = (
            pc.index_in(tokens, value_set=self.listed)
            .fill_null(len(self.listed))
            .to_numpy()
        )
        suffixes = pc.utf8_slice_codeunits(tokens, -_SUFFIX_CHARS).dictionary_encode()
        suffix_classes = np.array(
            [
                crc32(suffix.encode()) % _N_TOKEN_CLASSES
                for suffix in suffixes.dictionary.to_pylist()
            ]
        )
        classes = suffix_classes[suffixes.indices.to_numpy()]
        return (
            ranks,
            classes,
            np.where(ranks < self.n_own, ranks, self.n_own + classes).astype(
                SYMBOL_TYPE
            ),
        )


def count_tokens(training_df: DataFrame) -> DataFrame:
    """Return ``(token, count)`` for every distinct token in the ``text`` column."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", 2 * CHUNK_BYTES):
            tokens = tokenize(batch["text"])
            yield pa.record_batch(
                {"token": tokens.distinct, "count": np.bincount(tokens.codes)}
            )

    partial_counts = training_df.select("text").mapInArrow(
        count_partition, "token string, count long"
    )
    return materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )


def build_vocabulary(
    counts: DataFrame, max_symbols: int, max_listed: int
) -> Vocabulary:
    """Build a :class:`Vocabulary` from the output of :func:`count_tokens`. Cutoffs never split tokens with equal counts."""
    if not _N_TOKEN_CLASSES <= max_symbols <= np.iinfo(SYMBOL_TYPE).max + 1:
        raise ValueError(
            f"max_symbols must be from {_N_TOKEN_CLASSES} to {np.iinfo(SYMBOL_TYPE).max + 1}"
        )
    level = floor(log2("count") * _LEVELS_PER_DOUBLING)
    token_class = F.crc32(right("token", lit(_SUFFIX_CHARS))) % _N_TOKEN_CLASSES
    binned = counts.withColumns({"level": level, "class": token_class})
    histogram = (
        binned.groupBy("level", "class").agg(count("*"), F.sum("count")).toArrow()
    )
    levels, classes, distinct_counts, token_counts = (
        column.to_numpy() for column in histogram.columns
    )

    def find_cutoff_level(max_distinct: int) -> int:
        distinct_at_or_above = np.cumsum(np.bincount(levels, distinct_counts)[::-1])
        return int((distinct_at_or_above > max_distinct).sum())

    listed = (
        binned.where(col("level") >= find_cutoff_level(max_listed))
        .select("token", "count")
        .toArrow()
    )
    listed = listed.sort_by([("count", "descending"), ("token", "ascending")])
    has_own_symbol = levels >= find_cutoff_level(
        min(max_symbols - _N_TOKEN_CLASSES, max_listed)
    )
    return Vocabulary(
        listed=listed["token"].combine_chunks().cast(pa.string()),
        counts=listed["count"].to_numpy(),
        n_own=int(distinct_counts[has_own_symbol].sum()),
        class_mass=np.bincount(
            classes[~has_own_symbol],
            (token_counts + distinct_counts)[~has_own_symbol],
            _N_TOKEN_CLASSES,
        )
        + 1,
        n_tokens=int(token_counts.sum()),
        n_distinct=int(distinct_counts.sum()),
    )


def tokenize(texts: pa.Array) -> EncodedWords:
    # With trailing but no leading whitespace, a text splits into its words plus one empty string, the end token.
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    words = split_words(pc.ascii_ltrim_whitespace(padded))
    is_long = pc.greater(pc.binary_length(words.distinct), _MAX_TOKEN_BYTES)
    # The space prevents collisions with real words, and the suffix preserves the token class.
    long_words = words.distinct.filter(is_long).to_pylist()
    hashed_words = [
        f"{blake2b(word.encode(), digest_size=20).hexdigest()} {word[-_SUFFIX_CHARS:]}"
        for word in long_words
    ]
    return (
        words._replace(
            distinct=pc.replace_with_mask(
                words.distinct, is_long, pa.array(hashed_words)
            )
        )
        if hashed_words
        else words
    )
