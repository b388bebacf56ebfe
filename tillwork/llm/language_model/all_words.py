"""A full-vocabulary HMM in which every distinct training token has its own emission probabilities.

The expected counts per token are stored in a DataFrame. Texts are grouped into blocks of bounded size, and each
pass joins a block with the counts of only its own distinct tokens. Only the start counts, transition counts and
emission totals are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from tillwork.llm.batches import rebatch_by_size, broadcast_with_code
from tillwork.llm.chains import HmmWeights
from tillwork.llm.language_model.stretches import (
    compute_expected_counts,
    compute_log_likelihoods,
)
from tillwork.llm.language_model.training import estimate_transitions
from tillwork.llm.language_model.vocabulary import CHUNK_BYTES, Vocabulary, tokenize
from tillwork.plans.scratch import materialize
from tillwork.plans.skew import get_shuffle_partitions

_BLOCK_SCHEMA = "tokens array<string>, codes binary, lengths array<long>, doc_ids array<long>, held_out array<boolean>"
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double"


@dataclass(frozen=True)
class _GlobalCounts:
    """Corpus-wide statistics that a task needs in addition to its per-token counts.

    Smoothing is the same as in the symbol-level model, with all unseen tokens treated as one symbol.
    """

    moves: np.ndarray
    emitted: np.ndarray
    n_symbols: int

    def weights(self, counts: np.ndarray) -> HmmWeights:
        prior = (counts.sum(axis=1, keepdims=True) + 1) / (
            self.emitted.sum() / self.n_symbols + 1
        )
        return HmmWeights(
            *estimate_transitions(self.moves),
            (counts + prior) / (self.emitted + self.n_symbols),
        )


def score_with_full_vocabulary(
    documents: DataFrame, vocabulary: Vocabulary, initial_model: HmmWeights, passes: int
) -> DataFrame:
    """Train on ``(doc_id, held_out, text)``, starting from the symbol-level ``initial_model``, and score every row."""
    broadcast_vocab = broadcast_with_code(documents.sparkSession, vocabulary)
    n_states = len(initial_model.start)
    state_columns = [f"state{state}" for state in range(n_states)]
    blocks = materialize(
        documents.mapInArrow(_blocks, _BLOCK_SCHEMA).withColumn(
            "block", monotonically_increasing_id()
        )
    )

    def aggregate_expected_counts(
        input_blocks: DataFrame, totals: _GlobalCounts | None
    ) -> DataFrame:
        """Return expected counts per token and per ``move`` (a transition's source: the start or a previous state)."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, codes, lengths in _unpack_blocks(batches):
                tokens = block["tokens"].values
                is_train = ~block["held_out"].values.to_numpy(zero_copy_only=False)
                if totals:
                    model = totals.weights(_decode_counts(block, n_states))
                else:
                    model = initial_model._replace(
                        emissions=initial_model.emissions[
                            broadcast_vocab.value.symbols_of(tokens)
                        ]
                    )
                counts = compute_expected_counts(
                    codes[np.repeat(is_train, lengths)], lengths[is_train], model
                )
                source_keys = pa.concat_arrays(
                    [pa.array(range(1 + n_states)), pa.nulls(len(tokens), pa.int64())]
                )
                token_keys = pa.concat_arrays(
                    [pa.nulls(1 + n_states, pa.string()), tokens]
                )
                yield pa.record_batch(
                    [source_keys, token_keys, *counts.T],
                    ["move", "token", *state_columns],
                ).filter(counts.any(axis=1))

        partial_counts = input_blocks.mapInArrow(
            count_partition,
            ", ".join(
                ["move long, token string", *map("{} double".format, state_columns)]
            ),
        )
        return (
            partial_counts.groupBy("move", "token")
            .sum(*state_columns)
            .toDF(*partial_counts.columns)
        )

    input_blocks, totals, expected_counts = blocks, None, None
    for _ in range(max(passes, 1)):
        expected_counts = materialize(
            aggregate_expected_counts(input_blocks, totals), replacing=expected_counts
        )
        sums = np.zeros((2 + n_states, n_states))
        for source, *values in (
            expected_counts.groupBy("move").sum(*state_columns).collect()
        ):
            sums[-1 if source is None else source] = values
        input_blocks, totals = _join_token_counts(
            blocks, expected_counts, state_columns
        ), _GlobalCounts(sums[:-1], sums[-1], vocabulary.n_distinct + 1)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, codes, lengths in _unpack_blocks(batches):
            counts = _decode_counts(block, n_states)
            starts = np.cumsum(lengths) - lengths
            train_counts = np.rint(counts.sum(axis=1))[codes]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_ids"].values,
                    "held_out": block["held_out"].values,
                    "n_tokens": lengths,
                    "n_known": np.add.reduceat(
                        train_counts > 0, starts, dtype=np.int64
                    ),
                    "log_counts": np.add.reduceat(np.log10(train_counts + 1), starts),
                    "score": compute_log_likelihoods(
                        codes, lengths, totals.weights(counts)
                    ),
                }
            )

    return input_blocks.mapInArrow(score_partition, _SCORES_SCHEMA)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", CHUNK_BYTES):
        distinct_tokens, codes, offsets = tokenize(batch["text"])
        arrays = (
            distinct_tokens,
            pa.array(np.diff(offsets), pa.int64()),
            batch["doc_id"],
            batch["held_out"],
        )
        tokens, *doc_columns = (
            pa.ListArray.from_arrays([0, len(values)], values) for values in arrays
        )
        names = [column.split()[0] for column in _BLOCK_SCHEMA.split(", ")]
        yield pa.record_batch(
            [tokens, pa.array([codes.astype("<u4").tobytes()]), *doc_columns], names
        )


def _join_token_counts(
    blocks: DataFrame, expected_counts: DataFrame, state_columns: list[str]
) -> DataFrame:
    """Add the ``counts`` of each block's known tokens. Tokens are distinct within a block, which avoids hot keys."""
    token_counts = blocks.select(
        "block", posexplode("tokens").alias("code", "token")
    ).join(expected_counts, "token")
    block_counts = token_counts.groupBy("block").agg(
        collect_list(struct("code", *state_columns)).alias("counts")
    )
    return blocks.repartition(
        get_shuffle_partitions(blocks.sparkSession), "block"
    ).join(block_counts, "block", "left")


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, np.ndarray, np.ndarray]]:
    for block in (block for batch in batches for block in batch.to_struct_array()):
        yield block, np.frombuffer(block["codes"].as_buffer(), "<u4"), block[
            "lengths"
        ].values.to_numpy()


def _decode_counts(block: pa.StructScalar, n_states: int) -> np.ndarray:
    counts = np.zeros((len(block["tokens"]), n_states))
    if block["counts"].is_valid:
        codes, *state_counts = block["counts"].values.flatten()
        counts[codes.to_numpy()] = np.column_stack(state_counts)
    return counts
