"""Score each document by its log-likelihood under a language model trained on the corpus."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    size,
)

from tillwork.llm.batches import rebatch_by_size, broadcast_with_code
from tillwork.llm.chains import HmmWeights
from tillwork.llm.language_model.all_words import score_with_full_vocabulary
from tillwork.llm.language_model.stretches import compute_log_likelihoods
from tillwork.llm.language_model.training import train, unpack_symbols
from tillwork.llm.language_model.vocabulary import (
    CHUNK_BYTES,
    ENCODED_SCHEMA,
    Vocabulary,
    count_tokens,
    build_vocabulary,
)
from tillwork.llm.text import or_empty
from tillwork.plans.scratch import materialize

DEFAULT_MAX_SYMBOLS = 1 << 14


def score_documents(
    documents: DataFrame,
    held_out: Column,
    n_states: int = 12,
    max_symbols: int | None = DEFAULT_MAX_SYMBOLS,
    max_listed: int = 1 << 18,
    passes: int = 4,
) -> DataFrame:
    """Train on the rows of ``(doc_id, text)`` that are not ``held_out``, and score all rows.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``score`` and ``base_score``. Both scores are log10 probabilities of the whole text: ``score`` under the
    hidden Markov model, summed exactly over all state paths, and ``base_score`` under a unigram baseline with
    add-one smoothing.

    ``max_symbols`` caps the model size; rarer tokens are emitted as a class, then weighted within it by their
    exact counts. With ``None``, every token has its own emission probabilities, at the cost of several large
    shuffles per pass. ``max_listed`` caps the number of broadcast tokens and does not affect the results as
    long as it is at least ``max_symbols``.

    A null or blank text is a single end token. With no training data, ``base_score`` is zero and all
    classes are equally likely. Rows with a null ``held_out`` are used for training. Every row is counted and
    scored in full, even if it is very long, duplicated or has a null id. Empty input returns no rows.
    Other columns are ignored.
    """
    is_held_out = coalesce(held_out, lit(False)).alias("held_out")
    rows = documents.select(
        col("doc_id").cast("long"), is_held_out, or_empty("text").alias("text")
    )
    counts = count_tokens(rows.where(~col("held_out")))
    vocabulary = build_vocabulary(
        counts, DEFAULT_MAX_SYMBOLS if max_symbols is None else max_symbols, max_listed
    )
    encoded = materialize(
        _encode(rows, vocabulary).withColumn("row", monotonically_increasing_id())
    )
    model = train(
        encoded.where(~col("held_out")),
        vocabulary.n_symbols,
        n_states,
        passes if max_symbols else 0,
    )
    scored = (
        _add_scores(encoded, counts, model)
        if max_symbols
        else score_with_full_vocabulary(rows, vocabulary, model, passes)
    )
    log_normalizer = math.log10(vocabulary.n_tokens + vocabulary.n_distinct + 1)
    return scored.select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (col("log_counts") - col("n_tokens") * log_normalizer).alias("base_score"),
        "score",
    )


def _add_scores(encoded: DataFrame, counts: DataFrame, model: HmmWeights) -> DataFrame:
    """Add ``score`` and ``n_known``, and complete ``log_counts``, by joining the counts of non-broadcast tokens."""
    unlisted_stats = (
        encoded.select("row", explode("unlisted").alias("token"))
        .join(counts, "token")
        .groupBy("row")
        .agg(
            count("*").alias("n_found"),
            F.sum(log10(col("count") + 1)).alias("log_found"),
        )
    )
    scored = (
        _add_log_likelihoods(encoded, model)
        .join(unlisted_stats, "row", "left")
        .fillna(0, ["n_found", "log_found"])
    )
    return scored.withColumns(
        {
            "n_known": col("n_tokens") - col("n_unlisted") + col("n_found"),
            "log_counts": col("log_counts") + col("log_found"),
            "score": col("log_symbols") + col("log_within_class") + col("log_found"),
        }
    )


def _encode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    broadcast_vocab = broadcast_with_code(rows.sparkSession, vocabulary)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", 2 * CHUNK_BYTES):
            passthrough_columns = {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
            }
            yield pa.record_batch(
                passthrough_columns | broadcast_vocab.value.encode(batch["text"])
            )

    encoded = rows.mapInArrow(
        encode_partition, f"doc_id long, held_out boolean, {ENCODED_SCHEMA}"
    )
    return encoded.withColumn("n_unlisted", size("unlisted"))


def _add_log_likelihoods(encoded: DataFrame, model: HmmWeights) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "symbols", CHUNK_BYTES):
            log_likelihoods = compute_log_likelihoods(
                *unpack_symbols(batch["symbols"]), model
            )
            yield batch.drop_columns("symbols").append_column(
                "log_symbols", pa.array(log_likelihoods)
            )

    inputs = encoded.drop("unlisted")
    return inputs.mapInArrow(
        score_partition,
        inputs.drop("symbols").withColumn("log_symbols", lit(0.0)).schema,
    )
