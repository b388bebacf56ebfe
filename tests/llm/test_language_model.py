import math
import time
from collections import Counter
from itertools import product
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import DOCUMENTS, frame, lowercase_ascii, generate_prose, split
from tests.support.compare import assert_rows, collect_rows
from tillwork.llm import jobs
from tillwork.llm.chains import SequenceBatch, HmmWeights
from tillwork.llm.language_model import scoring
from tillwork.llm.language_model.scoring import score_documents
from tillwork.llm.language_model.stretches import (
    compute_expected_counts,
    compute_log_likelihoods,
)
from tillwork.llm.language_model.training import expected_counts, train
from tillwork.llm.language_model.vocabulary import (
    SYMBOL_TYPE,
    count_tokens,
    build_vocabulary,
)

SEQUENCES = [[0, 3, 1], [], [2], [1, 1, 0, 2, 3], [3, 0, 0]]
WEIGHTS = HmmWeights(
    *(np.random.default_rng(1).random(shape) + 0.1 for shape in (3, (3, 3), (4, 3)))
)
FAST_TRAINING_OPTIONS = {"n_states": 3, "passes": 1}


def chains():
    return SequenceBatch(
        np.array(sum(SEQUENCES, [])), np.array([len(symbols) for symbols in SEQUENCES])
    )


def paths(symbols, model=WEIGHTS):
    """Yield ``(weight, path)`` for every possible hidden state path."""
    for path in product(range(len(model.start)), repeat=len(symbols)):
        factors = [
            *model.start[[*path[:1]]],
            *model.transitions[path[:-1], path[1:]],
            *model.emissions[symbols, path],
        ]
        yield math.prod(factors), path


def reference_counts(rows, is_held_out):
    """Yield the expected output row for each document, excluding the model's ``score`` column."""
    tokenized_docs = [[*split(lowercase_ascii(text)), None] for _, text, _ in rows]
    train_counts = Counter(
        token
        for row, tokens in zip(rows, tokenized_docs)
        if not is_held_out(row[0])
        for token in tokens
    )
    total = train_counts.total()
    for (doc_id, *_), tokens in zip(rows, tokenized_docs):
        base_score = sum(
            math.log10((train_counts[token] + 1) / (total + len(train_counts) + 1))
            for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in train_counts for token in tokens
        ), total, base_score


def test_forward_backward_and_viterbi_match_brute_force():
    expected = HmmWeights(*map(np.zeros_like, WEIGHTS))
    for symbols in filter(None, SEQUENCES):
        total = sum(weight for weight, _ in paths(symbols))
        for weight, path in paths(symbols):
            for counts, indices in zip(
                expected, (path[0], (path[:-1], path[1:]), (symbols, path))
            ):
                np.add.at(counts, indices, weight / total)
    assert np.vstack(chains().expected_counts(WEIGHTS)) == pytest.approx(
        np.vstack(expected)
    )
    assert chains().log_totals(WEIGHTS) == pytest.approx(
        [math.log(sum(w for w, _ in paths(s))) for s in SEQUENCES]
    )
    assert chains().best_paths(WEIGHTS).tolist() == [
        state for symbols in SEQUENCES for state in max(paths(symbols))[1]
    ]


def test_distributed_counts_match_local_counts(spark):
    rows = [(np.array(symbols, SYMBOL_TYPE).tobytes(),) for symbols in SEQUENCES]
    counts = expected_counts(
        frame(spark, rows, "symbols binary").repartition(4), WEIGHTS
    )
    assert counts == pytest.approx(np.vstack(chains().expected_counts(WEIGHTS)))


def test_long_texts_are_counted_as_single_sequences(spark):
    lengths = np.array([3, 1024, 1025, 0, 2048, 700, *[5_000] * 52])
    rng = np.random.default_rng(0)
    texts = [rng.integers(4, size=length).astype(SYMBOL_TYPE) for length in lengths]
    counts = expected_counts(
        frame(spark, [(text.tobytes(),) for text in texts], "symbols binary").coalesce(
            1
        ),
        WEIGHTS,
    )
    assert counts[0].sum() == pytest.approx(np.count_nonzero(lengths))
    assert counts == pytest.approx(
        np.vstack(
            SequenceBatch(np.concatenate(texts), lengths).expected_counts(WEIGHTS)
        ),
        rel=1e-9,
    )


@pytest.mark.parametrize("switching", [0.3, 1e-6])
def test_chunked_results_match_unchunked_regardless_of_mixing_time(switching):
    model = HmmWeights(WEIGHTS.start, np.eye(3) + switching, 1 + WEIGHTS.emissions / 50)
    lengths = np.array([1030, 0, 5, 3072, 2500])
    symbols = np.random.default_rng(0).integers(4, size=lengths.sum())
    unchunked = SequenceBatch(symbols, lengths)
    assert compute_log_likelihoods(symbols, lengths, model) * math.log(
        10
    ) == pytest.approx(unchunked.log_totals(model), rel=1e-10)
    assert compute_expected_counts(symbols, lengths, model) == pytest.approx(
        np.vstack(unchunked.expected_counts(model)), rel=1e-9
    )


def test_one_long_text_has_similar_runtime_to_many_short_texts():
    def measure_cpu_time(lengths):
        start_time = time.thread_time()
        compute_log_likelihoods(np.arange(500_000) % 4, np.array(lengths), WEIGHTS)
        return time.thread_time() - start_time

    assert min(measure_cpu_time([500_000]) for _ in range(3)) < 5 * measure_cpu_time(
        [500] * 1000
    )


def test_frequent_word_gets_dedicated_symbol_regardless_of_length(spark):
    word_a = "a" * 500 + "yz"
    word_b = "b" * 500 + "yz"
    text = f"{word_a} {word_b} " * 900 + generate_prose(0, 3000)
    vocabulary = build_vocabulary(
        count_tokens(frame(spark, [(0, text, None)], DOCUMENTS)),
        max_symbols=300,
        max_listed=300,
    )
    assert sorted(
        np.frombuffer(
            vocabulary.encode(pa.array([text]))["symbols"][0].as_py(), SYMBOL_TYPE
        )[:2]
    ) == [0, 1]


def test_scores_match_brute_force_with_bounded_and_unbounded_vocabulary(
    spark, monkeypatch
):
    models = []
    monkeypatch.setattr(
        scoring, "train", lambda *args: models.append(train(*args)) or models[-1]
    )
    texts = {0: "a b a c", 1: "B a a", 2: None, 3: "c a b", 4: "a"}
    docs_df = frame(spark, [(*row, None) for row in texts.items()], DOCUMENTS)
    scored_df = score_documents(docs_df, col("doc_id") == 3, n_states=2, passes=2)
    unbounded_df = score_documents(
        docs_df, col("doc_id") == 3, n_states=2, passes=2, max_symbols=None
    )
    # Symbols are numbered by descending frequency; "." represents the end-of-text token.
    sequences = {
        doc_id: ["a.bc".index(word) for word in [*split(lowercase_ascii(text)), "."]]
        for doc_id, text in texts.items()
    }

    def compute_reference_scores(model):
        return [
            (doc_id, math.log10(sum(w for w, _ in paths(symbols, model))))
            for doc_id, symbols in sequences.items()
        ]

    trained_model, model = models
    assert_rows(
        scored_df.select("doc_id", "score"), compute_reference_scores(trained_model)
    )
    for _ in range(2):
        start, transitions, emissions = HmmWeights(
            np.zeros(2), np.zeros((2, 2)), np.zeros((5, 2))
        )
        for symbols in (sequences[doc_id] for doc_id in texts if doc_id != 3):
            total = sum(weight for weight, _ in paths(symbols, model))
            for weight, path in paths(symbols, model):
                for counts, indices in zip(
                    (start, transitions, emissions),
                    (path[0], (path[:-1], path[1:]), (symbols, path)),
                ):
                    np.add.at(counts, indices, weight / total)
        unigram_counts = emissions.sum(axis=1, keepdims=True) + 1
        start = start + 0.5
        transitions = transitions + 0.5
        emissions = emissions + unigram_counts / unigram_counts.mean()
        model = HmmWeights(
            start / start.sum(),
            transitions / transitions.sum(axis=1, keepdims=True),
            emissions / emissions.sum(axis=0),
        )
    assert_rows(unbounded_df.select("doc_id", "score"), compute_reference_scores(model))


def test_unbounded_vocabulary_handles_edge_case_rows_and_empty_corpus(
    odd, odd_rows, nothing
):
    scored_df = score_documents(
        odd, col("doc_id") == 4, max_symbols=None, **FAST_TRAINING_OPTIONS
    )
    assert_rows(
        scored_df.where("score < 0").drop("score"),
        reference_counts(odd_rows, lambda doc_id: doc_id == 4),
    )
    assert score_documents(
        nothing, lit(False), max_symbols=None, **FAST_TRAINING_OPTIONS
    ).isEmpty()


def test_token_classes_reserve_probability_mass_for_unseen_token(spark):
    counts_df = count_tokens(
        frame(spark, [(0, generate_prose(0, 3000), None)], DOCUMENTS)
    )
    vocabulary = build_vocabulary(counts_df, max_symbols=300, max_listed=10_000)
    encoded = vocabulary.encode(
        pa.array([token for token, _ in collect_rows(counts_df)])
    )
    eos_log_prob = encoded["log_within_class"][0]
    seen_mass = Counter()
    for i, (symbols, log_prob) in enumerate(
        zip(encoded["symbols"].to_pylist(), encoded["log_within_class"])
    ):
        seen_mass[np.frombuffer(symbols, SYMBOL_TYPE)[0]] += 10 ** (
            log_prob - eos_log_prob * (i > 0)
        )
    unseen_mass = np.append(np.zeros(vocabulary.n_own), 1 / vocabulary.class_mass)
    assert 0 < vocabulary.n_own <= 44
    assert [
        total + unseen_mass[symbol] for symbol, total in seen_mass.items()
    ] == pytest.approx([1] * len(seen_mass))


def test_edge_case_counts_are_exact_regardless_of_broadcast_limit(odd, odd_rows):
    low_limit_df, high_limit_df = (
        score_documents(
            odd,
            col("doc_id") == 4,
            max_symbols=300,
            max_listed=limit,
            **FAST_TRAINING_OPTIONS,
        )
        for limit in (300, 100_000)
    )
    assert_rows(
        low_limit_df.drop("score"),
        reference_counts(odd_rows, lambda doc_id: doc_id == 4),
    )
    scores = [
        sorted(score for (score,) in collect_rows(scored_df, "score"))
        for scored_df in (low_limit_df, high_limit_df)
    ]
    assert (
        scores[0] == pytest.approx(scores[1])
        and -math.inf < scores[0][0]
        and scores[0][-1] < 0
    )


def test_held_out_texts_beat_unigram_baseline_unless_shuffled(spark, corpus_dir):
    def is_held_out(doc_id):
        return crc32(str(doc_id).encode()) % 7 == 2

    rng, rows, shuffled_ids = Random(0), [], set()
    for doc_id in range(400):
        words = [
            f"{prefix}{rng.randrange(8)}"
            for _ in range(15)
            for prefix in ("The", "big", "cat", "ran")
        ]
        if is_held_out(doc_id) and doc_id % 2:
            rng.shuffle(words)
            shuffled_ids.add(doc_id)
        rows.append((doc_id, " ".join(words), "a"))
    scored_df = jobs.score_likelihood(spark, corpus_dir(rows))
    assert_rows(scored_df.drop("score"), reference_counts(rows, is_held_out))
    gains = dict(
        collect_rows(
            scored_df.where("held_out").selectExpr(
                "doc_id", "(score - base_score) / n_tokens"
            )
        )
    )
    assert shuffled_ids and all(
        gain < 0 if doc_id in shuffled_ids else gain > 0.3
        for doc_id, gain in gains.items()
    )


def test_empty_training_set(spark):
    scored_df = score_documents(
        frame(spark, [(1, "a b", None)], DOCUMENTS), lit(True), **FAST_TRAINING_OPTIONS
    )
    assert_rows(scored_df, [(1, True, 3, 0, 0, 0.0, -3 * math.log10(256))])


def test_empty_corpus(nothing):
    assert score_documents(nothing, lit(False), passes=1).isEmpty()
