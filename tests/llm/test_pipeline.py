from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import generate_prose
from tests.support.compare import collect_rows
from tillwork import Warehouse
from tillwork.llm.jobs import default_tokenizer
from tillwork.plans.scratch import materialize

# Dummy token, not a real credential.
TEXT_WITH_SECRET = generate_prose(50) + ' token = "0123456789abcdef0123"'


def test_applies_all_stages_and_skips_them_on_rerun(spark, corpus_dir, output_dir):
    clean = [
        (i, generate_prose(i, 600 if i == 0 else 120), "few" if i < 4 else "many")
        for i in range(40)
    ]
    low_quality = [(60, "too short", "few"), (61, "spam " * 99, "many")]
    near_duplicates = [(70, clean[0][1] + " more", "many")]
    data_dir = corpus_dir(
        [
            *clean,
            (50, TEXT_WITH_SECRET, "few"),
            *low_quality,
            *near_duplicates,
            (71, *clean[1][1:]),
        ]
    )
    pieces = collect_rows(
        corpus_pipeline.run(spark, data_dir, output_dir), "doc_id", "start", "ids"
    )

    release = Warehouse(spark, output_dir).latest()
    filtered, deduplicated, redacted, mixed = (
        collect_rows(release.read(name), "doc_id", "text", "n_chars")
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert [row[0] for row in filtered] == [*range(40), 50, 70, 71]
    assert deduplicated == filtered[:-2]
    redacted_text = generate_prose(50) + ' token = "[REDACTED]"'
    assert redacted == [*deduplicated[:-1], (50, redacted_text, len(redacted_text))]
    assert (
        set(mixed) == set(redacted)
        and Counter(mixed)[redacted[-1]] == 2
        and len(mixed) < 2 * len(redacted)
    )

    tokenizer = Tokenizer.from_file(default_tokenizer().removeprefix("file://"))
    expected = [
        (doc_id, 0, np.array([*tokenizer.encode(text).ids, 2], "<u4").tobytes())
        for doc_id, text, _ in mixed
    ]
    assert pieces == expected

    assert (
        collect_rows(
            corpus_pipeline.run(spark, data_dir, output_dir), "doc_id", "start", "ids"
        )
        == pieces
    )
    assert Warehouse(spark, output_dir).latest().number == release.number


def test_stages_preserve_columns_of_edge_case_rows(spark, odd):
    docs = odd
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        assert docs.drop("n_chars").columns == odd.columns
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {doc_id for (doc_id,) in collect_rows(packed, "doc_id")} == {
        None,
        1,
        3,
        4,
        (1 << 63) - 1,
    }


@pytest.mark.parametrize(
    ("stage", "lost"),
    [
        (corpus_pipeline.remove_near_duplicates, {2, 7, 8}),
        (corpus_pipeline.remove_secrets, set()),
        (corpus_pipeline.mix_sources, {6, 7, 8}),
        (corpus_pipeline.pack_sequences, set()),
    ],
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, odd, odd_rows, stage, lost
):
    result = stage(spark, odd, "")
    assert {row[0] for row in collect_rows(result)} == {
        row[0] for row in odd_rows
    } - lost


def test_empty_corpus(spark, corpus_dir):
    assert corpus_pipeline.run(spark, corpus_dir([])).isEmpty()
