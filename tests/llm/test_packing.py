import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import shiftright, spark_partition_id
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpora import DOCUMENTS, frame, generate_prose
from tests.support.compare import assert_rows, executed_plan, collect_rows
from tillwork.llm import jobs, tokens
from tillwork.llm.packing import BinTournamentTree, pack, assemble_sequences

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
ROWS = [(i, generate_prose(i, 1 + i * 37 % 150), None) for i in range(400)]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(rows, length):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_LEVEL))
    for doc_id, text, _ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), length):
            yield doc_id, start, len(ids[start : start + length]), len(ids), ids[
                start : start + length
            ].tobytes()


def check_sequence_lengths(pieces):
    """Assert that the pieces of each sequence are contiguous and return the token count per sequence."""
    token_counts = Counter()
    for sequence_id, offset, length in collect_rows(
        pieces, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    return token_counts


@given(st.lists(st.integers(1, 20), max_size=60))
def test_tournament_tree_matches_linear_first_fit(sizes):
    bins = BinTournamentTree(len(sizes), 20)
    loads = [0] * len(sizes)
    for size in sizes:
        first_fit = next(index for index, load in enumerate(loads) if load + size <= 20)
        assert bins.put(size) == (first_fit, loads[first_fit])
        loads[first_fit] += size


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_encoder_matches_tokenizer_across_cache_evictions(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2000)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = tokens.TextEncoder(tokenizer.to_str())
    fragments = st.text(max_size=4) | st.sampled_from(
        [" ", "\n", "^", "'s", "́", "Σ", "<|endoftext|>", "the"]
    )

    @settings(deadline=None, max_examples=200)
    @given(st.lists(st.lists(fragments).map("".join), min_size=1, max_size=4))
    def check(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    check()


def test_each_token_of_edge_case_rows_is_packed_exactly_once(odd, odd_rows):
    pieces = pack(
        odd,
        tokenizer_path(WORD_LEVEL),
        end_id=2,
        sequence_length=512,
        group_bytes=50_000,
    )
    assert_rows(
        pieces.select("doc_id", "start", "length", "doc_tokens", "ids"),
        reference_pieces(odd_rows, 512),
    )
    assert max(check_sequence_lengths(pieces).values()) == 512


@pytest.mark.parametrize(
    ("word_id", "end_id"), [(255, 2), (256, 2), (65_536, 2), (7, (1 << 32) - 1)]
)
def test_token_ids_of_any_width_are_preserved_through_shuffle(
    spark, tmp_path, word_id, end_id
):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "top": word_id}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "two_words.json"))
    pieces = pack(
        frame(spark, [(1, "top other top", None)], DOCUMENTS),
        str(tmp_path / "two_words.json"),
        end_id,
    )
    assert collect_rows(pieces, "ids") == [
        (np.array([word_id, 0, word_id, end_id], "<u4").tobytes(),)
    ]


def test_single_shuffle_balances_groups_across_tasks(spark):
    pieces = pack(
        frame(spark, ROWS, DOCUMENTS),
        tokenizer_path(WORD_LEVEL),
        end_id=2,
        sequence_length=64,
        group_bytes=6000,
    )
    assignments = set(
        collect_rows(pieces.select(spark_partition_id(), shiftright("sequence_id", 32)))
    )
    groups_per_task = Counter(task for task, _ in assignments).values()
    assert (
        len(groups_per_task) == 8 and max(groups_per_task) - min(groups_per_task) <= 1
    )
    assert executed_plan(pieces).count("Exchange") == 1


def test_packing_has_low_padding_and_is_independent_of_partitioning(spark):
    documents = frame(spark, ROWS, DOCUMENTS)
    baseline, repartitioned = (
        pack(df, tokenizer_path(WORD_LEVEL), 2, 512, 80_000)
        for df in (documents, documents.repartition(3))
    )
    token_counts = check_sequence_lengths(baseline)
    assert len({sequence_id >> 32 for sequence_id in token_counts}) == 3
    assert token_counts.total() / (512 * len(token_counts)) > 0.97
    assert collect_rows(baseline) == collect_rows(repartitioned)


def test_duplicate_rows_are_spread_across_groups(spark):
    pieces = pack(
        frame(spark, [ROWS[3]] * 600, DOCUMENTS),
        tokenizer_path(WORD_LEVEL),
        2,
        group_bytes=50_000,
    )
    assert (
        max(
            Counter(
                sequence_id >> 32
                for (sequence_id,) in collect_rows(pieces, "sequence_id")
            ).values()
        )
        < 120
    )


def test_sequences_are_concatenated_and_padded(spark):
    rows = [
        (2, "a a", None),
        (1, "a a", None),
        (3, "a a a a a a", None),
        (4, None, None),
    ]
    sequences = assemble_sequences(
        pack(frame(spark, rows, DOCUMENTS), tokenizer_path(WORD_LEVEL), 2, 8),
        pad_id=9,
        sequence_length=8,
    )
    (a,) = Tokenizer.from_file(tokenizer_path(WORD_LEVEL)).encode("a").ids
    assert [
        (np.frombuffer(ids, "<u4").tolist(), *rest)
        for _, ids, *rest in collect_rows(sequences)
    ] == [
        ([a, a, a, a, a, a, 2, 2], 8, [3, 4], [0, 7]),
        ([a, a, 2, a, a, 2, 9, 9], 6, [1, 2], [0, 3]),
    ]


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    pieces = pack(
        frame(spark, [(1, "a a a", None), (2, "a a a a", None)], DOCUMENTS),
        tokenizer_path(WORD_LEVEL),
        2,
        8,
    )
    sequences = assemble_sequences(pieces, pad_id=9, sequence_length=8)
    assert [
        (n_tokens, len(ids) // 4)
        for n_tokens, ids in collect_rows(sequences, "n_tokens", "ids")
    ] == [(4, 4), (5, 8)]


def test_group_packing_matches_reference_first_fit_decreasing(spark):
    loads, expected = [0] * 2 * len(ROWS), []
    for doc_id, start, length, *_ in sorted(
        reference_pieces(ROWS, 256), key=lambda piece: (-piece[2], *piece)
    ):
        first_fit = next(
            index for index, load in enumerate(loads) if load + length <= 256
        )
        expected.append((doc_id, start, first_fit, loads[first_fit]))
        loads[first_fit] += length
    pieces = pack(frame(spark, ROWS, DOCUMENTS), tokenizer_path(WORD_LEVEL), 2, 256)
    assert_rows(pieces.select("doc_id", "start", "sequence_id", "offset"), expected)


def test_job_returns_checksums(spark, corpus_dir):
    expected = [
        (*piece[:-1], zlib.crc32(piece[-1])) for piece in reference_pieces(ROWS, 4096)
    ]
    pieces = jobs.pack_documents(spark, corpus_dir(ROWS))
    assert_rows(
        pieces.select("doc_id", "start", "length", "doc_tokens", "ids_crc32"), expected
    )


def test_empty_corpus(nothing):
    assert pack(nothing, tokenizer_path(WORD_LEVEL), 2).isEmpty()
