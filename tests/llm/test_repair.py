"""Tests for conversation repair. All conversations in this file are synthetic."""

import re
from itertools import product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpora import frame, generate_prose
from tests.support.compare import assert_rows, collect_rows
from tillwork.llm import jobs
from tillwork.llm.corpus import read_corpus
from tillwork.llm.repair.conversations import build_audit_report, repair_conversations
from tillwork.llm.repair.edits import (
    AFTER_ASSISTANT,
    FORCED_DELETE,
    START,
    EditCosts,
    EditPlanner,
)

TURNS = "conv_id long, turn long, role string, text string"
SYMBOLS = "suaoSUAO" + FORCED_DELETE


def summarize_edits(edits):
    return sum(edit.cost for edit in edits), "".join(edit.letter for edit in edits)


def brute_force_repair(symbols, costs):
    """Return the cheapest edit script matching the grammar regex, trying all row edits and up to two insertions per position."""
    insertions = [
        (costs.insert * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    options = [insertions]
    for symbol in symbols:
        penalty = costs.truncated * symbol.isupper()
        keep_or_rerole = [
            (penalty, "K", symbol.lower()),
            *((penalty + costs.rerole, "R", role) for role in "ua"),
        ]
        options += [
            [(costs.delete, "D", ""), *keep_or_rerole * (symbol != FORCED_DELETE)],
            insertions,
        ]
    scripts = (zip(*choices) for choices in product(*options))
    return min(
        (sum(step_costs), "".join(ops))
        for step_costs, ops, roles in scripts
        if re.fullmatch("(s?(ua)+)?", "".join(roles))
    )


def expected_report(rows):
    chats = {}
    for conv_id, *row in rows:
        chats.setdefault(conv_id, []).append(row)
    repairs = {conv_id: plain.repair(chat) for conv_id, chat in chats.items()}
    return [
        (conv_id, *stats, plain.sha256("\n".join(lines)))
        for conv_id, (*stats, lines) in repairs.items()
    ]


def random_chat(conv_id, length):
    rng, rows = Random(conv_id), []
    while len(rows) < length:
        role = rng.choice(
            [
                "user",
                "user",
                "assistant",
                "assistant",
                "system",
                "tool",
                "agent",
                "",
                None,
            ]
        )
        for _ in range(rng.choice([1, 1, 1, 2, 5])):
            text = f"Said {rng.randrange(length * 2)}" + rng.choice(
                [".", "!", "? \n", ".", "", ".\xa0"]
            )
            turn = rng.choice([len(rows)] * 8 + [rng.randrange(length), None])
            rows.append((conv_id, turn, role, rng.choice([text] * 9 + [" \t", None])))
    return rows


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=4, delete=3, insert=1, truncated=1)]
)
@settings(max_examples=40, deadline=None)
@given(symbols=st.text(SYMBOLS, max_size=3))
def test_plan_is_lexicographically_first_minimum_cost_script(symbols, costs):
    assert summarize_edits(EditPlanner(costs).plan(symbols)) == brute_force_repair(
        symbols, costs
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.sampled_from(SYMBOLS), st.integers(1, 23)), max_size=6))
def test_run_length_planning_matches_row_by_row_reference(runs):
    symbols = "".join(symbol * length for symbol, length in runs)
    texts = (
        "" if symbol == FORCED_DELETE else f"{i}{'.' * symbol.islower()}"
        for i, symbol in enumerate(symbols)
    )
    rows = list(zip(range(len(symbols)), symbols.lower(), texts))
    assert (
        summarize_edits(EditPlanner(EditCosts()).plan(symbols))
        == plain.repair(rows)[5:7]
    )


def test_long_run_caches_one_matrix_per_bit_of_its_length():
    planner = EditPlanner(EditCosts())
    assert planner.transfer("u" * 1_000_000)[START][AFTER_ASSISTANT] == 500_000
    assert planner._power.cache_info().currsize == (1_000_000).bit_length()


def test_applies_keep_rerole_delete_and_insert_edits(spark):
    chat = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
        ("user", "And now?"),
    ]
    rows = [(7, 2 * turn, *message) for turn, message in enumerate(chat)]
    (row,) = repair_conversations(
        frame(spark, rows, TURNS), EditCosts(delete=4, insert=2)
    ).collect()
    assert row[:-1] == (7, None, 4, 0, 1, 0, 3, 7, "KKDIKR")
    assert list(map(tuple, row.turns)) == [
        (0, "system", "Be brief."),
        (2, "user", "Hi!"),
        (None, "assistant", ""),
        (6, "user", "Hello."),
        (8, "assistant", "And now?"),
    ]


@pytest.mark.parametrize("part_bytes", [1 << 20, 700])
def test_edge_case_conversations_with_and_without_splitting(spark, part_bytes):
    rows = [
        row for conv_id in range(60) for row in random_chat(conv_id, 1 + conv_id % 17)
    ] + random_chat(60, 300)
    rows += [
        (None, None, None, None),
        (None, 3, "user", "No id."),
        (None, 4, "assistant", "None at all."),
    ]
    rows += [(61, 0, "user", "Again and again.")] * 200
    rows += [
        (62, 0, "user", generate_prose(1, 40_000) + "."),
        (62, 1, "user", "Long."),
        (62, 2, "user", "\U0001f600\x00"),
    ]
    repaired = repair_conversations(
        frame(spark, rows, TURNS, clashing=True).repartition(5), part_bytes=part_bytes
    )
    assert_rows(build_audit_report(repaired), expected_report(rows))
    max_audit_length = max(len(audit) for (audit,) in collect_rows(repaired, "audit"))
    assert max_audit_length < 15 if part_bytes == 700 else max_audit_length >= 300


def test_gap_count_is_null_on_int64_overflow(spark):
    rows = [(1, -(1 << 63), "user", "First."), (1, (1 << 63) - 1, "assistant", "Last.")]
    assert collect_rows(
        repair_conversations(frame(spark, rows, TURNS)), "gaps", "audit"
    ) == [(None, "KK")]


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    rows = collect_rows(read_corpus(spark, sample_dir, "conversations"))
    assert_rows(
        build_audit_report(jobs.repair_chats(spark, sample_dir)), expected_report(rows)
    )


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)


def test_empty_table(spark):
    assert build_audit_report(repair_conversations(frame(spark, [], TURNS))).isEmpty()
