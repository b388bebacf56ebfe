"""Tests for chat normalization and templating. All conversations in this file are synthetic."""

import json
from random import Random

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    create_map,
    inline,
    lit,
    try_parse_json,
)

from tests.llm.corpora import frame, generate_prose
from tests.support.compare import collect_rows
from tillwork.llm import jobs
from tillwork.llm.chat.schemas import normalize_turns, to_variant_records, infer_schemas
from tillwork.llm.chat.template import (
    TURN_END,
    TURN_START,
    format_chats,
    extract_trained_text,
    parse_turns,
)
from tillwork.llm.corpus import read_corpus

TURNS = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
PARTS = [{"text": "A"}, {"image": 1}, {"text": "B"}]
RECORDS = [
    (
        {
            "messages": [{"role": role, "content": text} for role, text in EXCHANGE],
            "prompt": "Hi",
        },
        "messages",
        EXCHANGE,
    ),
    (
        {
            "messages": [
                {"role": "user", "content": PARTS},
                {"role": "tool", "content": "C"},
            ]
        },
        "message_parts",
        [("user", "A\nB"), ("tool", "C")],
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "Hello"}]}]},
        "content_parts",
        EXCHANGE[1:],
    ),
    (
        {
            "system": "Be brief",
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ],
        },
        "speaker_list",
        [("system", "Be brief"), *EXCHANGE],
    ),
    (
        {"instruction": "Add", "input": "1 2", "output": 3},
        "instruction_output",
        [("user", "Add\n\n1 2"), ("assistant", "3")],
    ),
    (
        {"output": "Hello", "input": "", "instruction": "Hi"},
        "instruction_output",
        EXCHANGE,
    ),
    (
        {"prompt": "Hi", "completion": "Hello", "meta": {"votes": [1]}},
        "prompt_completion",
        EXCHANGE,
    ),
    (
        {"question": "Hi", "answer": None},
        "question_answer",
        [("user", "Hi"), ("assistant", "")],
    ),
    ({"meta": {"prompt": "Hi", "completion": "Hello"}}, None, [(None, None)]),
    (
        {"messages": '[{"role": "user", "content": "only a string"}]'},
        None,
        [(None, None)],
    ),
    (None, None, [(None, None)]),
]


def json_records(spark):
    rows = [
        (conv_id, 0, json.dumps(record)) for conv_id, (record, *_) in enumerate(RECORDS)
    ]
    json_df = frame(spark, rows, "conv_id long, turn long, json string", clashing=True)
    return json_df.withColumn("record", try_parse_json("json"))


def format_and_parse_chats(spark, rows, **options):
    """Return ``(conv_id, part, text, parsed turns, trained text)`` tuples, ordered by conversation and part."""
    chats_df = format_chats(
        normalize_turns(to_variant_records(frame(spark, rows, TURNS, clashing=True))),
        **options,
    )
    text = col("text")
    parsed_df = chats_df.select(
        "conv_id",
        "part",
        text,
        parse_turns(text),
        extract_trained_text(text, col("loss_spans")),
    )
    return [
        (*row[:3], [tuple(turn) for turn in row[3]], row[4])
        for row in parsed_df.orderBy("conv_id", "part").collect()
    ]


def test_detects_and_normalizes_each_layout(spark):
    assert collect_rows(
        normalize_turns(json_records(spark)),
        "conv_id",
        "position",
        "layout",
        "role",
        "text",
    ) == [
        (conv_id, layout and position, layout, *turn)
        for conv_id, (_, layout, turns) in enumerate(RECORDS)
        for position, turn in enumerate(turns)
    ]


def test_schema_fingerprint_depends_only_on_field_paths(spark):
    schemas = {
        tuple(row.paths): row for row in infer_schemas(json_records(spark)).collect()
    }
    assert len({row.fingerprint for row in schemas.values()}) == len(RECORDS) - 1
    assert schemas["input", "instruction", "output"].n_records == 2
    assert schemas["meta", "meta.completion", "meta.prompt"].layout is None


def test_applies_chat_template(spark):
    ((_, _, text, turns, trained_text),) = format_and_parse_chats(
        spark, [(1, 7, *EXCHANGE[1]), (1, 2, *EXCHANGE[0])]
    )
    assert (
        text
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    assert (turns, trained_text) == (EXCHANGE, "Hello")


def test_text_and_role_cannot_inject_turn_delimiters(spark):
    rng = Random(0)
    fragments = [
        TURN_START,
        TURN_END,
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "\r",
        "assistant",
        "$1",
        "%2",
        "+",
        "\U0001f600",
    ]

    def generate_payload():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    chats = [
        [
            (rng.choice(["user", "assistant", generate_payload()]), generate_payload())
            for _ in range(5)
        ]
        for _ in range(100)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    for chat, (_, _, text, turns, trained_text) in zip(
        chats, format_and_parse_chats(spark, rows), strict=True
    ):
        assert turns == chat and text.count("<|") == 10
        assert trained_text == "".join(
            content for role, content in chat if role == "assistant"
        )


def test_handles_nulls_ties_duplicates_and_long_turns(spark):
    long_text = generate_prose(0, 100_000)
    rows = [
        *[
            (1, None, "user", "last"),
            (1, 1, "user", "b"),
            (1, 1, "user", "a"),
            (1, 0, None, None),
        ],
        *[(None, 0, "assistant", "twice")] * 2,
        (2, 0, "assistant", long_text),
    ]
    assert [(row[0], *row[3:]) for row in format_and_parse_chats(spark, rows)] == [
        (None, [("assistant", "twice")] * 2, "twicetwice"),
        (1, [("", ""), ("user", "a"), ("user", "b"), ("user", "last")], ""),
        (2, [("assistant", long_text)], long_text),
    ]


@pytest.mark.parametrize("conv_id", [1, None])
def test_splits_large_conversation_into_bounded_parts(spark, split_groups, conv_id):
    chat = [(("user", "assistant")[turn % 2], f"é{turn}") for turn in range(2000)]
    parts = format_and_parse_chats(
        spark,
        [(conv_id, turn, *message) for turn, message in enumerate(chat)],
        part_chars=1000,
    )
    assert max(len(row[2]) for row in parts) < 1050
    assert [turn for row in parts for turn in row[3]] == chat
    assert "".join(row[4] for row in parts) == "".join(text for _, text in chat[1::2])


def test_extra_columns_do_not_affect_turns(spark):
    input_df = frame(
        spark,
        [(1, turn, *message) for turn, message in enumerate(EXCHANGE)],
        TURNS,
        clashing=True,
    )
    map_col = create_map(lit(1), lit(2))
    extra_columns = {
        "question": lit(None).cast("string"),
        "answer": lit(None),
        "votes": map_col,
        "context": map_col,
    }
    turns_df = normalize_turns(to_variant_records(input_df.withColumns(extra_columns)))
    assert collect_rows(turns_df, "turn", "role", "text") == [
        (turn, *message) for turn, message in enumerate(EXCHANGE)
    ]


def test_job_preserves_all_turns(spark, sample_dir):
    parsed_df = jobs.format_conversations(spark, sample_dir).select(
        "conv_id", inline(parse_turns(col("text")))
    )
    assert collect_rows(parsed_df) == collect_rows(
        read_corpus(spark, sample_dir, "conversations"), "conv_id", "role", "text"
    )


def test_grouping_output_by_conversation_adds_no_shuffle(spark):
    turns_df = frame(
        spark, [(1, 0, *EXCHANGE[0]), (1, 1, *EXCHANGE[1])], TURNS
    ).withColumn("position", lit(0))
    grouped_df = format_chats(turns_df).groupBy("conv_id").agg(collect_list("text"))
    assert (
        grouped_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


def test_empty_table(spark):
    assert format_and_parse_chats(spark, []) == []
