"""Format and parse chat turns in the ChatML template, using built-in Spark functions.

All control tokens start with ``<|``. Message text is escaped by inserting a backslash between those two
characters, in addition to any already there. This prevents text from being parsed as a turn delimiter, and
removing one backslash restores the original exactly. Roles are URL-encoded for the same reason.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from tillwork.llm.text import or_empty
from tillwork.plans.sequences import Sequences, RunningTotal

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_TURN_PATTERN = rf"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}"


def format_chats(
    turns: DataFrame, trained_role: str = "assistant", part_chars: int = 1 << 16
) -> DataFrame:
    """Format ``(conv_id, turn, position, role, text)`` as ChatML, returning ``(conv_id, part, text, loss_spans)``.

    Most conversations fit in one row. Longer ones are split at turn boundaries roughly every ``part_chars`` code
    points; concatenating the rows in ``part`` order gives the full conversation. ``loss_spans`` holds the
    zero-based ``(start, end)`` code point offsets in ``text`` of the messages from ``trained_role``.

    Turns are ordered by ``turn`` (nulls last), then by position, role and text. Duplicate rows yield duplicate
    turns. A null role or text is treated as empty, rows with a null id form one conversation, and rows with a
    null position are dropped. A single turn is never split, regardless of length. Empty input returns no rows.
    Other columns are ignored.
    """
    header = concat(lit(TURN_START), url_encode(or_empty("role")), lit("\n"))
    escaped_df = turns.where(col("position").isNotNull()).select(
        "conv_id",
        struct(col("turn").isNull().alias("unnumbered"), "turn", "position").alias(
            "place"
        ),
        header.alias("head"),
        escape(or_empty("text")).alias("body"),
        (or_empty("role") == trained_role).alias("trained"),
    )
    turn_text = concat("head", "body", lit(TURN_END))
    offsets_df = (
        Sequences.of(escaped_df, "conv_id", "place", "head", "body")
        .scan(end=RunningTotal(length(turn_text)))
        .rows
    )

    body_end = col("end") - len(TURN_END)
    span = struct((body_end - length("body")).alias("start"), body_end.alias("end"))
    parts_df = (
        offsets_df.withColumn("start", col("end") - length(turn_text))
        .groupBy("conv_id", floor(col("start") / part_chars).alias("part"))
        .agg(
            F.min("start").alias("origin"),
            sort_array(collect_list(struct("start", turn_text.alias("text")))).alias(
                "turns"
            ),
            sort_array(collect_list(when(col("trained"), span))).alias("spans"),
        )
    )

    def to_part_offsets(span: Column) -> Column:
        return struct(
            *((span[bound] - col("origin")).alias(bound) for bound in ("start", "end"))
        )

    text = concat_ws("", "turns.text")
    loss_spans = transform("spans", to_part_offsets)
    return parts_df.select(
        "conv_id", "part", text.alias("text"), loss_spans.alias("loss_spans")
    )


def parse_turns(text: Column) -> Column:
    """Parse ChatML text into an array with the original ``(role, text)`` of each turn."""

    def decode_turn(role: Column, body: Column) -> Column:
        return struct(url_decode(role).alias("role"), unescape(body).alias("text"))

    return zip_with(
        *(regexp_extract_all(text, lit(_TURN_PATTERN), group) for group in (1, 2)),
        decode_turn,
    )


def extract_trained_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without a separator."""
    messages = transform(
        loss_spans,
        lambda span: unescape(substr(text, span.start + 1, span.end - span.start)),
    )
    return concat_ws("", messages)


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*\|)", "<$1")
