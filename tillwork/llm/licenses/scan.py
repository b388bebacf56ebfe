"""Match licence signatures and resolve overlapping matches using built-in Spark functions.

Each regex runs only on texts that contain its keyword, so most texts cost a single pass over their
words regardless of the number of rules. Only the matches are shuffled.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    asc,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    desc,
    flatten,
    from_json,
    inline_outer,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillwork.llm.corpus import with_row_id, select_texts
from tillwork.llm.licenses.rules import CONFIDENCE, SIGNATURES, Priority, Signature
from tillwork.llm.text import evaluate_once, bind_once, lower_ascii, extract_words

# Digits, lowercase letters and all non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    documents: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Return ``(doc_id, n_words, detections, labels, score)`` for each ``(doc_id, text)`` row.

    A detection is ``(start, end, rule, label, priority, pinned, suppressed)``: the words in the zero-based
    range ``[start, end)`` match ``signatures[rule]``. It is suppressed if it overlaps a higher-priority
    detection or is contained in one of equal priority; for identical spans, the earlier rule takes
    precedence. ``labels`` holds the sorted labels of the pinned or unsuppressed detections, and ``score``
    is the highest confidence among them.

    A text with no detections, including a null or empty text, has no labels and a score of zero. Each row is
    scanned independently and in full, including very long texts, duplicates and rows with a null id. Empty
    input returns no rows. Other columns are ignored.
    """

    def scan_words(words: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            _match_signatures(words, signatures).alias("found"),
        )

    scan = evaluate_once(
        bind_once(extract_words(lower_ascii(col("text")), _WORD_PATTERN), scan_words)
    )
    scanned = with_row_id(
        select_texts(documents)
        .select("doc_id", scan.alias("scan"))
        .select("doc_id", "scan.*")
    )
    matches = scanned.select("row", "doc_id", "n_words", inline_outer("found"))
    flagged_matches = matches.withColumn("suppressed", _is_suppressed())

    priority = col("priority")
    detection = struct(
        "start", "end", "rule", "label", "priority", "pinned", "suppressed"
    )
    emits_label = (col("pinned") | ~col("suppressed")) & (
        priority != Priority.VETO.value
    )
    confidence = coalesce(
        *(when(priority == level.value, value) for level, value in CONFIDENCE.items())
    )
    aggregated = flagged_matches.groupBy("row", "doc_id", "n_words").agg(
        sort_array(collect_list(when(priority.isNotNull(), detection))).alias(
            "detections"
        ),
        sort_array(collect_set(when(emits_label, col("label")))).alias("labels"),
        coalesce(F.max(when(emits_label, confidence)), lit(0.0)).alias("score"),
    )
    return aggregated.drop("row")


def _match_signatures(words: Column, signatures: Sequence[Signature]) -> Column:
    """Return the matches of all rules whose keyword appears in ``words``, or null if no keyword appears.

    Rules run against indexed text such as ``<0>first<1>second<2>``, so each match contains its word positions.
    """
    rule_records = [
        vars(signature)
        | {"rule": rule_index, "pattern": _to_indexed_pattern(signature.pattern)}
        for rule_index, signature in enumerate(signatures)
    ]
    rule_schema = "rule int, label string, keyword string, pattern string, priority int, pinned boolean"
    rules = from_json(lit(json.dumps(rule_records)), f"array<struct<{rule_schema}>>")
    indexed_words = transform(
        array_append(words, ""), lambda word, i: concat(lit("<"), i, lit(">"), word)
    )

    def match_rule(text: Column, rule: Column) -> Column:
        def to_detection(match: Column) -> Column:
            first, last = (
                regexp_extract(match, pattern, 1).cast("long")
                for pattern in (r"^<(\d+)>", r"<(\d+)>[^<]*$")
            )
            rule_fields = (
                rule[field].alias(field)
                for field in ("rule", "label", "priority", "pinned")
            )
            return struct(first.alias("start"), (last + 1).alias("end"), *rule_fields)

        return transform(regexp_extract_all(text, rule["pattern"], 0), to_detection)

    def match_candidate_rules(matched_keywords: Column) -> Column:
        candidate_rules = F.filter(
            rules, lambda rule: array_contains(matched_keywords, rule["keyword"])
        )
        matches = bind_once(
            concat_ws("", indexed_words),
            lambda text: transform(
                candidate_rules, lambda rule: match_rule(text, rule)
            ),
        )
        return when(size(matched_keywords) > 0, flatten(matches))

    return bind_once(
        array_intersect(words, array_distinct(rules["keyword"])), match_candidate_rules
    )


def _to_indexed_pattern(pattern: str) -> str:
    index_marker = r"(?:<\d+>)"
    return (
        index_marker
        + "(?:"
        + pattern.replace(r"\w", "[^<>]").replace(" ", index_marker)
        + ")(?=<)"
    )


def _is_suppressed() -> Column:
    """Flag matches suppressed by another in the same document. Running min/max windows avoid pairwise comparison."""
    forward_order = [asc("start"), desc("end"), asc("rule")]
    reverse_order = [desc("start"), asc("end"), desc("rule")]
    preceding, following = (
        Window.partitionBy("row")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (forward_order, reverse_order)
    )
    priority = col("priority")
    start = col("start")
    end = col("end")

    def is_suppressed_at(level: int) -> Column:
        is_contained = F.max(when(priority == level, end)).over(preceding) >= end
        overlaps_preceding = F.max(when(priority > level, end)).over(preceding) > start
        overlaps_following = F.min(when(priority > level, start)).over(following) < end
        return when(
            priority == level, is_contained | overlaps_preceding | overlaps_following
        )

    return coalesce(*(is_suppressed_at(level.value) for level in Priority), lit(False))
