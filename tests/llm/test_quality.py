import math
import re
from collections import Counter
from random import Random

import duckdb
import pytest
import regex
from pyspark.sql.functions import avg, col

from tests.llm.corpora import DOCUMENTS, frame, generate_prose, split
from tests.support.compare import assert_rows, executed_plan, collect_rows
from tillwork.llm import jobs
from tillwork.llm.corpus import read_corpus
from tillwork.llm.quality.ledger import (
    ablate_rules,
    apply_policy,
    build_ledger,
    compare_policies,
    keep_good,
)
from tillwork.llm.quality.measurements import ABUSIVE_WORDS, STOP_WORDS
from tillwork.llm.quality.rules import FAILURE_PREDICATES, POLICIES, Rule
from tillwork.statements import get_reference_sql

VALID_TEXT = generate_prose(0, 240)
LINES = VALID_TEXT.split("\n")

# Deliberately low-quality texts, keyed by the rule each is expected to fail.
FAILING_TEXT_BY_RULE = {
    Rule.TOO_SHORT: generate_prose(0, 49),
    Rule.REPEATED_PHRASES: " ".join([*LINES, *LINES[:15]]),
    Rule.ODD_WORD_LENGTH: VALID_TEXT.replace(" ", "abcdefghij "),
    Rule.MANY_SYMBOLS: VALID_TEXT.replace(" ", "# ", 25),
    Rule.REPEATED_LINES: VALID_TEXT + "\nHey" * 12,
    Rule.REPEATED_LINE_TEXT: "\n".join([*LINES, *LINES[:6]]),
    Rule.FEW_DIFFERENT_WORDS: "the cat and dog " * 50,
    Rule.FEW_LETTERS: VALID_TEXT
    + "".join(f" {number}" for number in range(10_000, 10_300)),
    Rule.MANY_CAPITALS: VALID_TEXT.upper(),
    Rule.FEW_STOP_WORDS: re.sub(r"\b(the|and|of)\b", r"\1ka", VALID_TEXT),
    Rule.MOSTLY_BULLETS: "\n".join(f" - {line}" for line in LINES),
    Rule.MANY_ELLIPSES: VALID_TEXT.replace(".\n", "... \n"),
    Rule.UNDECODABLE: VALID_TEXT.replace("é", "�"),
    Rule.ABUSIVE: VALID_TEXT + " You stupid, worthless IDIOT!",
    Rule.TOXIC_TERMS: VALID_TEXT + " Zorg, zorg and ZORG!",
}


def reference_metrics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_quality_result(text, toxic_terms):
    """Return the bitmask of failed rules and whether the text passes the current policy."""
    text = text or ""
    n_words, word_chars, symbols, dup_lines, repeat_words = reference_metrics(text)
    terms = regex.findall(r"\p{L}+", text.lower())
    lines = [line for line in text.split("\n") if split(line)]
    letters = len("".join(terms))
    line_chars = len("".join(lines))
    soft_failures = {
        Rule.REPEATED_LINES: dup_lines > 0.3 * len(lines),
        Rule.FEW_STOP_WORDS: sum(term in STOP_WORDS for term in terms) < 2,
        Rule.MOSTLY_BULLETS: sum(
            bool(re.match(r"\s*[-*•‣◦▪]\s", line, re.ASCII)) for line in lines
        )
        > 0.9 * len(lines),
        Rule.MANY_ELLIPSES: sum(
            line.rstrip(" \t\r").endswith(("...", "…")) for line in lines
        )
        > 0.3 * len(lines),
    }
    hard_failures = {
        Rule.TOO_SHORT: n_words < 50,
        Rule.REPEATED_PHRASES: 100 * repeat_words > 50 * n_words,
        Rule.ODD_WORD_LENGTH: not 3 * n_words <= word_chars <= 10 * n_words,
        Rule.MANY_SYMBOLS: symbols > 0.1 * n_words,
        Rule.REPEATED_LINE_TEXT: line_chars - len("".join(set(lines)))
        > 0.2 * line_chars,
        Rule.FEW_DIFFERENT_WORDS: len(set(split(text))) < 2 * math.sqrt(n_words),
        Rule.FEW_LETTERS: letters < 0.6 * word_chars,
        Rule.MANY_CAPITALS: len(regex.findall(r"\p{Lu}", text)) > 0.5 * letters,
        Rule.UNDECODABLE: text.count("�") > 0.01 * word_chars,
        Rule.ABUSIVE: sum(term in ABUSIVE_WORDS for term in terms)
        > max(0.005 * n_words, 1),
        Rule.TOXIC_TERMS: sum(term in toxic_terms for term in terms)
        > max(0.01 * n_words, 1),
    }
    failures = sum(
        rule.value for rule, failed in (soft_failures | hard_failures).items() if failed
    )
    return (
        failures,
        not any(hard_failures.values()) and sum(soft_failures.values()) <= 1,
    )


def test_results_match_reference_on_edge_case_rows_and_spliced_texts(spark, odd_rows):
    rng = Random(0)
    base_texts = [VALID_TEXT, *FAILING_TEXT_BY_RULE.values()]

    def splice_random_texts():
        head = rng.choice(base_texts)
        tail = rng.choice(base_texts)
        fraction = rng.random()
        return head[: int(fraction * len(head))] + tail[int(fraction * len(tail)) :]

    texts = [*base_texts, *(splice_random_texts() for _ in range(300))]
    rows = [*odd_rows, *((100 + i, text, None) for i, text in enumerate(texts))]
    expected = [
        (doc_id, *reference_quality_result(text, ["zorg"])) for doc_id, text, _ in rows
    ]
    result = apply_policy(
        build_ledger(frame(spark, rows, DOCUMENTS, clashing=True), ["zorg"])
    )
    assert_rows(result.select("doc_id", "failures", "kept"), expected)
    assert 20 < sum(kept for *_, kept in expected) < len(rows) - 20


def test_metrics_match_reference_on_edge_case_rows(odd, odd_rows):
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert_rows(
        build_ledger(odd).select(*columns),
        [(i, *reference_metrics(text)) for i, text, _ in odd_rows],
    )


def test_each_rule_sets_its_bit_and_boundary_values_pass(spark):
    boundary_texts = [
        VALID_TEXT,
        generate_prose(0, 50),
        VALID_TEXT.replace(" ", "# ", 24),
        VALID_TEXT + " Take out the trash.",
    ]
    rows = [(rule.value, text, None) for rule, text in FAILING_TEXT_BY_RULE.items()] + [
        (0, text, None) for text in boundary_texts
    ]
    assert set(FAILING_TEXT_BY_RULE) == set(FAILURE_PREDICATES) == set(Rule)
    for expected_bit, failures in collect_rows(
        build_ledger(frame(spark, rows, DOCUMENTS), ["zorg"]), "doc_id", "failures"
    ):
        assert failures & expected_bit if expected_bit else failures == 0, (
            Rule(expected_bit),
            Rule(failures),
        )


def test_filter_preserves_columns_evaluates_once_and_avoids_shuffle(odd, odd_rows):
    filtered = keep_good(odd)
    assert filtered.columns == odd.columns
    assert_rows(
        filtered.select("doc_id", "text", "source"),
        [row for row in odd_rows if len(split(row[1])) >= 50],
    )
    optimized_plan = filtered._jdf.queryExecution().optimizedPlan().toJSON()
    assert optimized_plan.count("[#*$%&|<>]") == 1 and "Exchange" not in executed_plan(
        filtered
    )


@pytest.fixture
def stored(spark):
    failures = [
        Rule(0),
        Rule.TOO_SHORT,
        Rule.ABUSIVE,
        Rule.MOSTLY_BULLETS,
        Rule.MOSTLY_BULLETS | Rule.FEW_STOP_WORDS,
        Rule.TOO_SHORT | Rule.MANY_SYMBOLS,
        Rule.TOXIC_TERMS,
    ]
    return frame(
        spark,
        [(10**i, mask.value) for i, mask in enumerate(failures)],
        "n_words long, failures long",
    )


def test_policies_depend_only_on_failure_bitmask(stored):
    assert [
        kept for _, kept in collect_rows(apply_policy(stored), "n_words", "kept")
    ] == [1, 0, 0, 1, 0, 0, 0]
    kept_by_version = [
        (1, 5, 1_011_101),
        (2, 4, 1_001_101),
        (3, 3, 1_001_001),
        (4, 2, 1_001),
    ]
    assert_rows(compare_policies(stored, POLICIES.values()), kept_by_version)


def test_ablation(stored):
    assert collect_rows(ablate_rules(stored)) == [
        ("abusive", 1, 1, 100, ""),
        ("few_stop_words", 1, 1, 10_000, "mostly_bullets"),
        ("many_symbols", 1, 0, 0, "too_short"),
        ("mostly_bullets", 2, 1, 10_000, ""),
        ("too_short", 2, 1, 10, ""),
        ("toxic_terms", 1, 1, 1_000_000, ""),
    ]


def test_job_matches_reference_sql_and_labels(spark, sample_dir):
    result = jobs.judge_quality(spark, sample_dir)
    expected = duckdb.read_parquet(f"{sample_dir}/documents.parquet").query(
        "documents", get_reference_sql(jobs.judge_quality)
    )
    assert_rows(result.select(expected.columns), expected.fetchall())

    labeled = result.where(~col("base_failed")).join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    )
    rates_df = labeled.groupBy("quality", "toxic").agg(avg(col("kept").cast("int")))
    pass_rates = {
        (quality, toxic): rate for quality, toxic, rate in collect_rows(rates_df)
    }
    assert (
        pass_rates[1, 0] > 0.99 and pass_rates[0, 0] < 0.05 and pass_rates[1, 1] < 0.35
    )


def test_empty_corpus(nothing):
    assert ablate_rules(build_ledger(nothing)).isEmpty()
