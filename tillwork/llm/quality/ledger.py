"""Build and query the ledger, which records the quality rules each document fails.

Computing text metrics is the only expensive step. Once the ledger is stored, evaluating another policy or
ablating a rule needs only each document's failure bitmask and word count. Uses only built-in Spark functions.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    inline,
    lit,
    posexplode_outer,
    sha2,
    struct,
    when,
)

from tillwork.llm.quality.measurements import compute_text_metrics, extract_terms
from tillwork.llm.quality.rules import CURRENT_POLICY, FAILURE_PREDICATES, Policy, Rule
from tillwork.llm.text import evaluate_once, or_empty
from tillwork.plans.joins import prepare_for_skew_join

# Longer term lists would bloat the query plan as literals, so they are joined as a table. Results are identical.
_MAX_LITERAL_TERMS = 10_000


def build_ledger(documents: DataFrame, toxic_terms: Sequence[str] = ()) -> DataFrame:
    """Return ``doc_id``, all text metrics and a ``failures`` rule bitmask for each ``(doc_id, text)`` row.

    ``toxic_terms`` are lowercase words, either curated or learned from labels. If empty, their rule always passes.

    Null, empty and blank texts have all-zero metrics and fail as too short. A metric exactly at a rule's
    threshold passes. Every row is evaluated independently and in full, including very long texts, duplicates
    and rows with a null id. Empty input returns no rows. Other columns are ignored.
    """
    evaluated_df = _evaluate_rules(documents, col("doc_id").cast("long"), toxic_terms)
    return evaluated_df.select("doc_id", "measurements.*", "failures")


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag, the ``failed_rules`` names and the ``policy_version`` that was applied."""
    failures = col("failures")
    return ledger.withColumns(
        {
            "kept": policy.keeps(failures),
            "failed_rules": _format_rule_names(failures),
            "policy_version": lit(policy.version),
        }
    )


def keep_good(
    documents: DataFrame,
    policy: Policy = CURRENT_POLICY,
    toxic_terms: Sequence[str] = (),
) -> DataFrame:
    """Return the rows that pass ``policy``, preserving all columns. Rules are evaluated as in :func:`build_ledger`."""
    evaluated_df = _evaluate_rules(
        documents, struct("*").alias("document"), toxic_terms
    )
    return evaluated_df.where(policy.keeps(col("failures"))).select("document.*")


def ablate_rules(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return ``(rule, n_failing, documents_regained, words_regained, always_with)`` for each rule with failures.

    The ``*_regained`` columns count the additional data ``policy`` would keep without the rule. ``always_with``
    lists the other rules that every failing document also fails, which shows whether the rule is redundant.
    """
    rules = array(
        [
            struct(lit(rule.name.lower()).alias("rule"), lit(rule.value).alias("bit"))
            for rule in Rule
        ]
    )
    failures = col("failures")
    other_failures = col("failures").bitwiseXOR(col("bit"))
    is_regained = (policy.keeps(other_failures) & ~policy.keeps(failures)).cast("long")
    failing_df = (
        _build_failure_histogram(ledger)
        .select("*", inline(rules))
        .where(failures.bitwiseAND(col("bit")) != 0)
    )
    return failing_df.groupBy("rule").agg(
        F.sum("documents").alias("n_failing"),
        F.sum(is_regained * col("documents")).alias("documents_regained"),
        F.sum(is_regained * col("words")).alias("words_regained"),
        _format_rule_names(bit_and(other_failures)).alias("always_with"),
    )


def compare_policies(ledger: DataFrame, policies: Iterable[Policy]) -> DataFrame:
    """Return ``(policy_version, documents_kept, words_kept)`` for each policy, or no rows if the ledger is empty."""
    policy_results = (
        struct(
            lit(policy.version).alias("policy_version"),
            policy.keeps(col("failures")).alias("kept"),
        )
        for policy in policies
    )
    totals = (
        F.sum(col("kept").cast("long") * col(unit)).alias(f"{unit}_kept")
        for unit in ("documents", "words")
    )
    return (
        _build_failure_histogram(ledger)
        .select("*", inline(array(*policy_results)))
        .groupBy("policy_version")
        .agg(*totals)
    )


def _evaluate_rules(
    documents: DataFrame, passthrough_col: Column, toxic_terms: Sequence[str]
) -> DataFrame:
    failure_bits = (
        predicate(col("measurements")).cast("long") * rule.value
        for rule, predicate in FAILURE_PREDICATES.items()
    )
    return _with_measurements(documents, passthrough_col, toxic_terms).withColumn(
        "failures", sum(failure_bits)
    )


def _with_measurements(
    documents: DataFrame, passthrough_col: Column, toxic_terms: Sequence[str]
) -> DataFrame:
    text = or_empty("text")
    if len(toxic_terms) <= _MAX_LITERAL_TERMS:
        return documents.select(
            passthrough_col,
            evaluate_once(compute_text_metrics(text, toxic_terms)).alias(
                "measurements"
            ),
        )

    digest = sha2(text, 256)
    toxic_terms_df = documents.sparkSession.createDataFrame(
        pa.table({"term": list(toxic_terms)})
    )
    tokenized_df = documents.select(
        evaluate_once(digest).alias("digest"), extract_terms(text).alias("terms")
    )
    matches = tokenized_df.select(
        "digest", posexplode_outer("terms").alias("place", "term")
    ).join(toxic_terms_df, "term", "left_semi")
    match_counts = matches.groupBy("digest").agg(count_distinct("place").alias("found"))
    metrics_df = documents.select(
        passthrough_col,
        digest.alias("digest"),
        evaluate_once(compute_text_metrics(text)).alias("measurements"),
    )
    updated_metrics = col("measurements").withField(
        "n_toxic_terms", coalesce("found", lit(0))
    )
    return metrics_df.join(
        prepare_for_skew_join(match_counts), "digest", "left"
    ).withColumn("measurements", updated_metrics)


def _build_failure_histogram(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("failures").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def _format_rule_names(failures: Column) -> Column:
    return concat_ws(
        ",",
        *(
            when(failures.bitwiseAND(rule.value) != 0, rule.name.lower())
            for rule in Rule
        ),
    )
