"""Jobs over a directory with ``documents``, ``pages``, ``conversations``, ``benchmark`` and optional ``labels``."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tillwork.llm import decontamination, mixing, near_duplicates, packing
from tillwork.llm.chat.schemas import normalize_turns, to_variant_records
from tillwork.llm.chat.template import format_chats
from tillwork.llm.corpus import read_corpus, read_labels
from tillwork.llm.extraction.main_text import extract_main_text, train_extractor
from tillwork.llm.fingerprints import fingerprint, count_neighbours
from tillwork.llm.language_model.scoring import DEFAULT_MAX_SYMBOLS, score_documents
from tillwork.llm.licenses.scan import scan_licenses
from tillwork.llm.manifest import Manifest, build_manifest
from tillwork.llm.quality import ledger
from tillwork.llm.quality.rules import CURRENT_POLICY, MINIMAL_POLICY, POLICIES
from tillwork.llm.quality.toxic_terms import learn_toxic_terms
from tillwork.llm.repair.conversations import repair_conversations
from tillwork.llm.secrets.scan import SECRET_PATTERNS, scan_secrets
from tillwork.llm.simhash import to_hex
from tillwork.plans.joins import prepare_for_skew_join
from tillwork.plans.scratch import materialize
from tillwork.sources.warehouse import Warehouse

SOURCE_WEIGHTS = (3, 1, 2)
EOS_TOKEN_ID = 2


def default_tokenizer() -> str:
    """Return the URI of the word-level BPE file in the local directory set by the ``TOKENIZER_DIR`` env variable."""
    return f"file://{Path(os.environ['TOKENIZER_DIR'], 'word_bpe_49k.json').resolve()}"


def extract_pages(
    spark: SparkSession, data_dir: str, label_column: str | None = None
) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate such as menus, adverts and comments."""
    pages = read_corpus(spark, data_dir, "pages")
    return extract_main_text(pages, train_extractor(pages, label_column))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences mentioned in each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover only matches of the pinned phrases.
    """
    pinned = F.filter("detections", lambda detection: detection["pinned"])
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(pinned).cast("long").alias("n_base"),
        array_min(pinned["start"]).alias("first_word"),
        array_max(pinned["start"]).alias("last_word"),
        concat_ws(",", sort_array(array_distinct(pinned["label"]))).alias(
            "base_labels"
        ),
        concat_ws(",", "labels").alias("labels"),
        "score",
    )


def find_secrets(
    spark: SparkSession, data_dir: str, min_score: float = 0.5
) -> DataFrame:
    """Locate passwords, keys and tokens in each document.

    The counts and ``base_sha256`` cover only the secrets detected by pattern matching.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                findings, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return scan_secrets(read_corpus(spark, data_dir), min_score).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicates.find_near_duplicate_groups(
        read_corpus(spark, data_dir), shingle_words, max_distance
    )
    return groups.select(
        "doc_id", to_hex("fingerprint").alias("fingerprint"), "component_id"
    )


def mix_sources(
    spark: SparkSession,
    data_dir: str,
    budget: float = 1.5,
    max_epochs: float = 2,
    seed: int = 0,
) -> DataFrame:
    """Mix the sources with cyclic weights 3, 1 and 2, and report how many words each document contributes."""
    documents = read_corpus(spark, data_dir)
    weights = mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    return mixing.mix(documents, weights, budget, max_epochs, seed=seed).report()


def judge_quality(
    spark: SparkSession, data_dir: str, policy_version: int = CURRENT_POLICY.version
) -> DataFrame:
    """Report each document's quality metrics, the rules it fails and whether the policy keeps it.

    ``base_failed`` flags the documents that even the most lenient policy rejects.
    """
    quality_ledger = materialize(_build_quality_ledger(spark, data_dir))
    return ledger.apply_policy(quality_ledger, POLICIES[policy_version]).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~MINIMAL_POLICY.keeps(col("failures"))).alias("base_failed"),
        *("kept", "failures", "failed_rules", "policy_version"),
    )


def ablate_quality_rules(
    spark: SparkSession, data_dir: str, policy_version: int = CURRENT_POLICY.version
) -> DataFrame:
    """Report how many documents fail each quality rule and what disabling the rule would recover."""
    return ledger.ablate_rules(
        _build_quality_ledger(spark, data_dir), POLICIES[policy_version]
    )


def _build_quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read_corpus(spark, data_dir)
    return ledger.build_ledger(
        documents, learn_toxic_terms(documents, read_labels(spark, data_dir))
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    end_id: int = EOS_TOKEN_ID,
    sequence_length: int = 4096,
) -> DataFrame:
    """Pack the documents into training sequences and return each chunk's position and token id checksum."""
    chunks = packing.pack(
        read_corpus(spark, data_dir),
        tokenizer_file or default_tokenizer(),
        end_id,
        sequence_length,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation with the chat template and return the spans of the assistant's messages."""
    return format_chats(
        normalize_turns(
            to_variant_records(read_corpus(spark, data_dir, "conversations"))
        )
    )


def fingerprint_documents(
    spark: SparkSession, data_dir: str, radius: int = 3
) -> DataFrame:
    """Compute each document's weighted fingerprint and count the other documents within ``radius`` bits."""
    fingerprints = materialize(fingerprint(read_corpus(spark, data_dir)))
    with_counts = fingerprints.join(
        prepare_for_skew_join(count_neighbours(fingerprints, radius)), "fingerprint"
    )
    return with_counts.select(
        "doc_id", to_hex("fingerprint").alias("fingerprint"), "n_near"
    )


def score_likelihood(
    spark: SparkSession,
    data_dir: str,
    folds: int = 7,
    held_out_fold: int = 2,
    max_symbols: int | None = DEFAULT_MAX_SYMBOLS,
) -> DataFrame:
    """Train a language model on all but one fold of the documents, and score each document with it.

    Words beyond the ``max_symbols`` limit share the emission probabilities of their class. With ``None``,
    every word has its own, which is much more expensive.
    """
    held_out = crc32(col("doc_id").cast("string")) % folds == held_out_fold
    return score_documents(
        read_corpus(spark, data_dir), held_out, max_symbols=max_symbols
    )


def write_manifest(
    spark: SparkSession, data_dir: str, manifest_dir: str, fanout: int = 16
) -> DataFrame:
    """Save a Merkle manifest of the documents and return each source's subtree root along with the root hash."""
    manifest = build_manifest(read_corpus(spark, data_dir), fanout)
    manifest.save(Warehouse(spark, manifest_dir))
    return manifest.sources.select(
        "source", "subroot", lit(manifest.root).cast("string").alias("root")
    )


def verify_documents(
    spark: SparkSession, data_dir: str, manifest_dir: str
) -> DataFrame:
    """Return each document's Merkle proof from a saved manifest and whether the document is unchanged."""
    return Manifest.open(Warehouse(spark, manifest_dir)).verify(
        read_corpus(spark, data_dir)
    )


def compare_with_manifest(
    spark: SparkSession, data_dir: str, manifest_dir: str
) -> DataFrame:
    """List the documents that were removed, added, duplicated or modified since the manifest was saved."""
    return Manifest.open(Warehouse(spark, manifest_dir)).differences(
        read_corpus(spark, data_dir)
    )


def repair_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply minimum-cost edits to make each conversation's roles alternate, and report the violations and edits."""
    return repair_conversations(read_corpus(spark, data_dir, "conversations"))


def find_benchmark_passages(
    spark: SparkSession,
    data_dir: str,
    fields: list[str] | None = None,
    window_words: int = 10,
) -> DataFrame:
    """Report each document's benchmark contamination: the amount of overlap, the matched items and the spans.

    ``fields`` are the benchmark's question and answer columns, ``text`` by default.
    """
    documents = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        documents, benchmark, fields or ["text"], window_words
    ).select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        concat_ws(
            ",", transform("spans", lambda span: concat_ws(":", span.start, span.end))
        ).alias("spans"),
    )


def remove_benchmark_passages(
    spark: SparkSession,
    data_dir: str,
    fields: list[str] | None = None,
    window_words: int = 10,
    max_hit_share: float = 0.5,
) -> DataFrame:
    """Remove benchmark passages from the documents and drop documents that are mostly contaminated."""
    documents = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    cleaned = decontamination.decontaminate(
        documents,
        benchmark,
        fields or ["text"],
        window_words,
        max_hit_share=max_hit_share,
    )
    return cleaned.withColumn("n_chars", length("text").cast("long"))
