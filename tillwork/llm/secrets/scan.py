"""Scan documents for secrets and redact them. Both are narrow transformations, with no shuffle."""

import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tillwork.llm.batches import rebatch_by_size
from tillwork.llm.corpus import select_texts
from tillwork.llm.secrets.bindings import Span, Value, iter_bindings
from tillwork.llm.secrets.scoring import (
    LiteralFeatures,
    concatenated,
    score_literal,
    score_name,
    extract_features,
)

# Patterns that count as secrets in any context, as (regex, minimum length of its capture group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
LITERAL_KIND = "literal"

_FINDING_KINDS = [*SECRET_PATTERNS, LITERAL_KIND]
_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "name": pa.string(),
        "score": pa.float64(),
    }
)


class Finding(NamedTuple):
    """A detected secret. Offsets are in code points, ``end`` is exclusive, and the secret begins at ``secret_start``."""

    kind: str
    start: int
    end: int
    secret_start: int
    name: str | None = None
    score: float = 1.0


def find_secrets(text: str, min_score: float = 0.5) -> list[Finding]:
    """Return :data:`SECRET_PATTERNS` matches and literals that flow into a sensitive name, sorted by start, then kind."""
    pattern_findings = [
        Finding(kind, *match.span(), match.start(1))
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        if kind != "assign" or "=" in text or ":" in text
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(
        [*pattern_findings, *_find_secret_literals(text, min_score)],
        key=lambda finding: (
            finding.start,
            _FINDING_KINDS.index(finding.kind),
            finding.end,
        ),
    )


def _find_secret_literals(text: str, min_score: float) -> list[Finding]:
    """Find literals that flow into a sensitive name.

    However many parts a value has, it is analyzed once, on first reaching a sensitive name, and reported once.
    """
    findings_by_span: dict[Span, Finding] = {}
    features: dict[Value, LiteralFeatures] = {}
    analyzed, reported = set(), set()
    for name, value in iter_bindings(text):
        if (sensitivity := score_name(name)) < min_score:
            continue
        for node in value.unseen(analyzed):
            part_features = (
                (
                    features[part]
                    if isinstance(part, Value)
                    else extract_features(text[slice(*part)])
                )
                for part in node.parts
            )
            features[node] = reduce(concatenated, part_features)
        score = sensitivity * score_literal(features[value], value.quoted, name)
        for node in value.unseen(reported) if score >= min_score else ():
            for start, end in (
                part for part in node.parts if not isinstance(part, Value)
            ):
                findings_by_span.setdefault(
                    (start, end), Finding(LITERAL_KIND, start, end, start, name, score)
                )
    return list(findings_by_span.values())


def scan_secrets(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return ``(doc_id, findings)`` for each ``(doc_id, text)`` row. A finding is ``(kind, start, end, name, score)``.

    Findings may overlap and are sorted as in :func:`find_secrets`. They contain the secret's offsets, never its
    value. Null or empty text has no findings. Every row is scanned independently and in full, including very long
    rows, duplicates and rows with a null id. Empty input returns no rows. Other columns are ignored.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text"):
            findings = [
                [finding._asdict() for finding in find_secrets(text, min_score)]
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "findings": pa.array(findings, pa.list_(_FINDING_TYPE)),
                }
            )

    finding_schema = "kind string, start long, end long, name string, score double"
    return select_texts(documents).mapInArrow(
        scan_batches, f"doc_id long, findings array<struct<{finding_schema}>>"
    )


def redact_secrets(
    documents: DataFrame, min_score: float = 0.5, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in the ``text`` column with ``marker``. Overlapping findings share one marker.

    Null and empty texts are unchanged, and very long texts are redacted in full. All rows, including
    duplicates, and all other columns are preserved. Empty input returns no rows.
    """

    @arrow_udf("string")
    def redact(column: pa.Array) -> pa.Array:
        texts = (text.as_py() for text in column)
        return pa.array(
            [
                text and _redact_text(text, find_secrets(text, min_score), marker)
                for text in texts
            ],
            pa.string(),
        )

    return documents.withColumn("text", redact(col("text").cast("string")))


def _redact_text(text: str, findings: list[Finding], marker: str) -> str:
    segments, cursor = [], 0
    for start, end in sorted(
        (finding.secret_start, finding.end) for finding in findings
    ):
        if start >= cursor:
            segments += [text[cursor:start], marker]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])
