import re
from random import Random

import duckdb
from hypothesis import find, settings
from hypothesis import strategies as st

from tests.llm.corpora import DOCUMENTS, frame, lowercase_ascii, generate_prose
from tests.support.compare import assert_rows, collect_rows
from tillwork.llm import jobs
from tillwork.llm.licenses.rules import SIGNATURES
from tillwork.llm.licenses.scan import scan_licenses
from tillwork.statements import get_reference_sql

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: GPL-2.0-only OR BSD-3-Clause": ["bsd-3-clause", "gpl-2"],
    "Licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "See the GNU Lesser General Public License v3 for details.": ["lgpl-3"],
    "Use it under the GNU Affero General Public License.": ["agpl"],
    "LGPL-2.1": ["lgpl-2.1"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "CC BY-NC-ND 4.0": ["cc-by-nc", "cc-by-nc-nd"],
    "Copyright (c) 2019 Someone. Tous droits réservés.": [
        "all-rights-reserved",
        "copyright-notice",
    ],
    "It is not licensed under the GPL v3 but under the Boost Software Licence.": [
        "boost-1"
    ],
    "Distributed under the Frobnitz Garden License": ["other-license"],
    "The film takes artistic license with a gnu, an apache helicopter and a permit license.": [],
    "Wir fahren mit dem Zug, cc by mail.": [],
}


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def reference_detections(text):
    """Match every rule against the full text, with no keyword prefilter, and resolve overlaps pairwise."""
    normalized = " ".join(["", *tokenize(text), ""])
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule,
            signature.priority,
        )
        for rule, signature in enumerate(SIGNATURES)
        for match in re.finditer(
            " (?:" + signature.pattern.replace(r"\w", "[^ ]") + ")(?= )", normalized
        )
    ]

    def suppresses(a, b):
        contains = a[0] <= b[0] and a[1] >= b[1] and (a[:2] != b[:2] or a[2] < b[2])
        return a[0] < b[1] and b[0] < a[1] and a[3] > b[3] or a[3] == b[3] and contains

    return [
        (*match[:3], any(suppresses(other, match) for other in matches))
        for match in sorted(matches)
    ]


def scan_texts(spark, texts):
    documents = frame(spark, [(*row, None) for row in enumerate(texts)], DOCUMENTS)
    return scan_licenses(documents).orderBy("doc_id").collect()


def test_assigns_most_specific_labels(spark):
    rows = scan_texts(spark, NOTICES)
    assert {text: row.labels for text, row in zip(NOTICES, rows)} == NOTICES
    assert [rows[index].score for index in (7, 0, 4, 11, 12)] == [
        1.0,
        0.9,
        0.7,
        0.3,
        0.0,
    ]


def test_every_rule_fires_and_overlap_resolution_matches_brute_force(spark):
    def generate_example(pattern):
        strategy = st.from_regex(
            pattern.replace(r"\w", "[a-z]").replace(r"\d", "[0-9]"), fullmatch=True
        )
        return find(
            strategy, bool, settings=settings(phases=["generate"], database=None)
        )

    examples = [generate_example(signature.pattern) for signature in SIGNATURES]
    rng = Random(0)
    texts = examples + [
        rng.choice([" ", ", ", "\n"]).join(rng.choices(examples, k=6))
        for _ in range(150)
    ]
    rows = scan_texts(spark, texts)
    assert len(SIGNATURES) > 200
    assert all(
        rule in [d.rule for d in rows[rule].detections]
        for rule in range(len(SIGNATURES))
    )
    for text, row in zip(texts, rows):
        assert [
            (d.start, d.end, d.rule, d.suppressed) for d in row.detections
        ] == reference_detections(text)


def test_long_text_with_many_notices_is_fully_scanned(spark, corpus_dir):
    text = "CC BY-NC " * 20_000 + generate_prose(0, 20_000) + " under the\nMIT_license"
    expected = (1, 80_004, 20_001, 0, 80_000, "cc-by-nc,mit", "cc-by-nc,mit", 0.9)
    assert (
        collect_rows(jobs.find_licenses(spark, corpus_dir([(1, text, "a")] * 2)))
        == [expected] * 2
    )


def test_job_matches_reference_sql(spark, sample_dir):
    expected = duckdb.read_parquet(f"{sample_dir}/documents.parquet").query(
        "documents", get_reference_sql(jobs.find_licenses)
    )
    assert_rows(
        jobs.find_licenses(spark, sample_dir).select(expected.columns),
        expected.fetchall(),
    )


def test_edge_case_rows_have_no_license(odd, odd_rows):
    assert_rows(
        scan_licenses(odd),
        [(doc_id, len(tokenize(text)), [], [], 0.0) for doc_id, text, _ in odd_rows],
    )


def test_empty_corpus(nothing):
    assert scan_licenses(nothing).isEmpty()
