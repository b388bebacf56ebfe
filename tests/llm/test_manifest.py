import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import frame
from tests.llm.plain import merkle_leaf, merkle_proofs, merkle_root
from tests.support.compare import (
    assert_rows,
    largest_task_share,
    collect_rows,
    settings,
)
from tillwork import Warehouse
from tillwork.llm import jobs
from tillwork.llm.manifest import Manifest, build_manifest

RECORDS = "doc_id long, source string, lang string, n_chars long, text string"


def make_records(sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        ((i * 37) % 1009 - 500, source, "en", 3, f"Text {i}")
        for i, source in enumerate(sources)
    ]


def collect_proofs(proofs_df, *columns):
    rows = proofs_df.select(*columns, "proof").collect()
    return sorted(
        (
            (*row[:-1], row.proof and [tuple(step) for step in row.proof])
            for row in rows
        ),
        key=repr,
    )


def assert_all_proofs_valid(manifest, rows, fanout=16):
    root, proofs = merkle_proofs(rows, fanout)
    assert manifest.root == root
    expected = sorted(
        ((row[0], merkle_leaf(row), subroot, proof) for row, subroot, proof in proofs),
        key=repr,
    )
    assert (
        collect_proofs(manifest.prove(manifest.leaves), "doc_id", "leaf", "subroot")
        == expected
    )


@pytest.fixture(scope="module")
def uneven_rows():
    """Records whose sources have a single leaf, exactly full tree levels, or full levels plus one leaf.

    The source names sort differently in UTF-8 byte order and UTF-16 order.
    """
    return make_records(
        {"b": 1, None: 3, "": 4, "Z": 9, "～": 10, "\U0001f600": 28, "é": 2}
    )


@pytest.fixture(scope="module")
def uneven(spark, uneven_rows):
    return build_manifest(frame(spark, uneven_rows, RECORDS), fanout=3)


def test_proofs_in_trees_of_different_heights(uneven, uneven_rows):
    assert_all_proofs_valid(uneven, uneven_rows, fanout=3)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 257}])
def test_single_leaf_or_source_is_the_root(spark, sizes):
    assert_all_proofs_valid(
        build_manifest(frame(spark, make_records(sizes), RECORDS)), make_records(sizes)
    )


def test_prove_handles_duplicate_and_unmatched_requests(spark, uneven, uneven_rows):
    z_proofs = [
        (merkle_leaf(row), proof)
        for row, _, proof in merkle_proofs(uneven_rows, 3)[1]
        if row[1] == "Z"
    ]
    unmatched = [
        ("Z", 9),
        ("Z", -1),
        ("Z", None),
        ("b", 1),
        ("", 4),
        ("", 8),
        ("unknown", 0),
    ]
    requests = frame(
        spark,
        [("Z", 7), ("Z", 7), *unmatched],
        "source string, rank long",
        clashing=True,
    )
    expected = [("Z", 7, "extra", *z_proofs[7])] * 2 + [
        (*request, "extra", None, None) for request in unmatched
    ]
    assert collect_proofs(
        uneven.prove(requests), "source", "rank", "route", "leaf"
    ) == sorted(expected, key=repr)


def test_changing_any_field_changes_the_root(spark, uneven, uneven_rows):
    proofs = {row[0]: proof for row, _, proof in merkle_proofs(uneven_rows, 3)[1]}
    changes = [(1, "other"), (2, None), (3, 4), (4, "text")]
    changed = [
        (*row[:index], value, *row[index + 1 :])
        for row, (index, value) in zip(uneven_rows, changes)
    ]
    expected = [
        (row[0], merkle_root(merkle_leaf(row), proofs[row[0]]), False)
        for row in changed
    ]
    expected += [(row[0], uneven.root, True) for row in uneven_rows[10:]] + [
        (9999, None, False)
    ]
    documents = frame(
        spark, [*changed, *uneven_rows[10:], (9999, "b", "en", 0, "")], RECORDS
    )
    assert_rows(
        uneven.verify(documents).select("doc_id", "folded_root", "verified"), expected
    )


def test_differences_reports_missing_duplicated_and_changed_rows(
    spark, uneven, uneven_rows
):
    missing, duplicated, changed, *unchanged = uneven_rows
    rows = [
        *[duplicated] * 3,
        (*changed[:4], None),
        *unchanged,
        *[(None, None, None, None, None)] * 2,
    ]
    expected = [
        (missing[0], "missing", 1, 0),
        (duplicated[0], "surplus", 0, 2),
        (changed[0], "changed", 1, 1),
    ]
    assert_rows(
        uneven.differences(frame(spark, rows, RECORDS, clashing=True)),
        [*expected, (None, "surplus", 0, 2)],
    )
    assert_rows(
        uneven.differences(frame(spark, [], RECORDS)),
        [(row[0], "missing", 1, 0) for row in uneven_rows],
    )


def test_edge_case_rows(spark, odd_rows):
    rows = [
        (doc_id, source, None, text and len(text) or None, text)
        for doc_id, text, source in odd_rows
    ]
    documents = frame(spark, rows, RECORDS, clashing=True)
    manifest = build_manifest(documents.repartition(5))
    assert_all_proofs_valid(manifest, rows)
    expected = [(row[0], merkle_leaf(row), True) for row in rows]
    assert_rows(
        manifest.verify(documents).select("doc_id", "leaf", "verified"), expected
    )
    assert manifest.differences(documents).isEmpty()


def test_duplicate_rows_are_spread_across_tasks_and_share_nodes(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        manifest = build_manifest(
            frame(spark, [(1, "a", "en", 1, "x")] * 4096, RECORDS)
        )
        assert largest_task_share(manifest.leaves) < 0.6
    assert manifest.leaves.select("rank").distinct().count() == 4096
    assert manifest.nodes.count() == 3
    assert manifest.nodes.where(col("digest") == manifest.root).count() == 1


def test_saved_manifest_verifies_updated_corpus(spark, corpus_dir, output_dir):
    with pytest.raises(FileNotFoundError):
        Manifest.open(Warehouse(spark, output_dir))
    rows = [(1, "One", "a"), (2, "Two", "a"), (3, "Three", None)]
    assert collect_rows(
        jobs.write_manifest(spark, corpus_dir(rows), output_dir), "source"
    ) == [(None,), ("a",)]
    updated_dir = corpus_dir([(2, "two", "a"), rows[2]])
    verified = jobs.verify_documents(spark, updated_dir, output_dir)
    assert collect_rows(verified, "doc_id", "verified") == [(2, False), (3, True)]
    differences = jobs.compare_with_manifest(spark, updated_dir, output_dir)
    assert collect_rows(differences, "doc_id", "status") == [
        (1, "missing"),
        (2, "changed"),
    ]


def test_empty_corpus(spark):
    manifest = build_manifest(frame(spark, [], RECORDS))
    assert (
        manifest.root is None and manifest.verify(frame(spark, [], RECORDS)).isEmpty()
    )
    assert collect_rows(
        manifest.verify(frame(spark, make_records({"a": 1}), RECORDS)),
        "proof",
        "verified",
    ) == [(None, False)]
