from itertools import combinations

import pytest

from tests.llm.corpora import (
    DOCUMENTS,
    hamming_distance,
    clustered_fingerprints,
    frame,
    reference_simhash,
    generate_prose,
    signed,
)
from tests.support.compare import assert_rows, executed_plan, collect_rows, settings
from tillwork.llm import jobs
from tillwork.llm.near_duplicates import (
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicate_groups,
)
from tillwork.plans.blocks import BLOCK_SIZE_KEY


def reference_components(nodes, edges):
    """Map each node to its connected component, computed by merging sets."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_near_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]


@pytest.mark.parametrize(
    ("max_distance", "anchor_bytes"), [(4, None), (4, 2), (4, 4), (7, None), (2, 3)]
)
def test_components_match_brute_force_when_shards_are_split_into_blocks(
    spark, max_distance, anchor_bytes
):
    fingerprints = clustered_fingerprints(seed=max_distance)
    with settings(spark, {BLOCK_SIZE_KEY: 12}):
        edges = collect_rows(
            find_fingerprint_edges(
                frame(spark, [*zip(fingerprints)], "fingerprint long"),
                max_distance,
                anchor_bytes,
            )
        )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_near_pairs(fingerprints, max_distance)
    )


def test_dense_group_produces_far_fewer_edges_than_pairs(spark):
    edges = collect_rows(
        find_fingerprint_edges(spark.range(1024).toDF("fingerprint"), 4)
    )
    assert len(set(reference_components(range(1024), edges).values())) == 1
    assert len(edges) < len(reference_near_pairs(range(1024), 4)) / 20


def test_rejects_max_distance_too_large_to_guarantee_a_shared_byte(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_fingerprint_edges(spark.range(1).toDF("fingerprint"), 8)


def test_job_matches_brute_force_on_copies_and_edits(spark, corpus_dir):
    originals = [generate_prose(seed, 1200) for seed in range(8)]
    edited = [
        text.replace(" the ", " THAT ", n_edits)
        for text in originals
        for n_edits in (0, 1, 2, 40)
    ]
    fingerprints = [reference_simhash(text, 4) for text in edited]
    groups = reference_components(
        fingerprints, reference_near_pairs(set(fingerprints), 4)
    )
    expected = [
        (i, f"{fp:016x}", min(map(fingerprints.index, groups[fp])))
        for i, fp in enumerate(fingerprints)
    ]
    assert len(set(groups.values())) < len(groups)
    assert_rows(
        jobs.group_near_duplicates(
            spark, corpus_dir([(*row, "a") for row in enumerate(edited)])
        ),
        expected,
    )


def test_edge_case_rows_are_grouped_by_their_own_fingerprint(odd, odd_rows):
    fingerprints = [
        (doc_id, signed(reference_simhash(text, 4))) for doc_id, text, _ in odd_rows
    ]
    min_ids = {
        fp: min(
            (i for i, other in fingerprints if other == fp and i is not None),
            default=None,
        )
        for _, fp in fingerprints
    }
    assert min_ids[0] == 6
    assert_rows(
        find_near_duplicate_groups(odd).drop("keeper"),
        [(doc_id, fp, min_ids[fp]) for doc_id, fp in fingerprints],
    )


def test_keeps_one_row_per_group_with_all_columns(odd, odd_rows):
    deduplicated = drop_near_duplicates(odd)
    dropped_indices = {1, 3, 7, 9, 10}
    assert deduplicated.columns == odd.columns
    assert_rows(
        deduplicated.select("doc_id", "text", "source"),
        [row for i, row in enumerate(odd_rows) if i not in dropped_indices],
    )


def test_texts_are_not_shuffled_when_few_documents_are_dropped(spark):
    rows = [(doc_id, generate_prose(doc_id, 30), None) for doc_id in range(3000)]
    documents = frame(spark, [*rows, (3000, rows[0][1], None)], DOCUMENTS)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        deduplicated = drop_near_duplicates(documents)
        assert_rows(deduplicated, rows)
        assert "Exchange hashpartitioning" not in executed_plan(deduplicated)


def test_empty_corpus(spark):
    assert drop_near_duplicates(frame(spark, [], DOCUMENTS)).isEmpty()
