from itertools import combinations
from statistics import mean

import pytest
from pyspark.sql.functions import col, size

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
from tillwork.cli import discover_jobs, main
from tillwork.llm import jobs
from tillwork.llm.fingerprints import (
    fingerprint,
    hamming_similarity,
    find_near_pairs,
    count_neighbours,
)
from tillwork.llm.simhash import build_bucket_tiles
from tillwork.plans.blocks import BLOCK_SIZE_KEY


def test_edge_case_rows_match_reference_simhash(odd, odd_rows):
    expected = [
        (doc_id, signed(reference_simhash(text, 2, lambda term: min(len(term), 24))))
        for doc_id, text, _ in odd_rows
    ]
    assert_rows(fingerprint(odd), expected)


def test_similarity_decreases_with_fraction_of_text_replaced(spark):
    def generate_variant(seed, n_replaced):
        return " ".join(
            generate_prose(seed, 400).split()[n_replaced:]
            + generate_prose(seed + 99, n_replaced).split()
        )

    rows = [
        (seed, generate_variant(seed, n_replaced), str(n_replaced))
        for seed in range(20)
        for n_replaced in (0, 20, 200, 400)
    ]
    fingerprints_df = fingerprint(frame(spark, rows, DOCUMENTS), ["doc_id", "source"])
    pivoted_df = (
        fingerprints_df.groupBy("doc_id")
        .pivot("source", ["0", "20", "200", "400"])
        .max("fingerprint")
    )
    similarities = collect_rows(
        pivoted_df.select(
            *(
                hamming_similarity(col("0"), col(name)).alias(name)
                for name in pivoted_df.columns[1:]
            )
        )
    )
    unchanged, few_replaced, half_replaced, all_replaced = map(mean, zip(*similarities))
    assert (
        unchanged == 1
        and few_replaced > 0.85
        and 0.6 < half_replaced < 0.75
        and 0.45 < all_replaced < 0.55
    )


@pytest.mark.parametrize(("radius", "leading_blocks"), [(3, 3), (6, 1), (0, 1)])
def test_finds_each_pair_within_radius_exactly_once(spark, radius, leading_blocks):
    fingerprints = clustered_fingerprints(seed=radius)
    expected = [
        (*pair, hamming_distance(*pair))
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]
    with settings(spark, {BLOCK_SIZE_KEY: 12}):
        input_df = frame(
            spark,
            [*zip([*fingerprints, *fingerprints[:50], None])],
            "fingerprint long",
            clashing=True,
        )
        assert_rows(find_near_pairs(input_df, radius, leading_blocks), expected)


def test_neighbour_counts_include_duplicates_and_avoid_python_udfs(spark):
    fingerprints = clustered_fingerprints(seed=9, count=200)
    rows = fingerprints + fingerprints[::3] * 2
    counts_df = count_neighbours(frame(spark, [*zip(rows)], "fingerprint long"))
    assert_rows(
        counts_df,
        [
            (value, sum(hamming_distance(value, other) <= 3 for other in rows) - 1)
            for value in fingerprints
        ],
    )
    assert "InArrow" not in executed_plan(counts_df) and "Python" not in executed_plan(
        counts_df
    )


def test_splits_skewed_bucket_into_bounded_tiles(spark):
    with settings(spark, {BLOCK_SIZE_KEY: 100}):
        tiles_df = build_bucket_tiles(
            spark.range(1000).toDF("fingerprint"), [0xFF << 56]
        )
        sizes = collect_rows(tiles_df.select(size("left") + size("right")))
    assert len(sizes) == 55 and max(sizes)[0] < 260


def test_job_runs_from_cli(spark, corpus_dir, output_dir):
    data_dir = corpus_dir(
        [
            (1, generate_prose(1), "a"),
            (2, generate_prose(1).upper().replace("É", "é"), "a"),
            (3, generate_prose(3), "a"),
        ]
    )
    main(
        [
            "fingerprint_documents",
            data_dir,
            "--radius",
            "2",
            "--result-dir",
            output_dir,
        ],
        discover_jobs(jobs),
    )
    assert collect_rows(spark.read.parquet(output_dir), "doc_id", "n_near") == [
        (1, 1),
        (2, 1),
        (3, 0),
    ]


def test_empty_corpus(nothing):
    assert count_neighbours(fingerprint(nothing)).isEmpty()
