"""Tests for text folding and near-duplicate product name detection."""

import random
import unicodedata

import pyarrow as pa
import pytest

from tests.support import brute_force
from tests.support.compare import assert_rows
from tillwork.functions.text import folded
from tillwork.operators.catalog.jobs import similar_product_listings


def test_folding_matches_reference_for_all_unicode_characters(spark):
    characters = [
        char
        for char in map(chr, range(0x110000))
        if unicodedata.category(char) not in ("Cs", "Cn", "Co")
    ]
    texts = [
        "".join(characters[start : start + 50])
        for start in range(0, len(characters), 50)
    ]
    df = spark.createDataFrame(pa.table({"text": texts}))
    assert_rows(
        df.select("text", folded("text")),
        [(text, brute_force.fold_text(text)) for text in texts],
    )


@pytest.mark.usefixtures("split_groups")
def test_finds_near_duplicates_across_name_lengths(spark, inputs):
    # Synthetic names: variants drop and add a few words, so many pairs fall on the similarity threshold.
    rng = random.Random(1)
    names = [None, "", "two words", "Two, words", *["Aynı ad üç", "UC AD AYNI!"] * 12]
    for length in [*range(3, 22), 40, 300]:
        base_words = [f"w{i}" for i in rng.sample(range(2000), length)]
        for _ in range(10):
            sampled_words = rng.sample(base_words, length - rng.randint(0, length // 4))
            names.append(
                " ".join(
                    sampled_words
                    + rng.sample(["yeni", "ucuz", "mavi", "set"], rng.randint(0, 3))
                )
            )
    data_dir = inputs(shop_products=list(enumerate(names)))
    expected = brute_force.similar_product_listings(data_dir)
    assert sum(similarity == 0.8 for *_, similarity in expected) > 20
    assert_rows(similar_product_listings(spark, data_dir), expected)


def test_templated_names_avoid_all_pairs_comparison(spark, inputs):
    # Synthetic names sharing 16 of their 20 words, which is below the threshold; only the last two have a match.
    template = [f"t{i}" for i in range(16)]
    names = [[*template, *(f"{letter}{i}" for letter in "abcd")] for i in range(20_000)]
    names += [[*names[5][:-2], "x", "y"], [*names[9], *"vwxyz"]]
    data_dir = inputs(
        shop_products=[
            (product_id, " ".join(words)) for product_id, words in enumerate(names)
        ]
    )
    assert_rows(
        similar_product_listings(spark, data_dir),
        [(5, 20_000, 18 / 22), (9, 20_001, 0.8)],
    )


def test_subset_at_similarity_threshold_always_matches(spark, inputs):
    # Synthetic names. MinHash LSH with 128 bands of eight rows misses the pair in group 61716.
    names = [
        [f"w{i}x{group_id}" for i in range(length)]
        for group_id in range(61_000, 62_000)
        for length in (15, 12)
    ]
    data_dir = inputs(
        shop_products=[
            (product_id, " ".join(words)) for product_id, words in enumerate(names)
        ]
    )
    assert_rows(
        similar_product_listings(spark, data_dir),
        [(i, i + 1, 0.8) for i in range(0, len(names), 2)],
    )


@pytest.mark.usefixtures("split_groups")
def test_finds_all_pairs_of_short_templated_names(spark, inputs):
    data_dir = inputs(
        shop_products=[
            (product_id, f"a b c d e f g h m{product_id}") for product_id in range(120)
        ]
    )
    assert_rows(
        similar_product_listings(spark, data_dir),
        [(a, b, 0.8) for b in range(120) for a in range(b)],
    )
