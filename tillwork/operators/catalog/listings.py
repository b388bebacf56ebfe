"""Similarity self-join for products whose names have a word-level Jaccard similarity of at least 0.8.

Similar names can differ in only a limited number of words, so their two rarest shared words fall within a short
prefix of each name's words sorted by frequency. Pairs of prefix words serve as the join key, which gives no false
negatives at any name length (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012). Single words are not
selective enough: the vocabulary is small, so each word appears in a fixed fraction of the catalogue. Identical
word sets are deduplicated before the join.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from tillwork.functions.text import distinct_words
from tillwork.plans.blocks import (
    split_into_blocks,
    expand_to_member_pairs,
    many_to_many_join,
)
from tillwork.plans.joins import prepare_for_skew_join, union_all
from tillwork.plans.scratch import materialize
from tillwork.schema import PRODUCTS
from tillwork.sources.shop import Shop

JACCARD_THRESHOLD = Fraction(4, 5)
MIN_WORDS = 3


def similar_product_listings(shop: Shop) -> DataFrame:
    """Return ``(product_a, product_b, similarity)``, ignoring case, accents, punctuation and word order."""
    tokenized = materialize(
        shop.keyed(PRODUCTS, distinct_words("name").alias("words"))
    ).where(F.size("words") >= MIN_WORDS)
    word_sets = materialize(
        tokenized.groupBy("words").agg(
            F.min("product_id").alias("group"), count("*").alias("copies")
        )
    )
    exact_matches = word_sets.where(col("copies") > 1).select(
        "group", "group", lit(1.0)
    )
    fuzzy_matches = _find_similar_pairs(word_sets.select("group", "words"))
    group_pairs = union_all(
        pairs.toDF("group_a", "group_b", "similarity")
        for pairs in (exact_matches, fuzzy_matches)
    )
    blocks = split_into_blocks(
        tokenized.join(word_sets, "words"), "group", "product_id", "copies"
    )
    return expand_to_member_pairs(group_pairs, blocks, "product_a", "product_b")


def _is_similar(overlap: Column, size_a: Column, size_b: Column) -> Column:
    return (
        overlap * JACCARD_THRESHOLD.denominator
        >= (size_a + size_b - overlap) * JACCARD_THRESHOLD.numerator
    )


def _find_similar_pairs(word_sets: DataFrame) -> DataFrame:
    size_a = F.size("words_a")
    size_b = F.size("words_b")
    overlap = F.size(array_intersect("words_a", "words_b"))
    return (
        _generate_candidate_pairs(word_sets)
        .join(word_sets.toDF("group_a", "words_a"), "group_a")
        .join(word_sets.toDF("group_b", "words_b"), "group_b")
        .where(_is_similar(overlap, size_a, size_b))
        .select("group_a", "group_b", overlap / (size_a + size_b - overlap))
    )


def _generate_candidate_pairs(word_sets: DataFrame) -> DataFrame:
    """Return ``(group_a, group_b)`` for word sets that share a signature and whose maximum overlap meets the threshold."""
    signatures = materialize(_build_prefix_signatures(word_sets))
    size = col("size")
    longer_side = signatures.toDF("signature", "group_a", "size_a", "most_shared_a")
    shorter_side = signatures.where(_is_similar(col("most_shared"), size, size))
    return (
        many_to_many_join(
            longer_side,
            shorter_side.toDF("signature", "group_b", "size_b", "most_shared_b"),
            ["signature"],
        )
        .where(struct("size_a", "group_a") > struct("size_b", "group_b"))
        .where(
            _is_similar(
                least("most_shared_a", "most_shared_b"), col("size_a"), col("size_b")
            )
        )
        .select("group_a", "group_b")
        .distinct()
    )


def _build_prefix_signatures(word_sets: DataFrame) -> DataFrame:
    """Hash each word pair that could be a name's two rarest shared words, with the resulting maximum overlap."""
    tokens = word_sets.select("group", explode("words").alias("word"))
    rarest_first = sort_array(collect_list(struct("count", "word")))["word"].alias(
        "words"
    )
    ranked = (
        tokens.join(prepare_for_skew_join(tokens.groupBy("word").count()), "word")
        .groupBy("group")
        .agg(rarest_first)
    )
    size = F.size("words")
    max_overlap = F.size("words") - col("rarer") + 1
    return (
        ranked.select("*", posexplode("words").alias("rarer", "second"))
        .where(_is_similar(max_overlap, size, max_overlap))
        .withColumn("first", explode(F.slice("words", 1, col("rarer"))))
        .select(xxhash64("first", "second"), "group", size, max_overlap)
        .toDF("signature", "group", "size", "most_shared")
    )
