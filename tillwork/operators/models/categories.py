"""Predict a product's category from its name and price.

The features are the words in the name and the price band. A feature contributes to the score of each
category that holds a large enough share of the other products with that feature. The contribution grows
with lift: the ratio of that share to the category's share of the catalog. Brands and colors therefore
carry little weight, while product nouns are strong predictors.

The model consists only of counts, so a product's own label is subtracted when it is scored. Every
suggestion is therefore a leave-one-out prediction and can be used to detect mislabelled products.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    floor,
    lit,
    log,
    log2,
    min_by,
    struct,
    transform,
    try_divide,
    when,
)

from tillwork.functions.text import distinct_words
from tillwork.plans.joins import union_all, with_match_flag
from tillwork.plans.scratch import materialize
from tillwork.schema import CATEGORIES, PRODUCTS
from tillwork.sources.shop import Shop


def suggest_product_category(shop: Shop, min_share: float = 0.1) -> DataFrame:
    """Return a ``suggested_category_id`` per product, defaulting to the largest category if no feature is informative.

    A feature is ignored for any category that holds less than ``min_share`` of the products with that feature.
    """
    price_band = concat(lit("price "), floor(log2(col("price") + 1)).cast("string"))
    products = materialize(
        with_match_flag(
            shop.keyed(PRODUCTS, "name", "price", "category_id"),
            shop.keyed(CATEGORIES),
            "labelled",
        ).select(
            "product_id",
            "category_id",
            when(col("labelled"), col("category_id")).alias("label"),
            array_compact(array_append(distinct_words("name"), price_band)).alias(
                "clues"
            ),
        )
    )
    features = products.select("product_id", "label", explode("clues").alias("clue"))
    category_sizes = materialize(_count_by_label(products, "size"))
    labelled_count = category_sizes.agg(F.sum("size")).scalar()

    is_own_label = _indicator(col("label") == col("candidate"))
    has_label = _indicator(col("label").isNotNull())
    # Add a pseudocount to the denominator so a feature seen only once does not yield a probability of 1.
    share = (col("together") - is_own_label) / (col("with_clue") - has_label + 1)
    prior = try_divide(col("size") - is_own_label, labelled_count - has_label)
    scores = (
        features.join(
            _count_features_by_category(features, category_sizes, min_share), "clue"
        )
        .withColumn("lift", try_divide(share, prior))
        .where((share >= min_share) & (col("lift") > 1))
        .groupBy("product_id", "candidate")
        .agg(F.sum((share * log("lift")).cast("decimal(8,6)")).alias("vote"))
    )
    return (
        union_all([_with_largest_category(products, category_sizes), scores])
        .groupBy("product_id")
        .agg(
            F.max("category_id").alias("category_id"),
            min_by("candidate", struct(-coalesce("vote", lit(-1)), "candidate")).alias(
                "suggested_category_id"
            ),
        )
    )


def _indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0)


def _count_by_label(df: DataFrame, count_column: str, *keys: str) -> DataFrame:
    labelled = df.where(col("label").isNotNull())
    return labelled.groupBy(*keys, col("label").alias("candidate")).agg(
        count("*").alias(count_column)
    )


def _count_features_by_category(
    features: DataFrame, category_sizes: DataFrame, min_share: float
) -> DataFrame:
    """Return joint and marginal counts of labelled products for each feature-category pair that meets ``min_share``."""
    joint_counts = _count_by_label(features, "together", "clue")
    feature_counts = joint_counts.groupBy("clue").agg(
        F.sum("together").alias("with_clue")
    )
    informative_pairs = joint_counts.join(feature_counts, "clue").where(
        col("together") / col("with_clue") >= min_share
    )
    return materialize(informative_pairs.join(category_sizes, "candidate"))


def _with_largest_category(products: DataFrame, category_sizes: DataFrame) -> DataFrame:
    """Return each product with the largest category as ``candidate``, excluding the product itself from the counts.

    Only the two largest categories can qualify.
    """
    top_categories = (
        category_sizes.orderBy(desc("size"), "candidate")
        .limit(2)
        .agg(collect_list(struct("*")))
        .scalar()
    )

    def sort_key(category: Column) -> Column:
        return struct(
            _indicator(category.candidate == col("label")) - category["size"],
            category.candidate.alias("candidate"),
        )

    best_candidate = array_min(transform("largest", sort_key)).candidate
    return products.withColumn("largest", top_categories).select(
        "product_id", "category_id", best_candidate.alias("candidate")
    )
