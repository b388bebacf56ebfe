"""Recommend the products a customer is likely to buy next.

Purchases follow a mixture model: a customer chooses either a previously purchased category or the whole
catalog, then a product within it by popularity. A category's weight relative to the catalog grows with the
customer's purchases in it. The score is the resulting probability that the product is their next purchase.

Each category and the whole catalog are treated as product groups (the ``shelf`` column) ranked by
popularity. Only a group's top ``k`` unpurchased products can appear in a customer's top ``k``, so the
results are exact without scoring every customer-product pair.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    sequence,
    when,
)

from tillwork.functions.amounts import zero_if_null
from tillwork.functions.dates import TimestampLike, in_period
from tillwork.plans.joins import prepare_for_skew_join
from tillwork.plans.ranking import top_k_per_group
from tillwork.plans.scratch import materialize
from tillwork.plans.sequences import Sequences, RunningTotal
from tillwork.plans.skew import estimate_partition_count
from tillwork.schema import CUSTOMERS, ORDERS, PRODUCTS
from tillwork.sources.shop import Shop

# Weight of the catalog-wide prior, as an equivalent number of purchases in a category.
CATALOG_PRIOR_WEIGHT = 12

_CATALOG_GROUP = "all"
# Ranks are searched in pages of this size, so a customer who bought nearly everything is split across many rows.
_PAGE = 50_000


def recommend_products(
    shop: Shop, as_of: TimestampLike | None = None, k: int = 10
) -> DataFrame:
    """Return each buyer's top ``k`` unpurchased products, considering only orders before ``as_of``."""
    orders = (
        shop.keyed(ORDERS, "customer_id", "ordered_at")
        .dropna()
        .where(in_period("ordered_at", end=as_of))
    )
    lines = shop.order_lines.join(
        orders.join(shop.keyed(CUSTOMERS), "customer_id", "left_semi"), "order_id"
    )
    purchases = materialize(lines.select("customer_id", "product_id").distinct())
    ranked_products = materialize(_rank_products_by_popularity(shop, purchases))
    purchased_ranks = materialize(
        purchases.join(ranked_products, "product_id").select(
            "customer_id", "shelf", "rank"
        )
    )
    candidates = materialize(
        _find_top_unpurchased_ranks(
            _compute_affinities(purchased_ranks), purchased_ranks, k
        )
    )
    # Most customers share the same few top products. Join only those to avoid shuffling the candidates.
    candidate_ranks = candidates.select(
        "shelf", explode("ranks").alias("rank")
    ).distinct()
    top_products = materialize(
        ranked_products.join(candidate_ranks, ["shelf", "rank"], "left_semi")
    )

    raw_score = col("affinity") * col("shelf_share") + CATALOG_PRIOR_WEIGHT * col(
        "catalogue_share"
    )
    scored = (
        candidates.repartition(
            estimate_partition_count(
                shop.spark, candidates.count() * min(k, top_products.count())
            ),
            "customer_id",
        )
        .withColumn("rank", explode("ranks"))
        .join(top_products, ["shelf", "rank"])
        .groupBy("customer_id", "product_id")
        .agg(F.max(raw_score / col("total_weight")).alias("score"))
    )
    recommendations = top_k_per_group(scored, k, "customer_id", "score", "product_id")
    return recommendations.select("customer_id", "place", "product_id", "score")


def _rank_products_by_popularity(shop: Shop, purchases: DataFrame) -> DataFrame:
    """Return each product's ``rank`` and share of buyers within its category and within the whole catalog."""
    buyer_counts = shop.keyed(PRODUCTS, "category_id").join(
        purchases.groupBy("product_id").count(), "product_id", "left"
    )
    group_key = explode(
        array_compact(array(col("category_id").cast("string"), lit(_CATALOG_GROUP)))
    )
    # Additive smoothing gives unsold products a nonzero probability.
    smoothed_counts = materialize(
        buyer_counts.select(
            "product_id",
            (zero_if_null("count") + 0.5).alias("buyers"),
            group_key.alias("shelf"),
        )
    )
    group_totals = smoothed_counts.groupBy("shelf").agg(F.sum("buyers").alias("total"))
    catalog_total = (
        group_totals.where(col("shelf") == _CATALOG_GROUP).select("total").scalar()
    )
    return (
        Sequences.of(
            smoothed_counts.withColumn("descending", -col("buyers")),
            "shelf",
            "descending",
            "product_id",
        )
        .join(prepare_for_skew_join(group_totals))
        .scan(rank=RunningTotal(lit(1)))
        .rows.select(
            "shelf",
            "rank",
            "product_id",
            (col("buyers") / col("total")).alias("shelf_share"),
            (col("buyers") / catalog_total).alias("catalogue_share"),
        )
    )


def _compute_affinities(purchased_ranks: DataFrame) -> DataFrame:
    """Return the purchased product count (``own``) and ``affinity`` per customer and product group."""
    is_catalog = col("shelf") == _CATALOG_GROUP
    # Each window partition has one row per product group, regardless of the customer's purchase volume.
    customer_window = Window.partitionBy("customer_id")
    return (
        purchased_ranks.groupBy("customer_id", "shelf")
        .agg(count("*").alias("own"))
        .withColumn("affinity", when(is_catalog, 0).otherwise(col("own")))
        .withColumn(
            "total_weight",
            F.sum("affinity").over(customer_window) + CATALOG_PRIOR_WEIGHT,
        )
    )


def _find_top_unpurchased_ranks(
    affinities: DataFrame, purchased_ranks: DataFrame, k: int
) -> DataFrame:
    """Return rows whose ``ranks`` include the top ``k`` unpurchased products per customer and product group.

    These always fall within the first ``own + k`` ranks, which bounds the search.
    """
    max_rank = col("own") + k
    page_start = col("first")
    pages = purchased_ranks.groupBy(
        "customer_id", "shelf", (col("rank") - (col("rank") - 1) % _PAGE).alias("first")
    )
    unpurchased_ranks = array_except(
        sequence(page_start, least(max_rank, page_start + _PAGE - 1)),
        coalesce("taken", array()),
    )
    return (
        affinities.withColumn("first", explode(sequence(lit(1), max_rank, lit(_PAGE))))
        .join(
            pages.agg(collect_list("rank").alias("taken")),
            ["customer_id", "shelf", "first"],
            "left",
        )
        .select(
            "customer_id",
            "shelf",
            "affinity",
            "total_weight",
            F.slice(unpurchased_ranks, 1, k).alias("ranks"),
        )
    )
