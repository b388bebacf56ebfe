"""Exact co-occurrence counts for product pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from tillwork.plans.blocks import (
    get_block_size,
    split_into_blocks,
    expand_to_member_pairs,
)
from tillwork.plans.ranking import top_k_per_group
from tillwork.plans.scratch import materialize
from tillwork.sources.shop import Shop

PAIR_KEY = ["product_a", "product_b"]


def get_basket_items(shop: Shop) -> DataFrame:
    """Return ``(order_id, product_id)`` for order lines where both are non-null, without deduplicating."""
    items = shop.order_lines.select("order_id", "product_id")
    return items.where(col("order_id").isNotNull() & col("product_id").isNotNull())


def count_baskets_per_product(items: DataFrame) -> DataFrame:
    """Count the distinct ``baskets`` per ``product_id``."""
    return items.groupBy("product_id").agg(count_distinct("order_id").alias("baskets"))


def filter_frequent_items(
    items: DataFrame, basket_counts: DataFrame, min_orders: int
) -> DataFrame:
    """Keep items whose product is in at least ``min_orders`` baskets, per :func:`count_baskets_per_product`.

    An infrequent product cannot be part of a frequent pair.
    """
    return items.join(
        basket_counts.where(col("baskets") >= min_orders), "product_id", "left_semi"
    )


def products_bought_together(shop: Shop, min_orders: int = 3) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` baskets, with confidence in both directions and lift."""
    items = get_basket_items(shop)
    basket_counts = materialize(count_baskets_per_product(items))
    pair_count = col("order_count").cast("double")
    total_baskets = items.agg(count_distinct("order_id")).scalar()
    return (
        count_product_pairs(
            filter_frequent_items(items, basket_counts, min_orders), min_orders
        )
        .join(basket_counts.toDF("product_a", "baskets_a"), "product_a")
        .join(basket_counts.toDF("product_b", "baskets_b"), "product_b")
        .select(
            *PAIR_KEY,
            "order_count",
            (pair_count / col("baskets_a")).alias("confidence_a"),
            (pair_count / col("baskets_b")).alias("confidence_b"),
            (
                pair_count
                * total_baskets
                / (col("baskets_a").cast("double") * col("baskets_b"))
            ).alias("lift"),
        )
    )


def count_product_pairs(items: DataFrame, min_orders: int) -> DataFrame:
    """Return ``(product_a, product_b, order_count)`` for all pairs in at least ``min_orders`` baskets.

    Pairs are fully enumerated only for orders of bounded size. Each product is excluded from pair generation
    in its ``min_orders - 1`` largest oversized orders. The result is still exact: the smallest order containing
    a frequent pair is excluded for neither product, so the pair is generated there and its excluded orders
    are counted afterwards. A single order containing the whole catalogue therefore generates no pairs.
    """
    order_sizes = items.groupBy("order_id").agg(count("*").alias("lines"))
    oversized = materialize(order_sizes.where(col("lines") > get_block_size(items)))
    if oversized.isEmpty():
        return _aggregate_pair_counts(_generate_small_order_pairs(items)).where(
            col("order_count") >= min_orders
        )

    oversized_items = materialize(items.distinct().join(oversized, "order_id"))
    excluded_items = materialize(
        top_k_per_group(
            oversized_items, min_orders - 1, "product_id", "lines", "order_id"
        )
    )
    blocks = split_into_blocks(
        oversized_items.join(excluded_items, items.columns, "left_anti"),
        "order_id",
        "product_id",
        "lines",
    )
    oversized_pairs = expand_to_member_pairs(
        oversized.select("order_id", "order_id").toDF("group_a", "group_b"),
        blocks,
        *PAIR_KEY,
    )
    pairs = _generate_small_order_pairs(
        materialize(items.join(oversized, "order_id", "left_anti"))
    ).union(oversized_pairs)
    return _add_excluded_pair_counts(
        _aggregate_pair_counts(pairs), excluded_items, oversized_items, min_orders
    )


def _generate_small_order_pairs(items: DataFrame) -> DataFrame:
    baskets = items.groupBy("order_id").agg(
        sort_array(collect_set("product_id")).alias("basket")
    )
    exploded = baskets.select(
        "basket", posexplode("basket").alias("position", "product_a")
    )
    remaining_products = F.slice("basket", col("position") + 2, size("basket"))
    return exploded.select("product_a", explode(remaining_products).alias("product_b"))


def _aggregate_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(PAIR_KEY).agg(count("*").alias("order_count"))


def _add_excluded_pair_counts(
    counts: DataFrame,
    excluded_items: DataFrame,
    oversized_items: DataFrame,
    min_orders: int,
) -> DataFrame:
    """Add the orders that contain both products of a pair but where either was excluded from pair generation."""
    excluded_orders = materialize(
        excluded_items.groupBy("product_id").agg(collect_list("order_id"))
    )
    excluded_order_ids = array_union(
        coalesce("orders_a", array()), coalesce("orders_b", array())
    )
    candidates = materialize(
        counts.join(excluded_orders.toDF("product_a", "orders_a"), "product_a", "left")
        .join(excluded_orders.toDF("product_b", "orders_b"), "product_b", "left")
        .select(*PAIR_KEY, "order_count", excluded_order_ids.alias("unlisted"))
        .where(col("order_count") + size("unlisted") >= min_orders)
    )
    matches = candidates.select(*PAIR_KEY, explode("unlisted").alias("order_id"))
    for product_col in PAIR_KEY:
        matches = matches.join(
            oversized_items.withColumnRenamed("product_id", product_col),
            ["order_id", product_col],
            "left_semi",
        )
    return (
        candidates.drop("unlisted")
        .union(matches.select(*PAIR_KEY, lit(1)))
        .groupBy(PAIR_KEY)
        .agg(F.sum("order_count").alias("order_count"))
        .where(col("order_count") >= min_orders)
    )
