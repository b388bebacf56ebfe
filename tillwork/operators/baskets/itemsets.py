"""Frequent itemset mining that extends itemsets by one product per iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    explode,
    lit,
    size,
    sort_array,
)

from tillwork.operators.baskets.pairs import (
    PAIR_KEY,
    count_baskets_per_product,
    get_basket_items,
    filter_frequent_items,
    count_product_pairs,
)
from tillwork.plans.joins import union_all
from tillwork.plans.scratch import materialize
from tillwork.sources.shop import Shop


def frequent_product_sets(
    shop: Shop, min_orders: int = 5, one_in: int = 2000
) -> DataFrame:
    """Return itemsets of two or more products found in at least ``min_orders`` and ``1 / one_in`` of all baskets.

    Frequent pairs are computed first. An itemset is then extended only with products that form frequent pairs
    with it, so the cost per basket depends on its frequent itemsets rather than its size. Arrays are bounded
    by the number of frequent products, which is at most ``one_in`` times the mean basket size.
    """
    all_items = get_basket_items(shop)
    min_support = max(
        min_orders, -(-all_items.select("order_id").distinct().count() // one_in)
    )
    items = materialize(
        filter_frequent_items(
            all_items, materialize(count_baskets_per_product(all_items)), min_support
        )
    )
    pairs = materialize(count_product_pairs(items, min_support))
    adjacency = materialize(
        pairs.groupBy("product_a").agg(collect_list("product_b"))
    ).toDF("last", "partners")

    levels = [pairs.select(array(*PAIR_KEY).alias("products"), "order_count")]
    occurrences = None
    while not (
        extendable := materialize(_get_extendable_itemsets(levels[-1], adjacency))
    ).isEmpty():
        prefix_occurrences = occurrences or _get_prefix_occurrences(items, extendable)
        occurrences = materialize(
            _project_occurrences(extendable, prefix_occurrences), replacing=occurrences
        )
        counts = (
            _extend_itemsets(occurrences)
            .groupBy("products")
            .agg(F.sum("baskets").alias("order_count"))
        )
        levels.append(materialize(counts.where(col("order_count") >= min_support)))
    return union_all(levels).select(
        array_join(col("products").cast("array<string>"), ",").alias("product_ids"),
        size("products").alias("set_size"),
        "order_count",
    )


def _get_extendable_itemsets(
    frequent_itemsets: DataFrame, adjacency: DataFrame
) -> DataFrame:
    """Return the itemsets that have candidate extensions, listed in ``followers``.

    A candidate has a higher id than the itemset's last product, forms a frequent pair with it, and ends
    another frequent itemset with the same prefix.
    """
    prefix = F.slice("products", 1, size("products") - 1)
    itemsets = frequent_itemsets.select(
        "products", prefix.alias("stem"), element_at("products", -1).alias("last")
    )
    return (
        itemsets.join(adjacency, "last")
        .join(
            itemsets.groupBy("stem").agg(collect_list("last").alias("siblings")), "stem"
        )
        .select("products", array_intersect("siblings", "partners").alias("followers"))
        .where(size("followers") > 0)
    )


def _get_prefix_occurrences(items: DataFrame, extendable_pairs: DataFrame) -> DataFrame:
    """Return the occurrences of the single-product prefixes of the extendable pairs."""
    prefix_items = extendable_pairs.select(
        F.slice("products", 1, 1), explode(concat("products", "followers"))
    )
    prefix_items = prefix_items.toDF("products", "product_id")
    baskets = (
        items.join(
            prefix_items.select("product_id").distinct(), "product_id", "left_semi"
        )
        .groupBy("order_id")
        .agg(collect_set("product_id").alias("rest"))
        .where(size("rest") > 2)
        .withColumns({"products": array().cast("array<bigint>"), "baskets": lit(1)})
    )
    return _project_occurrences(
        prefix_items.groupBy("products").agg(
            collect_set("product_id").alias("followers")
        ),
        baskets,
    )


def _project_occurrences(
    extendable: DataFrame, prefix_occurrences: DataFrame
) -> DataFrame:
    """Count ``baskets`` per extendable itemset (``products``) and exact subset of its ``followers`` (``rest``)."""
    return (
        _extend_itemsets(prefix_occurrences)
        .join(extendable, "products")
        .withColumn("rest", sort_array(array_intersect("followers", "rest")))
        .where(size("rest") > 0)
        .groupBy("products", "rest")
        .agg(F.sum("baskets").alias("baskets"))
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    exploded = occurrences.withColumn("product_id", explode("rest"))
    return exploded.select(
        array_append("products", col("product_id")).alias("products"), "rest", "baskets"
    )
