"""Approximate distinct buyer counts, quantiles and frequent products, with documented error bounds."""

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    spark_partition_id,
)

from tillwork.functions.dates import truncate_to_month
from tillwork.plans.blocks import split_into_blocks, expand_to_member_pairs
from tillwork.plans.scratch import materialize
from tillwork.plans.skew import get_shuffle_partitions
from tillwork.schema import CATEGORIES, MONEY, ORDERS, PRODUCTS
from tillwork.sources.shop import Shop

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
_HLL_PRECISION = 14
# Rank error is at most about 0.04% of the month's orders. Results are exact up to this many orders.
_QUANTILE_SKETCH_SIZE = 8192
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _get_purchases(shop: Shop) -> DataFrame:
    """Add ``category_id``, ``customer_id`` and ``ordered_at`` to the order lines whose product and order exist."""
    orders = shop.keyed(ORDERS, "customer_id", "ordered_at").where(
        col("customer_id").isNotNull()
    )
    products = shop.keyed(PRODUCTS, "category_id").join(
        shop.keyed(CATEGORIES), "category_id", "left_semi"
    )
    return shop.order_lines.join(products, "product_id").join(orders, "order_id")


def _buyer_sketch_agg() -> Column:
    return hll_sketch_agg("customer_id", _HLL_PRECISION).alias("buyers")


def build_buyer_sketches(shop: Shop) -> DataFrame:
    """Build one HLL sketch of distinct ``buyers`` per ``category_id`` and ``order_month``."""
    purchases = _get_purchases(shop).where(col("ordered_at").isNotNull())
    return purchases.groupBy(
        "category_id", truncate_to_month("ordered_at").alias("order_month")
    ).agg(_buyer_sketch_agg())


def estimate_buyer_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers over a cube of the :func:`build_buyer_sketches` output; null keys mark total rows."""
    estimate = hll_sketch_estimate(hll_union_agg("buyers"))
    return sketches.cube("category_id", "order_month").agg(
        estimate.alias("buyer_count")
    )


def estimate_category_overlap(shop: Shop) -> DataFrame:
    """Estimate the size of the buyer intersection and union for each pair of categories with buyers.

    Pairs are built from one sketch per category, which avoids a self-join on purchases.
    """
    sketches = materialize(
        _get_purchases(shop).groupBy("category_id").agg(_buyer_sketch_agg())
    )
    categories = sketches.select(
        "category_id", lit(0).alias("all"), lit(sketches.count()).alias("count")
    )
    blocks = split_into_blocks(categories, "all", "category_id", "count")
    self_pair = shop.spark.range(1).select("id", "id").toDF("group_a", "group_b")
    size_a = hll_sketch_estimate("buyers_a")
    size_b = hll_sketch_estimate("buyers_b")
    union_size = hll_sketch_estimate(hll_union("buyers_a", "buyers_b"))
    return (
        expand_to_member_pairs(
            self_pair, materialize(blocks), "category_a", "category_b"
        )
        .join(sketches.toDF("category_a", "buyers_a"), "category_a")
        .join(sketches.toDF("category_b", "buyers_b"), "category_b")
        .withColumn(
            "either_count", least(greatest(union_size, size_a, size_b), size_a + size_b)
        )
        .withColumn("shared_count", size_a + size_b - col("either_count"))
        .select("category_a", "category_b", "shared_count", "either_count")
    )


def estimate_order_value_quantiles(shop: Shop) -> DataFrame:
    """Estimate the median and upper percentiles of each month's order totals with a KLL sketch.

    Totals are sketched as integer cents, so every estimate is an actual order total.
    """
    cents = (col("total_amount") * 100).cast("bigint")
    monthly_sketches = (
        shop.orders.where(col("total_amount").isNotNull())
        .groupBy(truncate_to_month("ordered_at").alias("order_month"))
        .agg(
            count("*").alias("order_count"),
            kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = {
        name: (
            kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast("decimal(18,0)")
            / 100
        ).cast(MONEY)
        for name, rank in QUANTILES.items()
    }
    return monthly_sketches.withColumns(estimates).drop("sketch")


def estimate_frequent_products(shop: Shop, one_in: int = 500) -> DataFrame:
    """Find heavy hitters: every product on at least ``1 / one_in`` of the lines, and none below half that threshold.

    Regardless of row order, counts are never underestimated, and overestimated by at most a quarter of the threshold.
    """
    lines = shop.order_lines.where(col("product_id").isNotNull())
    max_items_tracked = lit(20 * one_in)
    # Merge the per-partition sketches in two stages, so that no single task receives them all.
    merge_group = spark_partition_id() % isqrt(get_shuffle_partitions(shop.spark))
    sketch = call_function(
        "approx_top_k_accumulate", col("product_id"), max_items_tracked
    ).alias("sketch")
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_k = call_function("approx_top_k_estimate", merged_sketch, lit(2 * one_in))
    return (
        lines.withColumn("group", merge_group)
        .groupBy("group")
        .agg(count("*").alias("lines"), sketch)
        # Without a grouping key, an empty partition would yield an empty sketch, which makes Spark fail.
        .groupBy(lit("all"))
        .agg(F.sum("lines").alias("lines"), top_k.alias("leaders"))
        .select("lines", inline("leaders"))
        .where(col("count") * (4 * one_in) >= col("lines") * 3)
        .select(col("item").alias("product_id"), col("count").alias("line_count"))
    )
