"""Stock adjustments from signed stock movements."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillwork.functions.amounts import zero_if_null, unit_sum
from tillwork.operators.change import Change, build_rejects
from tillwork.operators.outcomes import (
    ADJUSTED,
    KEPT,
    NEGATIVE_STOCK,
    NULL_KEY,
    UNKNOWN_ID,
)
from tillwork.plans.scratch import materialize
from tillwork.schema import PRODUCTS, STOCK_MOVEMENTS
from tillwork.sources.shop import Shop


def adjust_stock(shop: Shop, stock_movements: DataFrame) -> Change:
    """Deduplicate the stock movement log and apply it with :func:`apply_stock_movements`.

    A product's rejected movements are deferred and retried together with those in the next batch.
    """
    movements = stock_movements.select("seq", "product_id", "delta")
    change = apply_stock_movements(shop, movements.distinct())
    rejected_ids = (
        change.report.where(col("outcome").isin(NEGATIVE_STOCK, UNKNOWN_ID))
        .select("id")
        .toDF("product_id")
    )
    return replace(
        change,
        consumed=[
            (
                STOCK_MOVEMENTS,
                movements.join(rejected_ids, "product_id", "left_anti").select("seq"),
            )
        ],
        waiting=movements.join(rejected_ids, "product_id", "left_semi").distinct(),
    )


def apply_stock_movements(shop: Shop, movements: DataFrame) -> Change:
    """Add each product's net ``delta`` to its stock, treating null stock as zero.

    Movements are applied atomically per product: all are rejected if the final stock would be negative.
    Stock is written as ``bigint`` to avoid overflow.
    """
    net_deltas = movements.groupBy(col("product_id").alias("id")).agg(
        unit_sum("delta").alias("net_delta")
    )
    products = shop.products.withColumnRenamed("stock", "old_stock").withColumn(
        "stored", lit(True)
    )
    balance = zero_if_null("old_stock") + col("net_delta")
    outcome = (
        when(col("id").isNull(), NULL_KEY)
        .when(col("stored").isNull(), UNKNOWN_ID)
        .when(col("net_delta").isNull(), KEPT)
        .when(balance < 0, NEGATIVE_STOCK)
        .otherwise(ADJUSTED)
    )
    outcomes_df = materialize(
        products.join(net_deltas, "id", "full")
        .withColumn("outcome", outcome)
        .withColumn(
            "stock",
            when(col("outcome") == ADJUSTED, balance).otherwise(col("old_stock")),
        )
        .fillna(0, ["net_delta"])
    )
    return Change(
        outcomes_df.select("id", "old_stock", "net_delta", "stock", "outcome"),
        replaced={PRODUCTS: outcomes_df.where("stored").select(PRODUCTS.columns)},
        refused=[
            build_rejects(outcomes_df, PRODUCTS, "id", ["old_stock", "net_delta"])
        ],
    )
