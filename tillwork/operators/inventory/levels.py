"""Stock level reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, ceil, col, greatest, least, lit, when

from tillwork.functions.amounts import money_sum, zero_if_null, safe_divide, unit_sum
from tillwork.functions.dates import TimestampLike, in_period
from tillwork.operators.catalog.prices import product_price_history
from tillwork.plans.intervals import overlap_join
from tillwork.plans.joins import union_all, with_match_flag
from tillwork.plans.scratch import materialize
from tillwork.plans.sequences import Sequences, RunningTotal
from tillwork.schema import CATEGORIES, ORDERS, PRODUCTS
from tillwork.sources.shop import Shop


def _get_order_ids_in_period(
    shop: Shop, start: TimestampLike | None, end: TimestampLike | None
) -> DataFrame:
    return (
        shop.keyed(ORDERS, "ordered_at")
        .where(in_period("ordered_at", start, end))
        .select("order_id")
    )


def stock_by_category(shop: Shop) -> DataFrame:
    """Sum the units on hand and their value at catalogue price per category, with zeros for empty categories."""
    totals = shop.products.groupBy("category_id").agg(
        unit_sum("stock").alias("units_in_stock"),
        money_sum(col("stock") * col("price")).alias("stock_value"),
    )
    categories = shop.keyed(CATEGORIES, category_name="name")
    return categories.join(totals, "category_id", "left").fillna(
        0, ["units_in_stock", "stock_value"]
    )


def unsold_products(
    shop: Shop, start: TimestampLike | None = None, end: TimestampLike | None = None
) -> DataFrame:
    """Return products not on any existing order in ``[start, end)``; ``ever_sold`` flags those with any other line."""
    sold_products = (
        with_match_flag(
            shop.order_lines, _get_order_ids_in_period(shop, start, end), "in_period"
        )
        .groupBy(col("product_id").alias("id"))
        .agg(bool_or("in_period").alias("in_period"))
    )
    return (
        shop.products.join(sold_products, "id", "left")
        .where(~col("in_period").eqNullSafe(True))
        .select(*PRODUCTS.columns, col("in_period").isNotNull().alias("ever_sold"))
    )


def stock_cover(
    shop: Shop, as_of: date, history_days: int = 90, cover_days: int = 30
) -> DataFrame:
    """Compute each product's days of cover from its sales rate over the ``history_days`` before ``as_of``.

    ``reorder_units`` is the shortfall against ``cover_days`` of demand. ``days_of_cover`` is null without net sales.
    """
    units_col = f"units_{history_days}d"
    recent_sales = (
        shop.order_lines.join(
            _get_order_ids_in_period(shop, as_of - timedelta(history_days), as_of),
            "order_id",
            "left_semi",
        )
        .groupBy("product_id")
        .agg(unit_sum("quantity").alias(units_col))
    )
    required_units = ceil(
        col(units_col).cast("decimal(20,0)") * cover_days / history_days
    ).cast("bigint")
    return (
        shop.keyed(PRODUCTS, greatest("stock", lit(0)).alias("on_hand"))
        .join(recent_sales, "product_id", "left")
        .fillna(0, [units_col])
        .withColumn(
            "days_of_cover",
            safe_divide(col("on_hand").cast("bigint") * history_days, col(units_col)),
        )
        .withColumn("reorder_units", greatest(required_units - col("on_hand"), lit(0)))
    )


def stockout_periods(shop: Shop, stock_movements: DataFrame) -> DataFrame:
    """Replay stock movements in time order and return each period in which an existing product was out of stock.

    Movements with the same timestamp are netted. ``out_from`` is null if the product starts out of
    stock, and ``out_until`` is null if it is still out of stock at the end.
    """
    net_movements = (
        stock_movements.select("seq", "product_id", "moved_at", "delta")
        .dropna()
        .distinct()
        .groupBy("product_id", "moved_at")
        .agg(F.sum("delta").alias("delta"))
        .join(shop.keyed(PRODUCTS), "product_id", "left_semi")
    )
    # Model the opening stock as an initial movement with a null timestamp.
    opening_stock = shop.keyed(
        PRODUCTS, zero_if_null("stock").cast("bigint").alias("delta")
    )
    is_out_of_stock = col("balance") <= 0
    was_out_of_stock = col("moved_at").isNotNull() & (
        col("balance") - col("delta") <= 0
    )
    return (
        Sequences.of(
            union_all([opening_stock, materialize(net_movements)]),
            "product_id",
            "moved_at",
        )
        .scan(balance=RunningTotal(col("delta")))
        .where(is_out_of_stock | was_out_of_stock)
        .scan(
            period_number=RunningTotal(
                (is_out_of_stock & ~was_out_of_stock).cast("int")
            )
        )
        .rows.groupBy(
            "product_id", col("period_number").cast("int").alias("period_number")
        )
        .agg(
            F.min(when(~was_out_of_stock, col("moved_at"))).alias("out_from"),
            F.min(when(~is_out_of_stock, col("moved_at"))).alias("out_until"),
            F.min("balance").alias("lowest_balance"),
        )
    )


def prices_during_stockouts(
    shop: Shop, stock_movements: DataFrame, catalog_feed: DataFrame
) -> DataFrame:
    """Join each stockout to the product's overlapping price periods and return the bounds of each overlap.

    ``stockout_number`` and ``price_number`` are assigned per product before the join. Open-ended bounds are null.
    """
    stockouts = stockout_periods(shop, stock_movements).withColumnRenamed(
        "period_number", "stockout_number"
    )
    prices = product_price_history(shop, catalog_feed).withColumnRenamed(
        "period_number", "price_number"
    )
    return overlap_join(
        stockouts,
        prices,
        "product_id",
        ("out_from", "out_until"),
        ("valid_from", "valid_to"),
    ).select(
        *("product_id", "stockout_number", "price_number", "price"),
        greatest("out_from", "valid_from").alias("overlap_from"),
        least("out_until", "valid_to").alias("overlap_until"),
    )
