"""Analysis of list prices and sale prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    lit,
    log,
    max_by,
    try_divide,
    var_pop,
    when,
)

from tillwork.plans.joins import union_all
from tillwork.plans.scratch import materialize
from tillwork.plans.sequences import NextValue, PreviousValue, Sequences, RunningTotal
from tillwork.schema import CATEGORIES, ORDER_LINES, PRODUCTS, WIDE_MONEY
from tillwork.sources.feeds import entries
from tillwork.sources.shop import Shop


def get_price_changes(catalog_feed: DataFrame) -> DataFrame:
    """Return ``(product_id, logged_at, price)``, deduplicated to the highest ``seq`` per product and timestamp."""
    return (
        entries(catalog_feed, "set_price", "upsert_product")
        .where(col("product_id").isNotNull() & col("price").isNotNull())
        .groupBy("product_id", "logged_at")
        .agg(max_by("price", "seq").alias("price"))
    )


def product_price_history(shop: Shop, catalog_feed: DataFrame) -> DataFrame:
    """Return each existing product's prices with validity periods ``[valid_from, valid_to)``; null bounds are open.

    The first period uses the price in the products table. Updates that leave the price unchanged start no new period.
    """
    changes = get_price_changes(catalog_feed).join(
        shop.keyed(PRODUCTS), "product_id", "left_semi"
    )
    prices = union_all(
        [
            shop.keyed(PRODUCTS, "price"),
            changes.withColumnRenamed("logged_at", "valid_from"),
        ]
    )
    starts_period = col("valid_from").isNull() | ~col("price").eqNullSafe(
        col("price_before")
    )
    return (
        Sequences.of(prices, "product_id", "valid_from")
        .scan(price_before=PreviousValue(col("price")))
        .where(starts_period)
        .scan(period_number=RunningTotal(lit(1)), valid_to=NextValue(col("valid_from")))
        .rows.select(
            "product_id",
            col("period_number").cast("int"),
            "price",
            "valid_from",
            "valid_to",
        )
    )


def list_price_at_sale(
    shop: Shop, line_feed: DataFrame, catalog_feed: DataFrame
) -> DataFrame:
    """Return each new order line with the list price as of its ``logged_at`` and the resulting ``discount``.

    The as-of join unions lines and prices into one timeline per product, because a regular join would
    pair every line with every price change. Price changes sort before lines with the same timestamp.
    """
    lines = (
        entries(line_feed, "place")
        .select("seq", "product_id", "logged_at", "quantity", "unit_price")
        .distinct()
    )
    has_product = col("product_id").isNotNull()
    timeline = union_all(
        [
            shop.keyed(PRODUCTS, "price"),
            get_price_changes(catalog_feed),
            lines.where(has_product),
        ]
    )
    priced = (
        Sequences.of(timeline, "product_id", "logged_at", "seq")
        .scan(list_price=PreviousValue(col("price")))
        .rows
    )
    discount = ((col("list_price") - col("unit_price")) * col("quantity")).cast(
        WIDE_MONEY
    )
    all_lines = union_all(
        [priced.where(col("seq").isNotNull()), lines.where(~has_product)]
    )
    return all_lines.select(
        "seq",
        "product_id",
        "logged_at",
        "unit_price",
        "list_price",
        discount.alias("discount"),
    )


def line_price_outliers(shop: Shop, factor: int = 3, min_lines: int = 5) -> DataFrame:
    """Return lines priced more than ``factor`` times above or below their product's exact (lower) median.

    Products with fewer than ``min_lines`` priced lines are excluded. The median is computed from each
    product's price histogram, which avoids sorting the lines.
    """
    price = col("unit_price")
    median = col("median_price")
    lines = shop.keyed(ORDER_LINES, "order_id", "product_id", "unit_price").where(
        col("product_id").isNotNull() & price.isNotNull()
    )
    histogram = materialize(lines.groupBy("product_id", "unit_price").count())
    # A product can have outliers only if its maximum price exceeds ``factor`` times its minimum.
    candidates = materialize(
        histogram.groupBy("product_id")
        .agg(
            F.sum("count").alias("lines"),
            (F.max(price) > F.min(price) * factor).alias("wide"),
        )
        .where(col("wide") & (col("lines") >= min_lines))
    )
    medians = materialize(
        Sequences.of(
            histogram.join(candidates, "product_id"), "product_id", "unit_price"
        )
        .scan(at_most=RunningTotal(col("count")))
        .rows.where(col("at_most") * 2 >= col("lines"))
        .groupBy("product_id")
        .agg(F.min(price).alias("median_price"))
    )
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        lines.join(medians, "product_id")
        .select(*lines.columns, median, direction.alias("direction"))
        .where(col("direction").isNotNull())
    )


def price_elasticity(shop: Shop) -> DataFrame:
    """Estimate each category's elasticity by regressing log quantity on log price with product fixed effects.

    Only within-product variation is used, so cheap products that sell in bulk are not mistaken
    for a price response. The elasticity is null if no product was sold at more than one price.
    """
    log_price = log("unit_price")
    log_quantity = log("quantity")
    price_varies = F.min("unit_price") != F.max("unit_price")
    return (
        shop.order_lines.where((col("quantity") > 0) & (col("unit_price") > 0))
        .groupBy("product_id")
        .agg(
            count("*").alias("lines"),
            when(price_varies, covar_pop(log_price, log_quantity) * count("*")).alias(
                "xy"
            ),
            when(price_varies, var_pop(log_price) * count("*")).alias("xx"),
        )
        .join(shop.keyed(PRODUCTS, "category_id"), "product_id")
        .groupBy("category_id")
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("product_count"),
            try_divide(F.sum("xy"), F.sum("xx")).alias("elasticity"),
        )
        .join(shop.keyed(CATEGORIES), "category_id", "left_semi")
    )
