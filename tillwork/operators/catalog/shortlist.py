"""Skyline query that selects candidates for featured products."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwork.functions.amounts import zero_if_null, unit_sum
from tillwork.plans.skyline import skyline
from tillwork.schema import CATEGORIES, PRODUCTS
from tillwork.sources.shop import Shop


def unbeaten_products(shop: Shop) -> DataFrame:
    """Return each category's Pareto frontier, minimizing price and maximizing units sold and stock.

    A product is dominated if another is at least as good on all three and strictly better on one. Only products
    with a price, a stock level and an existing category are considered. Tied products are kept or dropped together.
    """
    units_sold = shop.order_lines.groupBy("product_id").agg(
        unit_sum("quantity").alias("units_sold")
    )
    candidates = (
        shop.keyed(PRODUCTS, "category_id", "price", "stock")
        .join(shop.keyed(CATEGORIES), "category_id", "left_semi")
        .join(units_sold, "product_id", "left")
        .select(
            "product_id",
            "category_id",
            "price",
            zero_if_null("units_sold").alias("units_sold"),
            "stock",
        )
    )
    return skyline(
        candidates,
        "category_id",
        [col("price"), -col("units_sold"), -col("stock").cast("bigint")],
    )
