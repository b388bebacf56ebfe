"""Single-table filters. Omitted conditions are not applied, and null values never match a condition."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from tillwork.functions.amounts import line_amount
from tillwork.functions.dates import TimestampLike, in_period
from tillwork.schema import KEY_NAMES, PRODUCTS, Table
from tillwork.sources.shop import Shop


def find_ids_by_name(shop: Shop, table: Table, name: str) -> DataFrame:
    """Return the ids of all categories, sellers or products whose name matches exactly."""
    return shop.keyed(table, "name").where(col("name") == name).select(KEY_NAMES[table])


def find_customers(
    shop: Shop,
    city: str | None = None,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Return customers in ``city`` (exact match) who registered in ``[start, end)``, with their ``full_name``."""
    customers = shop.customers.where(in_period("registered_at", start, end))
    if city is not None:
        customers = customers.where(col("city") == city)
    return customers.withColumn("full_name", concat_ws(" ", "first_name", "last_name"))


def find_products(
    shop: Shop,
    categories: DataFrame | None = None,
    sellers: DataFrame | None = None,
    min_price: Decimal | None = None,
    max_price: Decimal | None = None,
    max_stock: int | None = None,
) -> DataFrame:
    """Filter products by the given ``category_id`` and ``seller_id`` rows and inclusive price and stock bounds."""
    products = shop.products
    if min_price is not None:
        products = products.where(col("price") >= min_price)
    if max_price is not None:
        products = products.where(col("price") <= max_price)
    if max_stock is not None:
        products = products.where(col("stock") <= max_stock)
    if categories is not None:
        products = products.join(categories, "category_id", "left_semi")
    if sellers is not None:
        products = products.join(sellers, "seller_id", "left_semi")
    return products.select(PRODUCTS.columns)


def line_amounts(shop: Shop) -> DataFrame:
    """Return every order line with its exact ``amount``."""
    return shop.order_lines.withColumn("amount", line_amount())
