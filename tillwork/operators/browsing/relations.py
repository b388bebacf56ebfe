"""Joins between parent and child tables. Join keys are always ids, never names."""

from pyspark.sql import DataFrame

from tillwork.functions.amounts import line_amount
from tillwork.plans.joins import left_join_children, left_join_parent
from tillwork.plans.skew import find_heavy_keys
from tillwork.schema import (
    CATEGORIES,
    CUSTOMERS,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    SELLERS,
)
from tillwork.sources.shop import Shop


def customer_orders(shop: Shop) -> DataFrame:
    """Left join customers to their orders. A customer without orders gets one row with null order columns."""
    orders = shop.keyed(
        ORDERS, "customer_id", "ordered_at", "total_amount", "payment_type"
    )
    return left_join_children(
        shop.keyed(CUSTOMERS, "first_name", "last_name"), orders, "customer_id"
    )


def order_items(shop: Shop) -> DataFrame:
    """Left join orders to their lines, keeping lines with unknown products. An empty order gets one row."""
    lines = shop.keyed(ORDER_LINES, "order_id", "product_id", "quantity", "unit_price")
    items = left_join_children(shop.keyed(ORDERS), lines, "order_id")
    return (
        left_join_parent(
            items,
            shop.keyed(PRODUCTS, product_name="name"),
            "product_id",
            find_heavy_keys(lines, "product_id"),
        )
        .select(
            "order_id",
            "line_id",
            "product_id",
            "product_name",
            "quantity",
            "unit_price",
        )
        .withColumn("amount", line_amount())
    )


def with_parent_names(products: DataFrame, shop: Shop) -> DataFrame:
    """Add ``category_name`` and ``seller_name``, which are null where the foreign key is null or unmatched."""
    return (
        products.join(
            shop.keyed(CATEGORIES, category_name="name"), "category_id", "left"
        )
        .join(shop.keyed(SELLERS, seller_name="name"), "seller_id", "left")
        .select(*products.columns, "category_name", "seller_name")
    )


def product_catalog(shop: Shop) -> DataFrame:
    """Return every product with its category and seller names."""
    products = shop.keyed(
        PRODUCTS, "price", "stock", "category_id", "seller_id", product_name="name"
    )
    enriched = with_parent_names(products, shop)
    return enriched.select(
        "product_id", "product_name", "price", "stock", "category_name", "seller_name"
    )


def category_products(shop: Shop) -> DataFrame:
    """Left join categories to their products. An empty category gets one row."""
    products = shop.keyed(PRODUCTS, "category_id", product_name="name")
    return left_join_children(
        shop.keyed(CATEGORIES, category_name="name"), products, "category_id"
    )


def seller_products(shop: Shop) -> DataFrame:
    """Left join sellers to their products. A seller without products gets one row."""
    products = shop.keyed(PRODUCTS, "seller_id", product_name="name")
    return left_join_children(
        shop.keyed(SELLERS, seller_name="name"), products, "seller_id"
    )


def product_order_history(shop: Shop, products: DataFrame) -> DataFrame:
    """Return the lines of existing orders for the given ``product_id`` rows, with the customer and order time."""
    return (
        shop.keyed(ORDER_LINES, "order_id", "product_id", "quantity", "unit_price")
        .join(products, "product_id", "left_semi")
        .join(shop.keyed(ORDERS, "customer_id", "ordered_at"), "order_id")
        .select(
            "product_id",
            "line_id",
            "order_id",
            "customer_id",
            "ordered_at",
            "quantity",
            "unit_price",
        )
    )
