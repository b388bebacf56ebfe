"""Jobs that filter shop tables and join related rows."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillwork.operators.browsing import filters, relations
from tillwork.schema import CATEGORIES, PRODUCTS, SELLERS, get_shop_table
from tillwork.sources.shop import open_shop


def scan_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "shop_products",
    columns: list[str] | None = None,
) -> DataFrame:
    """Read all or selected columns of a table using its declared schema."""
    table_def = get_shop_table(table)
    return open_shop(spark, data_dir)[table_def].select(columns or table_def.columns)


def find_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    city: str | None = "İzgelkent",
    start: str | None = "2024-01-01",
    end: str | None = "2025-01-01",
) -> DataFrame:
    """Filter customers by city and registration period."""
    return filters.find_customers(open_shop(spark, data_dir), city, start, end)


def find_products(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str | None = "Elektronik",
    seller: str | None = None,
    min_price: Decimal | None = Decimal("500.00"),
    max_price: Decimal | None = Decimal("1500.00"),
    max_stock: int | None = 20,
) -> DataFrame:
    """Filter products by category name, seller name, price range and maximum stock."""
    shop = open_shop(spark, data_dir)
    categories = (
        None
        if category is None
        else filters.find_ids_by_name(shop, CATEGORIES, category)
    )
    sellers = (
        None if seller is None else filters.find_ids_by_name(shop, SELLERS, seller)
    )
    return filters.find_products(
        shop, categories, sellers, min_price, max_price, max_stock
    )


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount of every order line."""
    return filters.line_amounts(open_shop(spark, data_dir))


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders of each customer, including customers who have none."""
    return relations.customer_orders(open_shop(spark, data_dir))


def order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products in each order, including empty orders."""
    return relations.order_items(open_shop(spark, data_dir))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every product with its category and seller."""
    return relations.product_catalog(open_shop(spark, data_dir))


def category_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products of each category, including empty categories."""
    return relations.category_products(open_shop(spark, data_dir))


def seller_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products of each seller, including sellers who have none."""
    return relations.seller_products(open_shop(spark, data_dir))


def product_order_history(
    spark: SparkSession, data_dir: str, *, seller: str = "Merkez Depo"
) -> DataFrame:
    """List who ordered a seller's products and when, e.g. for a product recall."""
    shop = open_shop(spark, data_dir)
    sellers = filters.find_ids_by_name(shop, SELLERS, seller)
    products = shop.keyed(PRODUCTS, "seller_id").join(sellers, "seller_id", "left_semi")
    return relations.product_order_history(shop, products)
