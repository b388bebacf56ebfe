"""Price and product listing analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillwork.operators.catalog import listings, prices, shortlist
from tillwork.schema import CATALOG_FEED, LINE_FEED
from tillwork.sources.shop import open_shop, read_table
from tillwork.sources.warehouse import Warehouse, Write


def product_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table of each product's prices and their validity periods."""
    history = prices.product_price_history(
        open_shop(spark, data_dir), read_table(spark, data_dir, CATALOG_FEED)
    )
    return Warehouse(spark, output_dir).save("product_price_history", Write(history))


def list_price_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each new order line's price with the list price at the time of sale."""
    feeds = [read_table(spark, data_dir, feed) for feed in (LINE_FEED, CATALOG_FEED)]
    return prices.list_price_at_sale(open_shop(spark, data_dir), *feeds)


def line_price_outliers(
    spark: SparkSession, data_dir: str, *, factor: int = 3, min_lines: int = 5
) -> DataFrame:
    """Find order lines priced far from their product's median, e.g. due to a missing decimal point."""
    return prices.line_price_outliers(open_shop(spark, data_dir), factor, min_lines)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    return prices.price_elasticity(open_shop(spark, data_dir))


def similar_product_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products with near-duplicate names."""
    return listings.similar_product_listings(open_shop(spark, data_dir))


def unbeaten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each category's Pareto-optimal products by price, units sold and stock."""
    return shortlist.unbeaten_products(open_shop(spark, data_dir))
