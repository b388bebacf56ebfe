"""Stock adjustment, allocation and reporting jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwork.operators.change import run_change
from tillwork.operators.inventory import allocation, levels, stock
from tillwork.schema import CATALOG_FEED, LINE_FEED, STOCK_MOVEMENTS
from tillwork.sources.shop import open_shop, read_table


def adjust_stock(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply stock movements, rejecting those for products whose stock would end up negative."""
    return run_change(spark, data_dir, output_dir, stock.adjust_stock, STOCK_MOVEMENTS)


def allocate_stock(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Allocate stock to new order lines in log order, and defer those that cannot be filled."""
    return run_change(
        spark,
        data_dir,
        output_dir,
        allocation.allocate_stock,
        LINE_FEED,
        versioned=False,
    )


def stock_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the units on hand and their value for each category."""
    return levels.stock_by_category(open_shop(spark, data_dir))


def unsold_products(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str | None = "2025-01-15",
    end: str | None = "2025-04-15"
) -> DataFrame:
    """Find products with no sales in a period, and flag whether they have ever sold."""
    return levels.unsold_products(open_shop(spark, data_dir), start, end)


def stock_cover(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = "2026-01-01",
    history_days: int = 90,
    cover_days: int = 30
) -> DataFrame:
    """Compute each product's days of cover and reorder quantity."""
    return levels.stock_cover(
        open_shop(spark, data_dir), date.fromisoformat(as_of), history_days, cover_days
    )


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's stockout periods with the lowest balance in each."""
    return levels.stockout_periods(
        open_shop(spark, data_dir), read_table(spark, data_dir, STOCK_MOVEMENTS)
    )


def prices_during_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalogue prices in effect during each stockout, with the overlapping time ranges."""
    feeds = [
        read_table(spark, data_dir, feed) for feed in (STOCK_MOVEMENTS, CATALOG_FEED)
    ]
    return levels.prices_during_stockouts(open_shop(spark, data_dir), *feeds)
