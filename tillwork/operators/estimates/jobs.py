"""Jobs that compute approximate aggregates from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from tillwork.operators.estimates import sketches
from tillwork.sources.shop import open_shop
from tillwork.sources.warehouse import Warehouse, Write


def approx_category_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save an HLL sketch of buyers per category and month, and estimate all rollups from the saved sketches."""
    buyer_sketches = sketches.build_buyer_sketches(open_shop(spark, data_dir))
    return sketches.estimate_buyer_counts(
        Warehouse(spark, output_dir).save("buyer_sketches", Write(buyer_sketches))
    )


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many buyers each pair of categories shares, for cross-category campaigns."""
    return sketches.estimate_category_overlap(open_shop(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's median, 90th and 99th percentile of order value."""
    return sketches.estimate_order_value_quantiles(open_shop(spark, data_dir))


def approx_frequent_products(
    spark: SparkSession, data_dir: str, *, one_in: int = 500
) -> DataFrame:
    """Find the most frequent products in order lines, with memory use independent of catalogue size."""
    return sketches.estimate_frequent_products(open_shop(spark, data_dir), one_in)
