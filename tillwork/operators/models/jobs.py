"""Machine learning and forecasting jobs built on the shop's historical data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwork.operators.models import (
    anomalies,
    categories,
    demand,
    recommendations,
    repeat_purchase,
    segments,
)
from tillwork.sources.shop import open_shop


def recommend_products(
    spark: SparkSession, data_dir: str, *, as_of: str | None = "2025-10-01", k: int = 10
) -> DataFrame:
    """Recommend products each buyer has not yet purchased, based on category affinity and popularity."""
    return recommendations.recommend_products(open_shop(spark, data_dir), as_of, k)


def suggest_product_category(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.1
) -> DataFrame:
    """Suggest a category for every product, to fill in missing categories and flag likely misclassifications."""
    return categories.suggest_product_category(open_shop(spark, data_dir), min_share)


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, *, as_of: str = "2025-10-01", months: int = 3
) -> DataFrame:
    """Predict which customers will order again soon, to identify those at risk of churn."""
    return repeat_purchase.predict_repeat_purchase(
        open_shop(spark, data_dir), as_of, months
    )


def forecast_category_demand(
    spark: SparkSession, data_dir: str, *, start: str = "2025-12-04", days: int = 28
) -> DataFrame:
    """Forecast daily units per category for inventory planning, alongside actual sales."""
    return demand.forecast_category_demand(
        open_shop(spark, data_dir), date.fromisoformat(start), days
    )


def segment_customers(
    spark: SparkSession, data_dir: str, *, as_of: str = "2026-01-01", k: int = 5
) -> DataFrame:
    """Segment buyers by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(open_shop(spark, data_dir), as_of, k)


def flag_unusual_orders(
    spark: SparkSession, data_dir: str, *, min_score: float = 8.0
) -> DataFrame:
    """Rank the orders that deviate most from their customer's usual behavior, for manual review."""
    return anomalies.flag_unusual_orders(open_shop(spark, data_dir), min_score)
