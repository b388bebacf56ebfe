"""Streaming jobs over the feeds.

Each job processes the files that have arrived since its last run with the same ``output_dir``,
publishes its tables after every micro-batch, and stops. ``files_per_batch`` spreads a backlog over
several micro-batches.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwork.schema import CUSTOMER_FEED, LINE_FEED, ORDER_FEED, STOCK_MOVEMENTS
from tillwork.sources.shop import open_shop
from tillwork.sources.warehouse import Warehouse
from tillwork.streaming import (
    alerts,
    closing,
    customers,
    matching,
    orders,
    sales,
    sessions,
    stock,
)
from tillwork.streaming.arrivals import read_feed_in_micro_batches
from tillwork.streaming.runner import read_stream


def stream_order_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest new order headers exactly once, flagging late ones and quarantining invalid ones."""
    feed = read_stream(spark, data_dir, ORDER_FEED, files_per_batch)
    return orders.order_intake(open_shop(spark, data_dir), feed).catch_up(
        Warehouse(spark, output_dir)
    )


def stream_monthly_order_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update monthly order counts as orders are placed and cancelled."""
    feed = read_stream(spark, data_dir, ORDER_FEED, files_per_batch)
    return orders.monthly_order_counts(open_shop(spark, data_dir), feed).catch_up(
        Warehouse(spark, output_dir)
    )


def stream_order_line_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join order headers to their lines, and report those with no match within ten minutes."""
    feeds = [
        read_stream(spark, data_dir, feed, files_per_batch)
        for feed in (ORDER_FEED, LINE_FEED)
    ]
    return matching.order_line_match(*feeds).catch_up(Warehouse(spark, output_dir))


def stream_order_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Group each customer's new orders into sessions, to detect bursts and orders that can ship together."""
    feed = read_stream(spark, data_dir, ORDER_FEED, files_per_batch)
    return sessions.order_sessions(feed).catch_up(Warehouse(spark, output_dir))


def stream_category_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update daily units and revenue per category from new order lines."""
    feed = read_stream(spark, data_dir, LINE_FEED, files_per_batch)
    return sales.category_sales(open_shop(spark, data_dir), feed).catch_up(
        Warehouse(spark, output_dir)
    )


def stream_best_sellers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the ten best sellers in each seven-day sliding window from new order lines."""
    feed = read_stream(spark, data_dir, LINE_FEED, files_per_batch)
    return sales.best_sellers(feed).catch_up(Warehouse(spark, output_dir))


def stream_customer_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a customer table from upserts and deletes that may arrive out of order."""
    feed = read_stream(spark, data_dir, CUSTOMER_FEED, files_per_batch)
    return customers.customer_changes(open_shop(spark, data_dir), feed).catch_up(
        Warehouse(spark, output_dir)
    )


def stream_stock_levels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each product's stock level and low-stock flag from its movements."""
    feed = read_stream(spark, data_dir, STOCK_MOVEMENTS, files_per_batch)
    return stock.stock_levels(open_shop(spark, data_dir), feed).catch_up(
        Warehouse(spark, output_dir)
    )


def stream_close_hourly_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    steps: int = 4,
    grace_minutes: int = 60,
) -> DataFrame:
    """Finalize each hour's sales as the watermark advances, and record late lines as corrections.

    Without ``files_per_batch``, each micro-batch processes about ``1 / steps`` of the feed.
    """
    warehouse = Warehouse(spark, output_dir)
    feed = read_feed_in_micro_batches(
        spark,
        data_dir,
        LINE_FEED,
        f"{warehouse.root}/inbox/lines",
        files_per_batch,
        steps,
    )
    hourly_sales = closing.close_hourly_sales(
        open_shop(spark, data_dir), feed, timedelta(minutes=grace_minutes)
    )
    return hourly_sales.catch_up(warehouse)


def stream_reorder_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    steps: int = 4,
    start: str = "2026-01-01",
    low_at: int = 5,
    wait_hours: int = 72,
) -> DataFrame:
    """Raise one reorder alert when a product stays low on stock for ``wait_hours``, even with no further movements.

    Without ``files_per_batch``, each micro-batch processes about ``1 / steps`` of the feed.
    """
    warehouse = Warehouse(spark, output_dir)
    rule = alerts.AlertRule(start, low_at, timedelta(hours=wait_hours))
    feed = read_feed_in_micro_batches(
        spark,
        data_dir,
        STOCK_MOVEMENTS,
        f"{warehouse.root}/inbox/movements",
        files_per_batch,
        steps,
    )
    return alerts.reorder_alerts(open_shop(spark, data_dir), feed, rule).catch_up(
        warehouse
    )
