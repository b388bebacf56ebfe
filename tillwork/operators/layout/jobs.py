"""Jobs that build, maintain and query read-optimized tables.

A job that queries a derived table in ``output_dir`` builds it on the first call
and rebuilds it only when its source files change.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwork.operators.layout import category_report, compaction, lookup, months
from tillwork.operators.layout.buckets import OrderBuckets
from tillwork.operators.layout.order_index import (
    OrderIndex,
    run_lookups_by_month,
    get_lookup_requests,
)
from tillwork.plans.skew import get_shuffle_partitions
from tillwork.schema import (
    CATALOG_FEED,
    CUSTOMER_FEED,
    CUSTOMERS,
    LINE_FEED,
    ORDER_FEED,
)
from tillwork.sources.layouts import by_month, partitioned_write_without_shuffle
from tillwork.sources.shop import open_shop, read_table
from tillwork.sources.versions import content_version
from tillwork.sources.warehouse import Warehouse


def orders_in_period(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start: str = "2025-01-15",
    end: str = "2025-04-15",
) -> DataFrame:
    """Partition the orders by month and read a date range using partition pruning."""
    partitioned_orders = Warehouse(spark, output_dir).save_copy(
        months.ORDERS_BY_MONTH_TABLE, open_shop(spark, data_dir).orders, by_month
    )
    return months.orders_in_period(partitioned_orders, start, end)


def maintain_order_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply cancellations and date corrections to the month-partitioned orders, rewriting only affected partitions.

    The table is built on the first run. Later runs with the same ``output_dir`` apply new feeds to it.
    """
    shop = open_shop(spark, data_dir)
    feed = read_table(spark, data_dir, ORDER_FEED)
    warehouse = Warehouse(spark, output_dir)
    warehouse.publish_once(
        "store orders", lambda _: {months.ORDERS_BY_MONTH_TABLE: by_month(shop.orders)}
    )
    step = f"move orders {content_version(feed)}"
    updated_release = warehouse.publish_once(
        step, lambda release: months.apply_order_changes(release, feed)
    )
    return months.summarize_months(updated_release)


def bucketed_order_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int | None = None,
    name: str | None = None,
) -> DataFrame:
    """Bucket orders and lines on ``order_id`` and compute order totals without a shuffle.

    ``buckets`` defaults to the number of shuffle partitions.
    """
    root_dir = Warehouse(spark, output_dir).root
    bucketed_tables = OrderBuckets.of(
        open_shop(spark, data_dir),
        root_dir,
        buckets or get_shuffle_partitions(spark),
        name,
    )
    return bucketed_tables.order_amounts()


def lookup_by_key(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    emails: list[str] | None = None,
    recent_edits: int = 25,
) -> DataFrame:
    """Cluster the customers by email and look up ``emails``, which defaults to the most recently edited ones."""
    shop = open_shop(spark, data_dir)
    clustered_customers = lookup.get_or_create_clustered_copy(
        shop, CUSTOMERS, "email", Warehouse(spark, output_dir)
    )
    if emails is None:
        emails = lookup.get_recently_edited_emails(
            shop, read_table(spark, data_dir, CUSTOMER_FEED), recent_edits
        )
    return lookup.lookup_by_key(clustered_customers, "email", emails)


def serve_order_lookups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    shards: int | None = None,
) -> DataFrame:
    """Index orders and lines by order, customer and product, and report each request's impact in monthly batches."""
    location = f"{Warehouse(spark, output_dir).root}/order_index"
    OrderIndex.create(spark, data_dir, location, shards)
    feeds = (
        read_table(spark, data_dir, feed)
        for feed in (ORDER_FEED, CUSTOMER_FEED, CATALOG_FEED)
    )
    return run_lookups_by_month(location, get_lookup_requests(*feeds))


def compact_tables(
    spark: SparkSession, data_dir: str, *, max_pieces: int = 8
) -> DataFrame:
    """Compact the small files left by appends to the warehouse at ``data_dir`` and return a per-table summary.

    Do not run this concurrently with other writers. Old directories are retained for readers of earlier releases.
    """
    base_release = Warehouse(spark, data_dir).latest()
    return compaction.summary(
        base_release, compaction.compact_release(base_release, max_pieces)
    )


def build_sales_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Denormalize all six tables into an order line fact table partitioned by month. A rerun overwrites it."""
    fact_write = partitioned_write_without_shuffle(
        months.sales_fact(open_shop(spark, data_dir)), "order_month", "product_id"
    )
    return Warehouse(spark, output_dir).save(months.SALES_FACT_TABLE, fact_write)


def refresh_category_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply line edits and category changes to the category report and return its initial and current totals.

    The report is built on the first run. Later runs with the same ``output_dir`` apply new feeds to it.
    """
    shop = open_shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    feeds = [read_table(spark, data_dir, feed) for feed in (LINE_FEED, CATALOG_FEED)]
    initial_release = warehouse.publish_once(
        "build category sales", lambda _: category_report.build_report(shop)
    )
    current_release = warehouse.publish_once(
        f"refresh category sales {content_version(*feeds)}",
        lambda release: category_report.refresh_report(release, shop, *feeds),
    )
    return category_report.compare_reports(initial_release, current_release)
