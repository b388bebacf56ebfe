"""Apply the change feeds to the stored tables.

Each job publishes its changed tables and rejected rows together in ``output_dir`` and returns the
outcome for each row. Jobs are idempotent for the same input and ``output_dir``.
"""

from decimal import Decimal
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillwork.operators.change import run_change
from tillwork.operators.loading.database import open_or_create
from tillwork.operators.maintenance import (
    advance,
    catalog,
    checkout,
    customers,
    deletes,
    erasure,
    orders,
    totals,
)
from tillwork.schema import (
    CATALOG_FEED,
    CHANGE_FEEDS,
    CUSTOMER_FEED,
    LINE_FEED,
    ORDER_FEED,
)
from tillwork.sources.feeds import feeds_by_table
from tillwork.sources.shop import open_shop, read_table
from tillwork.sources.warehouse import Warehouse


def upsert_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert customers, preserving existing registration dates."""
    return run_change(
        spark, data_dir, output_dir, customers.upsert_customers, CUSTOMER_FEED
    )


def merge_duplicate_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    placeholders: list[str] | None = None,
) -> DataFrame:
    """Deduplicate customers by email and name, keeping the first account and reassigning orders to it.

    ``placeholders`` overrides the list of placeholder addresses or local parts (before the ``@``) to ignore.
    Rerunning is safe and may find new duplicates, so every run gets a unique batch id.
    """
    settings = {
        "placeholders": (
            customers.PLACEHOLDER_EMAILS if placeholders is None else placeholders
        )
    }
    return run_change(
        spark,
        data_dir,
        output_dir,
        customers.merge_duplicate_customers,
        batch=uuid4().hex,
        **settings,
    )


def upsert_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new categories and rename existing ones."""
    return run_change(
        spark, data_dir, output_dir, catalog.upsert_categories, CATALOG_FEED
    )


def upsert_sellers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new sellers and update the names and addresses of existing ones."""
    return run_change(spark, data_dir, output_dir, catalog.upsert_sellers, CATALOG_FEED)


def upsert_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert products whose category and seller exist."""
    return run_change(
        spark, data_dir, output_dir, catalog.upsert_products, CATALOG_FEED
    )


def classify_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reassign products to other categories."""
    return run_change(
        spark, data_dir, output_dir, catalog.classify_products, CATALOG_FEED
    )


def assign_seller(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reassign products to other sellers."""
    return run_change(spark, data_dir, output_dir, catalog.assign_seller, CATALOG_FEED)


def reprice_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    category: str | None = "Elektronik",
    factor: Decimal = Decimal("1.10"),
    batch: str = "first",
) -> DataFrame:
    """Multiply the catalog prices of a category by a factor.

    Each category and factor pair is applied only once per warehouse. Pass a new ``batch`` to apply it again.
    """
    settings = {"category": category, "factor": Decimal(str(factor)).normalize()}
    return run_change(
        spark, data_dir, output_dir, catalog.reprice_products, batch=batch, **settings
    )


def apply_catalog_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all category, seller and product entries of the catalog feed in a single batch."""
    return run_change(
        spark, data_dir, output_dir, catalog.apply_catalog_feed, CATALOG_FEED
    )


def place_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new orders with priced lines and a total, accepting or rejecting each order atomically."""
    return run_change(
        spark, data_dir, output_dir, checkout.place_orders, ORDER_FEED, LINE_FEED
    )


def checkout_with_stock(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register customers, place their orders and decrement stock in a single batch."""
    return run_change(
        spark,
        data_dir,
        output_dir,
        checkout.checkout_with_stock,
        CUSTOMER_FEED,
        ORDER_FEED,
        LINE_FEED,
    )


def update_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the customer, date or payment type of orders."""
    return run_change(spark, data_dir, output_dir, orders.update_orders, ORDER_FEED)


def upsert_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert order lines, including moves between orders, and recompute the affected order totals."""
    return run_change(spark, data_dir, output_dir, orders.upsert_order_lines, LINE_FEED)


def amend_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply order updates, cancellations and line edits in a single batch."""
    return run_change(
        spark, data_dir, output_dir, orders.amend_orders, ORDER_FEED, LINE_FEED
    )


def recompute_order_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Set every order's total to the sum of its lines.

    Rerunning is safe and may find new mismatches, so every run gets a unique batch id.
    """
    return run_change(
        spark, data_dir, output_dir, totals.recompute_order_totals, batch=uuid4().hex
    )


def delete_restrict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the delete requests for rows that no foreign key references."""
    return run_change(
        spark, data_dir, output_dir, deletes.delete_restrict, *CHANGE_FEEDS
    )


def delete_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the delete requests, cascading to all dependent rows."""
    return run_change(
        spark, data_dir, output_dir, deletes.delete_cascade, *CHANGE_FEEDS
    )


def advance_shop_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    name: str | None = None,
    max_runs: int | None = None,
) -> DataFrame:
    """Incrementally load upserts and new orders into a named database, one run per month, and return all outcomes.

    The first call loads the input tables; later calls need only the feeds. ``max_runs`` limits the number of
    months processed per call, leaving the rest pending.
    """
    location = Warehouse(spark, output_dir).root
    release = open_or_create(open_shop(spark, data_dir), location, name)
    feeds = feeds_by_table(
        *(read_table(spark, data_dir, feed) for feed in CHANGE_FEEDS)
    )
    for month in advance.get_pending_months(release, feeds)[:max_runs]:
        release = advance.run_month(spark, location, feeds, month)
    return advance.journal(release)


def erase_customer_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Erase the PII of closed accounts from the customer table and the full feed. Their orders are retained."""
    return run_change(
        spark,
        data_dir,
        output_dir,
        erasure.erase_customer_data,
        CUSTOMER_FEED,
        versioned=False,
    )
