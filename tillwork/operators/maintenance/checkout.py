"""Validate and insert new orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from tillwork.functions.amounts import line_amount, checked_cast, zero_if_null
from tillwork.operators.change import Change, build_rejects
from tillwork.operators.inventory.stock import apply_stock_movements
from tillwork.operators.keys import find_existing_ids, with_orphan_flag
from tillwork.operators.maintenance.customers import upsert_customers
from tillwork.operators.maintenance.orders import HEADER_COLUMNS, fill_missing_prices
from tillwork.operators.outcomes import DUPLICATE_KEY, MISSING_PARENT, NULL_KEY, PLACED
from tillwork.operators.row_versions import to_row_versions
from tillwork.plans.joins import union_all, with_match_flag
from tillwork.plans.parallel import run_concurrently
from tillwork.plans.scratch import materialize
from tillwork.schema import MONEY, ORDER_LINES, ORDERS
from tillwork.sources.feeds import entries
from tillwork.sources.shop import Shop

_HEADER_ENTRY_COLUMNS = ["seq", "order_id", *HEADER_COLUMNS]
_LINE_ENTRY_COLUMNS = [
    "seq",
    "line_id",
    "order_id",
    "product_id",
    "quantity",
    "unit_price",
]


def place_orders(shop: Shop, order_feed: DataFrame, line_feed: DataFrame) -> Change:
    """Insert new orders with their priced lines and a computed total. Each is accepted or rejected atomically.

    An order needs an unused id, exactly one header with an existing customer, and lines with existing products
    and unique, unused ids. Its total covers the lines submitted with it. Stock is not updated.
    """
    incoming = (
        entries(order_feed, "place").select(_HEADER_ENTRY_COLUMNS).distinct(),
        fill_missing_prices(
            entries(line_feed, "place").select(_LINE_ENTRY_COLUMNS).distinct(), shop
        ),
    )
    headers, lines = run_concurrently(shop.spark, materialize, incoming).values()
    report = materialize(_validate_orders(shop, headers, lines))

    placed = report.where(col("outcome") == PLACED)
    new_headers = headers.join(placed, "order_id", "left_semi").withColumn(
        "op", lit("place")
    )
    new_lines = lines.join(placed, "order_id", "left_semi").withColumn(
        "op", lit("place")
    )
    rejected = report.where(col("outcome") != PLACED).select(
        col("order_id").alias("refused_id"), "outcome"
    )
    join_condition = col("order_id").eqNullSafe(col("refused_id"))
    return Change(
        report,
        appended={
            ORDERS: placed.withColumnRenamed("order_id", "id").select(ORDERS.columns),
            ORDER_LINES: new_lines.withColumnRenamed("line_id", "id").select(
                ORDER_LINES.columns
            ),
        },
        refused=[
            build_rejects(
                headers.join(rejected, join_condition),
                ORDERS,
                "order_id",
                _HEADER_ENTRY_COLUMNS,
            ),
            build_rejects(
                lines.join(rejected, join_condition),
                ORDER_LINES,
                "line_id",
                _LINE_ENTRY_COLUMNS,
            ),
        ],
        versions=[
            to_row_versions(ORDERS, new_headers),
            to_row_versions(ORDER_LINES, new_lines),
        ],
    )


def _validate_orders(shop: Shop, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per order id with its ``outcome``. The other columns are null unless the order is placed."""
    order_ids = headers.select("order_id").union(lines.select("order_id"))
    null_key_orders = (
        order_ids.where(col("order_id").isNull())
        .distinct()
        .withColumn("outcome", lit(NULL_KEY))
    )

    # Orders with multiple headers are rejected, so their aggregated values are never used.
    header_aggs = [F.max(column).alias(column) for column in HEADER_COLUMNS]
    orders = (
        headers.groupBy("order_id")
        .agg(count("*").alias("header_count"), *header_aggs)
        .join(_summarize_lines(shop, lines), "order_id", "full")
    )
    orders = with_match_flag(
        orders.where(col("order_id").isNotNull()),
        find_existing_ids(shop, ORDERS, order_ids),
        "stored",
    )
    outcome = (
        when(col("lacks_line_id"), NULL_KEY)
        .when(
            (col("header_count") > 1) | col("stored") | col("reuses_line_id"),
            DUPLICATE_KEY,
        )
        .when(col("orphan") | col("lacks_product"), MISSING_PARENT)
        .otherwise(PLACED)
    )
    report_columns = {column: col(column) for column in HEADER_COLUMNS}
    report_columns |= {
        "line_count": zero_if_null("line_count"),
        "total_amount": checked_cast(zero_if_null("amount"), MONEY),
    }
    placed_columns = [
        when(col("outcome") == PLACED, value).alias(name)
        for name, value in report_columns.items()
    ]
    classified = with_orphan_flag(orders, shop, ORDERS).withColumn("outcome", outcome)
    return union_all(
        [classified.select("order_id", "outcome", *placed_columns), null_key_orders]
    )


def _summarize_lines(shop: Shop, lines: DataFrame) -> DataFrame:
    """Return the line count, total amount and line validation flags for each order id."""
    duplicate_ids = (
        lines.groupBy("line_id").count().where(col("count") > 1).select("line_id")
    )
    conflicting_ids = materialize(
        duplicate_ids.union(find_existing_ids(shop, ORDER_LINES, lines)).distinct()
    )
    return (
        with_match_flag(lines, conflicting_ids, "id_taken")
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            F.sum(line_amount()).alias("amount"),
            bool_or(col("line_id").isNull()).alias("lacks_line_id"),
            bool_or("id_taken").alias("reuses_line_id"),
            bool_or(~col("listed")).alias("lacks_product"),
        )
    )


def checkout_with_stock(
    shop: Shop, customer_feed: DataFrame, order_feed: DataFrame, line_feed: DataFrame
) -> Change:
    """Upsert customers, place their orders and deduct the ordered units from stock, as one change.

    If a product's stock would become negative, it is left unchanged and reported. Its orders are still placed.
    """
    customers = upsert_customers(shop, customer_feed)
    orders = place_orders(customers.applied_to(shop), order_feed, line_feed)
    movements = orders.appended[ORDER_LINES].select(
        "product_id", (-col("quantity").cast("bigint")).alias("delta")
    )
    stock = apply_stock_movements(shop, movements)
    report = stock.report.select(
        col("id").alias("product_id"),
        (-col("net_delta")).alias("units_ordered"),
        "stock",
        "outcome",
    )
    return Change(
        report,
        replaced={**customers.replaced, **stock.replaced},
        appended=orders.appended,
        refused=[customers.rejects, orders.rejects, stock.rejects],
        versions=[*customers.versions, *orders.versions],
    )
