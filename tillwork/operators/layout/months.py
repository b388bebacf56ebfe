"""Tables partitioned by month for date range queries."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit, max_by, trunc, when

from tillwork.functions.amounts import line_amount
from tillwork.functions.dates import (
    TimestampLike,
    timestamp_literal,
    in_period,
    truncate_to_month,
)
from tillwork.operators.browsing.relations import with_parent_names
from tillwork.operators.reports.orders import order_aggregates
from tillwork.plans.joins import left_join_parent
from tillwork.plans.scratch import materialize
from tillwork.plans.skew import find_heavy_keys, null_safe_isin
from tillwork.schema import CUSTOMERS, ORDER_LINES, ORDERS, PRODUCTS
from tillwork.sources.feeds import entries, latest
from tillwork.sources.layouts import by_month
from tillwork.sources.shop import Shop
from tillwork.sources.warehouse import Release, Write, Writes

ORDERS_BY_MONTH_TABLE = "orders_by_month"
APPLIED_MOVES_TABLE = "orders_by_month_moves"
REWRITTEN_MONTHS_TABLE = "rewritten_months"
SALES_FACT_TABLE = "sales_fact"


def orders_in_period(
    orders: DataFrame, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Return the orders in ``[start, end)``. Also filters on ``order_month`` to enable partition pruning."""
    inclusive_end = timestamp_literal(end) - expr("INTERVAL 1 MICROSECOND")
    partition_filter = col("order_month").between(
        trunc(timestamp_literal(start).cast("date"), "month"),
        inclusive_end.cast("date"),
    )
    return orders.where(partition_filter & in_period("ordered_at", start, end))


def apply_order_changes(release: Release, order_feed: DataFrame) -> Writes:
    """Return the writes that apply cancellations and date corrections, overwriting only the affected partitions.

    Any ``delete`` removes the order. Otherwise the latest ``update`` with a non-null ``ordered_at`` is applied.
    Its ``seq`` is recorded so that an older, late-arriving update cannot revert the change.
    """
    orders = release.read(ORDERS_BY_MONTH_TABLE)
    date_update_seq = when(
        (col("op") == "update") & col("ordered_at").isNotNull(), col("seq")
    )
    requests = (
        entries(order_feed, "update", "delete")
        .groupBy(col("order_id").alias("id"))
        .agg(
            bool_or(col("op") == "delete").alias("cancelled"),
            max_by("ordered_at", date_update_seq).alias("moved_to"),
            F.max(date_update_seq).alias("seq"),
        )
    )
    applied_updates = latest(
        release.read(
            APPLIED_MOVES_TABLE, default=requests.select("id", "seq").limit(0)
        ),
        "id",
    )
    is_newer = coalesce(col("seq") > col("applied_seq"), col("seq").isNotNull())
    flagged_requests = requests.join(
        applied_updates.toDF("id", "applied_seq"), "id", "left"
    ).withColumn("is_newer", is_newer)
    matched_orders = materialize(
        orders.select("id", "order_month", "ordered_at").join(flagged_requests, "id")
    )
    is_date_changed = col("is_newer") & ~col("moved_to").eqNullSafe(col("ordered_at"))
    changes = matched_orders.where(col("cancelled") | is_date_changed).select(
        "id", "order_month", "cancelled", "moved_to"
    )
    target_months = changes.where(~col("cancelled")).select(
        truncate_to_month("moved_to")
    )
    affected_months = changes.select("order_month").union(target_months).distinct()
    # Safe to collect: one row per calendar month, regardless of the number of orders.
    months = [row.order_month for row in affected_months.collect()]
    updated_orders = (
        orders.where(null_safe_isin("order_month", months))
        .join(changes.drop("order_month"), "id", "left")
        .where(~col("cancelled").eqNullSafe(True))
        .withColumn("ordered_at", coalesce("moved_to", "ordered_at"))
        .select(ORDERS.columns)
    )
    return {
        ORDERS_BY_MONTH_TABLE: replace(by_month(updated_orders), partitions=months),
        REWRITTEN_MONTHS_TABLE: Write(affected_months),
        APPLIED_MOVES_TABLE: Write(
            matched_orders.where("is_newer").select("id", "seq"), append=True
        ),
    }


def summarize_months(release: Release) -> DataFrame:
    """Return monthly totals after :func:`apply_order_changes` with an ``affected`` flag. Emptied months show zeros."""
    totals = (
        release.read(ORDERS_BY_MONTH_TABLE)
        .groupBy("order_month")
        .agg(*order_aggregates())
    )
    rewritten_months = (
        release.read(REWRITTEN_MONTHS_TABLE)
        .toDF("month")
        .withColumn("affected", lit(True))
    )
    return (
        totals.join(
            rewritten_months, col("order_month").eqNullSafe(col("month")), "full"
        )
        .withColumn("order_month", coalesce("order_month", "month"))
        .drop("month")
        .fillna({"order_count": 0, "total_amount": 0, "affected": False})
    )


def sales_fact(shop: Shop) -> DataFrame:
    """Return one denormalized row per order line. Null or unmatched foreign keys yield null dimension columns.

    Dimensions are joined to their own parents first, so the lines go through two joins instead of five.
    The wide name columns are added last, by a join that leaves the rows evenly distributed for writing.
    """
    orders = shop.keyed(ORDERS, "ordered_at", "payment_type", "customer_id")
    products = shop.keyed(PRODUCTS, "category_id", "seller_id", product_name="name")
    lines = shop.keyed(ORDER_LINES, "order_id", "product_id", "quantity", "unit_price")
    sales = lines.join(
        orders.join(shop.keyed(CUSTOMERS, "city"), "customer_id", "left"),
        "order_id",
        "left",
    )
    product_dim = materialize(with_parent_names(products, shop))
    return left_join_parent(
        sales, product_dim, "product_id", find_heavy_keys(lines, "product_id")
    ).select(
        *(
            "line_id",
            "order_id",
            "product_id",
            "quantity",
            "unit_price",
            line_amount().alias("amount"),
        ),
        *(
            "ordered_at",
            truncate_to_month("ordered_at").alias("order_month"),
            "payment_type",
            "customer_id",
            "city",
        ),
        *("product_name", "category_id", "category_name", "seller_id", "seller_name"),
    )
