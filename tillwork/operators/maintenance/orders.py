"""Update existing orders and their lines."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillwork.functions.amounts import line_amount, money_sum, checked_cast
from tillwork.operators.change import Change
from tillwork.operators.maintenance.merge import Merge, MergeRule
from tillwork.operators.maintenance.totals import negate_quantities, with_totals
from tillwork.operators.outcomes import DELETED, INSERTED, UPDATED
from tillwork.plans.joins import union_all
from tillwork.plans.scratch import materialize
from tillwork.schema import MONEY, ORDER_LINES, ORDERS, PRODUCTS
from tillwork.sources.feeds import entries
from tillwork.sources.shop import Shop

HEADER_COLUMNS = ("customer_id", "ordered_at", "payment_type")

_ORDER_TOTAL_INPUT_COLUMNS = ("order_id", "quantity", "unit_price")
_HEADER_UPDATE_RULE = MergeRule(ORDERS, HEADER_COLUMNS, null_keeps=True)
_LINE_UPSERT_RULE = MergeRule(
    ORDER_LINES,
    ORDER_LINES.columns[1:],
    insert=True,
    recalled=_ORDER_TOTAL_INPUT_COLUMNS,
)


def fill_missing_prices(lines: DataFrame, shop: Shop) -> DataFrame:
    """Fill null unit prices from the catalog, and add a ``listed`` flag for products that exist in it."""
    catalog = shop.keyed(PRODUCTS, "price", lit(True).alias("listed"))
    return (
        lines.join(catalog, "product_id", "left")
        .withColumns(
            {
                "unit_price": coalesce("unit_price", "price"),
                "listed": col("listed").isNotNull(),
            }
        )
        .drop("price")
    )


def update_orders(shop: Shop, order_feed: DataFrame) -> Change:
    """Update the customer, date or payment type of existing orders. A null field means no change."""
    return Merge(shop, _HEADER_UPDATE_RULE, entries(order_feed, "update")).change()


def upsert_order_lines(shop: Shop, line_feed: DataFrame) -> Change:
    """Upsert order lines, including moves between orders, and recompute the affected order totals."""
    change = _apply_line_edits(shop, entries(line_feed, "upsert"))
    return replace(
        change,
        report=change.report.select(
            "order_id", "line_count", "units", "refreshed", "total_amount"
        ),
    )


def amend_orders(shop: Shop, order_feed: DataFrame, line_feed: DataFrame) -> Change:
    """Update and cancel orders, then upsert and delete lines of the remaining orders.

    Cancelling an order also deletes its lines, except those that an edit moves to another order.
    """
    header_merge = Merge(
        shop, _HEADER_UPDATE_RULE, entries(order_feed, "update", "delete")
    )
    line_change = _apply_line_edits(
        shop.with_tables({ORDERS: header_merge.rows}),
        entries(line_feed, "upsert", "delete"),
    )
    cancelled_orders = header_merge.decisions.where(col("outcome") == DELETED)
    lines = (
        line_change.replaced[ORDER_LINES]
        .join(cancelled_orders, "order_id", "left_anti")
        .select(ORDER_LINES.columns)
    )
    return Change(
        line_change.report.select(
            "order_id", *HEADER_COLUMNS, "line_count", "total_amount"
        ),
        replaced={**line_change.replaced, ORDER_LINES: lines},
        refused=[header_merge.rejects, line_change.rejects],
        versions=[header_merge.versions, *line_change.versions],
    )


def _apply_line_edits(shop: Shop, edits: DataFrame) -> Change:
    """Merge line edits and recompute the affected order totals.

    The report lists every order with ``line_count``, ``units`` and whether its total was ``refreshed``.
    """
    merge = Merge(shop, _LINE_UPSERT_RULE, edits)
    decisions = merge.decisions.withColumnRenamed("line_id", "id")
    removed_lines = decisions.where(col("outcome").isin(UPDATED, DELETED))
    upserted_lines = fill_missing_prices(
        decisions.where(col("outcome").isin(UPDATED, INSERTED)), shop
    ).select(ORDER_LINES.columns)
    lines = shop.order_lines.join(removed_lines, "id", "left_anti").unionByName(
        upserted_lines
    )

    # Union additions and retractions with the existing lines to avoid a join on line id.
    additions = upserted_lines.withColumn("counts_as", lit(1))
    retractions = negate_quantities(removed_lines.select("old.*")).withColumn(
        "counts_as", lit(-1)
    )
    order_stats = materialize(
        union_all([shop.order_lines, additions, retractions])
        .groupBy(col("order_id").alias("id"))
        .agg(
            F.sum(coalesce("counts_as", lit(1))).alias("line_count"),
            F.sum("quantity").alias("units"),
            checked_cast(
                when(count("counts_as") > 0, money_sum(line_amount())), MONEY
            ).alias("total"),
        )
    )
    orders = with_totals(shop.orders, order_stats, "refreshed")
    refreshed_totals = order_stats.where(col("total").isNotNull()).select("id", "total")
    return Change(
        orders.withColumnRenamed("id", "order_id").fillna(0, ["line_count", "units"]),
        replaced={
            ORDERS: with_totals(shop.orders, refreshed_totals, "refreshed").drop(
                "refreshed"
            ),
            ORDER_LINES: lines,
        },
        refused=[merge.rejects],
        versions=[merge.versions],
    )
