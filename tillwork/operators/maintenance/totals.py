"""Keep order totals consistent with their order lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tillwork.functions.amounts import line_amount, money_sum, checked_cast
from tillwork.operators.change import Change
from tillwork.operators.quality.checks import reconcile_order_totals
from tillwork.plans.joins import union_all
from tillwork.plans.scratch import materialize
from tillwork.schema import MONEY, ORDERS
from tillwork.sources.shop import Shop


def recompute_order_totals(shop: Shop, order_ids: DataFrame | None = None) -> Change:
    """Set each order's total to the sum of its lines, optionally limited to the single-column ``order_ids``."""
    mismatches = reconcile_order_totals(shop)
    if order_ids is not None:
        mismatches = mismatches.join(
            order_ids.toDF("order_id"), "order_id", "left_semi"
        )
    totals = materialize(
        mismatches.select(
            col("order_id").alias("id"),
            checked_cast(col("computed"), MONEY).alias("total"),
        )
    )
    report = with_totals(shop.orders, totals, "changed")
    return Change(report, replaced={ORDERS: report.drop("changed")})


def negate_quantities(lines: DataFrame) -> DataFrame:
    """Return the lines with negated quantities, so they offset the originals when summed."""
    return lines.withColumn("quantity", -col("quantity").cast("bigint"))


def recompute_totals(lines: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return ``(id, total)`` for each order in ``deltas``.

    ``deltas`` holds added lines and retractions from :func:`negate_quantities`. Unioning them with the existing
    ``lines`` avoids a join on line id. If few orders are affected, only their lines are shuffled.
    """
    affected_order_ids = materialize(deltas.select("order_id").distinct())
    # Group by a copy of the join key so Spark can still split a skewed order's partition in the join.
    affected_lines = (
        union_all([lines, deltas])
        .withColumn("id", col("order_id"))
        .join(affected_order_ids, "order_id")
    )
    return materialize(
        affected_lines.groupBy("id").agg(
            checked_cast(money_sum(line_amount()), MONEY).alias("total")
        )
    )


def with_totals(orders: DataFrame, totals: DataFrame, flag_column: str) -> DataFrame:
    """Update ``total_amount`` from the given ``(id, total)`` rows, marking the updated orders in ``flag_column``."""
    return (
        orders.join(totals, "id", "left")
        .withColumns(
            {
                "total_amount": coalesce("total", "total_amount"),
                flag_column: col("total").isNotNull(),
            }
        )
        .drop("total")
    )
