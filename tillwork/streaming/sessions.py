"""Sessionize each customer's orders by inactivity gap."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lag, lit

from tillwork.functions.dates import truncate_to_day, truncate_to_month, time_bucket
from tillwork.plans.scratch import materialize
from tillwork.sources.feeds import entries
from tillwork.sources.layouts import partitioned_write
from tillwork.sources.warehouse import Release, Write, Writes
from tillwork.streaming.runner import LiveTables, filter_by_date_ranges

SESSIONS = "order_sessions"
SESSION_ORDERS = "session_orders"


def order_sessions(
    order_feed: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> LiveTables:
    """Maintain each customer's sessions, including open ones. Inactivity longer than ``gap`` starts a new session.

    A late-arriving order can merge two sessions, so each micro-batch recomputes the sessions its
    orders could affect. Only the month partitions in which those sessions start are overwritten.
    """
    orders = (
        entries(order_feed, "place")
        .select("customer_id", "order_id", "ordered_at")
        .dropna()
    )

    def process_batch(current: Release, batch: DataFrame) -> Writes:
        if SESSIONS in current.tables:
            sessions, months = _recompute_affected_sessions(
                current.read(SESSIONS), current.read(SESSION_ORDERS), batch, gap
            )
        else:
            sessions, months = sessionize(batch, gap), None
        return {
            SESSIONS: replace(partitioned_write(sessions, "month"), partitions=months),
            SESSION_ORDERS: Write(
                batch.withColumn("day", truncate_to_day("ordered_at")), append=True
            ),
        }

    return LiveTables(
        "order_sessions",
        orders,
        process_batch,
        lambda release: release.read(SESSIONS).drop("month"),
    )


def _recompute_affected_sessions(
    sessions: DataFrame, stored_orders: DataFrame, batch: DataFrame, gap: timedelta
) -> tuple[DataFrame, list]:
    """Recompute the sessions the batch affects. Return all sessions in the affected months, and those months."""
    session_start = col("first_ordered_at")
    session_end = col("last_ordered_at")
    batch_ranges = materialize(
        batch.groupBy("customer_id").agg(
            (F.min("ordered_at") - lit(gap)).alias("since"),
            (F.max("ordered_at") + lit(gap)).alias("until"),
        )
    )
    overlaps_batch = (session_end >= col("since")) & (session_start <= col("until"))
    flagged = sessions.join(batch_ranges, "customer_id", "left").withColumn(
        "reopened", overlaps_batch.eqNullSafe(True)
    )
    reopened = flagged.where("reopened")
    reopened_ranges = materialize(
        reopened.groupBy("customer_id").agg(
            F.min(session_start).alias("since"), F.max(session_end).alias("until")
        )
    )
    reopened_orders = (
        filter_by_date_ranges(
            stored_orders,
            reopened_ranges.select(truncate_to_day("since"), truncate_to_day("until")),
        )
        .join(reopened_ranges, "customer_id")
        .where(col("ordered_at").between(col("since"), col("until")))
    )
    recomputed = materialize(
        sessionize(batch.union(reopened_orders.select(batch.columns)), gap)
    )
    # Safe to collect: one row per calendar month, regardless of the number of sessions.
    months = [
        row.month
        for row in recomputed.select("month")
        .union(reopened.select("month"))
        .distinct()
        .collect()
    ]
    unchanged = flagged.where(col("month").isin(months) & ~col("reopened"))
    return recomputed.union(unchanged.select(recomputed.columns)), months


def sessionize(orders: DataFrame, gap: timedelta) -> DataFrame:
    """Group ``(customer_id, order_id, ordered_at)`` rows into sessions. Duplicate rows do not affect the result.

    Orders in the same time bucket of length ``gap`` always share a session. Only buckets are sorted,
    so each customer's window partition is bounded by the time range rather than the order count.
    """
    bucketed_orders = orders.withColumn("slot", time_bucket(col("ordered_at"), gap))
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    starts_session = col("first") - lag("last").over(customer_window) > lit(gap)
    bucket_sessions = (
        bucketed_orders.groupBy("customer_id", "slot")
        .agg(F.min("ordered_at").alias("first"), F.max("ordered_at").alias("last"))
        .withColumn("starts_session", starts_session)
        .select(
            "customer_id",
            "slot",
            count_if("starts_session").over(customer_window).alias("session"),
        )
    )
    return (
        bucketed_orders.join(bucket_sessions, ["customer_id", "slot"])
        .groupBy("customer_id", "session")
        .agg(
            F.min("ordered_at").alias("first_ordered_at"),
            F.max("ordered_at").alias("last_ordered_at"),
            count_distinct("order_id").alias("order_count"),
        )
        .drop("session")
        .withColumn("month", truncate_to_month("first_ordered_at"))
    )
