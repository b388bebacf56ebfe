"""Live tables over order headers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, min_by, struct, when

from tillwork.functions.dates import truncate_to_month
from tillwork.operators.outcomes import (
    ACCEPTED,
    DUPLICATE_KEY,
    MISSING_PARENT,
    NULL_KEY,
)
from tillwork.operators.reports import orders as order_reports
from tillwork.plans.joins import union_all, with_match_flag
from tillwork.plans.scratch import materialize
from tillwork.schema import CUSTOMERS, ORDERS
from tillwork.sources.feeds import entries
from tillwork.sources.shop import Shop
from tillwork.sources.warehouse import Release, Write, Writes
from tillwork.streaming.parts import BucketedLookup, Reach
from tillwork.streaming.runner import LiveTables, deduplicate_stream

ACCEPTED_ORDERS = "accepted_orders"
QUARANTINED_ORDERS = "quarantined_orders"
MONTHLY_COUNTS = "live_monthly_order_counts"
ORDER_EVENTS = "order_events"


def order_intake(
    shop: Shop, order_feed: DataFrame, late_threshold: timedelta = timedelta(hours=1)
) -> LiveTables:
    """Accept or quarantine each new header once, flagging it ``late`` if its logging delay exceeds the threshold."""
    columns = ["seq", "order_id", "customer_id", "ordered_at", "payment_type"]
    is_late = (col("logged_at") - col("ordered_at") > lit(late_threshold)).eqNullSafe(
        True
    )
    headers = deduplicate_stream(
        entries(order_feed, "place").select(*columns, is_late.alias("late"))
    )
    order_lookup = BucketedLookup("order_ids", shop.keyed(ORDERS))
    customer_lookup = BucketedLookup("customer_ids", shop.keyed(CUSTOMERS))

    def update(release: Release, batch: DataFrame) -> Writes:
        order_buckets, customer_buckets = (
            Reach(release, batch, key) for key in ("order_id", "customer_id")
        )
        flagged_headers = with_match_flag(
            batch, order_lookup.named_by(order_buckets), "stored"
        )
        flagged_headers = with_match_flag(
            flagged_headers, customer_lookup.named_by(customer_buckets), "has_customer"
        )
        outcome = (
            when(col("order_id").isNull(), NULL_KEY)
            .when(col("stored"), DUPLICATE_KEY)
            .when(~col("has_customer"), MISSING_PARENT)
            .otherwise(ACCEPTED)
        )
        validated_headers = materialize(
            flagged_headers.select(*columns, outcome.alias("outcome"), "late")
        )
        return {
            ACCEPTED_ORDERS: Write(
                validated_headers.where(col("outcome") == ACCEPTED), append=True
            ),
            QUARANTINED_ORDERS: Write(
                validated_headers.where(col("outcome") != ACCEPTED), append=True
            ),
            **order_lookup.writes(order_buckets),
            **customer_lookup.writes(customer_buckets),
        }

    def read_result(release: Release) -> DataFrame:
        return release.read(ACCEPTED_ORDERS).union(release.read(QUARANTINED_ORDERS))

    return LiveTables("order_intake", headers, update, read_result)


def monthly_order_counts(shop: Shop, order_feed: DataFrame) -> LiveTables:
    """Count stored and newly placed orders per month, excluding deleted ones regardless of event arrival order.

    A stored order keeps its month; a new one uses the month of its lowest ``seq``. Each batch updates the
    report incrementally by adding its orders' new contributions and retracting their previous ones.
    """
    changes = entries(order_feed, "place", "delete").where(col("order_id").isNotNull())
    events = changes.select(
        "order_id",
        when(col("op") == "place", col("seq")).alias("placed_seq"),
        truncate_to_month("ordered_at").alias("placed_month"),
        (col("op") == "delete").alias("deleted"),
    )
    stored_month = struct(truncate_to_month("ordered_at").alias("order_month")).alias(
        "stored"
    )
    order_lookup = BucketedLookup("order_months", shop.keyed(ORDERS, stored_month))

    def aggregate_by_order(df: DataFrame) -> DataFrame:
        return df.groupBy("order_id").agg(
            F.min("placed_seq").alias("placed_seq"),
            min_by("placed_month", "placed_seq").alias("placed_month"),
            bool_or("deleted").alias("deleted"),
        )

    def build_count_deltas(
        order_states: DataFrame, state_column: str, sign: int
    ) -> DataFrame:
        stored = col("stored")
        state = col(state_column)
        exists = (
            stored.isNotNull() | state.placed_seq.isNotNull()
        ) & ~state.deleted.eqNullSafe(True)
        month = when(stored.isNotNull(), stored.order_month).otherwise(
            state.placed_month
        )
        return order_states.where(exists).select(
            month.alias("order_month"), lit(sign).alias("order_count")
        )

    def update(release: Release, batch: DataFrame) -> Writes:
        new_events = materialize(aggregate_by_order(batch))
        buckets = Reach(release, new_events, "order_id")
        previous_events = buckets.read(ORDER_EVENTS, new_events.limit(0)).join(
            new_events, "order_id", "left_semi"
        )
        order_states = materialize(
            aggregate_by_order(previous_events.union(new_events))
            .select("order_id", struct("*").alias("after"))
            .join(
                aggregate_by_order(previous_events).select(
                    "order_id", struct("*").alias("before")
                ),
                "order_id",
                "left",
            )
            .join(order_lookup.named_by(buckets), "order_id", "left")
        )
        report = release.read(
            MONTHLY_COUNTS, default=order_reports.monthly_order_counts(shop)
        )
        counts = (
            union_all(
                [
                    report,
                    build_count_deltas(order_states, "after", 1),
                    build_count_deltas(order_states, "before", -1),
                ]
            )
            .groupBy("order_month")
            .agg(F.sum("order_count").alias("order_count"))
        )
        return {
            MONTHLY_COUNTS: Write(counts.where(col("order_count") > 0)),
            ORDER_EVENTS: buckets.appended(new_events),
            **order_lookup.writes(buckets),
        }

    return LiveTables(
        "monthly_order_counts",
        events,
        update,
        lambda release: release.read(MONTHLY_COUNTS),
    )
