"""Reorder alerts for products that stay low on stock.

The state holds each product's balance and low-stock periods. Each period that may still alert has an event-time timer,
which fires when the latest movement time across all products reaches it. Movements can arrive arbitrarily late, so a
product is recomputed from its earliest new movement onward. State is stored in tables rather than in Spark's keyed
state, which would drop late rows and send all movements of a product to one task.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    stack,
    struct,
    when,
)

from tillwork.functions.amounts import zero_if_null
from tillwork.functions.dates import TimestampLike, timestamp_literal, truncate_to_day
from tillwork.plans.scratch import materialize
from tillwork.plans.sequences import PreviousValue, Sequences, RunningTotal
from tillwork.schema import PRODUCTS, TIME
from tillwork.sources.shop import Shop
from tillwork.sources.warehouse import Release, Write, Writes
from tillwork.streaming.arrivals import unseen
from tillwork.streaming.parts import Reach
from tillwork.streaming.runner import LiveTables, max_timestamp_literal

ALERT_LOG = "reorder_alert_log"
LATE_MOVEMENTS = "late_movements"
REORDER_TIMERS = "reorder_timers"
LOW_STOCK_PERIODS = "low_stock_spells"
WATCHED_BALANCES = "watched_balances"
WATCHED_MOVEMENTS = "watched_movements"
REORDER_CLOCK = "reorder_clock"

RAISED = "raised"
RECOVERED = "recovered"
CORRECTED = "corrected"
WITHDRAWN = "withdrawn"

_PERIOD_KEY_COLUMNS = ["product_id", "low_since"]
_ALERT_VALUE_COLUMNS = ["alert_at", "stock_at_alert", "recovered_at"]


@dataclass(frozen=True)
class AlertRule:
    """Alert when stock stays at or below ``low_at`` units for ``wait``. Stored stock levels are as of ``start``."""

    start: TimestampLike
    low_at: int = 5
    wait: timedelta = timedelta(hours=72)

    @property
    def alert_at(self) -> Column:
        return (col("low_since") + lit(self.wait)).alias("alert_at")


def reorder_alerts(
    shop: Shop, stock_movements: DataFrame, rule: AlertRule
) -> LiveTables:
    """Raise one alert per low-stock period that lasts long enough, including for products with no movements.

    The log records an ``event`` when an alert is ``raised``, when its product has ``recovered``, and when late
    movements cause it to be ``corrected`` or ``withdrawn``. The result is each alert's latest event, unless withdrawn.
    Movement times before the rule's ``start`` are clamped to it, and movements with the same timestamp are summed.
    """
    movements = stock_movements.dropna(subset=["product_id", "moved_at", "delta"])
    movements = movements.withColumn(
        "time", greatest("moved_at", timestamp_literal(rule.start))
    ).withColumn("day", truncate_to_day("time"))
    initial_balances = shop.keyed(
        PRODUCTS, zero_if_null("stock").cast("bigint").alias("balance")
    )
    initial_periods = (
        initial_balances.where(col("balance") <= rule.low_at)
        .withColumns(
            {
                "low_since": timestamp_literal(rule.start),
                "recovered_at": lit(None).cast(TIME),
            }
        )
        .select(
            *_PERIOD_KEY_COLUMNS,
            rule.alert_at,
            col("balance").alias("stock_at_alert"),
            "recovered_at"
        )
    )

    def update(release: Release, batch: DataFrame) -> Writes:
        buckets = Reach(release, batch, "product_id")
        movement_log = release.read(WATCHED_MOVEMENTS, default=batch.limit(0))
        balances = buckets.read(WATCHED_BALANCES, initial_balances)
        periods = buckets.read(LOW_STOCK_PERIODS, initial_periods)
        new_movements = materialize(
            unseen(batch, movement_log)
            .join(balances, "product_id", "left_semi")
            .select(batch.columns)
        )
        previous_watermark = max_timestamp_literal(
            release.read(REORDER_CLOCK, default=new_movements.limit(0)), "moved_at"
        )
        watermark = greatest(
            previous_watermark, max_timestamp_literal(new_movements, "moved_at")
        )

        product_changes = materialize(
            new_movements.groupBy("product_id").agg(
                F.min("time").alias("since"), F.sum("delta").alias("added")
            )
        )
        already_recovered = (col("recovered_at") < col("since")).eqNullSafe(True)
        affected_periods = materialize(
            periods.join(product_changes, "product_id").where(~already_recovered)
        )
        recomputed_periods = materialize(
            _recompute_low_stock_periods(
                product_changes.join(balances, "product_id"),
                affected_periods,
                movement_log,
                new_movements,
                rule,
            )
        )

        timers = (
            release.read(REORDER_TIMERS, initial_periods)
            .join(affected_periods, _PERIOD_KEY_COLUMNS, "left_anti")
            .union(recomputed_periods.where(_lasts_until_alert()))
        )
        is_due = (col("alert_at") <= watermark).eqNullSafe(True)
        events = _build_alert_events(
            affected_periods.where(
                _lasts_until_alert() & (col("alert_at") <= previous_watermark)
            ),
            timers.where(is_due),
        )
        audit_columns = {"judged_until": watermark, "release": lit(release.number + 1)}
        updated_balances = balances.join(
            product_changes, "product_id", "left"
        ).withColumn("balance", col("balance") + zero_if_null("added"))
        return {
            ALERT_LOG: Write(events.withColumns(audit_columns), append=True),
            LATE_MOVEMENTS: Write(
                new_movements.where(col("time") <= previous_watermark).drop(
                    "time", "day"
                ),
                append=True,
            ),
            REORDER_TIMERS: Write(timers.where(~is_due)),
            LOW_STOCK_PERIODS: buckets.rewritten(
                LOW_STOCK_PERIODS,
                periods.join(affected_periods, _PERIOD_KEY_COLUMNS, "left_anti").union(
                    recomputed_periods
                ),
            ),
            WATCHED_BALANCES: buckets.rewritten(
                WATCHED_BALANCES, updated_balances.select(balances.columns)
            ),
            WATCHED_MOVEMENTS: Write(
                new_movements.sortWithinPartitions("day"), append=True
            ),
            REORDER_CLOCK: Write(
                shop.spark.range(1, numPartitions=1).select(watermark.alias("moved_at"))
            ),
        }

    def read_result(release: Release) -> DataFrame:
        latest_event = max_by(struct("event", *_ALERT_VALUE_COLUMNS), "release").alias(
            "last"
        )
        alerts = (
            release.read(ALERT_LOG)
            .groupBy(_PERIOD_KEY_COLUMNS)
            .agg(latest_event)
            .select(*_PERIOD_KEY_COLUMNS, "last.*")
        )
        return alerts.where(col("event") != WITHDRAWN).drop("event")

    return LiveTables("reorder_alerts", movements, update, read_result)


def _lasts_until_alert() -> Column:
    return col("recovered_at").isNull() | (col("recovered_at") > col("alert_at"))


def _recompute_low_stock_periods(
    product_changes: DataFrame,
    affected_periods: DataFrame,
    movement_log: DataFrame,
    new_movements: DataFrame,
    rule: AlertRule,
) -> DataFrame:
    """Return replacements for ``affected_periods``, which had not ended before a product's earliest new movement.

    Each product is replayed from its balance minus the movements logged from ``since`` onward. If stock was already
    low then, this opening balance is backdated to the start of the period, which preserves an earlier alert.
    """
    since = col("since")
    delta = col("delta").cast("bigint")
    known_stock_at_alert = when(col("alert_at") < since, col("stock_at_alert")).alias(
        "known"
    )
    ongoing_periods = affected_periods.where(col("low_since") < since).select(
        *_PERIOD_KEY_COLUMNS, known_stock_at_alert
    )
    replay_starts = materialize(
        product_changes.join(ongoing_periods, "product_id", "left").withColumn(
            "first", coalesce("low_since", since)
        )
    )
    (first_day,) = replay_starts.agg(F.min(truncate_to_day("since"))).first()
    replayed_movements = (
        movement_log.where(col("day") >= lit(first_day))
        .join(replay_starts, "product_id")
        .where(col("time") >= since)
    )
    deltas = (
        new_movements.select("product_id", "time", delta)
        .union(replay_starts.select("product_id", "first", "balance"))
        .union(
            replayed_movements.select(
                "product_id", stack(lit(2), "first", -delta, "time", delta)
            )
        )
        .groupBy("product_id", "time")
        .agg(F.sum("delta").alias("delta"))
    )
    periods = _find_low_stock_periods(materialize(deltas), rule).join(
        ongoing_periods, _PERIOD_KEY_COLUMNS, "left"
    )
    return periods.withColumn(
        "stock_at_alert", coalesce("known", "stock_at_alert")
    ).select(*_PERIOD_KEY_COLUMNS, *_ALERT_VALUE_COLUMNS)


def _find_low_stock_periods(deltas: DataFrame, rule: AlertRule) -> DataFrame:
    """Find low-stock periods in ``(product_id, time, delta)`` rows. A product's first delta is its opening balance."""
    time = col("time")
    is_low = col("balance") <= rule.low_at
    was_low = (col("number") > 1) & (col("balance") - col("delta") <= rule.low_at)
    return (
        Sequences.of(deltas, "product_id", "time")
        .scan(balance=RunningTotal(col("delta")), number=RunningTotal(lit(1)))
        .where(is_low | was_low)
        .scan(fell_at=PreviousValue(when(~was_low, time)))
        .rows.withColumn("low_since", when(was_low, col("fell_at")).otherwise(time))
        .withColumn("alert_at", rule.alert_at)
        .groupBy(*_PERIOD_KEY_COLUMNS, "alert_at")
        .agg(
            max_by("balance", when(time <= col("alert_at"), time)).alias(
                "stock_at_alert"
            ),
            F.min(when(~is_low, time)).alias("recovered_at"),
        )
    )


def _build_alert_events(raised_alerts: DataFrame, due_alerts: DataFrame) -> DataFrame:
    """Diff ``raised_alerts`` against ``due_alerts`` and return the change events to append to the alert log."""
    old, new = col("old"), col("new")
    is_recovery_only = (old["stock_at_alert"] == new["stock_at_alert"]) & old[
        "recovered_at"
    ].isNull()
    event = (
        when(old.isNull(), RAISED)
        .when(new.isNull(), WITHDRAWN)
        .when(is_recovery_only, RECOVERED)
        .otherwise(CORRECTED)
    )
    return (
        raised_alerts.select(
            *_PERIOD_KEY_COLUMNS, struct(_ALERT_VALUE_COLUMNS).alias("old")
        )
        .join(
            due_alerts.select(
                *_PERIOD_KEY_COLUMNS, struct(_ALERT_VALUE_COLUMNS).alias("new")
            ),
            _PERIOD_KEY_COLUMNS,
            "full",
        )
        .where(~old.eqNullSafe(new))
        .select(
            *_PERIOD_KEY_COLUMNS,
            *(coalesce(new, old)[name].alias(name) for name in _ALERT_VALUE_COLUMNS),
            event.alias("event")
        )
    )
