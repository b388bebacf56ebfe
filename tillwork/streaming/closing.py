"""Finalized hourly sales, with corrections for late-arriving order lines.

The watermark trails the latest event time seen. Spark's built-in watermark silently drops late lines and only takes
effect in the next batch, so this module tracks its own and publishes it with the open hours.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillwork.functions.amounts import line_totals, rollup_totals, unit_sum
from tillwork.functions.dates import timestamp_literal, truncate_to_day, time_bucket
from tillwork.operators.maintenance.orders import fill_missing_prices
from tillwork.plans.joins import union_all
from tillwork.plans.scratch import materialize
from tillwork.sources.feeds import entries
from tillwork.sources.shop import Shop
from tillwork.sources.warehouse import Release, Write, Writes
from tillwork.streaming.arrivals import unseen
from tillwork.streaming.runner import LiveTables, max_timestamp_literal

OPEN_HOURS = "open_sales_hours"
CLOSED_HOURS = "closed_sales_hours"
CORRECTIONS = "sales_corrections"
COUNTED_LINES = "counted_sales_lines"

_HOUR = timedelta(hours=1)


def close_hourly_sales(
    shop: Shop, line_feed: DataFrame, grace: timedelta = _HOUR
) -> LiveTables:
    """Aggregate lines, units and revenue per hour of ``logged_at``. Missing prices default to the catalogue price.

    An hour closes once a line is logged ``grace`` or more after its end. It then moves from the running state to an
    append-only table, which keeps the state to a few rows. Lines for that hour that first arrive in later batches
    are appended to the corrections table. The result sums all three tables, so it matches the batch computation.
    """
    if grace < timedelta():
        raise ValueError("grace may not be negative")
    sales_hour = timestamp_literal(date.min) + lit(_HOUR) * time_bucket(
        col("logged_at"), _HOUR
    )
    lines = (
        entries(line_feed, "place")
        .drop("op")
        .withColumns({"day": truncate_to_day("logged_at"), "sales_hour": sales_hour})
    )

    def update(release: Release, batch: DataFrame) -> Writes:
        counted_lines = release.read(
            COUNTED_LINES, default=batch.select("day", "seq").limit(0)
        )
        new_lines = materialize(
            fill_missing_prices(unseen(batch, counted_lines), shop).select(
                batch.columns
            )
        )
        previous_open_hours = release.read(
            OPEN_HOURS, default=_aggregate_by_hour(new_lines).limit(0)
        )
        closes_at = col("sales_hour") + lit(_HOUR + grace)
        is_late = (
            closes_at <= max_timestamp_literal(previous_open_hours, "last_logged_at")
        ).eqNullSafe(True)

        aggregates = [
            *_rollup_aggregates(),
            F.max("last_logged_at").alias("last_logged_at"),
        ]
        hourly_totals = materialize(
            previous_open_hours.union(_aggregate_by_hour(new_lines.where(~is_late)))
            .groupBy("sales_hour")
            .agg(*aggregates)
        )
        should_close = closes_at <= max_timestamp_literal(
            hourly_totals, "last_logged_at"
        )
        return {
            OPEN_HOURS: Write(hourly_totals.where(~should_close)),
            CLOSED_HOURS: Write(
                hourly_totals.where(should_close).drop("last_logged_at"), append=True
            ),
            CORRECTIONS: Write(new_lines.where(is_late).drop("day"), append=True),
            COUNTED_LINES: Write(
                new_lines.select("day", "seq").sortWithinPartitions("day", "seq"),
                append=True,
            ),
        }

    def read_result(release: Release) -> DataFrame:
        corrections = _aggregate_by_hour(release.read(CORRECTIONS)).withColumn(
            "corrections", col("line_count")
        )
        open_hours = release.read(OPEN_HOURS).withColumn("open", lit(True))
        is_closed = (count("open") == 0).alias("closed")
        correction_count = unit_sum("corrections")
        grouped_by_hour = union_all(
            [release.read(CLOSED_HOURS), corrections, open_hours]
        ).groupBy("sales_hour")
        return grouped_by_hour.agg(
            is_closed, *_rollup_aggregates(), correction_count.alias("correction_count")
        )

    return LiveTables("hourly_sales", lines, update, read_result)


def _aggregate_by_hour(lines: DataFrame) -> DataFrame:
    last_logged_at = F.max("logged_at").alias("last_logged_at")
    return lines.groupBy("sales_hour").agg(
        count("*").alias("line_count"), *line_totals(), last_logged_at
    )


def _rollup_aggregates() -> list[Column]:
    return [unit_sum("line_count").alias("line_count"), *rollup_totals()]
