"""Stream-stream join of order headers and order lines."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, explode, lit, sequence, when

from tillwork.functions.dates import truncate_to_day, time_bucket
from tillwork.plans.blocks import many_to_many_join
from tillwork.plans.joins import union_all
from tillwork.sources.feeds import entries
from tillwork.sources.warehouse import Release, Write, Writes
from tillwork.streaming.parts import Reach
from tillwork.streaming.runner import (
    LiveTables,
    filter_by_date_ranges,
    deduplicate_stream,
)

SEEN_ENTRIES = "order_entries"
MATCHED_LINES = "matched_order_lines"
UNMATCHED_ENTRIES = "unmatched_order_entries"

_HEADER_COLUMNS = ["header_seq", "order_id", "customer_id"]
_LINE_COLUMNS = ["line_seq", "order_id", "product_id", "quantity"]
_RESULT_COLUMNS = [
    "header_seq",
    "line_seq",
    "status",
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
]


def order_line_match(
    order_feed: DataFrame,
    line_feed: DataFrame,
    tolerance: timedelta = timedelta(minutes=10),
) -> LiveTables:
    """Join headers and lines of the same order logged at most ``tolerance`` apart, and report unmatched entries.

    Spark's stream-stream outer join requires a watermark and would drop late entries. Here matched pairs
    are append-only, and an entry is removed from the unmatched table however late its match arrives.
    """
    headers = (
        entries(order_feed, "place")
        .withColumnRenamed("seq", "header_seq")
        .select(*_HEADER_COLUMNS, "logged_at")
    )
    lines = (
        entries(line_feed, "place")
        .withColumnRenamed("seq", "line_seq")
        .select(*_LINE_COLUMNS, "logged_at")
    )
    combined_stream = deduplicate_stream(union_all([headers, lines])).withColumn(
        "day", truncate_to_day("logged_at")
    )

    def update(release: Release, batch: DataFrame) -> Writes:
        candidates, matches = batch, []
        if SEEN_ENTRIES in release.tables:
            date_ranges = batch.select(
                date_sub("day", tolerance.days + 1), date_add("day", tolerance.days + 1)
            )
            seen_entries = filter_by_date_ranges(
                release.read(SEEN_ENTRIES), date_ranges
            )
            candidates = seen_entries.union(batch)
            matches = [_join_headers_to_lines(seen_entries, batch, tolerance)]
        buckets = Reach(release, batch, "order_id")
        pending_entries = buckets.read(UNMATCHED_ENTRIES, batch.limit(0)).unionByName(
            batch
        )
        return {
            SEEN_ENTRIES: Write(batch, append=True),
            MATCHED_LINES: Write(
                union_all(
                    [*matches, _join_headers_to_lines(batch, candidates, tolerance)]
                ),
                append=True,
            ),
            UNMATCHED_ENTRIES: buckets.rewritten(
                UNMATCHED_ENTRIES,
                _find_unmatched_entries(pending_entries, candidates, tolerance),
            ),
        }

    def read_result(release: Release) -> DataFrame:
        status = when(col("header_seq").isNotNull(), "header_only").otherwise(
            "line_only"
        )
        return release.read(MATCHED_LINES).union(
            release.read(UNMATCHED_ENTRIES)
            .withColumn("status", status)
            .select(_RESULT_COLUMNS)
        )

    return LiveTables("order_line_match", combined_stream, update, read_result)


def _join_headers_to_lines(
    headers: DataFrame, lines: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Range-join each header to its order's lines, checking only the two time buckets its tolerance window overlaps."""
    interval = lit(tolerance)
    header_at = col("header_at")
    header_buckets = sequence(
        time_bucket(header_at - interval, 2 * tolerance),
        time_bucket(header_at + interval, 2 * tolerance),
    )
    bucketed_headers = (
        headers.where(col("header_seq").isNotNull())
        .select(*_HEADER_COLUMNS, col("logged_at").alias("header_at"))
        .withColumn("slot", explode(header_buckets))
    )
    line_bucket = time_bucket(col("logged_at"), 2 * tolerance).alias("slot")
    bucketed_lines = lines.where(col("line_seq").isNotNull()).select(
        *_LINE_COLUMNS, "logged_at", line_bucket
    )
    return (
        many_to_many_join(bucketed_lines, bucketed_headers, ["order_id", "slot"])
        .where(col("logged_at").between(header_at - interval, header_at + interval))
        .withColumn("status", lit("matched"))
        .select(_RESULT_COLUMNS)
    )


def _find_unmatched_entries(
    pending_entries: DataFrame, candidates: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Return the pending entries with no match in ``candidates``, without enumerating pairs.

    If any entry in a time bucket of width ``tolerance`` is in range, then so is the bucket's earliest or latest one.
    """
    logged_at = col("logged_at")
    is_line = col("line_seq").isNotNull()
    interval = lit(tolerance)
    bucket = time_bucket(logged_at, tolerance)
    match_ranges = (
        candidates.groupBy(
            col("order_id").alias("of_order"),
            (~is_line).alias("for_line"),
            bucket.alias("slot"),
        )
        .agg(
            (F.min(logged_at) - interval).alias("since"),
            (F.max(logged_at) + interval).alias("until"),
        )
        .withColumn("slot", explode(sequence(col("slot") - 1, col("slot") + 1)))
    )
    keys_match = (
        (col("order_id") == col("of_order"))
        & (is_line == col("for_line"))
        & (bucket == col("slot"))
    )
    return pending_entries.join(
        match_ranges,
        keys_match & logged_at.between(col("since"), col("until")),
        "left_anti",
    )
