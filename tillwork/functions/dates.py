"""Date and time arithmetic in the shop's local time, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, lit, month, trunc, year

from tillwork.schema import TIME

TimestampLike = str | date


def timestamp_literal(value: TimestampLike) -> Column:
    """Convert an ISO string, date or naive datetime to a timestamp literal without a time zone."""
    return lit(datetime.fromisoformat(str(value)).isoformat()).cast(TIME)


def truncate_to_day(column: str) -> Column:
    return col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Return the first day of the month."""
    return trunc(truncate_to_day(column), "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def in_period(
    column: str, start: TimestampLike | None = None, end: TimestampLike | None = None
) -> Column:
    """Return whether ``column`` is in ``[start, end)``. Omitting a bound leaves that side unbounded."""
    condition = lit(True)
    if start is not None:
        condition &= col(column) >= timestamp_literal(start)
    if end is not None:
        condition &= col(column) < timestamp_literal(end)
    return condition


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``. ``width`` is truncated to whole seconds."""
    seconds = (timestamp - timestamp_literal(date.min)).cast("bigint")
    return floor(seconds / int(width.total_seconds()))
