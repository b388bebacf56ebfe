"""Interval overlap join that avoids a Cartesian product per key.

Two intervals overlap if and only if one starts inside the other, so the join is a union of two point-in-interval
joins, with each overlap found by exactly one. Each interval is assigned to the few bins it spans, at a bin width
close to its length, and each start point probes one bin per width. The result is an equi-join with only a few
false candidates per start point, regardless of how many intervals there are or how much their lengths vary.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    struct,
    try_subtract,
    when,
)

from tillwork.functions.dates import timestamp_literal
from tillwork.plans.parallel import run_concurrently
from tillwork.plans.scratch import materialize

# Names of an interval's start and end columns.
Period = tuple[str, str]

_ALWAYS, _NEVER = -(1 << 63), (1 << 63) - 1
# A bin is 2 ** shift microseconds wide and holds intervals from 1/16 to 16 times that length.
_SHIFTS = range(4, 60, 8)
_WIDEST = 63
_MOST_BINS = 16


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_period: Period,
    right_period: Period,
) -> DataFrame:
    """Join rows with the same ``key`` and overlapping intervals, returning the columns of both sides.

    Intervals are half-open, ``[start, end)``, so adjacent ones do not overlap. A null bound means unbounded, and
    an interval with ``end <= start`` overlaps nothing. ``key`` must be the only column the two sides share.
    """
    sides = {"left": (left, left_period), "right": (right, right_period)}
    left_intervals, right_intervals = run_concurrently(
        left.sparkSession,
        lambda side: _to_interval_struct(*sides[side], key, side),
        sides,
    ).values()
    right_starts_later = col("right.start") > col("left.start")
    pairs = _join_on_start_in_interval(
        left_intervals, right_intervals, key
    ).unionByName(
        _join_on_start_in_interval(right_intervals, left_intervals, key).where(
            right_starts_later
        )
    )
    return pairs.select(key, "left.row.*", "right.row.*")


def _to_interval_struct(
    df: DataFrame, period: Period, key: str, side: str
) -> DataFrame:
    """Return ``key`` and a struct named ``side`` with the bounds in microseconds, the bin ``shift`` and the ``row``."""
    start, end = (
        coalesce(_to_microseconds(name), lit(sentinel))
        for name, sentinel in zip(period, (_ALWAYS, _NEVER))
    )
    length = try_subtract("end", "start")
    shift = coalesce(
        *(when(length <= _MOST_BINS << shift, shift) for shift in _SHIFTS), lit(_WIDEST)
    )
    intervals = df.select(
        key,
        start.alias("start"),
        end.alias("end"),
        struct(df.drop(key).columns).alias("row"),
    )
    non_empty_intervals = intervals.where(col("start") < col("end"))
    return materialize(
        non_empty_intervals.select(
            key, struct("start", "end", shift.alias("shift"), "row").alias(side)
        )
    )


def _join_on_start_in_interval(
    probes: DataFrame, intervals: DataFrame, key: str
) -> DataFrame:
    point = col(probes.columns[1])["start"]
    interval = col(intervals.columns[1])

    def get_bin(micros: Column) -> Column:
        return call_function("shiftright", micros, col("shift"))

    binned_intervals = intervals.withColumn("shift", interval["shift"])
    # There are only eight bin widths, so collect those in use and avoid probing the rest.
    shifts = [
        shift for (shift,) in binned_intervals.select("shift").distinct().collect()
    ] or [_WIDEST]
    binned_intervals = binned_intervals.withColumn(
        "bin",
        explode(sequence(get_bin(interval["start"]), get_bin(interval["end"] - 1))),
    )
    probe_shifts = when(point == _ALWAYS, lit([_WIDEST])).otherwise(lit(shifts))
    binned_probes = probes.withColumn("shift", explode(probe_shifts)).withColumn(
        "bin", get_bin(point)
    )
    return binned_probes.join(binned_intervals, [key, "shift", "bin"]).where(
        (interval["start"] <= point) & (point < interval["end"])
    )


def _to_microseconds(column: str) -> Column:
    return (
        (col(column) - timestamp_literal(date.min)).cast("decimal(19,6)") * 1_000_000
    ).cast("bigint")
