"""Skew-resistant running totals and previous/next values per key.

A window function sends all rows of a key to one task. To avoid this, the rows of a heavy key are first
range-partitioned into slices. The window then runs within each slice, and a one-row summary per slice
propagates values across slice boundaries. Keys that fit in one task use a regular window.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tillwork.functions.amounts import zero_if_null
from tillwork.plans.scratch import materialize
from tillwork.plans.skew import get_shuffle_partitions, split_by_heavy_keys

_SLICE_COLUMN = "_slice"
_UNSLICED = -1


class Scan(Protocol):
    """A window function that can be computed slice by slice."""

    def inside(self, row_window: WindowSpec) -> Column:
        """Compute the local result using only the rows of the current slice."""

    def summary(self, sort_key: Column) -> Column:
        """Aggregate a slice into the summary value that other slices need."""

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute the value carried into a slice from the summaries of the other slices."""

    def combined(self, local_result: Column, carry: Column) -> Column:
        """Combine the local result and the carried value into the result over the entire key."""


@dataclass(frozen=True)
class RunningTotal:
    """The cumulative sum of ``value`` up to and including the current row, treating nulls as zero."""

    value: Column

    def inside(self, row_window: WindowSpec) -> Column:
        return zero_if_null(
            F.sum(self.value).over(row_window.rowsBetween(Window.unboundedPreceding, 0))
        )

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combined(self, local_result: Column, carry: Column) -> Column:
        return local_result + zero_if_null(carry)


@dataclass(frozen=True)
class PreviousValue:
    """The last non-null ``value`` before the current row."""

    value: Column

    def inside(self, row_window: WindowSpec) -> Column:
        return self.carried(self.value, row_window)

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return last(summary, ignorenulls=True).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combined(self, local_result: Column, carry: Column) -> Column:
        return coalesce(local_result, carry)


@dataclass(frozen=True)
class NextValue:
    """The ``value`` of the following row. Only a key's first row may have a null value."""

    value: Column

    def inside(self, row_window: WindowSpec) -> Column:
        return self.carried(self.value, row_window)

    def summary(self, sort_key: Column) -> Column:
        return min_by(self.value, sort_key)

    def carried(self, summary: Column, summary_window: WindowSpec) -> Column:
        return lead(summary).over(summary_window)

    def combined(self, local_result: Column, carry: Column) -> Column:
        return coalesce(local_result, carry)


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by ``key`` (including null) and sorted ascending by ``order`` (nulls first).

    The ``order`` columns must uniquely identify a row within each key.
    """

    frame: DataFrame
    key: str
    order: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, key: str, *order: str) -> Sequences:
        """Detect heavy keys and slice only those."""
        regular_rows, heavy_rows = split_by_heavy_keys(df, key)
        if heavy_rows is None:
            return cls(df, key, order)
        sliced_rows = cls.sliced(heavy_rows, key, *order).frame
        return cls(
            regular_rows.withColumn(_SLICE_COLUMN, lit(_UNSLICED)).unionByName(
                sliced_rows
            ),
            key,
            order,
        )

    @classmethod
    def sliced(cls, df: DataFrame, key: str, *order: str) -> Sequences:
        """Slice all keys. Range boundaries are sampled, so the slices are materialized to stay stable across scans."""
        range_partitioned = df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), key, *order
        )
        return cls(
            materialize(
                range_partitioned.withColumn(_SLICE_COLUMN, spark_partition_id())
            ),
            key,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> Sequences:
        """Filter rows. Scans before and after the filter still share one shuffle."""
        return replace(self, frame=self.frame.where(condition))

    def join(self, lookup: DataFrame) -> Sequences:
        """Inner join a per-key ``lookup`` to add its columns, dropping null and unmatched keys."""
        joined = self.frame.join(lookup, self.key)
        # Repartition so a later scan does not reuse the join's partitioning, which puts a heavy key in one partition.
        return replace(
            self,
            frame=(
                joined.repartition(self.key, _SLICE_COLUMN)
                if _SLICE_COLUMN in joined.columns
                else joined
            ),
        )

    def scan(self, **scans: Scan) -> Sequences:
        """Add one column per scan."""
        if _SLICE_COLUMN not in self.frame.columns:
            key_window = Window.partitionBy(self.key).orderBy(*self.order)
            return replace(
                self,
                frame=self.frame.withColumns(
                    {name: s.inside(key_window) for name, s in scans.items()}
                ),
            )

        slice_window = Window.partitionBy(self.key, _SLICE_COLUMN).orderBy(*self.order)
        results = {
            name: s.combined(s.inside(slice_window), col("_carried")[name])
            for name, s in scans.items()
        }
        # Safe to broadcast: at most two rows per slice boundary, and fewer boundaries than shuffle partitions.
        carried_values = broadcast(
            self._carried(scans).toDF("_for_key", "_for_slice", "_carried")
        )
        same_slice = col(self.key).eqNullSafe(col("_for_key")) & (
            col(_SLICE_COLUMN) == col("_for_slice")
        )
        scanned = self.frame.join(carried_values, same_slice, "left").withColumns(
            results
        )
        return replace(self, frame=scanned.drop(*carried_values.columns))

    def _carried(self, scans: dict[str, Scan]) -> DataFrame:
        """Return one row of carried values per slice, for keys that span multiple slices."""
        sort_key = struct(*self.order)
        key_window = Window.partitionBy(self.key)
        carry_cols = [
            scan.carried(col(name), key_window.orderBy(_SLICE_COLUMN)).alias(name)
            for name, scan in scans.items()
        ]
        return (
            self.frame.where(col(_SLICE_COLUMN) != _UNSLICED)
            .groupBy(self.key, _SLICE_COLUMN)
            .agg(*(scan.summary(sort_key).alias(name) for name, scan in scans.items()))
            .select(
                self.key,
                _SLICE_COLUMN,
                struct(*carry_cols).alias("_carried"),
                count("*").over(key_window).alias("slices"),
            )
            .where(col("slices") > 1)
            .drop("slices")
        )


def scan_all(df: DataFrame, *order: str, **scans: Scan) -> DataFrame:
    """Apply ``scans`` to the entire DataFrame as a single ordered sequence."""
    return (
        Sequences.sliced(df.withColumn("_all", lit(0)), "_all", *order)
        .scan(**scans)
        .rows.drop("_all")
    )
