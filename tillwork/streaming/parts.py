"""Live tables bucketed by id range, so that a micro-batch reads and rewrites only the buckets containing its keys.

Ranges are assigned modulo a fixed bucket count, which bounds the number of directories however sparse the ids are.
The layout of stored tables depends on both ``IDS_PER_RANGE`` and ``NUM_BUCKETS``.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, lit, pmod

from tillwork.plans.scratch import materialize
from tillwork.sources.layouts import partitioned_write
from tillwork.sources.versions import file_version
from tillwork.sources.warehouse import Release, Write, Writes

IDS_PER_RANGE = 1 << 16
NUM_BUCKETS = 4096

BUCKET_COLUMN = "part"


class Reach:
    """The buckets of a release's tables that contain a batch's ``key`` values."""

    def __init__(self, release: Release, batch: DataFrame, key: str):
        self.release = release
        self.keys = batch.select(key).distinct()
        self._key = key
        self._parts = [
            bucket
            for (bucket,) in batch.select(_bucket_for_key(key)).distinct().collect()
        ]

    def read(self, name: str, initial_rows: DataFrame) -> DataFrame:
        """Read the batch's buckets from a table, or return all ``initial_rows`` if the table does not exist yet."""
        if name not in self.release.tables:
            return initial_rows
        return self.release.read(name, partitions=self._parts).drop(BUCKET_COLUMN)

    def rewritten(self, name: str, rows: DataFrame) -> Write:
        """Build a write that overwrites the data returned by :meth:`read` with ``rows``."""
        return replace(
            self._divided(rows),
            partitions=self._parts if name in self.release.tables else None,
        )

    def appended(self, rows: DataFrame) -> Write:
        return replace(self._divided(rows), append=True)

    def _divided(self, rows: DataFrame) -> Write:
        return partitioned_write(
            rows.withColumn(BUCKET_COLUMN, _bucket_for_key(self._key)),
            BUCKET_COLUMN,
            self._key,
        )


class BucketedLookup:
    """A bucketed copy of the static lookup data a stream needs, written once per version of the source files."""

    def __init__(self, name: str, rows: DataFrame):
        self._name = f"{name}_{file_version(rows)}"
        self._rows = rows

    def named_by(self, buckets: Reach) -> DataFrame:
        """Return the lookup rows matching the batch's keys."""
        return materialize(
            buckets.read(self._name, self._rows).join(
                buckets.keys, buckets.keys.columns, "left_semi"
            )
        )

    def writes(self, buckets: Reach) -> Writes:
        return (
            {}
            if self._name in buckets.release.tables
            else {self._name: buckets.appended(self._rows)}
        )


def _bucket_for_key(key: str) -> Column:
    return pmod(call_function("div", col(key), lit(IDS_PER_RANGE)), lit(NUM_BUCKETS))
