"""Read a feed as a stream and publish each micro-batch exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillwork import files
from tillwork.plans.scratch import materialize, scratch_scope
from tillwork.schema import TIME, Table
from tillwork.sources.shop import table_path
from tillwork.sources.warehouse import Release, Warehouse, Writes, empty_dataframe

# State is never evicted, so keep it on disk. Each setting applies only if the session has not set it.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, data_dir: str, feed: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a feed with its declared schema. ``<feed>.parquet`` may be a single file or a growing directory."""
    if not files.exists(spark, table_path(data_dir, feed)):
        raise FileNotFoundError(table_path(data_dir, feed))
    # The file stream source accepts a single file only through a glob pattern.
    pattern = f"{files.escape_glob(data_dir)}/{{{feed.name}.parquet}}"
    return build_stream_reader(spark, feed, files_per_batch).parquet(pattern)


def build_stream_reader(
    spark: SparkSession, feed: Table, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark would ignore a file that is a week older than the newest one it has seen.
    reader = spark.readStream.schema(feed.ddl).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def max_timestamp_literal(df: DataFrame, column: str) -> Column:
    """Return a column's maximum timestamp as a literal, which is null if the column has no values."""
    (max_timestamp,) = df.agg(F.max(column).cast("string")).first()
    return lit(max_timestamp).cast(TIME)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, however far apart its duplicates arrive.

    A row is new if its first and last occurrences are in the same micro-batch; ``current_timestamp`` is
    fixed per batch. Unlike ``dropDuplicates``, an aggregate combines duplicates before the shuffle, so a
    producer that keeps resending one record does not overload a single task.
    """
    timestamped = stream.withColumn("batch", current_timestamp())
    flagged = timestamped.groupBy(stream.columns).agg(
        (F.min("batch") == F.max("batch")).alias("is_new")
    )
    return flagged.where("is_new").drop("is_new")


def filter_by_date_ranges(
    log: DataFrame, date_ranges: DataFrame, date_column: str = "day"
) -> DataFrame:
    """Filter an append-only ``log`` on ``date_column`` to ``date_ranges``, given as inclusive start and end dates.

    Predicate pushdown skips the other Parquet files. This works for a date column, but not for ``timestamp_ntz``.
    """

    def build_predicate(ranges: list[tuple[date, date]]) -> Column:
        if len(ranges) > 1:
            return build_predicate(ranges[::2]) | build_predicate(ranges[1::2])
        return col(date_column).between(*ranges[0]) if ranges else lit(False)

    merged_ranges = []
    # Safe to collect: one row per calendar day, regardless of batch size.
    for start, end in sorted(
        date_ranges.toDF("first", "last")
        .dropna()
        .groupBy("first")
        .agg(F.max("last"))
        .collect()
    ):
        if merged_ranges and (start - merged_ranges[-1][1]).days <= 1:
            merged_ranges[-1] = merged_ranges[-1][0], max(end, merged_ranges[-1][1])
        else:
            merged_ranges.append((start, end))
    return log.where(build_predicate(merged_ranges))


@dataclass(frozen=True)
class LiveTables:
    """Tables maintained incrementally from a ``stream``.

    ``update`` turns the current release and a micro-batch into the next release's writes, and
    ``result`` reads the output from a release. Publishing is idempotent: a release records its batch id,
    so a batch that Spark replays after a restart is not applied again.
    """

    name: str
    stream: DataFrame
    update: Callable[[Release, DataFrame], Writes]
    result: Callable[[Release], DataFrame]

    def start(self, warehouse: Warehouse, **trigger_options: object) -> StreamingQuery:
        """Start the streaming query, passing ``trigger_options`` to Spark's ``trigger``."""

        def publish_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                # Materializing the batch runs its stateful operators exactly once and moves it to the main
                # session. The stream's own session disables adaptive execution, and with it skew handling.
                materialized_batch = materialize(batch, warehouse.spark)
                release = warehouse.latest()
                last_batch_id = release.marks.get(self.name, -1)
                if batch_id not in (last_batch_id, last_batch_id + 1):
                    raise RuntimeError(
                        f"the checkpoint is at batch {batch_id}, but the tables are at batch {last_batch_id}"
                    )
                if batch_id > last_batch_id:
                    warehouse.publish(
                        self.update(release, materialized_batch),
                        release,
                        {self.name: batch_id},
                    )

        writer = (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(publish_batch)
            .trigger(**trigger_options)
        )
        with _use_rocksdb_state_store(warehouse.spark):
            return writer.start(
                checkpointLocation=f"{warehouse.root}/_checkpoints/{self.name}"
            )

    def catch_up(self, warehouse: Warehouse) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the result."""
        self.start(warehouse, availableNow=True).awaitTermination()
        release = warehouse.latest()
        if self.name not in release.marks:
            empty_batch = empty_dataframe(warehouse.spark, self.stream.schema)
            release = warehouse.publish(
                self.update(release, empty_batch), release, {self.name: -1}
            )
        return self.result(release)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB defaults. A query copies the session config at startup and only needs them then."""
    missing_settings = {
        key: value
        for key, value in _STATE_STORE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)
