"""Backlog splitting and deduplication for streams that close windows as event time advances."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from tillwork import files
from tillwork.schema import Table
from tillwork.sources.shop import read_table
from tillwork.sources.versions import file_version
from tillwork.streaming.runner import (
    filter_by_date_ranges,
    read_stream,
    build_stream_reader,
)


def read_feed_in_micro_batches(
    spark: SparkSession,
    data_dir: str,
    feed: Table,
    staging_dir: str,
    files_per_batch: int | None = None,
    steps: int = 4,
) -> DataFrame:
    """Stream a feed with ``files_per_batch`` files per micro-batch, or about ``1 / steps`` of the feed if unset.

    Spark cannot split a file across micro-batches. A feed with too few files is therefore copied to ``staging_dir`` in
    consecutive chunks, once per file version, and read from there. As with any feed, records may be redelivered.
    """
    if steps < 1:
        raise ValueError("steps must be positive")
    df = read_table(spark, data_dir, feed)
    n_files = len(df.inputFiles())
    if files_per_batch or n_files >= steps or not n_files:
        return read_stream(spark, data_dir, feed, files_per_batch or n_files // steps)
    marker_path = f"{staging_dir}/_{file_version(df)}"
    if not files.exists(spark, marker_path):
        files.create_text(
            spark,
            marker_path,
            str(_write_feed_chunks(df, staging_dir, -(-steps // n_files))),
        )
    reader = build_stream_reader(spark, feed, int(files.read_text(spark, marker_path)))
    return reader.parquet(f"{files.escape_glob(staging_dir)}/piece-*")


def unseen(batch: DataFrame, log: DataFrame) -> DataFrame:
    """Return distinct batch rows whose ``seq`` is not in the persisted log, reading only the batch's days.

    Both need a ``day`` column on which duplicates agree. Unlike ``dropDuplicates``, this keeps no streaming state.
    """
    return (
        batch.distinct()
        .join(
            filter_by_date_ranges(log, batch.select("day", "day")), "seq", "left_anti"
        )
        .select(batch.columns)
    )


def _write_feed_chunks(df: DataFrame, staging_dir: str, chunks_per_file: int) -> int:
    """Write the feed as chunks in arrival order and return the maximum file count of any chunk."""
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    max_files = 1
    file_metadata = df.select(
        unix_micros("_metadata.file_modification_time").alias("arrived"),
        file_path.alias("path"),
    )
    # Safe to collect: one row per file, and there are only a few files.
    for _, source_path, row_count in sorted(
        file_metadata.groupBy("arrived", "path").count().collect()
    ):
        chunk_size = -(-row_count // chunks_per_file)
        for offset in range(0, row_count, chunk_size):
            chunk_dir = f"{staging_dir}/piece-{uuid4().hex}"
            df.where(
                (file_path == source_path)
                & row_index.between(offset, offset + chunk_size - 1)
            ).write.parquet(chunk_dir)
            max_files = max(max_files, len(files.list_dir(df.sparkSession, chunk_dir)))
    return max_files
