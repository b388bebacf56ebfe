"""Compact the small files that batch runs and micro-batches append to warehouse tables."""

from collections import Counter
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillwork.plans.joins import union_all
from tillwork.plans.parallel import run_concurrently
from tillwork.sources.layouts import partitioned_write, like
from tillwork.sources.versions import content_version
from tillwork.sources.warehouse import Release, Write, empty_dataframe

_SUMMARY_SCHEMA = (
    "table_name string, folders_before int, folders_after int, row_count bigint"
)


def compact_release(base: Release, max_pieces: int = 8) -> Release:
    """Rewrite each unpartitioned table, and each partition, that spans more than ``max_pieces`` directories.

    Rows, layout, catalog names and the record of applied steps are preserved. All rewrites go into one release,
    published only after the new data is read back and verified. Returns ``base`` if nothing needs compaction.
    """
    if max_pieces < 1:
        raise ValueError("max_pieces must be positive")
    writes = {
        name: write
        for name in base.tables
        if (write := _plan_table_compaction(base, name, max_pieces))
    }

    def verify_release(compacted: Release) -> None:
        def verify_table(name: str) -> None:
            old_df, new_df = (
                release.read(name, partitions=writes[name].partitions)
                for release in (base, compacted)
            )
            if content_version(old_df) != content_version(new_df):
                raise RuntimeError(f"the merged copy of {name} differs from its pieces")

        run_concurrently(base.warehouse.spark, verify_table, writes)

    return (
        base.warehouse.publish(writes, base, check=verify_release) if writes else base
    )


def summary(before: Release, after: Release) -> DataFrame:
    """Return ``(table_name, folders_before, folders_after, row_count)`` for every table."""
    empty_df = empty_dataframe(after.warehouse.spark, _SUMMARY_SCHEMA)

    def summarize_table(name: str) -> DataFrame:
        folder_counts = (
            lit(len(release.tables[name].folders)) for release in (before, after)
        )
        return (
            after.read(name)
            .select(lit(name), *folder_counts, F.count("*"))
            .toDF(*empty_df.columns)
        )

    return union_all([empty_df, *map(summarize_table, after.tables)])


def _plan_table_compaction(
    release: Release, name: str, max_pieces: int
) -> Write | None:
    metadata = release.tables[name]
    if metadata.partition_by is None:
        return (
            like(metadata, release.read(name))
            if len(metadata.folders) > max_pieces
            else None
        )
    folder_counts = Counter(folder.rpartition("=")[2] for folder in metadata.folders)
    fragmented_partitions = [
        partition for partition, count in folder_counts.items() if count > max_pieces
    ]
    if not fragmented_partitions:
        return None
    df = release.read(name, partitions=fragmented_partitions)
    return replace(
        partitioned_write(df, metadata.partition_by, metadata.sorted_by),
        partitions=fragmented_partitions,
    )
