"""Parquet file layouts that enable partition pruning and data skipping."""

from pyspark.sql import DataFrame

from tillwork.functions.dates import truncate_to_month
from tillwork.sources.warehouse import StoredTable, Warehouse, Write

# For denormalized tables, which repeat parent columns on every row.
ZSTD_OPTIONS = {"compression": "zstd"}


def partitioned_write(
    rows: DataFrame, partition_by: str, sorted_by: str | None = None
) -> Write:
    """Build a partitioned write. Rebalancing gives large partitions multiple writers and small ones a single file."""
    rebalanced_df = rows.hint("rebalance", partition_by)
    output_df = (
        rebalanced_df.sortWithinPartitions(partition_by, sorted_by)
        if sorted_by
        else rebalanced_df
    )
    return Write(output_df, partition_by=partition_by, sorted_by=sorted_by)


def partitioned_write_without_shuffle(
    rows: DataFrame, partition_by: str, sorted_by: str
) -> Write:
    """Build a write like :func:`partitioned_write`, but without the shuffle.

    Intended for wide, evenly distributed rows. Produces one file per task and partition value.
    """
    output_df = rows.sortWithinPartitions(partition_by, sorted_by)
    return Write(
        output_df, partition_by=partition_by, sorted_by=sorted_by, options=ZSTD_OPTIONS
    )


def by_month(rows: DataFrame, sorted_by: str | None = None) -> Write:
    """Build a write partitioned by ``order_month``, derived from ``ordered_at``."""
    return partitioned_write(
        rows.withColumn("order_month", truncate_to_month("ordered_at")),
        "order_month",
        sorted_by,
    )


def range_partitioned_write(rows: DataFrame, column: str) -> Write:
    """Build a write range-partitioned by ``column``. The id breaks ties, so a hot key can span files.

    Row-group min/max statistics let lookups skip most data. String columns, which are queried by point lookup,
    also get small pages and a Bloom filter that skips the remaining row group when the value is absent.
    """
    sort_cols = list(dict.fromkeys([column, "id"]))
    lookup_options = {
        "parquet.page.row.count.limit": "256",
        "parquet.bloom.filter.adaptive.enabled": "true",
        f"parquet.bloom.filter.enabled#{column}": "true",
    }
    options = lookup_options if dict(rows.dtypes)[column] == "string" else {}
    return Write(
        rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
        sorted_by=column,
        options=options,
    )


def like(stored_table: StoredTable | None, rows: DataFrame) -> Write:
    """Build a write that matches the table's existing layout, so updates do not degrade read performance."""
    if stored_table is None:
        return Write(rows)
    if stored_table.partition_by == "order_month":
        return by_month(rows, stored_table.sorted_by)
    if stored_table.partition_by:
        return partitioned_write(
            rows, stored_table.partition_by, stored_table.sorted_by
        )
    return (
        range_partitioned_write(rows, stored_table.sorted_by)
        if stored_table.sorted_by
        else Write(rows)
    )


def compact(warehouse: Warehouse, name: str) -> None:
    """Compact the small files left by repeated appends, preserving the table's rows and layout."""
    release = warehouse.latest()
    warehouse.publish({name: like(release.tables[name], release.read(name))}, release)
