"""Track the feed entries applied to each row, in one table shared by all jobs of a warehouse.

Feed entries can arrive late or more than once, and multiple jobs read the same feed. Each job therefore records
the entries it applies and skips those superseded by a recorded entry. Deletes are retained as tombstones, so a
late upsert does not restore a deleted row, and a replayed delete does not remove a recreated row.
"""

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillwork.plans.joins import union_all
from tillwork.schema import (
    DELETE_OP_BY_TABLE,
    PARTIAL_UPDATE_OPS,
    FEED_BY_TABLE,
    KEY_NAMES,
    UPSERT_OPS,
    Table,
)
from tillwork.sources.warehouse import Release, Write, Writes, empty_dataframe

ROW_VERSIONS = "row_versions"

_ROW_VERSIONS_SCHEMA = (
    "table_name string, id bigint, op string, seq bigint, applied boolean, job string"
)


def to_row_versions(
    table: Table, entries: DataFrame, applied: Column | bool = True
) -> DataFrame:
    """Convert entries for ``table`` to row versions. A version that was not ``applied`` affects only its own job."""
    return entries.where(col(KEY_NAMES[table]).isNotNull()).select(
        lit(table.name).alias("table_name"),
        col(KEY_NAMES[table]).alias("id"),
        "op",
        "seq",
        lit(applied).alias("applied"),
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Keep the highest ``seq`` per row and entry type, since it supersedes everything the earlier versions do."""
    return versions.groupBy(versions.drop("seq").columns).agg(F.max("seq").alias("seq"))


def build_version_writes(versions: Iterable[DataFrame], job: str) -> Writes:
    """Build the write that appends DataFrames from :func:`to_row_versions` to a warehouse's ``row_versions``."""
    job_versions = union_all(versions).select(
        "table_name", "id", "op", "seq", "applied", lit(job).alias("job")
    )
    return {ROW_VERSIONS: Write(job_versions, append=True, partition_by="table_name")}


def read_row_versions(release: Release, *tables: Table) -> DataFrame:
    """Read the row versions of ``tables`` as of ``release``."""
    return release.read(
        ROW_VERSIONS,
        empty_dataframe(release.warehouse.spark, _ROW_VERSIONS_SCHEMA),
        [table.name for table in tables],
    )


def drop_superseded_entries(
    entries: DataFrame, feed: Table, release: Release, job: str
) -> DataFrame:
    """Drop feed entries that are already recorded or would undo a later recorded entry.

    A full-row write or delete supersedes all earlier entries. A partial update supersedes only entries that
    set the same columns, so a late ``set_seller`` still applies after a ``set_price``.
    A ``place`` never overwrites a row and is superseded only by a delete; otherwise it is rejected as a duplicate.
    """
    tables = [table for table, source in FEED_BY_TABLE.items() if source is feed]
    if not tables or ROW_VERSIONS not in release.tables:
        return entries
    op = col("op")
    seq = col("seq")
    recorded = col("known")
    targets_table = {
        table: op.isin(
            *UPSERT_OPS[table],
            *PARTIAL_UPDATE_OPS.get(table, ()),
            DELETE_OP_BY_TABLE[table]
        )
        for table in tables
    }
    table_name = coalesce(*(when(targets_table[table], table.name) for table in tables))
    row_id = coalesce(
        *(when(targets_table[table], col(KEY_NAMES[table])) for table in tables)
    )
    recorded_is_full_row = ~recorded["op"].isin(*chain(*PARTIAL_UPDATE_OPS.values()))
    has_conflict = when(
        op == "place", recorded["op"].isin(*DELETE_OP_BY_TABLE.values())
    ).otherwise(
        recorded_is_full_row
        | (op == recorded["op"])
        | op.isin(*chain(*UPSERT_OPS.values()))
    )
    is_superseded = (seq == recorded["seq"]) | ((seq < recorded["seq"]) & has_conflict)
    versions = read_row_versions(release, *tables).where(
        col("applied") | (col("job") == job)
    )
    same_row = [table_name == recorded["table_name"], row_id == recorded["id"]]
    return entries.join(
        versions.select(struct("*").alias("known")),
        [*same_row, is_superseded],
        "left_anti",
    )
