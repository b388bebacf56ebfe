"""The result type of change operators, and the job runner that publishes it exactly once."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from tillwork import files
from tillwork.operators import row_versions
from tillwork.operators.outcomes import REJECTION_REASONS
from tillwork.plans.joins import union_all
from tillwork.schema import Table
from tillwork.sources import layouts
from tillwork.sources.shop import Shop, read_table, load_shop_from_release
from tillwork.sources.versions import content_version
from tillwork.sources.warehouse import ReleaseCheck, Release, Warehouse, Write, Writes

log = logging.getLogger(__name__)

REJECTS_TABLE = "rejects"

_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Change:
    """The changes that one batch makes to a shop. Nothing is committed until a job publishes them.

    ``report`` holds the outcome of each row. ``refused`` holds rejected rows from :func:`build_rejects`.
    ``versions`` holds the feed entries applied to rows, as built by :func:`row_versions.to_row_versions`.
    ``consumed`` pairs a feed with the ``seq`` of its additive entries, which the job must apply only once.
    ``waiting`` holds the entries to retry with the next batch, for single-feed operators.
    ``other_tables`` are published along with the shop's tables, provided that ``check`` passes on all written tables.
    """

    report: DataFrame
    replaced: Mapping[Table, DataFrame] = field(default_factory=dict)
    appended: Mapping[Table, DataFrame] = field(default_factory=dict)
    refused: Sequence[DataFrame] = ()
    versions: Sequence[DataFrame] = ()
    consumed: Sequence[tuple[Table, DataFrame]] = ()
    waiting: DataFrame | None = None
    other_tables: Writes = field(default_factory=dict)
    check: ReleaseCheck | None = None

    @property
    def rejects(self) -> DataFrame | None:
        """All rejected rows as ``(table_name, id, reason, record)``, or ``None`` if ``refused`` is empty."""
        return union_all(self.refused) if self.refused else None

    def applied_to(self, shop: Shop) -> Shop:
        """Return the shop with this change applied."""
        return shop.with_tables(self.replaced).with_rows(self.appended)


def to_json_record(columns: Sequence[str]) -> Column:
    return to_json(struct(*columns), _LOSSLESS_JSON_OPTIONS)


def build_rejects(
    outcomes_df: DataFrame,
    table: Table | Column,
    key: str,
    record_columns: Sequence[str],
) -> DataFrame:
    """Return the rows whose ``outcome`` is a rejection reason, with ``record_columns`` serialized as JSON.

    ``table`` is the target table, or a column that holds its name.
    """
    return outcomes_df.where(col("outcome").isin(*REJECTION_REASONS)).select(
        lit(table.name if isinstance(table, Table) else table).alias("table_name"),
        col(key).alias("id"),
        col("outcome").alias("reason"),
        to_json_record(record_columns).alias("record"),
    )


def log_rejects(rejects: DataFrame, job_name: str) -> Writes:
    """Build the write that appends rejected rows to the warehouse's ``rejects`` table."""
    return {REJECTS_TABLE: Write(rejects.withColumn("job", lit(job_name)), append=True)}


def run_change(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    operator: Callable[..., Change],
    *feeds: Table,
    batch: str | None = None,
    versioned: bool = True,
    **settings: object,
) -> DataFrame:
    """Publish ``operator(shop, *feeds, **settings)`` to the warehouse in ``output_dir`` and return its report.

    Feeds are read from ``data_dir``. Tables are read from the warehouse if present, so jobs can be
    chained, and from ``data_dir`` otherwise. The idempotency key consists of the operator, its settings
    and the feed contents, or the ``batch`` name in place of the contents. An already published batch is
    not reapplied; its report is recomputed from the preceding release. If ``versioned``, entries that
    any job has applied or superseded are filtered out before the operator runs.
    """
    job_name = operator.__name__
    feed_dfs = {feed: read_table(spark, data_dir, feed) for feed in feeds}
    if batch is None and output_dir is not None:
        batch = content_version(*feed_dfs.values())
    idempotency_key = f"{job_name} {settings} {batch}"
    warehouse = Warehouse(spark, output_dir)
    latest = warehouse.latest()
    base = (
        warehouse.release(latest.marks[idempotency_key] - 1)
        if idempotency_key in latest.marks
        else latest
    )
    base = replace(base, source=latest.source or files.qualify_path(spark, data_dir))

    batches = [
        _get_pending_entries(df, feed, base, job_name) for feed, df in feed_dfs.items()
    ]
    if versioned:
        batches = [
            row_versions.drop_superseded_entries(df, feed, base, job_name)
            for feed, df in zip(feeds, batches)
        ]
    shop = load_shop_from_release(base)
    change = operator(shop, *batches, **settings)
    if idempotency_key in latest.marks:
        log.info(
            "skipped %r, which is in release %d",
            idempotency_key,
            latest.marks[idempotency_key],
        )
        latest.register()
    else:
        warehouse.publish(
            build_writes(change, shop, base, job_name),
            base,
            {idempotency_key: base.number + 1},
            change.check,
        )
    return change.report


def _get_pending_entries(
    df: DataFrame, feed: Table, base: Release, job_name: str
) -> DataFrame:
    """Drop the feed entries that the job has already consumed, and add those it deferred for retry."""
    columns = df.columns
    if _consumed_table_name(job_name, feed) in base.tables:
        df = df.join(
            base.read(_consumed_table_name(job_name, feed)), "seq", "left_anti"
        )
    if f"{job_name}_waiting" in base.tables:
        df = union_all([df, base.read(f"{job_name}_waiting")])
    return df.select(columns)


def _consumed_table_name(job_name: str, feed: Table) -> str:
    return f"{job_name}_consumed_{feed.name}_seq"


def build_writes(change: Change, shop: Shop, base: Release, job_name: str) -> Writes:
    """Build the writes for a change: append to warehouse tables that only gain rows, and write the rest in full."""
    updated_shop = change.applied_to(shop)
    writes = dict(change.other_tables)
    for table in (*change.replaced, *change.appended):
        stored_table = base.tables.get(table.name)
        append = stored_table is not None and table in change.appended
        # Cast appended rows to the table's schema, where the stock column may have been widened.
        df = (
            change.appended[table].to(updated_shop[table].schema)
            if append
            else updated_shop[table]
        )
        writes[table.name] = replace(
            layouts.like(stored_table, df.select(table.columns)), append=append
        )
    if change.refused:
        writes |= log_rejects(change.rejects, job_name)
    if change.versions:
        writes |= row_versions.build_version_writes(change.versions, job_name)
    for feed, entries in change.consumed:
        writes[_consumed_table_name(job_name, feed)] = Write(entries, append=True)
    if change.waiting is not None:
        writes[f"{job_name}_waiting"] = Write(change.waiting)
    return writes
