"""Incrementally update a database from the feed entries that write full rows.

A run is equivalent to applying its entries one by one, parent tables first and each table in ``seq`` order.
These entries never delete rows, so ordering reduces to two values per row: the last ``seq`` applied before the
run, and the first ``seq`` in the run that can insert it. Both are aggregates, so no sort is needed, and a hot
key does not overload a single task even if it accounts for a third of all entries.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tillwork.functions.dates import truncate_to_month
from tillwork.operators.change import Change, build_rejects, build_writes
from tillwork.operators.keys import find_existing_ids, with_orphan_flag
from tillwork.operators.loading.database import reopen_database
from tillwork.operators.maintenance.orders import fill_missing_prices
from tillwork.operators.maintenance.totals import (
    negate_quantities,
    recompute_totals,
    with_totals,
)
from tillwork.operators.outcomes import (
    DUPLICATE_KEY,
    INSERTED,
    MISSING_PARENT,
    NULL_KEY,
    STALE,
    UPDATED,
)
from tillwork.operators.row_versions import read_row_versions, to_row_versions
from tillwork.plans.joins import prepare_for_skew_join, union_all
from tillwork.plans.parallel import run_concurrently
from tillwork.plans.scratch import materialize, scratch_scope
from tillwork.schema import (
    CUSTOMERS,
    FEED_BY_TABLE,
    DEPENDENCY_LEVELS,
    KEY_NAMES,
    MONEY,
    ORDER_LINES,
    ORDERS,
    SHOP_TABLES,
    UPSERT_OPS,
    Table,
)
from tillwork.sources.feeds import entries
from tillwork.sources.shop import Shop, load_shop_from_release
from tillwork.sources.warehouse import Release, Write, empty_dataframe

JOURNAL_TABLE = "entry_journal"

_JOB_NAME = "advance_shop_database"
_JOURNAL_SCHEMA = (
    "table_name string, seq bigint, id bigint, run_month date, outcome string"
)
# Columns of the existing row that are needed when an entry overwrites it.
_LOOKUP_COLUMNS = {
    CUSTOMERS: ["registered_at"],
    ORDER_LINES: ["order_id", "quantity", "unit_price"],
}

FramesByTable = Mapping[Table, DataFrame]


@dataclass(frozen=True)
class _TableChanges:
    """A table's entries with their ``outcome``, the latest ``applied`` entry per id, and their effect on the table."""

    table: Table
    decided: DataFrame
    applied: DataFrame
    changes_rows: bool
    replaces_rows: bool

    @property
    def rows(self) -> DataFrame:
        return self.applied.withColumnRenamed(KEY_NAMES[self.table], "id").select(
            self.table.columns
        )

    def merged_into(self, target: DataFrame) -> DataFrame:
        updated_ids = self.applied.where(col("old").isNotNull()).select(
            col(KEY_NAMES[self.table]).alias("id")
        )
        return (
            target.join(updated_ids, "id", "left_anti")
            if self.replaces_rows
            else target
        ).unionByName(self.rows)


def journal(release: Release, months: list[date] | None = None) -> DataFrame:
    """Return ``(table_name, seq, id, run_month, outcome)`` for every processed entry."""
    return release.read(
        JOURNAL_TABLE, empty_dataframe(release.warehouse.spark, _JOURNAL_SCHEMA), months
    )


def get_pending_months(release: Release, feeds: FramesByTable) -> list[date]:
    """Return the first day of each month in which unprocessed entries were logged, oldest first."""
    pending = union_all(
        df.select("logged_at")
        for df in _get_unhandled_entries(feeds, journal(release)).values()
    )
    return sorted(
        month
        for (month,) in pending.select(truncate_to_month("logged_at"))
        .distinct()
        .collect()
    )


def run_month(
    spark: SparkSession, location: str, feeds: FramesByTable, month: date
) -> Release:
    """Reopen the database at ``location`` and apply the entries that were logged in ``month``, as one release.

    Entries processed by an earlier run are skipped, including rejected ones. If none remain, nothing is written.
    """
    month = month.replace(day=1)
    base = reopen_database(spark, location)
    shop = load_shop_from_release(base)
    month_feeds = {
        table: feed.where(truncate_to_month("logged_at") == month)
        for table, feed in feeds.items()
    }
    with scratch_scope():
        change = apply_entries(
            shop,
            _get_unhandled_entries(month_feeds, journal(base, [month])),
            read_row_versions(base, *SHOP_TABLES),
        )
        if change.report.isEmpty():
            return base
        journal_rows = change.report.select(
            "table_name", "seq", "id", lit(month).alias("run_month"), "outcome"
        )
        journal_writes = {
            JOURNAL_TABLE: Write(journal_rows, append=True, partition_by="run_month")
        }
        return base.warehouse.publish(
            {**build_writes(change, shop, base, _JOB_NAME), **journal_writes}, base
        )


def apply_entries(shop: Shop, feeds: FramesByTable, versions: DataFrame) -> Change:
    """Apply the upserts and placed orders in each table's feed, and report ``(table_name, seq, id, outcome)``.

    An entry is ``stale`` if ``versions`` shows that it or a later entry was already applied to its row. Customers
    keep their first non-null registration date, and a line without a price defaults to its product's price after
    this run. Totals are recomputed for new orders and for orders with an added, removed or updated line. Tables
    with no applied entries are omitted from the change, and tables with only inserts are appended to.
    """
    changes, updated_shop = {}, shop
    for level in DEPENDENCY_LEVELS:
        changes |= run_concurrently(
            shop.spark,
            lambda table: _apply_table_feed(
                updated_shop, table, feeds[table], versions
            ),
            level,
        )
        updated_shop = updated_shop.with_tables(
            {table: changes[table].merged_into(shop[table]) for table in level}
        )

    replaced = {
        table: updated_shop[table]
        for table, change in changes.items()
        if change.replaces_rows
    }
    if changes[ORDERS].changes_rows or changes[ORDER_LINES].changes_rows:
        totals = recompute_totals(
            shop.order_lines,
            _build_line_corrections(changes[ORDERS], changes[ORDER_LINES]),
        )
        replaced[ORDERS] = with_totals(updated_shop.orders, totals, "retotalled").drop(
            "retotalled"
        )
    outcomes = (
        change.decided.select(lit(table.name), "seq", KEY_NAMES[table], "outcome")
        for table, change in changes.items()
    )
    return Change(
        union_all(df.toDF("table_name", "seq", "id", "outcome") for df in outcomes),
        replaced=replaced,
        appended={
            table: change.rows
            for table, change in changes.items()
            if change.changes_rows and table not in replaced
        },
        refused=[
            build_rejects(
                change.decided, table, KEY_NAMES[table], _get_entry_columns(table)
            )
            for table, change in changes.items()
        ],
        versions=[
            to_row_versions(table, change.applied) for table, change in changes.items()
        ],
    )


def _get_unhandled_entries(
    feeds: FramesByTable, journal_rows: DataFrame
) -> FramesByTable:
    def filter_unprocessed(table: Table) -> DataFrame:
        processed = journal_rows.where(col("table_name") == table.name)
        return entries(feeds[table], *UPSERT_OPS[table]).join(
            processed, "seq", "left_anti"
        )

    return {table: filter_unprocessed(table) for table in feeds}


def _get_entry_columns(table: Table) -> list[str]:
    """Return the column names of a feed entry for ``table``."""
    return [
        "seq",
        "op",
        KEY_NAMES[table],
        *(name for name in table.columns if name in FEED_BY_TABLE[table].columns),
    ]


def _apply_table_feed(
    shop: Shop, table: Table, feed: DataFrame, versions: DataFrame
) -> _TableChanges:
    incoming = (
        entries(feed, *UPSERT_OPS[table]).select(_get_entry_columns(table)).distinct()
    )
    classified = _classify_entries(
        shop, table, materialize(with_orphan_flag(incoming, shop, table)), versions
    )
    applied = materialize(_get_latest_accepted_entries(shop, table, classified))
    applied_count, updated_count = applied.agg(count("*"), count("old")).first()
    return _TableChanges(
        table, classified, applied, applied_count > 0, updated_count > 0
    )


def _classify_entries(
    shop: Shop, table: Table, incoming: DataFrame, versions: DataFrame
) -> DataFrame:
    """Add each entry's ``outcome``, and the existing row as ``old`` if there is one."""
    key, seq = KEY_NAMES[table], col("seq")
    existing = find_existing_ids(
        shop, table, incoming, *_LOOKUP_COLUMNS.get(table, ())
    ).select(key, struct("*").alias("old"))
    applied_seqs = (
        versions.where((col("table_name") == table.name) & col("applied"))
        .select("id", "seq")
        .toDF(key, "seq")
    )
    history = union_all(
        [existing, applied_seqs.join(incoming.select(key).distinct(), key, "left_semi")]
    )
    prior_state = history.groupBy(key).agg(
        F.max("old").alias("old"), F.max(seq).alias("taken_seq")
    )
    enriched = materialize(
        incoming.join(prepare_for_skew_join(prior_state), key, "left"),
        replacing=incoming,
    )

    is_stale = (seq <= col("taken_seq")).eqNullSafe(True)
    insert_candidates = enriched.where(col("old").isNull() & ~is_stale & ~col("orphan"))
    first_inserts = insert_candidates.groupBy(key).agg(F.min(seq).alias("created_seq"))
    exists = col("old").isNotNull() | (seq > col("created_seq"))
    outcome = (
        when(col(key).isNull(), NULL_KEY)
        .when((col("op") == "place") & exists, DUPLICATE_KEY)
        .when(is_stale, STALE)
        .when(col("orphan"), MISSING_PARENT)
        .when(exists, UPDATED)
        .otherwise(INSERTED)
    )
    classified = enriched.join(
        prepare_for_skew_join(first_inserts), key, "left"
    ).select(*_get_entry_columns(table), "old", outcome.alias("outcome"))
    return materialize(classified, replacing=enriched)


def _filter_accepted(classified: DataFrame) -> DataFrame:
    return classified.where(col("outcome").isin(INSERTED, UPDATED))


def _get_latest_accepted_entries(
    shop: Shop, table: Table, classified: DataFrame
) -> DataFrame:
    """Return the latest accepted entry per id, with the column values to write to its row."""
    grouped = _filter_accepted(classified).groupBy(KEY_NAMES[table])
    latest = max_by(struct(classified.columns), "seq")
    if table is CUSTOMERS:
        registered_at = coalesce("old.registered_at", "registered_at")
        latest = latest.withField(
            "registered_at",
            min_by(registered_at, when(registered_at.isNotNull(), col("seq"))),
        )
    if table is ORDERS:
        latest = latest.withField("total_amount", lit(0).cast(MONEY))
    latest_entries = grouped.agg(latest.alias("last")).select("last.*")
    return (
        fill_missing_prices(latest_entries, shop)
        if table is ORDER_LINES
        else latest_entries
    )


def _build_line_corrections(orders: _TableChanges, lines: _TableChanges) -> DataFrame:
    """Return the new lines, reversals of the replaced ones, and empty lines for other orders whose totals need recomputing."""
    old_lines = lines.applied.where(col("old").isNotNull()).select("old.*")
    affected_order_ids = _filter_accepted(lines.decided).select("order_id")
    return union_all(
        [
            lines.rows,
            negate_quantities(old_lines),
            affected_order_ids,
            orders.applied.select("order_id"),
        ]
    )
