"""Erase the personal data (PII) of closed accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tillwork.operators.change import Change
from tillwork.operators.outcomes import BLANKED, KEPT, REMOVED
from tillwork.operators.row_versions import to_row_versions
from tillwork.plans.joins import union_all, with_match_flag
from tillwork.plans.scratch import materialize
from tillwork.schema import CUSTOMER_FEED, CUSTOMERS, Table
from tillwork.sources.feeds import entries, latest
from tillwork.sources.shop import Shop
from tillwork.sources.warehouse import Release, Write

ERASURE_RECEIPTS = "erasure_receipts"
PII_COLUMNS = ("first_name", "last_name", "email", "city", "registered_at")


def erase_customer_data(shop: Shop, customer_feed: DataFrame) -> Change:
    """Erase the :data:`PII_COLUMNS` of every account whose latest upsert or delete in the full feed is a delete.

    The customer row is deleted (``removed``), or has its PII set to null (``blanked``) if orders reference it.
    PII is also set to null in all of the account's feed entries, and the feed is published as ``customer_feed``.
    Each account gets an erasure receipt and a tombstone, so a late-arriving upsert cannot restore its data.
    The input and earlier releases are not modified and must be purged separately.
    """
    latest_entries = latest(
        entries(customer_feed, "upsert", "delete")
        .select("customer_id", "seq", "op")
        .dropna(),
        "customer_id",
    )
    customers_with_orders = shop.orders.select("customer_id").distinct()
    closed_accounts = materialize(
        with_match_flag(
            latest_entries.where(col("op") == "delete"),
            customers_with_orders,
            "has_orders",
        )
    )

    outcome = when(col("has_orders"), BLANKED).otherwise(REMOVED)
    customers = _erased(
        shop.keyed(CUSTOMERS, *PII_COLUMNS),
        closed_accounts.select("customer_id", outcome.alias("outcome")),
    )
    feed = _erased(
        customer_feed,
        closed_accounts.select("customer_id", lit(BLANKED).alias("outcome")),
    )
    report = _select_report_columns(customers, CUSTOMERS, "customer_id").union(
        _select_report_columns(feed, CUSTOMER_FEED, "seq").distinct()
    )
    remaining_customers = customers.where(col("outcome") != REMOVED).withColumnRenamed(
        "customer_id", "id"
    )
    return Change(
        report,
        replaced={CUSTOMERS: remaining_customers.select(CUSTOMERS.columns)},
        versions=[to_row_versions(CUSTOMERS, closed_accounts)],
        other_tables={
            CUSTOMER_FEED.name: Write(feed.select(customer_feed.columns)),
            ERASURE_RECEIPTS: Write(
                _build_receipts(report, closed_accounts), append=True
            ),
        },
        check=lambda release: _check_erased(release, closed_accounts),
    )


def _erased(rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    redacted_columns = {
        name: when(col("outcome").isNull(), col(name)) for name in PII_COLUMNS
    }
    return (
        rows.join(outcomes, "customer_id", "left")
        .withColumns(redacted_columns)
        .fillna(KEPT, ["outcome"])
    )


def _select_report_columns(rows: DataFrame, table: Table, key: str) -> DataFrame:
    id_columns = lit(table.name).alias("table_name"), col(key).alias("row_key")
    return rows.select(*id_columns, "customer_id", "outcome", *PII_COLUMNS)


def _build_receipts(report: DataFrame, closed_accounts: DataFrame) -> DataFrame:
    """Return ``(customer_id, closing_seq, stored_row, entries_blanked)`` for each closed account.

    ``stored_row`` is null if the account had no row in the customer table.
    """
    is_customer_row = col("table_name") == CUSTOMERS.name
    erasure_summary = (
        report.where(col("outcome") != KEPT)
        .groupBy("customer_id")
        .agg(
            F.max(when(is_customer_row, col("outcome"))).alias("stored_row"),
            count_if(~is_customer_row).alias("entries_blanked"),
        )
    )
    return closed_accounts.select("customer_id", col("seq").alias("closing_seq")).join(
        erasure_summary, "customer_id"
    )


def _check_erased(release: Release, closed_accounts: DataFrame) -> None:
    written_tables = [
        release.read(CUSTOMERS.name).withColumnRenamed("id", "customer_id"),
        release.read(CUSTOMER_FEED.name),
    ]
    pii_row_count = (
        union_all(written_tables)
        .dropna("all", subset=PII_COLUMNS)
        .join(closed_accounts, "customer_id", "left_semi")
        .count()
    )
    if pii_row_count:
        raise RuntimeError(
            f"{pii_row_count} written rows of closed accounts still hold personal data"
        )
