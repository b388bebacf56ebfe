"""Delete rows while preserving referential integrity."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillwork.functions.amounts import zero_if_null
from tillwork.operators.change import Change, build_rejects
from tillwork.operators.keys import find_existing_ids
from tillwork.operators.maintenance.totals import (
    negate_quantities,
    recompute_totals,
    with_totals,
)
from tillwork.operators.outcomes import DELETED, HAS_CHILDREN, NULL_KEY, UNKNOWN_ID
from tillwork.operators.row_versions import get_latest_versions, to_row_versions
from tillwork.plans.joins import union_all, with_match_flag
from tillwork.plans.parallel import run_concurrently
from tillwork.plans.scratch import materialize
from tillwork.schema import (
    DELETE_OP_BY_TABLE,
    DEPENDENCY_LEVELS,
    KEY_NAMES,
    MONEY,
    ORDER_LINES,
    ORDERS,
    Table,
    get_incoming_foreign_keys,
    get_outgoing_foreign_keys,
)
from tillwork.sources.feeds import entries, feeds_by_table
from tillwork.sources.shop import Shop

# Maps each table to a single-column DataFrame of ids to delete. Duplicates and nulls are allowed.
DeleteRequests = Mapping[Table, DataFrame]


def delete_restrict(
    shop: Shop,
    customer_feed: DataFrame,
    catalog_feed: DataFrame,
    order_feed: DataFrame,
    line_feed: DataFrame,
) -> Change:
    """Apply the feeds' delete requests using :func:`delete_with_restrict`."""
    return apply_restricted_deletes(
        shop, feeds_by_table(customer_feed, catalog_feed, order_feed, line_feed)
    )


def delete_cascade(
    shop: Shop,
    customer_feed: DataFrame,
    catalog_feed: DataFrame,
    order_feed: DataFrame,
    line_feed: DataFrame,
) -> Change:
    """Apply the feeds' delete requests using :func:`delete_with_cascade`.

    Every request produces a tombstone, even if its id is unknown.
    """
    delete_entries = _get_delete_entries(
        feeds_by_table(customer_feed, catalog_feed, order_feed, line_feed)
    )
    return replace(
        delete_with_cascade(shop, _to_delete_requests(delete_entries)),
        versions=[_build_tombstones(delete_entries)],
    )


def apply_restricted_deletes(shop: Shop, feeds: Mapping[Table, DataFrame]) -> Change:
    """Apply the delete requests in each table's feed using :func:`delete_with_restrict`.

    Every request produces a tombstone unless child rows block it.
    """
    delete_entries = _get_delete_entries(feeds)
    change = delete_with_restrict(shop, _to_delete_requests(delete_entries))
    blocked = change.report.where(col("outcome") == HAS_CHILDREN)
    return replace(
        change,
        versions=[
            _build_tombstones(delete_entries).join(
                blocked, ["table_name", "id"], "left_anti"
            )
        ],
    )


def _get_delete_entries(feeds: Mapping[Table, DataFrame]) -> dict[Table, DataFrame]:
    return {
        table: entries(feed, DELETE_OP_BY_TABLE[table]) for table, feed in feeds.items()
    }


def _to_delete_requests(delete_entries: Mapping[Table, DataFrame]) -> DeleteRequests:
    return {table: df.select(KEY_NAMES[table]) for table, df in delete_entries.items()}


def _build_tombstones(delete_entries: Mapping[Table, DataFrame]) -> DataFrame:
    return get_latest_versions(
        union_all(to_row_versions(table, df) for table, df in delete_entries.items())
    )


def delete_with_restrict(shop: Shop, requests: DeleteRequests) -> Change:
    """Delete the requested rows that no foreign key references, and reject the other requests.

    All requests are evaluated before any deletion, so a child deleted in the same batch still blocks its parent.
    """

    def evaluate_requests(table: Table) -> DataFrame:
        outcomes = _look_up(shop, table, requests[table])
        child_refs = [
            shop[fk.child].select(col(fk.column).alias("id"))
            for fk in get_incoming_foreign_keys(table)
        ]
        if not child_refs:
            return materialize(
                outcomes.withColumn("child_count", lit(0).cast("bigint"))
            )
        is_blocked = (col("outcome") == DELETED) & col("count").isNotNull()
        return materialize(
            outcomes.join(
                union_all(child_refs).groupBy("id").count(), "id", "left"
            ).select(
                "id",
                zero_if_null(when(is_blocked, col("count"))).alias("child_count"),
                when(is_blocked, HAS_CHILDREN)
                .otherwise(col("outcome"))
                .alias("outcome"),
            )
        )

    decisions = run_concurrently(shop.spark, evaluate_requests, requests)
    report = union_all(_with_table_name(df, table) for table, df in decisions.items())
    return Change(
        report.select("table_name", "id", "child_count", "outcome"),
        replaced={
            table: shop[table].join(_get_deleted_ids(df), "id", "left_anti")
            for table, df in decisions.items()
        },
        refused=[
            build_rejects(df, table, "id", ["id", "child_count"])
            for table, df in decisions.items()
        ],
    )


def delete_with_cascade(shop: Shop, requests: DeleteRequests) -> Change:
    """Delete the requested rows and all their dependents, and recompute the totals of orders that lose lines.

    The report has one row per affected row, whose ``effect`` is ``requested``, ``cascaded`` or ``retotalled``.
    """
    distinct_requests = materialize(
        union_all(
            _with_table_name(ids.toDF("id"), table) for table, ids in requests.items()
        ).distinct()
    )
    requested_ids, deleted_by_table = {
        table: distinct_requests.where(col("table_name") == table.name).select("id")
        for table in requests
    }, {}
    for level in DEPENDENCY_LEVELS:
        affected_tables = [
            table
            for table in level
            if table in requested_ids
            or _get_deleted_parent_ids(table, deleted_by_table)
        ]
        deleted_by_table |= run_concurrently(
            shop.spark,
            lambda table: _find_rows_to_delete(
                shop, table, requested_ids.get(table), deleted_by_table
            ),
            affected_tables,
        )

    replaced = {
        table: shop[table].join(df, "id", "left_anti")
        for table, df in deleted_by_table.items()
    }
    null_total = lit(None).cast(MONEY).alias("total_amount")
    effects = [
        _with_table_name(df.select("id", "effect", null_total), table)
        for table, df in deleted_by_table.items()
    ]
    if ORDER_LINES in deleted_by_table:
        totals = recompute_totals(
            shop.order_lines, negate_quantities(deleted_by_table[ORDER_LINES])
        )
        orders = with_totals(replaced.get(ORDERS, shop.orders), totals, "retotalled")
        replaced[ORDERS] = orders.drop("retotalled")
        recomputed_orders = orders.where("retotalled").select(
            "id", lit("retotalled").alias("effect"), "total_amount"
        )
        effects.append(_with_table_name(recomputed_orders, ORDERS))
    outcome = when(col("id").isNull(), NULL_KEY).otherwise(UNKNOWN_ID)
    deleted_ids = union_all(
        _with_table_name(df.select("id"), table)
        for table, df in deleted_by_table.items()
    )
    unmatched_requests = distinct_requests.join(
        deleted_ids, distinct_requests.columns, "left_anti"
    ).withColumn("outcome", outcome)
    return Change(
        union_all(effects),
        replaced=replaced,
        refused=[build_rejects(unmatched_requests, col("table_name"), "id", ["id"])],
    )


def _look_up(shop: Shop, table: Table, ids: DataFrame) -> DataFrame:
    """Return each distinct requested id with its ``outcome`` before checking for child rows."""
    key = KEY_NAMES[table]
    distinct_ids = ids.toDF(key).distinct()
    outcome = (
        when(col(key).isNull(), NULL_KEY)
        .when(col("stored"), DELETED)
        .otherwise(UNKNOWN_ID)
    )
    return (
        with_match_flag(
            distinct_ids, find_existing_ids(shop, table, distinct_ids), "stored"
        )
        .select(key, outcome)
        .toDF("id", "outcome")
    )


def _get_deleted_parent_ids(
    table: Table, deleted_by_table: Mapping[Table, DataFrame]
) -> dict[str, DataFrame]:
    """Map the table's foreign key columns to the ids of the parent rows being deleted."""
    return {
        fk.column: deleted_by_table[fk.parent].select("id")
        for fk in get_outgoing_foreign_keys(table)
        if fk.parent in deleted_by_table
    }


def _find_rows_to_delete(
    shop: Shop,
    table: Table,
    requested_ids: DataFrame | None,
    deleted_by_table: Mapping[Table, DataFrame],
) -> DataFrame:
    """Return the rows to delete, with ``effect`` marking each as ``requested`` or ``cascaded`` from a parent."""
    df = with_match_flag(
        shop[table],
        shop[table].select("id").limit(0) if requested_ids is None else requested_ids,
        "requested",
    )
    effect = when(col("requested"), "requested")
    for column, parent_ids in _get_deleted_parent_ids(table, deleted_by_table).items():
        df = with_match_flag(df, parent_ids.toDF(column), f"lost_{column}")
        effect = effect.when(col(f"lost_{column}"), "cascaded")
    required_columns = table.columns if table is ORDER_LINES else ["id"]
    return materialize(
        df.select(*required_columns, effect.alias("effect")).where(
            col("effect").isNotNull()
        )
    )


def _get_deleted_ids(decisions: DataFrame) -> DataFrame:
    return decisions.where(col("outcome") == DELETED).select("id")


def _with_table_name(df: DataFrame, table: Table) -> DataFrame:
    return df.select(lit(table.name).alias("table_name"), "*")
