"""Incremental maintenance of the materialized category sales report.

Three tables are published atomically:

* ``category_sales``: the report;
* ``product_sales``: per-product totals, so a product's sales can be reassigned when its category changes;
* ``line_edits``: the edits applied so far, used to look up the values a new edit replaces and to ignore
  stale or duplicate edits. This makes the result independent of how the feed is split into batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, struct, when

from tillwork.functions.amounts import zero_if_null, rollup_totals
from tillwork.operators.reports.sales import product_sales
from tillwork.plans.joins import union_all
from tillwork.plans.scratch import materialize
from tillwork.schema import CATEGORIES, ORDER_LINES, PRODUCTS
from tillwork.sources.feeds import entries, latest
from tillwork.sources.shop import Shop
from tillwork.sources.warehouse import Release, Write, Writes

REPORT_TABLE = "category_sales"
PRODUCT_SALES_TABLE = "product_sales"
LINE_EDITS_TABLE = "line_edits"

_SALE_COLUMNS = ["product_id", "quantity", "unit_price"]
_TOTAL_COLUMNS = ["units_sold", "revenue"]


def build_report(shop: Shop) -> Writes:
    """Build the initial report from the source tables."""
    products = materialize(
        shop.keyed(PRODUCTS, "category_id", lit(None).cast("bigint").alias("moved_seq"))
        .join(product_sales(shop.order_lines), "product_id", "left")
        .fillna(0, _TOTAL_COLUMNS)
    )
    empty_report = shop.keyed(CATEGORIES).withColumns(
        dict.fromkeys(_TOTAL_COLUMNS, lit(0))
    )
    return {
        PRODUCT_SALES_TABLE: Write(products),
        REPORT_TABLE: Write(_apply_deltas(empty_report, products, "category_id")),
    }


def refresh_report(
    release: Release, shop: Shop, line_feed: DataFrame, catalog_feed: DataFrame
) -> Writes:
    """Apply line upserts, line deletes and category changes. ``shop`` must be the one the report was built from."""
    edits = materialize(_get_new_line_edits(release, line_feed))
    first_edits = edits.where(col("replaces").isNull())
    replaced_lines = union_all(
        [
            edits.select("replaces.*"),
            shop.keyed(ORDER_LINES, *_SALE_COLUMNS).join(
                first_edits, "line_id", "left_semi"
            ),
        ]
    )
    product_deltas = product_sales(edits).union(
        _negate_totals(product_sales(replaced_lines))
    )

    valid_updates = entries(catalog_feed, "set_category").join(
        shop.keyed(CATEGORIES), "category_id", "left_semi"
    )
    category_updates = latest(
        valid_updates.select("product_id", "seq", col("category_id").alias("target")),
        "product_id",
    )
    is_newer = col("seq").isNotNull() & (
        col("moved_seq").isNull() | (col("seq") > col("moved_seq"))
    )
    previous_products = release.read(PRODUCT_SALES_TABLE).withColumn(
        "before", struct("category_id", *_TOTAL_COLUMNS)
    )
    products = materialize(
        _apply_deltas(previous_products, product_deltas, "product_id")
        .join(category_updates, "product_id", "left")
        .withColumn(
            "category_id", when(is_newer, col("target")).otherwise(col("category_id"))
        )
        .withColumn("moved_seq", greatest("seq", "moved_seq"))
        .drop("seq", "target")
    )

    changed_products = products.where(
        col("before") != struct("category_id", *_TOTAL_COLUMNS)
    )
    category_deltas = changed_products.select("category_id", *_TOTAL_COLUMNS).union(
        _negate_totals(changed_products.select("before.*"))
    )
    return {
        REPORT_TABLE: Write(
            _apply_deltas(release.read(REPORT_TABLE), category_deltas, "category_id")
        ),
        PRODUCT_SALES_TABLE: Write(products.drop("before")),
        LINE_EDITS_TABLE: Write(edits.drop("replaces"), append=True),
    }


def compare_reports(baseline: Release, current: Release) -> DataFrame:
    """Return each category's totals from two releases side by side."""
    old_report = baseline.read(REPORT_TABLE).withColumnsRenamed(
        {"units_sold": "old_units", "revenue": "old_revenue"}
    )
    return old_report.join(current.read(REPORT_TABLE), "category_id")


def _get_new_line_edits(release: Release, line_feed: DataFrame) -> DataFrame:
    """Return each line's latest edit if it is newer than the applied edit it ``replaces``. Deletes have null values."""
    value_columns = [
        when(col("op") == "upsert", col(column)).alias(column)
        for column in _SALE_COLUMNS
    ]
    incoming_edits = entries(line_feed, "upsert", "delete").where(
        col("line_id").isNotNull()
    )
    edits = latest(incoming_edits.select("line_id", "seq", *value_columns), "line_id")
    applied_edits = latest(
        release.read(LINE_EDITS_TABLE, default=edits.limit(0)), "line_id"
    )
    joined = edits.join(
        applied_edits.select(
            "line_id", struct("seq", *_SALE_COLUMNS).alias("replaces")
        ),
        "line_id",
        "left",
    )
    return joined.where(col("replaces").isNull() | (col("seq") > col("replaces.seq")))


def _negate_totals(totals: DataFrame) -> DataFrame:
    return totals.withColumns({name: -col(name) for name in _TOTAL_COLUMNS})


def _apply_deltas(totals: DataFrame, deltas: DataFrame, key: str) -> DataFrame:
    """Sum ``deltas`` by ``key`` and add them to the matching rows of ``totals``."""
    net_deltas = deltas.groupBy(key).agg(struct(*rollup_totals()).alias("difference"))
    updated_columns = {
        name: col(name) + zero_if_null(col("difference")[name])
        for name in _TOTAL_COLUMNS
    }
    return (
        totals.join(net_deltas, key, "left")
        .withColumns(updated_columns)
        .drop("difference")
    )
