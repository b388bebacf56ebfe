"""From six input tables to a checked, laid-out warehouse with its four standard reports.

Creating, loading and reporting are one release each. A restart resumes at the first that is missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_format, lit

from tillwork.operators.change import (
    REJECTS_TABLE,
    to_json_record,
    log_rejects,
    build_rejects,
)
from tillwork.operators.loading.admission import validate_incoming
from tillwork.operators.reports.orders import (
    monthly_order_counts,
    top_customers_by_orders,
)
from tillwork.operators.reports.sales import best_selling_products, sales_by_category
from tillwork.plans.joins import union_all
from tillwork.plans.scratch import materialize
from tillwork.schema import ORDER_LINES, ORDERS, SHOP_TABLES, Table
from tillwork.sources.layouts import range_partitioned_write, by_month
from tillwork.sources.shop import Shop, load_shop_from_release
from tillwork.sources.versions import content_version
from tillwork.sources.warehouse import Release, Warehouse, Write, Writes

REPORTS = (
    best_selling_products,
    top_customers_by_orders,
    sales_by_category,
    monthly_order_counts,
)


def set_up(source: Shop, warehouse: Warehouse) -> Release:
    """Create the six tables, load the rows of ``source`` whose keys hold, and publish the reports.

    A warehouse that holds other shop tables, or was loaded from other rows, is refused.
    """
    found = warehouse.latest()
    empty = Shop.empty(warehouse.spark)
    if "create tables" not in found.marks and any(
        table.name in found.tables for table in SHOP_TABLES
    ):
        raise FileExistsError(f"{warehouse.root} already holds shop tables")
    if "load tables" in found.marks and not _was_loaded_from(
        source, warehouse.release(found.marks["load tables"])
    ):
        raise FileExistsError(f"{warehouse.root} was loaded from other input")
    warehouse.publish_once(
        "create tables",
        lambda _: {table.name: Write(empty[table]) for table in SHOP_TABLES},
    )
    warehouse.publish_once("load tables", lambda _: _build_load_writes(source))
    return warehouse.publish_once(
        "publish reports",
        lambda release: _build_report_writes(load_shop_from_release(release)),
    )


def _build_load_writes(source: Shop) -> Writes:
    incoming = {
        table: source[table].withColumn("well_typed", lit(True))
        for table in SHOP_TABLES
    }
    decided = validate_incoming(Shop.empty(source.spark), incoming)
    rejects = union_all(
        build_rejects(rows.refused, table, "id", table.columns)
        for table, rows in decided.items()
    )
    tables = {
        table.name: _build_table_write(table, rows.loaded.select(table.columns))
        for table, rows in decided.items()
    }
    return {**tables, **log_rejects(rejects, set_up.__name__)}


def _was_loaded_from(source: Shop, release: Release) -> bool:
    """Whether the loaded and the refused rows together are those of ``source``."""

    def records(shop: Shop) -> DataFrame:
        tables = (
            shop[table].select(lit(table.name), to_json_record(table.columns))
            for table in SHOP_TABLES
        )
        return union_all(rows.toDF("table_name", "record") for rows in tables)

    refused = (
        release.read(REJECTS_TABLE)
        .where(col("job") == set_up.__name__)
        .select("table_name", "record")
    )
    return content_version(records(source)) == content_version(
        records(load_shop_from_release(release)).union(refused)
    )


def _build_report_writes(shop: Shop) -> Writes:
    # The sales reports need only each product's units per price, so the lines are read once for both.
    sold = shop.order_lines.groupBy("product_id", "unit_price").agg(
        F.sum("quantity").alias("quantity")
    )
    condensed = shop.with_tables({ORDER_LINES: materialize(sold)})
    return {report.__name__: Write(report(condensed)) for report in REPORTS}


def _build_table_write(table: Table, rows: DataFrame) -> Write:
    """Orders are found by period, lines by their order, and everything else by id."""
    if table is ORDERS:
        return by_month(rows, "id")
    return range_partitioned_write(rows, "order_id" if table is ORDER_LINES else "id")


def summary(release: Release) -> DataFrame:
    """The written tables' sizes and the four written reports as ``(section, id, label, figure, revenue)``."""

    def section(name: str, table: str, **columns: Column | str) -> DataFrame:
        return (
            release.read(table)
            .select(lit(name), *columns.values())
            .toDF("section", *columns)
        )

    sold = {"figure": "units_sold", "revenue": "revenue"}
    month = date_format("order_month", "yyyy-MM")
    sections = [
        *(
            section("loaded", table.name, label=lit(table.name), figure=count("*"))
            for table in SHOP_TABLES
        ),
        section(
            "best_products",
            "best_selling_products",
            id="product_id",
            label="product_name",
            figure="units_sold",
        ),
        section(
            "top_customers",
            "top_customers_by_orders",
            id="customer_id",
            label="last_name",
            figure="order_count",
        ),
        section(
            "category_sales",
            "sales_by_category",
            id="category_id",
            label="category_name",
            **sold,
        ),
        section(
            "monthly_orders", "monthly_order_counts", label=month, figure="order_count"
        ),
    ]
    return union_all(sections).select("section", "id", "label", "figure", "revenue")
