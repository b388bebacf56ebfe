"""Test the output of jobs that modify tables, and their behavior when interrupted, rerun or chained."""

import json
import os
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support.compare import assert_rows, query, collect_rows
from tests.support.inputs import append_input_file, make_feed_row
from tests.support.small_shop import SMALL_SHOP
from tillwork import Warehouse, files, open_shop
from tillwork.cli import JOBS
from tillwork.operators.inventory import jobs as inventory
from tillwork.operators.maintenance import catalog, deletes, jobs, totals
from tillwork.operators.quality.checks import (
    check_foreign_keys,
    check_primary_keys,
    reconcile_order_totals,
)
from tillwork.schema import (
    CATEGORIES,
    CUSTOMERS,
    ORDER_FEED,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    SELLERS,
    SHOP_TABLES,
    STOCK_MOVEMENTS,
)

ALL_TABLES = "customers categories sellers products orders order_lines"
TABLES_WRITTEN = {
    "upsert_customers": "customers",
    "upsert_categories": "categories",
    "upsert_sellers": "sellers",
    "upsert_products": "products",
    "classify_products": "products",
    "assign_seller": "products",
    "reprice_products": "products",
    "adjust_stock": "products",
    "allocate_stock": "products",
    "apply_catalog_feed": "categories sellers products",
    "update_orders": "orders",
    "place_orders": "orders order_lines",
    "upsert_order_lines": "orders order_lines",
    "amend_orders": "orders order_lines",
    "checkout_with_stock": "customers products orders order_lines",
    "delete_restrict": ALL_TABLES,
    "delete_cascade": ALL_TABLES,
    "bulk_load": ALL_TABLES,
}


def read_rejects(spark, output_dir):
    return Warehouse(spark, output_dir).latest().read("rejects")


@pytest.mark.parametrize("name", TABLES_WRITTEN)
def test_batch_is_idempotent_and_preserves_key_constraints(
    spark, messy_dir, output_dir, name
):
    report = collect_rows(JOBS[name](spark, messy_dir, output_dir))
    assert collect_rows(JOBS[name](spark, messy_dir, output_dir)) == report

    release = Warehouse(spark, output_dir).latest()
    assert release.number == 1
    written_tables = {
        table.removeprefix("shop_")
        for table in release.tables
        if table.startswith("shop_")
    }
    assert written_tables == set(TABLES_WRITTEN[name].split())

    before = open_shop(spark, messy_dir)
    after = open_shop(spark, output_dir)
    widened_types = (
        {"stock": "bigint"} if name in ("adjust_stock", "checkout_with_stock") else {}
    )
    for table in SHOP_TABLES:
        assert after[table].dtypes == [
            (column, widened_types.get(column, dtype))
            for column, dtype in table.types.items()
        ]
    assert check_primary_keys(after).isEmpty()
    assert set(collect_rows(check_foreign_keys(after))) <= set(
        collect_rows(check_foreign_keys(before))
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("upsert_customers", CUSTOMERS),
        ("upsert_categories", CATEGORIES),
        ("upsert_sellers", SELLERS),
        ("upsert_products", PRODUCTS),
        ("classify_products", PRODUCTS),
        ("assign_seller", PRODUCTS),
        ("reprice_products", PRODUCTS),
        ("adjust_stock", PRODUCTS),
        ("update_orders", ORDERS),
        ("recompute_order_totals", ORDERS),
    ],
)
def test_written_table_matches_report(spark, messy_dir, output_dir, name, table):
    expected_by_id = {
        row.id: row.asDict() for row in open_shop(spark, messy_dir)[table].collect()
    }
    for row in JOBS[name](spark, messy_dir, output_dir).collect():
        if row.id in expected_by_id or row.outcome == "inserted":
            expected_by_id[row.id] = expected_by_id.get(row.id, {}) | row.asDict()
    expected_rows = [
        [row[column] for column in table.columns] for row in expected_by_id.values()
    ]
    assert sorted(map(list, open_shop(spark, output_dir)[table].collect())) == sorted(
        expected_rows
    )


@pytest.mark.parametrize(
    "name", ["upsert_order_lines", "amend_orders", "delete_cascade"]
)
def test_order_totals_stay_reconciled(spark, messy_dir, output_dir, name):
    jobs.recompute_order_totals(spark, messy_dir, output_dir)
    JOBS[name](spark, messy_dir, output_dir)
    after = open_shop(spark, output_dir)
    assert collect_rows(after.order_lines) != collect_rows(
        open_shop(spark, messy_dir).order_lines
    )
    assert reconcile_order_totals(after).isEmpty()


def test_new_order_total_excludes_existing_orphan_lines(spark, messy_dir, output_dir):
    jobs.place_orders(spark, messy_dir, output_dir)
    before = open_shop(spark, messy_dir)
    after = open_shop(spark, output_dir)
    inserted = after.with_tables(
        {
            table: after[table].exceptAll(before[table])
            for table in (ORDERS, ORDER_LINES)
        }
    )
    assert not before.order_lines.join(inserted.keyed(ORDERS), "order_id").isEmpty()
    assert reconcile_order_totals(inserted).isEmpty()


@pytest.mark.parametrize(
    ("name", "column"), [("delete_restrict", "outcome"), ("delete_cascade", "effect")]
)
def test_deleted_rows_match_report(spark, messy_dir, output_dir, name, column):
    def collect_ids(path):
        return {
            (table.name, *row)
            for table in SHOP_TABLES
            for row in collect_rows(open_shop(spark, path)[table], "id")
        }

    deleted_df = JOBS[name](spark, messy_dir, output_dir).where(
        col(column).isin("deleted", "requested", "cascaded")
    )
    assert collect_ids(messy_dir) - collect_ids(output_dir) == set(
        collect_rows(deleted_df, "table_name", "id")
    )
    assert {
        ("shop_orders", 9999, "unknown_id"),
        ("shop_sellers", None, "null_key"),
    } <= set(
        collect_rows(read_rejects(spark, output_dir), "table_name", "id", "reason")
    )


def test_every_order_and_line_event_is_inserted_or_rejected(
    spark, messy_dir, output_dir
):
    jobs.place_orders(spark, messy_dir, output_dir)
    before = open_shop(spark, messy_dir)
    after = open_shop(spark, output_dir)
    reject_counts = Counter(
        row.table_name for row in read_rejects(spark, output_dir).collect()
    )
    for table, feed in [(ORDERS, "order_feed"), (ORDER_LINES, "line_feed")]:
        [(event_count,)] = query(
            messy_dir, f"SELECT count(DISTINCT seq) FROM {feed} WHERE op = 'place'"
        )
        assert (
            0
            < after[table].count() - before[table].count()
            == event_count - reject_counts[table.name]
        )


def test_rejected_latest_event_does_not_fall_back_to_earlier_event(
    spark, inputs, output_dir
):
    feed = [
        make_feed_row(1, "set_category", product_id=1, category_id=2),
        make_feed_row(2, "set_category", product_id=1, category_id=99),
        *[make_feed_row(3, "set_category", category_id=2)] * 2,
        make_feed_row(4, "set_category", category_id=3),
    ]
    report = jobs.classify_products(
        spark, inputs(**SMALL_SHOP, catalog_feed=feed), output_dir
    )
    assert_rows(
        report.where("outcome != 'kept'"),
        [(1, 1, 1, "missing_parent"), (None, None, None, "null_key")],
    )
    reasons = {
        json.loads(row.record)["seq"]: row.reason
        for row in read_rejects(spark, output_dir).collect()
    }
    assert reasons == {2: "missing_parent", 3: "null_key", 4: "null_key"}


def test_catalog_events_apply_in_sequence_order(spark, inputs, output_dir):
    feed = [
        make_feed_row(1, "set_price", product_id=6, price=1),
        make_feed_row(
            2,
            "upsert_product",
            product_id=6,
            name="Top",
            price=20,
            stock=1,
            category_id=5,
            seller_id=1,
        ),
        make_feed_row(3, "set_price", product_id=6),
        make_feed_row(4, "set_seller", product_id=6, seller_id=99),
        make_feed_row(5, "delete_product", product_id=1),
        make_feed_row(6, "delete_category", category_id=3),
        make_feed_row(7, "delete_product", product_id=5),
        make_feed_row(8, "set_price", product_id=5, price=1),
        make_feed_row(9, "delete_category", category_id=5),
        make_feed_row(10, "upsert_category", category_id=5, name="Spor"),
    ]
    report = jobs.apply_catalog_feed(
        spark, inputs(**SMALL_SHOP, catalog_feed=feed[::-1]), output_dir
    )
    assert_rows(report.where("id > 4"), [(6, "Top", None, 1, 5, 1, "Spor", "Satıcı A")])
    assert collect_rows(open_shop(spark, output_dir).categories, "id") == [
        (1,),
        (2,),
        (4,),
        (5,),
    ]
    assert collect_rows(
        read_rejects(spark, output_dir), "table_name", "id", "reason"
    ) == [
        ("shop_categories", 5, "has_children"),
        ("shop_products", 1, "has_children"),
        ("shop_products", 5, "unknown_id"),
        ("shop_products", 6, "missing_parent"),
        ("shop_products", 6, "unknown_id"),
    ]


def test_line_reassigned_from_cancelled_order_is_not_deleted(spark, inputs, output_dir):
    data_dir = inputs(
        **SMALL_SHOP,
        order_feed=[make_feed_row(1, "delete", order_id=1)],
        line_feed=[
            make_feed_row(1, "upsert", line_id=2, order_id=5, product_id=2, quantity=3)
        ],
    )
    jobs.amend_orders(spark, data_dir, output_dir)
    shop = open_shop(spark, output_dir)
    assert_rows(shop.order_lines.where("id < 3"), [(2, 5, 2, 3, 50)])
    assert collect_rows(shop.orders, "id", "total_amount") == [
        (2, 240),
        (3, 141),
        (4, 499),
        (5, 150),
    ]


def test_customer_merge_reassigns_orders_and_keeps_earliest_registration(
    spark, inputs, output_dir
):
    # Synthetic customers: 1 and 2 are duplicates, 3 has the same email but another first name, 4 and 5 have no first name.
    customers = [
        (1, "Ayşe", "Işık", "ev@example.com", "Çorum", "2024-05-01"),
        (2, " AYSE", "isik", "EV@example.com ", None, "2023-01-01"),
        (3, "Deniz", "Işık", "ev@example.com"),
        *[(customer_id, None, "Işık", "ev@example.com") for customer_id in (4, 5)],
    ]
    data_dir = inputs(
        shop_customers=customers, shop_orders=[(1, 2), (2, 2), (3, 3), (4, None)]
    )
    assert_rows(
        jobs.merge_duplicate_customers(spark, data_dir, output_dir), [(2, 1, 2)]
    )
    assert jobs.merge_duplicate_customers(spark, data_dir, output_dir).isEmpty()
    shop = open_shop(spark, output_dir)
    assert collect_rows(shop.customers, "id") == [(1,), (3,), (4,), (5,)]
    assert_rows(
        shop.customers.where("id = 1"), [(*customers[0][:5], datetime(2023, 1, 1))]
    )
    assert collect_rows(shop.orders, "id", "customer_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, None),
    ]


def test_customer_merge_handles_large_groups_and_rejects_placeholder_emails(
    spark, inputs, output_dir
):
    # Synthetic customers.
    emails = (
        ["few@example.com"] * 21
        + ["many@example.com"] * 50_000
        + ["Yok@example.com"] * 2
    )
    data_dir = inputs(
        shop_customers=[
            (customer_id, "Ada", "Ak", email)
            for customer_id, email in enumerate(emails)
        ]
    )
    report = jobs.merge_duplicate_customers(spark, data_dir, output_dir)
    assert_rows(report.groupBy("merged_into").count(), [(0, 20), (21, 49_999)])
    assert collect_rows(read_rejects(spark, output_dir), "id", "reason") == [
        (50_022, "placeholder")
    ]


def test_interrupt_before_publish_leaves_warehouse_unchanged(
    spark, small_dir, output_dir, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "create_text", raise_interrupt)
        jobs.reprice_products(spark, small_dir, output_dir)
    assert not Warehouse(spark, output_dir).latest().tables

    def reprice_and_get_price(**options):
        jobs.reprice_products(spark, small_dir, output_dir, **options)
        return collect_rows(
            open_shop(spark, output_dir).products.where("id = 4"), "price"
        )

    assert reprice_and_get_price() == reprice_and_get_price() == [(Decimal("50.05"),)]
    assert reprice_and_get_price(batch="second") == [(Decimal("55.06"),)]


def test_redelivered_stock_movement_is_applied_once(spark, inputs, output_dir):
    first_movement = make_feed_row(1, product_id=1, delta=-4)
    data_dir = inputs(**SMALL_SHOP, stock_movements=[first_movement])
    inventory.adjust_stock(spark, data_dir, output_dir)
    append_input_file(
        data_dir,
        STOCK_MOVEMENTS,
        [first_movement, make_feed_row(2, product_id=1, delta=-1)],
    )
    assert_rows(
        inventory.adjust_stock(spark, data_dir, output_dir).where("id = 1"),
        [(1, 6, -1, 5, "adjusted")],
    )


def test_backordered_line_is_allocated_first_after_restock(spark, inputs, output_dir):
    def make_line(seq, quantity):
        return make_feed_row(seq, "place", order_id=9, product_id=4, quantity=quantity)

    def read_backorders():
        return collect_rows(
            Warehouse(spark, output_dir).latest().read("allocate_stock_waiting"),
            "seq",
            "quantity",
        )

    inventory.allocate_stock(
        spark,
        inputs(**SMALL_SHOP, line_feed=[make_line(1, 5), make_line(2, 2)]),
        output_dir,
    )
    assert read_backorders() == [(1, 5)]
    next_day_dir = inputs(
        stock_movements=[make_feed_row(1, product_id=4, delta=5)],
        line_feed=[make_line(2, 2), make_line(3, 4)],
    )
    inventory.adjust_stock(spark, next_day_dir, output_dir)
    assert_rows(
        inventory.allocate_stock(spark, next_day_dir, output_dir),
        [(1, 9, 4, 5, True, 1), (3, 9, 4, 4, False, 1)],
    )
    assert read_backorders() == [(3, 4)]


@pytest.mark.parametrize("name", ["adjust_stock", "checkout_with_stock"])
def test_stock_above_int32_max_is_written_and_preserved_by_later_jobs(
    spark, inputs, output_dir, name
):
    data_dir = inputs(
        **SMALL_SHOP,
        stock_movements=[make_feed_row(1, product_id=1, delta=2**31 - 1)],
        order_feed=[make_feed_row(1, "place", order_id=6, customer_id=1)],
        line_feed=[
            make_feed_row(
                1, "place", line_id=8, order_id=6, product_id=1, quantity=1 - 2**31
            )
        ],
        import_records=[(1, "shop_products", "csv", "6,Top,1,4,1,1")],
    )
    report = JOBS[name](spark, data_dir, output_dir)
    assert collect_rows(report.where("outcome != 'kept'"), "stock", "outcome") == [
        (2**31 + 9, "adjusted")
    ]
    JOBS["bulk_load"](spark, data_dir, output_dir)
    inventory.allocate_stock(
        spark,
        inputs(line_feed=[make_feed_row(2, "place", product_id=1, quantity=1)]),
        output_dir,
    )
    assert collect_rows(
        open_shop(spark, output_dir).products.where("id IN (1, 6)"), "stock"
    ) == [(4,), (2**31 + 8,)]


@pytest.mark.parametrize("sent_again", [True, False])
def test_rejected_stock_movement_is_retried_with_later_movements(
    spark, inputs, output_dir, sent_again
):
    def apply_movements(*movements):
        return collect_rows(
            inventory.adjust_stock(
                spark, inputs(**SMALL_SHOP, stock_movements=movements), output_dir
            )
        )[0]

    rejected = make_feed_row(1, product_id=1, delta=-20)
    assert apply_movements(rejected) == (1, 10, -20, 10, "negative_stock")
    assert apply_movements(
        *[rejected] * sent_again, make_feed_row(2, product_id=1, delta=15)
    ) == (1, 10, -5, 5, "adjusted")
    assert apply_movements(rejected, rejected) == (1, 5, 0, 5, "kept")


def test_late_event_does_not_overwrite_newer_row(spark, inputs, output_dir):
    def upsert_and_get_city(*seqs):
        feed = [
            make_feed_row(seq, "upsert", customer_id=1, city=f"city {seq}")
            for seq in seqs
        ]
        jobs.upsert_customers(
            spark, inputs(**SMALL_SHOP, customer_feed=feed), output_dir
        )
        return open_shop(spark, output_dir).customers.where("id = 1").first().city

    assert [
        upsert_and_get_city(3, 9),
        upsert_and_get_city(3, 5),
        upsert_and_get_city(3, 10),
    ] == ["city 9", "city 9", "city 10"]


def test_late_catalog_event_updates_only_columns_not_set_by_newer_events(
    spark, inputs, output_dir
):
    late_events = [
        make_feed_row(3, "set_price", product_id=1, price=3),
        make_feed_row(4, "set_seller", product_id=1, seller_id=2),
    ]
    for feed in ([make_feed_row(9, "set_price", product_id=1, price=9)], late_events):
        jobs.apply_catalog_feed(
            spark, inputs(**SMALL_SHOP, catalog_feed=feed), output_dir
        )
    assert collect_rows(
        open_shop(spark, output_dir).products.where("id = 1"), "price", "seller_id"
    ) == [(9, 2)]


def test_feed_mtime_change_is_noop_and_append_does_not_reject_placed_orders(
    spark, inputs, output_dir
):
    data_dir = inputs(
        **SMALL_SHOP,
        order_feed=[
            make_feed_row(1, "place", order_id=6, customer_id=1),
            make_feed_row(2, "place"),
        ],
    )
    first_report = collect_rows(jobs.place_orders(spark, data_dir, output_dir))
    os.utime(f"{data_dir}/order_feed.parquet", (2e9, 2e9))
    assert collect_rows(jobs.place_orders(spark, data_dir, output_dir)) == first_report
    assert read_rejects(spark, output_dir).count() == 1
    append_input_file(
        data_dir, ORDER_FEED, [make_feed_row(3, "place", order_id=7, customer_id=1)]
    )
    report_after_append = jobs.place_orders(spark, data_dir, output_dir)
    assert collect_rows(report_after_append, "order_id", "outcome") == [
        (None, "null_key"),
        (7, "placed"),
    ]


def test_cascade_delete_affects_only_dependent_tables(spark, small_dir):
    change = deletes.delete_with_cascade(
        open_shop(spark, small_dir), {SELLERS: spark.range(2, 3)}
    )
    assert set(change.replaced) == {SELLERS, PRODUCTS, ORDERS, ORDER_LINES}
    assert_rows(
        change.report,
        [
            ("shop_sellers", 2, "requested", None),
            *[("shop_products", product_id, "cascaded", None) for product_id in (3, 4)],
            *[("shop_order_lines", line_id, "cascaded", None) for line_id in (3, 4, 6)],
            ("shop_orders", 2, "retotalled", 0),
            ("shop_orders", 3, "retotalled", 50),
        ],
    )


def test_operators_support_row_filters(spark, small_dir):
    shop = open_shop(spark, small_dir)
    assert (
        totals.recompute_order_totals(shop, spark.range(1, 4))
        .report.where("changed")
        .isEmpty()
    )
    assert collect_rows(
        totals.recompute_order_totals(shop, spark.range(4, 6)).report.where("changed"),
        "id",
    ) == [(4,)]
    price_change = catalog.reprice_products(
        shop, Decimal("0.5"), where=col("stock") > 50
    )
    assert_rows(price_change.report.where("repriced"), [(2, 50, 25, True)])
