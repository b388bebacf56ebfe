"""Tests that a named database stays up to date across runs, sessions and jobs. All personal data is synthetic."""

import json
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

from tests.support.brute_force import Replay
from tests.support.compare import assert_rows, collect_rows
from tests.support.inputs import make_feed_row
from tests.support.messy_shop import messy_shop
from tests.support.small_shop import SMALL_SHOP
from tillwork import Warehouse, files, open_shop
from tillwork.operators.layout.jobs import maintain_order_months
from tillwork.operators.loading.database import open_database
from tillwork.operators.loading.jobs import create_tables, setup_shop_and_report
from tillwork.operators.maintenance import jobs
from tillwork.schema import CHANGE_FEEDS, SHOP_TABLES

NEW_SESSION_SCRIPT = """
import json, sys
from tillwork import build_session
from tillwork.operators.loading.database import open_database

spark = build_session("local[2]", {"spark.sql.warehouse.dir": sys.argv[2]})
open_database(spark, sys.argv[1])
print(json.dumps(spark.sql("SELECT id, name FROM lasting.shop_categories WHERE id > 3 ORDER BY id").collect()))
"""


def test_incremental_runs_with_interruption_and_late_data_match_sequential_replay(
    spark, inputs, output_dir, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    rows = messy_shop(seed=5)
    early_feeds = {
        feed.name: [row for row in rows[feed.name][::2] if row["logged_at"].month == 3]
        for feed in CHANGE_FEEDS
    }
    first_dir = inputs(**{**rows, **early_feeds})
    second_dir = inputs(**{feed.name: rows[feed.name] for feed in CHANGE_FEEDS})
    jobs.advance_shop_database(spark, first_dir, output_dir, name="replayed")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "create_text", raise_interrupt)
        jobs.advance_shop_database(spark, second_dir, output_dir)
    march_journal_df = jobs.advance_shop_database(
        spark, second_dir, output_dir, max_runs=1
    )
    assert collect_rows(march_journal_df.select("run_month").distinct()) == [
        (date(2026, 3, 1),)
    ]
    spark.sql("DROP DATABASE replayed CASCADE")
    jobs.advance_shop_database(spark, second_dir, output_dir)

    replay = Replay(first_dir).take(first_dir).take(second_dir)
    assert_rows(
        jobs.advance_shop_database(spark, second_dir, output_dir),
        replay.journal.values(),
    )
    for table in SHOP_TABLES:
        assert spark.table(f"replayed.{table.name}").dtypes == list(table.types.items())
        assert_rows(spark.table(f"replayed.{table.name}"), replay.rows(table))
    release = Warehouse(spark, output_dir).latest()
    expected_rejects = [
        (name, key, outcome)
        for name, _, key, _, outcome in replay.journal.values()
        if not outcome.endswith("ted")
    ]
    assert_rows(
        release.read("rejects").select("table_name", "id", "reason"), expected_rejects
    )
    assert {reason for *_, reason in expected_rejects} == {
        "null_key",
        "duplicate_key",
        "stale",
        "missing_parent",
    }
    assert release.number == 4


def test_run_writes_only_changes_and_new_session_resolves_tables_by_name(
    spark, inputs, output_dir, tmp_path
):
    data_dir = inputs(
        **SMALL_SHOP,
        catalog_feed=[make_feed_row(1, "upsert_category", category_id=5, name="Spor")],
    )
    jobs.advance_shop_database(spark, data_dir, output_dir, name="lasting")
    tables_before, tables_after = (
        Warehouse(spark, output_dir).release(number).tables for number in (1, 2)
    )
    assert [
        name for name in tables_before if tables_before[name] != tables_after[name]
    ] == ["shop_categories"]
    assert (
        tables_after["shop_categories"].folders[:-1]
        == tables_before["shop_categories"].folders
    )

    command = [
        sys.executable,
        "-c",
        NEW_SESSION_SCRIPT,
        output_dir,
        str(tmp_path / "catalog"),
    ]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        check=True,
        timeout=300,
    )
    assert json.loads(result.stdout.splitlines()[-1]) == [[4, "Oyuncak"], [5, "Spor"]]


def test_catalog_tables_reflect_other_jobs_and_different_input_is_rejected(
    spark, small_dir, inputs, output_dir, tmp_path
):
    with pytest.raises(FileNotFoundError):
        open_database(spark, output_dir)
    create_tables(spark, small_dir, output_dir, name="followed")
    jobs.reprice_products(spark, small_dir, output_dir)
    assert collect_rows(
        spark.sql("SELECT price FROM followed.shop_products WHERE id = 1")
    ) == [(550,)]
    create_tables(spark, small_dir, output_dir)
    with pytest.raises(FileExistsError, match="other input"):
        create_tables(spark, inputs(shop_categories=[(1, "Kitap")]), output_dir)
    with pytest.raises(FileExistsError, match="does not belong"):
        create_tables(spark, small_dir, str(tmp_path / "rival"), name="followed")
    assert collect_rows(
        open_database(spark, output_dir).products.where("id = 1"), "price"
    ) == [(550,)]


def test_existing_warehouse_is_registered_in_catalog_without_copying_data(
    spark, inputs, tmp_path
):
    location = str(tmp_path / "odd name")
    setup_shop_and_report(spark, inputs(**SMALL_SHOP), location)
    initial_release = Warehouse(spark, location).latest()
    assert jobs.advance_shop_database(
        spark, inputs(), location, name="adopted"
    ).isEmpty()
    assert Warehouse(spark, location).latest().tables == initial_release.tables
    assert collect_rows(spark.table("adopted.shop_orders")) == collect_rows(
        open_shop(spark, location).orders
    )


@pytest.mark.parametrize("delete", [jobs.delete_restrict, jobs.delete_cascade])
def test_stale_delete_keeps_reinserted_row_and_stale_upsert_does_not_restore_deleted_row(
    spark, inputs, output_dir, delete
):
    def apply_and_get_ids(job, op, *changes):
        feed = [
            make_feed_row(seq, op, customer_id=customer_id)
            for seq, customer_id in changes
        ]
        job(spark, inputs(**SMALL_SHOP, customer_feed=feed), output_dir)
        return [
            customer_id
            for (customer_id,) in collect_rows(
                open_shop(spark, output_dir).customers.where("id > 3"), "id"
            )
        ]

    assert apply_and_get_ids(delete, "delete", (3, 4), (7, 5)) == []
    assert apply_and_get_ids(
        jobs.upsert_customers, "upsert", (9, 4), (6, 5), (8, 6)
    ) == [4, 6]
    assert apply_and_get_ids(delete, "delete", (3, 4), (5, 4), (10, 6)) == [4]


def test_jobs_respect_changes_applied_by_other_jobs(spark, inputs, output_dir):
    def make_upsert(seq, product_id):
        return make_feed_row(
            seq,
            "upsert_product",
            product_id=product_id,
            price=seq,
            category_id=1,
            seller_id=1,
        )

    updates = [
        make_feed_row(9, "set_category", product_id=1, category_id=2),
        make_feed_row(4, "set_seller", product_id=1, seller_id=2),
    ]
    updates.append(make_feed_row(5, "set_seller", product_id=2, seller_id=2))
    data_dir = inputs(
        **SMALL_SHOP, catalog_feed=[*updates, make_upsert(3, 1), make_upsert(8, 2)]
    )
    jobs.classify_products(spark, data_dir, output_dir)
    journal_df = jobs.advance_shop_database(spark, data_dir, output_dir)
    assert collect_rows(journal_df, "id", "outcome") == [(1, "stale"), (2, "updated")]
    jobs.assign_seller(spark, data_dir, output_dir)
    products_df = open_database(spark, output_dir).products.where("id < 3")
    assert collect_rows(products_df, "id", "price", "category_id", "seller_id") == [
        (1, 500, 2, 2),
        (2, 8, 1, 1),
    ]


def test_stale_date_correction_does_not_revert_order_month(spark, inputs, output_dir):
    def apply_and_get_months(*changes):
        feed = [
            make_feed_row(seq, "update", order_id=1, ordered_at=f"2024-0{month}-05")
            for seq, month in changes
        ]
        data_dir = inputs(shop_orders=[(1, 1, "2024-01-05")], order_feed=feed)
        return collect_rows(
            maintain_order_months(spark, data_dir, output_dir).where("order_count > 0"),
            "order_month",
        )

    assert (
        apply_and_get_months((3, 2), (9, 3))
        == apply_and_get_months((3, 2))
        == [(date(2024, 3, 1),)]
    )
    assert apply_and_get_months((3, 2), (10, 4)) == [(date(2024, 4, 1),)]
