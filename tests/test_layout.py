"""Tests that storage layouts reduce scans and shuffles, and stay correct under incremental maintenance."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name

from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    executed_plan,
    collect_rows,
    scan_metric,
)
from tests.support.inputs import append_input_file, make_feed_row
from tests.support.messy_shop import messy_shop
from tests.support.small_shop import SMALL_SHOP
from tillwork import Warehouse
from tillwork.operators.layout import jobs
from tillwork.schema import CUSTOMERS, ORDERS
from tillwork.statements import get_reference_sql


def test_date_range_query_prunes_month_partitions(spark, small_dir):
    orders_df = jobs.orders_in_period(
        spark, small_dir, start="2024-01-31", end="2024-04-01"
    )
    assert collect_rows(orders_df, "id") == [(2,), (3,)]
    assert scan_metric(orders_df, "numPartitions") == 2


def test_bucketed_join_avoids_shuffle(spark, sample_dir, output_dir):
    assert "Exchange" not in executed_plan(
        jobs.bucketed_order_join(spark, sample_dir, output_dir, buckets=4)
    )
    assert len(list(Path(output_dir).rglob("*.parquet"))) == 2 * 4


def test_skewed_order_is_stored_in_bucketed_table_but_read_separately(
    spark, inputs, output_dir
):
    lines = [
        (line_id, 0 if line_id % 2 else line_id // 2 % 100, 1, 1, 2)
        for line_id in range(60_000)
    ]
    data_dir = inputs(
        shop_orders=[(order_id, 7) for order_id in range(101)], shop_order_lines=lines
    )
    amounts_df = jobs.bucketed_order_join(
        spark, data_dir, output_dir, buckets=4, name="lopsided"
    )
    assert spark.table("lopsided_lines").count() == 60_000
    assert "Exchange" not in executed_plan(
        amounts_df
    ) and "Not(EqualTo(order_id,0))" in executed_plan(amounts_df)
    assert_rows(
        amounts_df,
        [
            (0, 7, 30_300, 60_600),
            *((order_id, 7, 300, 600) for order_id in range(1, 100)),
            (100, 7, 0, 0),
        ],
    )


@pytest.mark.parametrize(
    ("job", "options", "table", "added"),
    [
        (jobs.orders_in_period, {"start": "2025-01-01"}, ORDERS, (6, 1, "2025-02-01")),
        (jobs.bucketed_order_join, {}, ORDERS, (6, 1)),
        (
            jobs.lookup_by_key,
            {"emails": ["ayse@example.com"]},
            CUSTOMERS,
            (5, "A", "B", "ayse@example.com"),
        ),
    ],
)
def test_layout_is_rebuilt_only_when_source_changes(
    spark, inputs, output_dir, job, options, table, added
):
    data_dir = inputs(**SMALL_SHOP)
    initial_rows = collect_rows(job(spark, data_dir, output_dir, **options))
    written_paths = set(Path(output_dir).rglob("*"))
    rerun_df = job(spark, data_dir, output_dir, **options)
    assert (
        collect_rows(rerun_df) == initial_rows
        and set(Path(output_dir).rglob("*")) == written_paths
    )
    assert (
        job is not jobs.orders_in_period or scan_metric(rerun_df, "numPartitions") == 1
    )
    append_input_file(data_dir, table, [added])
    assert job(spark, data_dir, output_dir, **options).count() == len(initial_rows) + 1


def test_bucketed_table_is_reregistered_after_drop_from_catalog(
    spark, small_dir, output_dir
):
    initial_rows = collect_rows(
        jobs.bucketed_order_join(spark, small_dir, output_dir, name="kept")
    )
    spark.sql("DROP TABLE kept_lines")
    rerun_df = jobs.bucketed_order_join(spark, small_dir, output_dir, name="kept")
    assert collect_rows(rerun_df) == initial_rows and "Exchange" not in executed_plan(
        rerun_df
    )
    with pytest.raises(FileExistsError, match="does not belong"):
        jobs.bucketed_order_join(spark, small_dir, f"{output_dir}2", name="kept")


def test_lookup_skips_non_matching_pages(spark, inputs):
    # Synthetic email addresses whose sort order differs from the id order.
    emails = [f"{i * 7919 % 100_000}@example.com" for i in range(100_000)]
    data_dir = inputs(
        shop_customers=[
            (customer_id, None, None, email) for customer_id, email in enumerate(emails)
        ]
    )
    result_df = jobs.lookup_by_key(spark, data_dir, emails=emails[:25] * 2)
    assert collect_rows(result_df, "id") == [
        (customer_id,) for customer_id in range(25)
    ]
    assert scan_metric(result_df, "numOutputRows") < len(emails) / 10
    assert (
        scan_metric(
            jobs.lookup_by_key(spark, data_dir, emails=["17@example.org"]),
            "numOutputRows",
        )
        == 0
    )


def test_only_affected_month_partitions_are_rewritten(spark, inputs, output_dir):
    feed = [
        make_feed_row(1, "update", order_id=3, ordered_at="2024-03-05"),
        make_feed_row(2, "update", order_id=3, payment_type="cash"),
        make_feed_row(3, "update", order_id=4, ordered_at="2024-04-15 08:00:00"),
        make_feed_row(4, "delete", order_id=6),
    ]
    data_dir = inputs(
        shop_orders=[*SMALL_SHOP["shop_orders"], (6, 1, None, 9)], order_feed=feed
    )
    expected = [
        (None, 0, 0, True),
        (date(2024, 1, 1), 2, 790, False),
        (date(2024, 2, 1), 0, 0, True),
        (date(2024, 3, 1), 1, 141, True),
        (date(2024, 4, 1), 1, 499, False),
        (date(2025, 1, 1), 1, 0, False),
    ]
    for _ in range(2):
        assert_rows(jobs.maintain_order_months(spark, data_dir, output_dir), expected)

    warehouse = Warehouse(spark, output_dir)
    before, after = (
        set(release.tables["orders_by_month"].folders)
        for release in (warehouse.release(1), warehouse.latest())
    )
    assert warehouse.latest().number == 2
    assert sorted(folder[-10:] for folder in before & after) == [
        "2024-01-01",
        "2024-04-01",
        "2025-01-01",
    ]
    assert [folder[-10:] for folder in after - before] == ["2024-03-01"]


def test_rerun_overwrites_sales_fact(spark, small_dir, output_dir):
    assert [
        jobs.build_sales_fact(spark, small_dir, output_dir).count() for _ in range(2)
    ] == [7, 7]


def test_sales_fact_is_partitioned_by_month_without_post_join_shuffle(
    spark, small_dir, output_dir, monkeypatch
):
    original_save = Warehouse.save
    captured_writes = []
    monkeypatch.setattr(
        Warehouse,
        "save",
        lambda self, name, write: captured_writes.append(write)
        or original_save(self, name, write),
    )
    fact_df = jobs.build_sales_fact(spark, small_dir, output_dir)
    assert "Exchange" not in executed_plan(captured_writes[0].rows).split("Join")[0]
    for month, file_path in fact_df.select("order_month", input_file_name()).collect():
        assert f"/order_month={month or '__HIVE_DEFAULT_PARTITION__'}/" in file_path


def test_category_report_is_independent_of_batching(spark, inputs, output_dir):
    rows = messy_shop(seed=2)
    for batch in range(3):
        feeds = {name: rows[name][batch::3] for name in ("line_feed", "catalog_feed")}
        report_df = jobs.refresh_category_sales(
            spark, inputs(**{**rows, **feeds}), output_dir
        )
    full_data_dir = inputs(**rows)
    assert_matches_sql(
        report_df, full_data_dir, get_reference_sql(jobs.refresh_category_sales)
    )
    assert collect_rows(
        jobs.refresh_category_sales(spark, full_data_dir, output_dir)
    ) == collect_rows(report_df)
