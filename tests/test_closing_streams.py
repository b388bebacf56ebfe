"""Test streaming jobs that close hourly windows and raise alerts as event time advances, with corrections for late data."""

import random
from datetime import datetime, timedelta
from importlib import resources

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_matches_sql, assert_rows, collect_rows
from tests.support.inputs import append_input_file, make_feed_row
from tests.support.small_shop import SMALL_SHOP
from tillwork import Warehouse
from tillwork.schema import LINE_FEED, STOCK_MOVEMENTS
from tillwork.statements import get_reference_sql
from tillwork.streaming import alerts, closing, jobs

HOURLY_SALES = (
    resources.files("tillwork.streaming").joinpath("sql/hourly_sales.sql").read_text()
)


def timestamp_at_hour(hour_offset):
    return datetime(2026, 1, 1) + timedelta(hours=hour_offset)


def run_and_crash_after_publish(monkeypatch, job, *job_args):
    original_publish = Warehouse.publish

    def publish_and_crash(*args):
        original_publish(*args)
        raise OSError("stopped after publishing, before Spark recorded the batch")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped after publishing"
    ):
        patch.setattr(Warehouse, "publish", publish_and_crash)
        job(*job_args, files_per_batch=1)


def test_single_file_is_processed_incrementally_with_bounded_state(
    spark, sample_dir, output_dir
):
    sales = jobs.stream_close_hourly_sales(spark, sample_dir, output_dir)
    assert_matches_sql(sales.drop("correction_count"), sample_dir, HOURLY_SALES)
    assert not sales.where("correction_count > 0").isEmpty()
    assert sales.where("correction_count > if(closed, line_count, 0)").isEmpty()

    jobs.stream_close_hourly_sales(spark, sample_dir, output_dir)
    warehouse = Warehouse(spark, output_dir)
    previous_folders = []
    assert warehouse.latest().number == 4
    for release in map(warehouse.release, range(1, 5)):
        assert release.read(closing.OPEN_HOURS).count() <= 2
        assert release.tables[closing.CLOSED_HOURS].folders[:-1] == previous_folders
        previous_folders = release.tables[closing.CLOSED_HOURS].folders
    closed_hours = collect_rows(
        warehouse.latest().read(closing.CLOSED_HOURS), "sales_hour"
    )
    assert len(set(closed_hours)) == len(closed_hours)


def test_late_lines_create_corrections_and_late_duplicates_are_ignored(
    spark, inputs, output_dir, monkeypatch
):
    # The 02:00 hour on this date falls in the daylight saving gap of the test time zone.
    def make_line(seq, time, **overrides):
        return make_feed_row(
            seq,
            "place",
            **{
                "logged_at": f"2026-03-08 {time}",
                "product_id": 2,
                "quantity": seq,
                **overrides,
            },
        )

    first_batch = [make_line(1, "02:10"), make_line(2, "03:59:59.999999")]
    data_dir = inputs(**SMALL_SHOP, line_feed=first_batch)
    append_input_file(
        data_dir,
        LINE_FEED,
        [make_line(3, "02:59", unit_price=1), make_line(4, "04:00", product_id=None)],
    )
    append_input_file(
        data_dir,
        LINE_FEED,
        [
            *first_batch,
            *[make_line(5, "02:00")] * 2,
            make_line(6, "00:30", quantity=None),
            make_line(7, "03:00"),
        ],
    )
    run_and_crash_after_publish(
        monkeypatch, jobs.stream_close_hourly_sales, spark, data_dir, output_dir
    )
    expected = {
        0: (True, 1, 0, 0, 1),
        2: (True, 3, 9, 303, 1),
        3: (False, 2, 9, 450, 0),
        4: (False, 1, 4, 0, 0),
    }
    sales = jobs.stream_close_hourly_sales(
        spark, data_dir, output_dir, files_per_batch=1
    )
    assert_rows(
        sales,
        [(datetime(2026, 3, 8, hour), *metrics) for hour, metrics in expected.items()],
    )
    release = Warehouse(spark, output_dir).latest()
    assert_rows(
        release.read(closing.CLOSED_HOURS), [(datetime(2026, 3, 8, 2), 2, 4, 53)]
    )
    assert collect_rows(release.read(closing.CORRECTIONS), "seq") == [(5,), (6,)]


def test_alerts_are_logged_once_and_corrected_after_late_data(
    spark, inputs, output_dir
):
    def ingest_and_get_alert_events(*movements):
        rows = [
            (seq, timestamp_at_hour(0), product_id, timestamp_at_hour(hour), delta)
            for seq, product_id, hour, delta in movements
        ]
        append_input_file(data_dir, STOCK_MOVEMENTS, rows)
        jobs.stream_reorder_alerts(spark, data_dir, output_dir, steps=1)
        release = Warehouse(spark, output_dir).latest()
        new_events_df = release.read(alerts.ALERT_LOG).where(
            f"release = {release.number}"
        )
        return collect_rows(
            new_events_df, "product_id", "event", "stock_at_alert", "recovered_at"
        )

    data_dir = inputs(
        shop_products=[(1, "", 1, 5), (2, "", 1, None), (3, "", 1, 2), (4, "", 1, 90)]
    )
    assert ingest_and_get_alert_events((1, 4, 71, -1), (2, 99, 500, 1)) == []
    assert ingest_and_get_alert_events((3, 4, 72, -1)) == [
        (1, "raised", 5, None),
        (2, "raised", 0, None),
        (3, "raised", 2, None),
    ]
    late_movements = [(4, 1, 72, 1), (5, 2, -9, -3), (3, 4, 72, -1)]
    expected_events = [
        (1, "withdrawn", 5, None),
        (2, "corrected", -3, None),
        (3, "recovered", 2, timestamp_at_hour(90)),
    ]
    assert (
        ingest_and_get_alert_events(*late_movements, (6, 3, 80, 1), (7, 3, 90, 9))
        == expected_events
    )
    assert collect_rows(
        Warehouse(spark, output_dir).latest().read(alerts.LATE_MOVEMENTS), "seq"
    ) == [(4,), (5,)]


def test_alerts_are_unaffected_by_batching_late_data_and_crashes(
    spark, inputs, output_dir, monkeypatch
):
    rng = random.Random(0)
    job = jobs.stream_reorder_alerts
    movements = [
        make_feed_row(
            seq,
            product_id=rng.randrange(150),
            moved_at=timestamp_at_hour(24 * rng.randint(-1, 24)),
            delta=rng.randint(-5, 5),
        )
        for seq in range(2000)
    ]
    movements += rng.choices(movements, k=200)
    movements.sort(
        key=lambda row: row["moved_at"] + timedelta(days=rng.expovariate(0.3))
    )
    data_dir = inputs(
        shop_products=[
            (product_id, "", 1, product_id % 12) for product_id in range(160)
        ],
        stock_movements=movements[:700],
    )
    for batch in (movements[700:1500], movements[1500:]):
        append_input_file(data_dir, STOCK_MOVEMENTS, batch)
    run_and_crash_after_publish(monkeypatch, job, spark, data_dir, output_dir)
    assert_matches_sql(
        job(spark, data_dir, output_dir, files_per_batch=1),
        data_dir,
        get_reference_sql(job),
    )
    event_types_df = (
        Warehouse(spark, output_dir)
        .latest()
        .read(alerts.ALERT_LOG)
        .select("event")
        .distinct()
    )
    assert collect_rows(event_types_df) == [
        ("corrected",),
        ("raised",),
        ("recovered",),
        ("withdrawn",),
    ]
