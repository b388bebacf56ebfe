"""Streaming results match batch results for split, late or duplicate input and after failures."""

import os
from datetime import datetime
from inspect import signature
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import (
    FEEDS,
    assert_matches_sql,
    assert_rows,
    collect_rows,
    scan_metric,
    settings,
)
from tests.support.inputs import append_input_file, make_feed_row
from tests.support.messy_shop import messy_shop
from tests.support.small_shop import SMALL_SHOP
from tillwork import Warehouse, open_shop
from tillwork.cli import JOBS
from tillwork.plans.blocks import BLOCK_SIZE_KEY
from tillwork.plans.scratch import materialize, get_scratch_dir
from tillwork.schema import (
    CUSTOMER_FEED,
    LINE_FEED,
    ORDER_FEED,
    PRODUCTS,
    STOCK_MOVEMENTS,
)
from tillwork.statements import get_reference_sql
from tillwork.streaming import jobs
from tillwork.streaming.parts import IDS_PER_RANGE
from tillwork.streaming.runner import filter_by_date_ranges, read_stream
from tillwork.streaming.sessions import SESSIONS
from tillwork.streaming.stock import stock_levels

# Jobs that process a backlog in steps have an equivalent test in test_closing_streams.py.
STREAMING_JOBS = [
    name
    for name in JOBS
    if name.startswith("stream_") and "steps" not in signature(JOBS[name]).parameters
]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_is_unchanged_by_micro_batching_and_crash_recovery(
    spark, inputs, output_dir, monkeypatch, name
):
    job, rows = JOBS[name], messy_shop(seed=3)
    data_dir = inputs(
        **{**rows, **{feed.name: rows[feed.name][0::4] for feed in FEEDS}}
    )
    assert_matches_sql(
        job(spark, data_dir, output_dir), data_dir, get_reference_sql(job)
    )

    for feed in FEEDS:
        for offset in (1, 2, 3):
            append_input_file(data_dir, feed, rows[feed.name][offset::4])
    original_publish = Warehouse.publish

    def publish_and_crash(*args):
        original_publish(*args)
        raise OSError("stopped after publishing, before Spark recorded the batch")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped after publishing"
    ):
        patch.setattr(Warehouse, "publish", publish_and_crash)
        job(spark, data_dir, output_dir, files_per_batch=1)

    assert_matches_sql(
        job(spark, data_dir, output_dir, files_per_batch=1),
        data_dir,
        get_reference_sql(job),
    )
    assert Warehouse(spark, output_dir).latest().number == 4


def test_late_order_merges_two_sessions(spark, inputs, output_dir):
    def make_order(order_id, minute):
        return make_feed_row(
            order_id,
            "place",
            order_id=order_id,
            customer_id=1,
            ordered_at=timestamp_at(minute),
        )

    def timestamp_at(minute):
        return datetime(2026, 1, 1, 10 + minute // 60, minute % 60)

    data_dir = inputs(order_feed=[make_order(1, 0), make_order(2, 60)])
    assert jobs.stream_order_sessions(spark, data_dir, output_dir).count() == 2
    append_input_file(data_dir, ORDER_FEED, [make_order(3, 30), make_order(4, 91)])
    expected = [
        (1, timestamp_at(0), timestamp_at(60), 3),
        (1, timestamp_at(91), timestamp_at(91), 1),
    ]
    assert_rows(jobs.stream_order_sessions(spark, data_dir, output_dir), expected)


def test_new_order_does_not_rewrite_earlier_session_partitions(
    spark, inputs, output_dir
):
    def make_order(order_id, ordered_at):
        return make_feed_row(
            order_id, "place", order_id=order_id, customer_id=1, ordered_at=ordered_at
        )

    def run_and_get_partitions():
        jobs.stream_order_sessions(spark, data_dir, output_dir)
        return {
            folder[-10:]: folder
            for folder in Warehouse(spark, output_dir).latest().tables[SESSIONS].folders
        }

    data_dir = inputs(
        order_feed=[make_order(1, "2026-01-15"), make_order(2, "2026-03-01 00:10")]
    )
    before = run_and_get_partitions()
    append_input_file(data_dir, ORDER_FEED, [make_order(3, "2026-02-28 23:50")])
    after = run_and_get_partitions()
    assert (
        sorted(after) == ["2026-01-01", "2026-02-01"]
        and after["2026-01-01"] == before["2026-01-01"]
    )


def test_date_range_filter_skips_unrelated_files(spark):
    log_df = materialize(
        spark.range(0, 600, numPartitions=6).selectExpr(
            "id", "DATE '2026-01-01' + int(id) AS day"
        )
    )
    filtered_df = filter_by_date_ranges(
        log_df, log_df.where("id IN (50, 51, 550)").selectExpr("day - 1", "day")
    )
    assert collect_rows(filtered_df, "id") == [(49,), (50,), (51,), (549,), (550,)]
    assert scan_metric(filtered_df, "numOutputRows") == 200


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_order_intake,
        jobs.stream_monthly_order_counts,
        jobs.stream_order_line_match,
        jobs.stream_customer_changes,
        jobs.stream_stock_levels,
    ],
)
def test_micro_batch_skips_source_tables_and_unrelated_partitions(
    spark, inputs, output_dir, job
):
    def make_feeds(*ids):
        return {
            ORDER_FEED.name: [
                make_feed_row(key, "place", order_id=key, customer_id=key)
                for key in ids
            ],
            CUSTOMER_FEED.name: [
                make_feed_row(key, "delete", customer_id=key) for key in ids
            ],
            STOCK_MOVEMENTS.name: [
                make_feed_row(key, product_id=key, delta=1) for key in ids
            ],
        }

    distant_id = 7 * IDS_PER_RANGE
    existing_rows = [(1,), (2,), (distant_id,)]
    data_dir = inputs(
        shop_customers=existing_rows,
        shop_products=existing_rows,
        shop_orders=[(2, 2), (distant_id, distant_id)],
        **make_feeds(1, distant_id)
    )
    job(spark, data_dir, output_dir)

    # Corrupt these files, preserving their size and modification time, so that reading one would fail the batch.
    unrelated_files = list(Path(output_dir).glob("tables/*/*/part=7/*.parquet"))
    backups = {
        path: (path.read_bytes(), path.stat())
        for path in [*unrelated_files, *Path(data_dir).glob("shop_*/*")]
    }

    def rewrite_files(transform):
        for path, (content, file_stat) in backups.items():
            path.write_bytes(transform(content))
            os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    rewrite_files(lambda content: bytes(len(content)))
    for feed in (ORDER_FEED, CUSTOMER_FEED, STOCK_MOVEMENTS):
        append_input_file(data_dir, feed, make_feeds(2)[feed.name])
    result_df = job(spark, data_dir, output_dir)
    rewrite_files(lambda content: content)
    assert unrelated_files
    assert_matches_sql(result_df, data_dir, get_reference_sql(job))


def test_skewed_order_matches_are_distributed_across_tasks(spark, inputs, output_dir):
    feed_rows = [make_feed_row(seq, "place", order_id=7) for seq in range(500)]
    with settings(
        spark, {BLOCK_SIZE_KEY: 50, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        matched_df = jobs.stream_order_line_match(
            spark, inputs(order_feed=feed_rows, line_feed=feed_rows), output_dir
        )
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in Path(output_dir).glob("tables/matched*/*/*.parquet")
    ]
    assert (
        matched_df.distinct().count() == sum(rows_per_file) == 500 * 500
        and max(rows_per_file) < sum(rows_per_file) / 4
    )


def test_late_line_retracts_unmatched_header(spark, inputs, output_dir):
    def run_and_get_statuses():
        return collect_rows(
            jobs.stream_order_line_match(spark, data_dir, output_dir),
            "header_seq",
            "line_seq",
            "status",
        )

    data_dir = inputs(
        order_feed=[
            make_feed_row(1, "place", order_id=7, logged_at="2026-01-01 10:00:00")
        ]
    )
    assert run_and_get_statuses() == [(1, None, "header_only")]
    timestamps = ["2026-01-01 09:50:00", "2026-01-01 10:10:00.000001"]
    append_input_file(
        data_dir,
        LINE_FEED,
        [
            make_feed_row(seq, "place", order_id=7, logged_at=ts)
            for seq, ts in enumerate(timestamps, 1)
        ],
    )
    assert run_and_get_statuses() == [(None, 2, "line_only"), (1, 1, "matched")]


def test_stale_upsert_does_not_restore_deleted_customer(spark, inputs, output_dir):
    invalid_rows = [
        make_feed_row(6, "delete", customer_id=1),
        make_feed_row(7, "upsert"),
    ]
    data_dir = inputs(
        **SMALL_SHOP,
        customer_feed=[make_feed_row(5, "delete", customer_id=4), *invalid_rows]
    )
    jobs.stream_customer_changes(spark, data_dir, output_dir)
    append_input_file(
        data_dir,
        CUSTOMER_FEED,
        [
            make_feed_row(3, "upsert", customer_id=4),
            make_feed_row(4, "upsert", customer_id=1),
            *invalid_rows,
        ],
    )
    customers_df = jobs.stream_customer_changes(spark, data_dir, output_dir)
    assert collect_rows(customers_df, "id", "last_seq") == [
        (1, 4),
        (2, None),
        (3, None),
    ]
    rejects_df = Warehouse(spark, output_dir).latest().read("rejects")
    assert collect_rows(rejects_df, "id", "reason") == [
        (None, "null_key"),
        (1, "has_children"),
    ]


def test_new_file_with_old_modification_time_is_processed(spark, inputs, output_dir):
    data_dir = inputs(shop_products=[(1, "Kablo", 1, 10)])
    jobs.stream_stock_levels(spark, data_dir, output_dir)
    append_input_file(
        data_dir, STOCK_MOVEMENTS, [make_feed_row(1, product_id=1, delta=-3)]
    )
    os.utime(max(Path(data_dir, "stock_movements.parquet").iterdir()), (1e9, 1e9))
    assert collect_rows(
        jobs.stream_stock_levels(spark, data_dir, output_dir), "stock"
    ) == [(7,)]


def test_stream_fails_when_tables_are_ahead_of_checkpoint(spark, small_dir, output_dir):
    Warehouse(spark, output_dir).publish({}, marks={"stock_levels": 5})
    with pytest.raises(StreamingQueryException, match="the tables are at batch 5"):
        jobs.stream_stock_levels(spark, small_dir, output_dir)


def test_missing_feed_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="order_feed.parquet"):
        jobs.stream_order_sessions(spark, str(tmp_path))


def test_stream_starts_on_empty_feed_and_processes_new_files_without_leaking_scratch_files(
    spark, tmp_path, output_dir
):
    data_dir = tmp_path / "input"
    append_input_file(data_dir, PRODUCTS, [(1, "Kablo", 1, 10)])
    (data_dir / "stock_movements.parquet").mkdir()
    assert_rows(
        jobs.stream_stock_levels(spark, str(data_dir), output_dir),
        [(1, 10, 0, None, False)],
    )

    warehouse = Warehouse(spark, output_dir)
    scratch_before = set(Path(get_scratch_dir(spark)).iterdir())
    stream = stock_levels(
        open_shop(spark, data_dir), read_stream(spark, data_dir, STOCK_MOVEMENTS)
    )
    query = stream.start(warehouse, processingTime="0 seconds")
    try:
        for seq, expected in [(1, (7, False)), (2, (4, True))]:
            append_input_file(
                data_dir, STOCK_MOVEMENTS, [make_feed_row(seq, product_id=1, delta=-3)]
            )
            query.processAllAvailable()
            assert collect_rows(
                stream.result(warehouse.latest()), "stock", "low_stock"
            ) == [expected]
    finally:
        query.stop()
    assert set(Path(get_scratch_dir(spark)).iterdir()) == scratch_before
