"""Test that compacting appended data preserves all rows and that later jobs work on the compacted tables."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.support.compare import collect_rows
from tests.support.inputs import make_feed_row
from tests.support.small_shop import SMALL_SHOP
from tillwork import Warehouse
from tillwork.operators.layout import compaction
from tillwork.operators.layout.jobs import compact_tables
from tillwork.operators.loading.jobs import create_tables
from tillwork.operators.maintenance.jobs import upsert_categories
from tillwork.sources.warehouse import Write

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)


@pytest.fixture
def warehouse(spark, output_dir):
    """Return a warehouse with five two-row appends to both an unpartitioned and a month-partitioned table."""
    wh = Warehouse(spark, output_dir)
    for month in (JANUARY, None, JANUARY, None, FEBRUARY):
        df = spark.range(2, numPartitions=1).withColumn(
            "month", lit(month).cast("date")
        )
        wh.publish(
            {
                "log": Write(df, append=True),
                "monthly": Write(df, append=True, partition_by="month"),
            }
        )
    return wh


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    spark, warehouse
):
    before = warehouse.latest()
    assert collect_rows(compact_tables(spark, warehouse.root, max_pieces=1)) == [
        ("log", 5, 1, 10),
        ("monthly", 5, 3, 10),
    ]
    after = warehouse.latest()
    assert all(
        collect_rows(after.read(name)) == collect_rows(before.read(name))
        for name in before.tables
    )
    (unchanged_folder,) = set(before.tables["monthly"].folders) & set(
        after.tables["monthly"].folders
    )
    assert unchanged_folder.endswith(f"month={FEBRUARY}")
    assert compaction.compact_release(after, max_pieces=1) is after


def test_compaction_with_missing_rows_is_not_published(warehouse, monkeypatch):
    monkeypatch.setattr(compaction, "like", lambda _, df: Write(df.distinct()))
    with pytest.raises(RuntimeError, match="log differs"):
        compaction.compact_release(warehouse.latest(), max_pieces=4)
    assert warehouse.latest().number == 5


def test_late_event_stays_superseded_after_row_versions_are_compacted(
    spark, small_dir, inputs, output_dir
):
    def rename_category(seq, name):
        feed = [make_feed_row(seq, "upsert_category", category_id=1, name=name)]
        upsert_categories(spark, inputs(**SMALL_SHOP, catalog_feed=feed), output_dir)

    create_tables(spark, small_dir, output_dir, name="merged")
    rename_category(2, "Spor")
    rename_category(9, "Bahçe")
    report = compact_tables(spark, output_dir, max_pieces=1).where(
        "table_name = 'row_versions'"
    )
    assert collect_rows(report, "folders_before", "folders_after") == [(2, 1)]
    rename_category(5, "Müzik")
    assert collect_rows(
        spark.sql("SELECT name FROM merged.shop_categories WHERE id = 1")
    ) == [("Bahçe",)]
