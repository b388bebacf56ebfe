"""Tests for atomic multi-table commits in the warehouse."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tillwork import Warehouse
from tillwork.sources.layouts import compact
from tillwork.sources.warehouse import Write


def sizes(release):
    return {name: release.read(name).count() for name in release.tables}


def test_publish_overwrites_appends_or_retains_tables_and_preserves_history(
    spark, output_dir
):
    warehouse = Warehouse(spark, f"{output_dir}/day=1 ş")
    warehouse.publish(dict.fromkeys("abc", Write(spark.range(3))))
    warehouse.publish(
        {"a": Write(spark.range(1)), "b": Write(spark.range(1), append=True)}
    )
    assert sizes(warehouse.latest()) == {"a": 1, "b": 4, "c": 3}
    assert sizes(warehouse.release(1)) == {"a": 3, "b": 3, "c": 3}


def test_failed_write_leaves_all_tables_unchanged(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    warehouse.publish(dict.fromkeys("ab", Write(spark.range(3))))
    failing_df = spark.range(100).where(assert_true(col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        warehouse.publish({"a": Write(spark.range(1)), "b": Write(failing_df)})
    assert sizes(warehouse.latest()) == {"a": 3, "b": 3}


def test_second_concurrent_writer_fails(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    base_release = warehouse.latest()
    warehouse.publish({"a": Write(spark.range(1))}, base_release)
    with pytest.raises(FileExistsError):
        warehouse.publish({"a": Write(spark.range(2))}, base_release)
    assert sizes(warehouse.latest()) == {"a": 1}


def test_compaction_preserves_rows_and_committed_batch_ids(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    for batch_id in range(5):
        warehouse.publish(
            {"log": Write(spark.range(batch_id), append=True)},
            marks={"stream": batch_id},
        )
    compact(warehouse, "log")
    release = warehouse.latest()
    assert (sizes(release), len(release.tables["log"].folders), release.marks) == (
        {"log": 10},
        1,
        {"stream": 4},
    )


def test_superseded_folders_are_unreferenced_by_retained_releases(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    releases = [
        warehouse.publish({"t": Write(spark.range(1), append=append)})
        for append in (False, True, False)
    ]
    assert warehouse.superseded_folders(oldest_kept=2) == []
    expected = sorted(
        f"{warehouse.table_folder('t')}/{folder}"
        for folder in releases[1].tables["t"].folders
    )
    assert warehouse.superseded_folders(oldest_kept=3) == expected
