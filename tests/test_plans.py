"""Tests that the skew-handling utilities return exact results and distribute work across tasks."""

import random
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.support.compare import (
    assert_rows,
    executed_plan,
    largest_task_share,
    collect_rows,
    settings,
)
from tillwork import Shop
from tillwork.operators.browsing import jobs as browsing
from tillwork.operators.browsing import relations
from tillwork.operators.layout.months import sales_fact
from tillwork.operators.quality.checks import check_foreign_keys
from tillwork.operators.reports import jobs as reports
from tillwork.operators.reports.sales import seller_scorecard
from tillwork.plans import components
from tillwork.plans.blocks import BLOCK_SIZE_KEY, many_to_many_join
from tillwork.plans.joins import left_join_children
from tillwork.plans.parallel import run_concurrently
from tillwork.plans.scratch import materialize, scratch_scope, get_scratch_dir
from tillwork.plans.sequences import NextValue, PreviousValue, Sequences, RunningTotal
from tillwork.plans.skew import find_heavy_keys
from tillwork.schema import ORDER_LINES, ORDERS

# Simulate a cluster where no table is small enough to broadcast, with skew thresholds scaled down to the test data.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.mark.usefixtures("split_groups")
@pytest.mark.parametrize("hot", [1, None])
def test_scan_propagates_values_across_all_null_slices(spark, hot):
    values = [5 if step in (3, 4, 310) else None for step in range(400)]
    rows = [
        (key, step, value)
        for key, length in [(hot, 400), (2, 6)]
        for step, value in enumerate(values[:length])
    ]
    sequences = Sequences.of(
        spark.createDataFrame(rows, "key int, step int, value int"), "key", "step"
    )
    assert (
        max(
            size
            for *_, size in collect_rows(
                sequences.frame.groupBy("key", "_slice").count()
            )
        )
        < 100
    )

    scanned = sequences.scan(
        total=RunningTotal(col("value")),
        before=PreviousValue(col("value")),
        after=NextValue(col("step")),
    )
    totals = list(accumulate(value or 0 for value in values))
    last_step = {hot: 399, 2: 5}
    expected = [
        (
            key,
            step,
            value,
            totals[step],
            5 if step > 3 else None,
            step + 1 if step < last_step[key] else None,
        )
        for key, step, value in rows
    ]
    assert_rows(scanned.rows, expected)


@pytest.mark.usefixtures("split_groups")
def test_join_keeps_slices_spread_across_partitions(spark):
    df = spark.range(1000).select((col("id") % 1).alias("key"), "id")
    with settings(
        spark,
        {**NO_BROADCAST_CONF, "spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        joined = Sequences.of(df, "key", "id").join(spark.range(3).toDF("key"))
        numbered_df = joined.scan(number=RunningTotal(lit(1))).rows.select(
            "number", spark_partition_id()
        )
        row_numbers, partition_ids = zip(*collect_rows(numbered_df))
    assert row_numbers == tuple(range(1, 1001)) and len(set(partition_ids)) > 2


def test_heavy_keys_must_exceed_absolute_and_relative_thresholds(spark):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id")).alias("key")
    assert set(find_heavy_keys(spark.range(90_000).select(key), "key")) == {0, None}
    assert find_heavy_keys(spark.range(9_000).select(key), "key") == []
    assert (
        find_heavy_keys(
            spark.range(400_000).select((col("id") % 20).alias("key")), "key"
        )
        == []
    )


@pytest.mark.parametrize(
    "operator",
    [
        relations.customer_orders,
        relations.order_items,
        sales_fact,
        seller_scorecard,
        check_foreign_keys,
    ],
)
def test_hot_join_key_triggers_aqe_skew_join(spark, operator):
    def build_skewed_table(table):
        row_id = col("id")
        foreign_key = (
            when(row_id % 3 == 0, 0).otherwise(row_id)
            if table in (ORDERS, ORDER_LINES)
            else row_id
        )
        values = {
            "id": row_id,
            "quantity": F.hash(row_id),
            "total_amount": F.hash(row_id),
        }
        return spark.range(0, 30_000, numPartitions=8).select(
            [
                (foreign_key if name.endswith("_id") else values.get(name, lit(None)))
                .cast(dtype)
                .alias(name)
                for name, dtype in table.types.items()
            ]
        )

    with settings(spark, NO_BROADCAST_CONF):
        assert "skew=true" in executed_plan(operator(Shop(spark, build_skewed_table)))


@pytest.mark.usefixtures("split_groups")
def test_order_items_spreads_hot_product_across_tasks_without_sorting(spark, inputs):
    lines = [
        (line, line % 3, 7 if line % 10 else [None, 8, 9][line % 3])
        for line in range(600)
    ]
    product_names = {7: "bag", 8: "box"}
    data_dir = inputs(
        shop_orders=zip(range(4)),
        shop_order_lines=lines,
        shop_products=product_names.items(),
    )
    no_coalesce_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, no_coalesce_conf):
        items_df = browsing.order_items(spark, data_dir).select(
            "line_id", "order_id", "product_id", "product_name"
        )
        assert largest_task_share(
            items_df
        ) < 0.5 and "Sort [product_id" not in executed_plan(items_df)
        assert_rows(
            items_df,
            [
                *((*line, product_names.get(line[2])) for line in lines),
                (None, 3, None, None),
            ],
        )


def test_unmatched_parents_are_not_coalesced_into_one_task(spark):
    parent_df = spark.range(4000).toDF("key")
    child_df = spark.range(0, 4000, 2).selectExpr("id AS key", "id AS child")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        unmatched_df = left_join_children(parent_df, child_df, "key").where(
            "child IS NULL"
        )
        assert (
            "coalesced" not in executed_plan(unmatched_df)
            and largest_task_share(unmatched_df) < 0.25
        )
        assert_rows(unmatched_df, [(key, None) for key in range(1, 4000, 2)])


def test_top_k_prunes_columns_and_avoids_global_sort(spark, small_dir):
    plan = executed_plan(reports.best_selling_products(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert "ReadSchema: struct<product_id:bigint,quantity:int>" in plan


def test_search_predicates_are_pushed_down(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = executed_plan(browsing.find_customers(spark, small_dir, city="Ankara"))
    assert "EqualTo(city,Ankara)" in plan


def test_connected_components_converges_quickly_on_long_chain(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df, **kwargs: calls.append(None) or materialize(df, **kwargs),
    )
    chain = random.Random(1).sample(range(1, 501), 500)
    edges = [*zip(chain, chain[1:]), (900, 901), (901, 900), (950, 950), (960, None)]
    roots_df = components.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert_rows(roots_df, [*((node, 1) for node in range(2, 501)), (901, 900)])
    assert len(calls) <= 12


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    existing_paths = set(Path(get_scratch_dir(spark)).iterdir())
    with scratch_scope():
        run_concurrently(spark, lambda size: materialize(spark.range(size)), [1, 2])
        assert len(set(Path(get_scratch_dir(spark)).iterdir()) - existing_paths) == 2
    assert (
        set(Path(get_scratch_dir(spark)).iterdir()) == existing_paths
        and outer_df.count() == 3
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(cluster_session)


def test_many_to_many_join_spreads_hot_key_across_tasks(spark):
    left_df, right_df = (
        spark.range(700).selectExpr("if(id < 600, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    with settings(
        spark, {BLOCK_SIZE_KEY: 50, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        pairs_df = many_to_many_join(left_df, right_df, ["key"])
        assert pairs_df.count() == pairs_df.distinct().count() == 600 * 600 + 100
        assert largest_task_share(pairs_df) < 0.25


def test_materialize_deletes_replaced_table(spark):
    previous_df = materialize(spark.range(3))
    previous_dir = Path(previous_df.inputFiles()[0].removeprefix("file://")).parent
    assert previous_dir.exists()
    assert collect_rows(
        materialize(previous_df.where("id > 1"), replacing=previous_df)
    ) == [(2,)]
    assert not previous_dir.exists()
