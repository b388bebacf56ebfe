"""Tests for the order, customer and product indexes: shard pruning, incremental updates and rebuilds."""

from pathlib import Path

import pytest

from tests.support.compare import (
    assert_rows,
    executed_plan,
    count_files_read,
    collect_rows,
    settings,
)
from tests.support.inputs import append_input_file, write_rows
from tests.support.small_shop import SMALL_SHOP
from tillwork import Warehouse, files
from tillwork.operators.layout import order_index
from tillwork.operators.layout.order_index import (
    INDEX_KEYS,
    REVISED_ORDERS_TABLE,
    OrderIndex,
)
from tillwork.schema import ORDER_LINES, ORDERS


def test_batch_lookup_prunes_shards_and_hot_product_spans_multiple_files(
    spark, inputs, output_dir
):
    lines = [(i, i // 3, 0 if i % 3 == 0 else i % 2000, 1, 2) for i in range(30_000)]
    data_dir = inputs(shop_orders=[(i, i % 1000) for i in range(10_000)])
    for part in range(4):
        append_input_file(data_dir, ORDER_LINES, lines[part::4])
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k"}):
        index = OrderIndex.create(spark, data_dir, output_dir, shards=12)

    def count_files(kind, shard="*"):
        return len(
            list(
                Path(output_dir, "tables", f"by_{kind}").glob(
                    f"*/shard={shard}/*.parquet"
                )
            )
        )

    assert (
        count_files("product", 0)
        > min(count_files("product", shard) for shard in range(12))
        == 1
    )
    # Disable broadcast joins, since pruning must work for a batch of keys of any size.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for kind, n_lines in zip(INDEX_KEYS, (6, 60, 20)):
            result_df = index.find(kind, spark.range(700, 702))
            shards = {
                key // index.release.marks[f"{INDEX_KEYS[kind]} range"]
                for key in (700, 701)
            }
            assert (
                count_files_read(result_df)
                == sum(count_files(kind, shard) for shard in shards)
                < count_files(kind) / 5
            )
            assert result_df.count() == n_lines


def test_build_shuffles_once_per_index_without_intermediate_writes(
    spark, small_dir, output_dir, monkeypatch
):
    original_store, plans = Warehouse._store, []

    def spy_store(warehouse, name, write, base):
        plans.append(executed_plan(write.rows))
        return original_store(warehouse, name, write, base)

    monkeypatch.setattr(Warehouse, "_store", spy_store)
    monkeypatch.setattr(
        order_index,
        "materialize",
        lambda df: pytest.fail("an intermediate copy was written"),
    )
    OrderIndex.create(spark, small_dir, output_dir)
    assert [plan.count("Exchange") for plan in plans] == [1, 1, 1]


@pytest.mark.parametrize("max_shard_rows", [0, 20, 1000])
def test_index_rows_are_independent_of_shard_row_limit(
    spark, inputs, output_dir, monkeypatch, max_shard_rows
):
    monkeypatch.setattr(order_index, "_MAX_SHARD_ROWS", max_shard_rows)
    orders = [(1, 10), (2, None), (3, 30), (3, 31), (4, 40), (None, 50)]
    lines = [*((line, 1) for line in range(30)), (30, 2), (31, 3), (32, 9), (33, None)]
    index = OrderIndex.create(
        spark, inputs(shop_orders=orders, shop_order_lines=lines), output_dir, shards=3
    )
    expected = [
        *((1, 10, line, True) for line in range(30)),
        (2, None, 30, True),
        (3, 30, 31, True),
        (3, 31, 31, True),
    ]
    expected += [
        (4, 40, None, True),
        (None, 50, None, True),
        (9, None, 32, False),
        (None, None, 33, False),
    ]
    columns = ["order_id", "customer_id", "line_id", "order_stored"]
    for kind in INDEX_KEYS:
        assert_rows(index.release.read(f"by_{kind}").select(columns), expected)


def test_index_is_reused_until_source_changes_and_interrupted_build_is_ignored(
    spark, inputs, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    def find_product_lines(index):
        return collect_rows(index.find("product", spark.range(1, 2)), "line_id")

    data_dir = inputs(**SMALL_SHOP)
    index_dir = str(tmp_path / "index")
    with pytest.raises(FileNotFoundError):
        OrderIndex.open(spark, index_dir)
    original = OrderIndex.create(spark, data_dir, index_dir, shards=2)
    assert OrderIndex.open(spark, index_dir).release.number == 1

    append_input_file(
        data_dir,
        ORDER_LINES,
        [(8, 5, 1, 2, "3.00"), (9, 99, 1, 1, "1.00"), (10, None, None)],
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "create_text", raise_interrupt)
        OrderIndex.open(spark, index_dir)
    rebuilt = OrderIndex.open(spark, index_dir)
    assert (rebuilt.release.number, rebuilt.release.marks["shards"]) == (2, 2)
    assert find_product_lines(original) == [(1,), (7,)] and find_product_lines(
        rebuilt
    ) == [(1,), (7,), (8,)]
    for kind in INDEX_KEYS:
        assert_rows(
            rebuilt.release.read(f"by_{kind}").select("line_id"),
            [(i,) for i in range(1, 11)],
        )


def test_updates_rewrite_only_changed_orders_until_full_rebuild(
    spark, tmp_path, output_dir, monkeypatch
):
    monkeypatch.setattr(order_index, "MAX_GENERATIONS", 3)
    customer_by_order = {order: order % 7 for order in range(80)}
    lines = {line: (line // 2, line % 11, 1) for line in range(150)} | {
        150: (90, 3, 1),
        151: (None, 3, 1),
    }

    def refresh_index():
        write_rows(
            tmp_path / "shop/shop_orders.parquet", ORDERS, customer_by_order.items()
        )
        write_rows(
            tmp_path / "shop/shop_order_lines.parquet",
            ORDER_LINES,
            [(key, *lines[key]) for key in lines],
        )
        return OrderIndex.create(spark, str(tmp_path / "shop"), output_dir, shards=3)

    def check_lookups(index, kinds=INDEX_KEYS):
        expected = [
            (order, customer, *line)
            for order, customer in customer_by_order.items()
            for line in [
                (key, *row[1:]) for key, row in lines.items() if row[0] == order
            ]
            or [(None,) * 3]
        ]
        columns = ["order_id", "customer_id", "line_id", "product_id", "quantity"]
        for kind in kinds:
            rows_with_key = [
                row
                for row in expected
                if row[columns.index(INDEX_KEYS[kind])] is not None
            ]
            assert_rows(
                index.find(kind, spark.range(100)).select(columns), rows_with_key
            )

    base_release = refresh_index().release
    # Cover a changed and a null customer, a late-arriving header, a deleted order, and moved, updated and deleted lines.
    customer_by_order |= {1: 6, 2: None, 90: 1}
    lines |= {8: (79, 8, 1), 10: (5, 10, None)}
    del customer_by_order[3], lines[12], lines[13]
    first = refresh_index()
    check_lookups(first)
    assert collect_rows(first.release.read(REVISED_ORDERS_TABLE), "order_id") == [
        (order,) for order in (1, 2, 3, 4, 5, 6, 79, 90)
    ]
    assert all(
        set(table.folders) < set(first.release.tables[name].folders)
        for name, table in base_release.tables.items()
    )
    assert first.release.read("by_product").where("generation = 1").count() == 12
    assert refresh_index().release.tables == first.release.tables

    customer_by_order |= {1: 1, 3: 2}
    del customer_by_order[6]
    second = refresh_index()
    check_lookups(second)
    assert collect_rows(
        second.release.read(REVISED_ORDERS_TABLE).where("generation = 2"), "order_id"
    ) == [(1,), (3,), (6,)]

    customer_by_order[1] = 5
    rebuilt = refresh_index()
    check_lookups(rebuilt, ["customer"])
    assert (
        REVISED_ORDERS_TABLE not in rebuilt.release.tables
        and len(rebuilt.release.tables["by_order"].folders) <= 4
    )
