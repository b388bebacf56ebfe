"""Test seller settlement and closed-account erasure, which both validate their written tables before publishing."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.support import brute_force
from tests.support.compare import assert_rows, executed_plan, collect_rows, settings
from tests.support.inputs import make_feed_row
from tests.support.small_shop import SMALL_SHOP
from tillwork import Warehouse, open_shop
from tillwork.operators.maintenance import erasure
from tillwork.operators.maintenance.jobs import erase_customer_data, upsert_customers
from tillwork.operators.reports import settlement
from tillwork.operators.reports.jobs import settle_seller_accounts
from tillwork.plans.scratch import materialize

# Synthetic events: accounts 1, 4 and 9 end up closed, and account 2 is reopened.
ACCOUNT_CLOSURES = [
    *(
        make_feed_row(seq, "upsert", customer_id=customer, city="Sinop")
        for seq, customer in [(2, 1), (2, 1), (9, 2), (3, 9)]
    ),
    *(
        make_feed_row(seq, "delete", customer_id=customer)
        for seq, customer in [(4, 1), (5, 2), (6, 4), (7, 9), (8, None)]
    ),
]


def test_remainder_cents_go_to_lowest_seller_ids_and_large_amounts_keep_precision(
    spark, inputs, output_dir
):
    max_amount = "9" * 16 + ".99"
    equal_lines = [
        (line_id, 1, product_id, 1, 1) for line_id, product_id in enumerate([3, 99, 1])
    ]
    extreme_lines = [
        (3, 2, 1, 2**31 - 1, max_amount),
        (4, 2, 3, 2**31 - 3, max_amount),
        (5, 2, None, 7, max_amount),
        (6, 3, 1, -1, 5),
    ]
    overrides = {
        "shop_orders": [
            (1, 1, None, "-1.01"),
            (2, 1, "2025-01-31", max_amount),
            (3, 1, "2025-02-01", 4),
            (4, 1),
        ]
    }
    data_dir = inputs(
        **{**SMALL_SHOP, **overrides, "shop_order_lines": equal_lines + extreme_lines}
    )
    assert_rows(
        settle_seller_accounts(spark, data_dir, output_dir),
        brute_force.settle_seller_accounts(data_dir),
    )
    ledger = (
        Warehouse(spark, output_dir)
        .latest()
        .read(settlement.SELLER_LEDGER)
        .where("order_id = 1")
    )
    assert collect_rows(ledger, "seller_id", "share") == [
        (None, Decimal("-0.33")),
        *((n, Decimal("-0.34")) for n in (1, 2)),
    ]


def test_settlement_plan_avoids_product_sort_and_joins_orders_once(
    spark, small_dir, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        settlement, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        captured_dfs.append(settlement.seller_shares(open_shop(spark, small_dir)))
        plans = "".join(map(executed_plan, captured_dfs))
    assert (
        "Sort [product_id" not in plans
        and plans.count("Exchange hashpartitioning(order_id") == 2
    )


@pytest.mark.usefixtures("split_groups")
def test_settlement_of_skewed_orders_matches_brute_force(spark, inputs, output_dir):
    order_specs = [(1, 1, 60), (2, -1, 60), (3, 1, 3), (9, 1, 60)]
    lines = [
        (order_id, i % 9, quantity, 1 + i % 2)
        for order_id, quantity, line_count in order_specs
        for i in range(line_count)
    ]
    data_dir = inputs(
        shop_sellers=zip(range(7)),
        shop_products=[{"id": i, "seller_id": i} for i in range(8)],
        shop_orders=[
            (order_id, 1, f"2025-0{order_id}-01", "10.01") for order_id in range(1, 5)
        ],
        shop_order_lines=[(line_id, *line) for line_id, line in enumerate(lines)],
    )
    assert_rows(
        settle_seller_accounts(spark, data_dir, output_dir),
        brute_force.settle_seller_accounts(data_dir),
    )


def test_unreconciled_shares_are_not_published(
    spark, small_dir, output_dir, monkeypatch
):
    original_shares = settlement.seller_shares
    monkeypatch.setattr(
        settlement,
        "seller_shares",
        lambda shop: original_shares(shop).where("order_id != 3 OR seller_id = 1"),
    )
    with pytest.raises(RuntimeError, match="order 3 differ from its total by -91"):
        settle_seller_accounts(spark, small_dir, output_dir)
    assert Warehouse(spark, output_dir).latest().number == 0


def test_closed_accounts_are_erased_with_receipts_and_not_restored_by_late_upserts(
    spark, inputs, output_dir
):
    data_dir = inputs(**SMALL_SHOP, customer_feed=ACCOUNT_CLOSURES)
    for _ in range(2):
        erase_customer_data(spark, data_dir, output_dir)
    release = Warehouse(spark, output_dir).latest()
    assert release.number == 1
    assert collect_rows(release.read(erasure.ERASURE_RECEIPTS)) == [
        (1, 4, "blanked", 2),
        (4, 6, "removed", 1),
        (9, 7, None, 2),
    ]
    expected = sorted(
        (row["seq"], row["op"], "Sinop" if row["seq"] == 9 else None)
        for row in ACCOUNT_CLOSURES
    )
    assert collect_rows(release.read("customer_feed"), "seq", "op", "city") == expected

    upsert_customers(
        spark,
        inputs(customer_feed=[make_feed_row(1, "upsert", customer_id=1, city="Sinop")]),
        output_dir,
    )
    assert collect_rows(open_shop(spark, output_dir).customers, "id", "city") == [
        (1, None),
        (2, "Ankara"),
        (3, "Çorum"),
    ]


def test_tables_with_residual_pii_are_not_published(
    spark, inputs, output_dir, monkeypatch
):
    monkeypatch.setattr(
        erasure, "_erased", lambda df, _: df.withColumn("outcome", lit("blanked"))
    )
    with pytest.raises(RuntimeError, match="5 written rows"):
        erase_customer_data(
            spark, inputs(**SMALL_SHOP, customer_feed=ACCOUNT_CLOSURES), output_dir
        )
    assert Warehouse(spark, output_dir).latest().number == 0
