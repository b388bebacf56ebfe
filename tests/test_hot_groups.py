"""Stress tests for jobs that switch strategy on skewed data, such as a very large order or a hot product."""

import random
from datetime import datetime, timedelta

import pytest

from tests.support import brute_force
from tests.support.compare import assert_rows, work_done
from tests.support.inputs import make_feed_row
from tillwork import open_shop
from tillwork.operators.baskets import jobs as baskets
from tillwork.operators.baskets import purchase_sequences
from tillwork.operators.baskets.pairs import get_basket_items, count_product_pairs
from tillwork.operators.inventory.jobs import allocate_stock


def make_order_lines(orders):
    items = [
        (order_id, product)
        for order_id, products in enumerate(orders)
        for product in products
    ]
    return [(line_id, *item) for line_id, item in enumerate(items)]


@pytest.mark.usefixtures("split_groups")
@pytest.mark.parametrize("min_orders", [1, 2, 4])
def test_counts_pairs_that_cooccur_only_in_oversized_orders(spark, inputs, min_orders):
    rng = random.Random(min_orders)
    data_dir = inputs(
        shop_order_lines=make_order_lines(
            rng.choices(range(40), k=size) for size in [30] * 6 + [8, 4, 3, 2] * 6
        )
    )
    expected = [
        (*pair, count)
        for pair, count in brute_force.pair_counts(data_dir, min_orders).items()
    ]
    assert_rows(
        count_product_pairs(get_basket_items(open_shop(spark, data_dir)), min_orders),
        expected,
    )


def test_counts_full_catalog_order_without_enumerating_all_pairs(spark, inputs):
    data_dir = inputs(
        shop_order_lines=make_order_lines(
            [range(100_000), range(100_000), [1, 2], [2, 99_999, 100_000]]
        )
    )
    expected = [(1, 2, 3, 1.0, 0.75, 1.0), (2, 99_999, 3, 0.75, 1.0, 1.0)]
    assert_rows(baskets.products_bought_together(spark, data_dir), expected)


def test_counts_order_with_every_frequent_product_without_enumerating_all_itemsets(
    spark, inputs
):
    single_item_orders = [[product] for product in range(20_000)] * 5
    data_dir = inputs(
        shop_order_lines=make_order_lines(
            [range(20_000), *single_item_orders, *[[1, 2, 3]] * 4]
        )
    )
    expected = [("1,2", 2, 5), ("1,3", 2, 5), ("2,3", 2, 5), ("1,2,3", 3, 5)]
    assert_rows(
        baskets.frequent_product_sets(spark, data_dir, one_in=100_000), expected
    )


def test_frequent_itemsets_have_no_size_limit(spark, inputs):
    orders = [[*range(5, 12), 100 + offset] for offset in range(5)] + [[-1, 9, 10]] * 4
    data_dir = inputs(shop_order_lines=make_order_lines(orders))
    expected = brute_force.frequent_product_sets(data_dir)
    assert ("5,6,7,8,9,10,11", 7, 5) in expected
    assert_rows(baskets.frequent_product_sets(spark, data_dir), expected)


def test_only_customers_with_long_histories_are_rejoined_at_each_step(
    spark, inputs, monkeypatch
):
    histories = {
        0: [[1, 2, 3], [1, 3]],
        1: [[1, 2], [1]],
        2: [[1], [3]],
        3: [[2], [1], [2]],
    }
    purchases = [
        (customer, day, basket)
        for customer, history in histories.items()
        for day, basket in enumerate(history, 1)
    ]
    data_dir = inputs(
        shop_orders=[
            (order_id, customer, f"2025-01-0{day}")
            for order_id, (customer, day, _) in enumerate(purchases)
        ],
        shop_order_lines=make_order_lines(basket for *_, basket in purchases),
    )
    original_projection = purchase_sequences._projection
    joined_customer_ids = set()

    def spy_projection(match_ends_df):
        joined_customer_ids.update(row.customer_id for row in match_ends_df.collect())
        return original_projection(match_ends_df)

    monkeypatch.setattr(purchase_sequences, "_projection", spy_projection)
    monkeypatch.setitem(vars(purchase_sequences), "_BRIEF_PRODUCTS", 2)
    result_df = baskets.frequent_purchase_sequences(spark, data_dir, min_customers=2)
    assert_rows(
        result_df,
        [
            ("1>1", 2, 2, 0.5),
            ("1>3", 2, 2, 0.5),
            ("2>1", 2, 3, 1.0),
            ("1,2>1", 2, 2, 1.0),
        ],
    )
    assert joined_customer_ids == {0}


def test_infrequent_product_lines_are_not_reread_after_pruning(spark, inputs):
    orders = [
        (order_id, order_id % 2, f"2025-01-0{1 + order_id // 2}")
        for order_id in range(4)
    ]
    lines = make_order_lines([[1, *range(100, 1100)], [1], [2], [2]])
    with work_done(spark) as metrics:
        result_df = baskets.frequent_purchase_sequences(
            spark, inputs(shop_orders=orders, shop_order_lines=lines), min_customers=2
        )
    assert_rows(result_df, [("1>2", 2, 2, 1.0)])
    # Expect three passes: read the input, count both customers and lines, and filter out infrequent products.
    assert metrics["rows_read"] < 3.5 * len(lines)


def test_only_extendable_patterns_and_customers_are_projected(
    spark, inputs, monkeypatch
):
    histories = [
        [[5], [1, 2]],
        [[5], [1, 2]],
        [[5], [1]],
        [[5], [2], [5]],
        [[5]],
        [[2]],
    ]
    purchases = [
        (customer, day, basket)
        for customer, history in enumerate(histories)
        for day, basket in enumerate(history, 1)
    ]
    data_dir = inputs(
        shop_orders=[
            (order_id, customer, f"2025-01-0{day}")
            for order_id, (customer, day, _) in enumerate(purchases)
        ],
        shop_order_lines=make_order_lines(basket for *_, basket in purchases),
    )
    original_extend = purchase_sequences._extended_in_place
    row_counts = []

    def spy_extend(match_ends_df):
        row_counts.append(match_ends_df.count())
        return original_extend(match_ends_df)

    monkeypatch.setattr(purchase_sequences, "_extended_in_place", spy_extend)
    result_df = baskets.frequent_purchase_sequences(spark, data_dir, min_customers=2)
    assert_rows(
        result_df, [("5>1", 2, 3, 0.6), ("5>2", 2, 3, 0.6), ("5>1,2", 2, 2, 0.4)]
    )
    # In the first step, four customers can extend prefix 5, two can extend 1 and one can extend 2.
    # In the second, two can extend 5>1, but only one can extend 5>2, so that prefix is pruned.
    assert row_counts == [7, 2, 0]


@pytest.mark.parametrize(("one_in", "expected"), [(3, [("1>2", 2, 2, 1.0)]), (2, [])])
def test_support_counts_distinct_buyers_of_any_product_and_ignores_nulls(
    spark, inputs, one_in, expected
):
    first_day, second_day = "2025-01-01", "2025-01-02"
    purchases = [
        (0, first_day, [1]),
        (0, second_day, [2]),
        (1, first_day, [1]),
        (1, second_day, [2]),
        (2, first_day, [7]),
        (3, first_day, [8]),
    ]
    purchases += [
        (4, first_day, [9, 9, 9]),
        (4, second_day, [9]),
        (5, first_day, [None]),
        (6, None, [9]),
        (7, first_day, []),
    ]
    purchases += [
        (8, first_day, [None]),
        (9, None, [9]),
        (10, first_day, []),
        (None, first_day, [9]),
        (None, second_day, [9]),
    ]
    orders = [
        (order_id, customer, ordered_at)
        for order_id, (customer, ordered_at, _) in enumerate(purchases)
    ]
    data_dir = inputs(
        shop_orders=orders * 2,
        shop_order_lines=make_order_lines(basket for *_, basket in purchases) * 2,
    )
    assert_rows(
        baskets.frequent_purchase_sequences(
            spark, data_dir, min_customers=1, one_in=one_in
        ),
        expected,
    )


@pytest.mark.usefixtures("split_groups")
def test_sequences_span_pages_without_the_product_and_ignore_nulls_and_duplicates(
    spark, inputs
):
    def make_history(customer, daily_baskets):
        return [
            (customer, datetime(2025, 1, 1) + timedelta(day), basket)
            for day, basket in enumerate(daily_baskets)
        ]

    purchases = make_history(
        0, [[1], *[[9]] * 140, [1, 2, 2], *[[9]] * 70, [3]]
    ) + make_history(1, [[1, 2], [3, None]])
    purchases += (
        make_history(2, [[9]])
        + make_history(None, [[1], [3]])
        + [(2, None, [1]), purchases[-1]]
    )
    orders = [
        (order_id, customer, ordered_at)
        for order_id, (customer, ordered_at, _) in enumerate(purchases)
    ]
    lines = [
        *make_order_lines(basket for *_, basket in purchases),
        (-1, None, 1),
        (-2, 10_000, 1),
    ]
    data_dir = inputs(
        shop_orders=orders + orders[:3], shop_order_lines=lines + lines[:3]
    )
    result_df = baskets.frequent_purchase_sequences(spark, data_dir, min_customers=2)
    assert_rows(
        result_df, [("1>3", 2, 2, 1.0), ("2>3", 2, 2, 1.0), ("1,2>3", 2, 2, 1.0)]
    )


def test_centrality_converges_on_star_and_long_path_graphs(spark, inputs):
    star_edges = [[0, leaf] for leaf in range(1, 1500)]
    path_edges = [[-node, -node - 1] for node in range(1, 60)]
    data_dir = inputs(
        shop_order_lines=make_order_lines(
            (star_edges + path_edges) * 2 + [[-1, -2]] * 300
        )
    )
    assert_rows(
        baskets.product_centrality(spark, data_dir),
        brute_force.product_centrality(data_dir),
        0.001,
    )


@pytest.mark.usefixtures("split_groups")
def test_allocation_when_requests_alternately_fit_and_just_exceed_stock(
    spark, inputs, output_dir
):
    quantities = [
        quantity
        for remaining_stock in range(60, 0, -1)
        for quantity in (1, remaining_stock)
    ]
    feed = [
        make_feed_row(seq, "place", product_id=1, quantity=quantity)
        for seq, quantity in enumerate(quantities)
    ]
    feed += [
        make_feed_row(
            1000 + offset, "place", order_id=2**62 + 1, product_id=2, quantity=2**30
        )
        for offset in range(40)
    ]
    data_dir = inputs(
        shop_products=[(1, "a", 1, 60), (2, "b", 1, 2**31 - 1), (3, "c", 1, -2)],
        line_feed=feed,
    )
    assert_rows(
        allocate_stock(spark, data_dir, output_dir),
        brute_force.allocate_stock(data_dir),
    )
    assert_rows(
        open_shop(spark, output_dir).products.select("id", "stock"),
        [(1, 0), (2, 2**30 - 1), (3, -2)],
    )
