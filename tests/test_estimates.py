"""Tests that estimates stay within their stated error bounds on data large enough for the sketches to be inexact."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from tests.support.compare import query, collect_rows
from tillwork.operators.estimates import jobs

PURCHASES_SQL = """
    SELECT DISTINCT c.id, date_trunc('month', o.ordered_at)::DATE, o.customer_id
    FROM shop_order_lines l
    JOIN shop_orders o ON o.id = l.order_id
    JOIN shop_products p ON p.id = l.product_id
    JOIN shop_categories c ON c.id = p.category_id
    WHERE o.customer_id IS NOT NULL
"""


@pytest.fixture(params=["large", "messy"])
def data_dir(request, data_root, messy_dir):
    return messy_dir if request.param == "messy" else str(data_root / "sf0.1")


def test_buyers_per_category_and_month(spark, data_dir):
    buyers = defaultdict(set)
    for category, month, customer in query(
        data_dir, f"{PURCHASES_SQL} AND o.ordered_at IS NOT NULL"
    ):
        for group_key in [
            (category, month),
            (category, None),
            (None, month),
            (None, None),
        ]:
            buyers[group_key].add(customer)
    estimates = collect_rows(jobs.approx_category_buyers(spark, data_dir))
    assert len(estimates) == len(buyers) and {row[:2] for row in estimates} == set(
        buyers
    )
    for category, month, estimate in estimates:
        assert estimate == pytest.approx(len(buyers[category, month]), rel=0.05, abs=3)


def test_category_overlap(spark, data_dir):
    buyers = defaultdict(set)
    for category, _, customer in query(data_dir, PURCHASES_SQL):
        buyers[category].add(customer)
    estimates = collect_rows(jobs.approx_category_overlap(spark, data_dir))
    assert [row[:2] for row in estimates] == list(combinations(sorted(buyers), 2))
    for a, b, intersection_size, union_size in estimates:
        exact = len(buyers[a] & buyers[b]), len(buyers[a] | buyers[b])
        assert 0 <= intersection_size <= union_size and (
            intersection_size,
            union_size,
        ) == pytest.approx(exact, abs=max(0.05 * exact[1], 3))


def check_quantiles(spark, data_dir):
    monthly_totals_sql = "SELECT date_trunc('month', ordered_at)::DATE, list(total_amount ORDER BY total_amount) FROM shop_orders"
    totals = dict(
        query(
            data_dir, f"{monthly_totals_sql} WHERE total_amount IS NOT NULL GROUP BY 1"
        )
    )
    estimates = collect_rows(jobs.approx_order_value_quantiles(spark, data_dir))
    assert len(estimates) == len(totals)
    for month, count, *quantiles in estimates:
        assert count == len(totals[month]) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            lower_rank = bisect_left(totals[month], value)
            upper_rank = bisect_right(totals[month], value)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (probability + 0.005) * count
                and upper_rank >= (probability - 0.005) * count
            )


def test_order_value_quantiles(spark, data_dir):
    check_quantiles(spark, data_dir)


def test_quantiles_for_large_month_with_totals_exceeding_double_precision(
    spark, inputs
):
    rng = random.Random(1)
    totals = (Decimal(rng.randrange(-(10**17), 10**18)) / 100 for _ in range(100_000))
    check_quantiles(
        spark,
        inputs(
            shop_orders=[
                (order_id, 1, None, total) for order_id, total in enumerate(totals)
            ]
        ),
    )


def check_frequent_products(spark, data_dir):
    counts = dict(
        query(
            data_dir,
            "SELECT product_id, count(product_id) FROM shop_order_lines GROUP BY 1",
        )
    )
    line_count = sum(counts.values())
    estimates = dict(collect_rows(jobs.approx_frequent_products(spark, data_dir)))
    assert {
        product for product, count in counts.items() if count >= line_count / 500
    } <= set(estimates)
    for product, estimate in estimates.items():
        assert (
            counts[product] >= line_count / 1000
            and abs(estimate - counts[product]) <= line_count / 2000
        )


def test_frequent_products(spark, data_dir):
    check_frequent_products(spark, data_dir)


def test_frequent_products_when_cardinality_far_exceeds_sketch_size(spark, inputs):
    products = [*range(100)] * 600 + [*range(100, 300)] * 299 + [*range(1000, 181_200)]
    assert len(products) == 500 * 600
    for ordering in (products, products[::-1]):
        lines = [(line_id, 1, product) for line_id, product in enumerate(ordering)]
        check_frequent_products(spark, inputs(shop_order_lines=lines))
