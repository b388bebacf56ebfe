"""Test jobs against hand-computed results on small synthetic datasets with nulls, ties and orphaned foreign keys."""

from datetime import date, datetime, timedelta

import pytest

from tests.support.compare import assert_rows
from tests.support.inputs import make_feed_row, write_inputs
from tillwork.cli import JOBS

DECEMBER = date(2024, 12, 1)
JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
NEW_YEARS_EVE = datetime(2024, 12, 31, 23, 59, 59, 999_999)
NEW_YEAR = datetime(2025, 1, 1)

SHOP = {
    "shop_customers": [
        (1, "Ada", "Ak", None, "Çorum", NEW_YEARS_EVE),
        (2, "Ada", "Ak", None, "corum", "2024-12-01"),
        (3, None, "Su", None, None, "2025-03-01"),
        (4, "Can", None, None, "", None),
    ],
    "shop_categories": [(1, "Kitap"), (2, "Kitap"), (3, None)],
    "shop_sellers": [(1, "Merkez Depo"), (2, "merkez depo"), (3, "Merkez Depo")],
    "shop_products": [
        (1, "a", 10, 5, 1, 1),
        (2, "a", None, 2, 1, 2),
        (3, None, 4, -1, 2, 99),
        (4, "d", 1, None, None, 1),
    ],
    "shop_orders": [
        (1, 1, NEW_YEARS_EVE, 10, "card"),
        (2, 1, NEW_YEAR, None, "card"),
        (3, 2, NEW_YEAR, 10, "Card"),
        (4, 3, "2025-02-10", None, ""),
        (5, 99, None, -4, None),
        (6, None, None, 9, None),
    ],
    "shop_order_lines": [
        (1, 1, 1, 2, 10),
        (2, 2, 1, 4, 10),
        (3, 2, 1, -1, 10),
        (4, 99, 1, 1, 7),
        (5, 3, 2, None, 5),
        (6, 5, 4, 3, None),
        (7, 1, 99, 8, 8),
    ],
}

EXPECTED_RESULTS = {
    "product_catalog": [
        (1, "a", 10, 5, "Kitap", "Merkez Depo"),
        (2, "a", None, 2, "Kitap", "merkez depo"),
        (3, None, 4, -1, "Kitap", None),
        (4, "d", 1, None, None, "Merkez Depo"),
    ],
    "category_products": [
        (1, "Kitap", 1, "a"),
        (1, "Kitap", 2, "a"),
        (2, "Kitap", 3, None),
        (3, None, None, None),
    ],
    "seller_products": [
        (1, "Merkez Depo", 1, "a"),
        (1, "Merkez Depo", 4, "d"),
        (2, "merkez depo", 2, "a"),
        (3, "Merkez Depo", None, None),
    ],
    "product_order_history": [
        (1, 1, 1, 1, NEW_YEARS_EVE, 2, 10),
        (1, 2, 2, 1, NEW_YEAR, 4, 10),
        (1, 3, 2, 1, NEW_YEAR, -1, 10),
        (4, 6, 5, 99, None, 3, None),
    ],
    "sales_by_seller": [
        (1, "Merkez Depo", 9, 57),
        (2, "merkez depo", 0, 0),
        (3, "Merkez Depo", 0, 0),
    ],
    "sales_by_city": [("Çorum", 1, 2, 10), ("corum", 1, 1, 10), (None, 1, 1, 0)],
    "sales_by_payment_type": [
        ("card", 2, 10),
        ("Card", 1, 10),
        ("", 1, 0),
        (None, 2, 5),
    ],
    "monthly_order_value": [
        (DECEMBER, 10, 10.0),
        (JANUARY, 10, 10.0),
        (FEBRUARY, 0, None),
        (None, 5, 2.5),
    ],
    "top_customers_by_spend": [
        (1, "Ada", "Ak", 10, 1),
        (2, "Ada", "Ak", 10, 2),
        (3, None, "Su", 0, 3),
    ],
    "monthly_registrations": [(DECEMBER, 2), (date(2025, 3, 1), 1), (None, 1)],
    "category_sales_trend": [
        (1, DECEMBER, 20, 20, None, None),
        (1, JANUARY, 30, 30, 0.5, None),
        (1, FEBRUARY, 0, 30, -1.0, None),
        *(
            (category, month, 0, 0, None, None)
            for category in (2, 3)
            for month in (DECEMBER, JANUARY, FEBRUARY)
        ),
    ],
    "cohort_retention": [(DECEMBER, 0, 2, 1, 1, 0.5), (DECEMBER, 1, 2, 2, 2, 1.0)],
    "stock_by_category": [(1, "Kitap", 7, 50), (2, "Kitap", -1, -4), (3, None, 0, 0)],
}


def day(day_of_month, hour=0):
    """Return the timestamp for the given day and hour in January 2026."""
    return datetime(2026, 1, day_of_month, hour)


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("by_hand"), SHOP)


@pytest.fixture
def run(spark, inputs):
    return lambda name, **tables: JOBS[name](spark, inputs(**tables))


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_matches_expected_results(spark, shop_dir, name):
    assert_rows(JOBS[name](spark, shop_dir), EXPECTED_RESULTS[name])


def test_category_month_best_sellers(run):
    quantities = {1: 9, 2: 9, 3: 0, 4: None, 5: -1}
    result = run(
        "category_month_best_sellers",
        shop_categories=[(1,)],
        shop_products=[(product_id, "p", 1, 1, 1) for product_id in range(1, 7)],
        shop_orders=[(1, None, NEW_YEAR), (2, None, None)],
        shop_order_lines=[
            *(
                (product_id, 1, product_id, units)
                for product_id, units in quantities.items()
            ),
            (6, 2, 6, 99),
        ],
    )
    assert_rows(
        result,
        [
            (JANUARY, 1, *row)
            for row in [(1, "p", 9, 1), (2, "p", 9, 1), (3, "p", 0, 3), (4, "p", 0, 3)]
        ],
    )


def test_sales_cube(run):
    result = run(
        "sales_cube",
        shop_products=[(1, "a", 1, 1, 7), (2, "b", 1, 1, None)],
        shop_orders=[(1, None, NEW_YEAR, None, None)],
        shop_order_lines=[
            (1, 1, 1, 2, 5),
            (2, 1, 2, 3, None),
            (3, 1, 99, 1, 1),
            (4, 99, 1, 1, 1),
        ],
    )
    by_category = [(False, 7, 2, 10), (False, None, 3, 0), (True, None, 5, 10)]
    expected = [
        (
            month is None,
            all_categories,
            all_payments,
            month,
            category,
            None,
            1,
            units,
            revenue,
        )
        for month in (JANUARY, None)
        for all_payments in (False, True)
        for all_categories, category, units, revenue in by_category
    ]
    assert_rows(result, expected)


def test_customer_rfm_scores(run):
    orders = [
        (1, "2025-12-31 23:59", 5),
        (1, "2025-01-01", 5),
        (2, "2025-12-31", None),
        (3, "2025-12-01", 10),
    ]
    orders += [(4, "2026-01-01", 99), (4, None, 99), (99, "2025-12-01", 1)]
    result = run(
        "customer_rfm_scores",
        shop_customers=[(1,), (2,), (3,), (4,)],
        shop_orders=[(order_id, *order) for order_id, order in enumerate(orders)],
    )
    assert_rows(
        result, [(1, 1, 2, 10, 2, 4, 2), (2, 1, 1, 0, 2, 1, 1), (3, 31, 1, 10, 1, 1, 2)]
    )


def test_customer_order_sequence(run):
    orders = [
        (3, 9, NEW_YEARS_EVE, None),
        (2, 9, NEW_YEAR, 1),
        (1, 9, NEW_YEAR, 5),
        (4, 9, None, 7),
        (5, None, NEW_YEAR),
    ]
    expected = [
        (3, 9, NEW_YEARS_EVE, 1, None, 0),
        (1, 9, NEW_YEAR, 2, 1, 5),
        (2, 9, NEW_YEAR, 3, 0, 6),
    ]
    assert_rows(run("customer_order_sequence", shop_orders=orders), expected)


def test_rolling_active_customers(run):
    orders = [
        (1, 1, day(1)),
        (2, 1, day(1, 9)),
        (3, 2, day(2)),
        (4, 2, day(31)),
        (5, None, day(3)),
        (6, 3, None),
    ]
    counts = [
        (1, 1, 1, 1),
        (1, 2, 2, 1),
        *[(0, 2, 2, 0)] * 5,
        (0, 1, 2, 0),
        *[(0, 0, 2, 0)] * 22,
        (1, 1, 1, 0),
    ]
    expected = [
        (day(day_of_month).date(), *row) for day_of_month, row in enumerate(counts, 1)
    ]
    assert_rows(run("rolling_active_customers", shop_orders=orders), expected)


def test_standardize_cities(run):
    expected = [
        (1, "Işıklı", "isikli", "Işıklı"),
        (2, "Işıklı", "isikli", "Işıklı"),
        (3, "ISIKLI", "isikli", "Işıklı"),
        (4, "yeni köy", "yeni koy", " Yeni  Koy"),
        (5, " Yeni  Koy", "yeni koy", " Yeni  Koy"),
        (6, " ", None, None),
        (7, None, None, None),
    ]
    customers = [
        {"id": customer_id, "city": city} for customer_id, city, *_ in expected
    ]
    assert_rows(run("standardize_cities", shop_customers=customers), expected)


def test_customer_identity_groups(run):
    emails = {1: "a@x", 2: " A@X ", 3: "b@x", 4: "none", 5: "none", 6: None}
    emails |= dict.fromkeys(range(10, 30), "club@x") | dict.fromkeys(
        range(30, 51), "guest@x"
    )
    result = run(
        "customer_identity_groups",
        shop_customers=[
            {"id": customer_id, "email": email} for customer_id, email in emails.items()
        ],
        customer_feed=[
            make_feed_row(1, "upsert", customer_id=2, email="b@x"),
            make_feed_row(2, "upsert", customer_id=99, email="club@x"),
        ],
    )
    linked = [
        *((customer_id, 1, 3) for customer_id in (1, 2, 3)),
        *((customer_id, 10, 20) for customer_id in range(10, 30)),
    ]
    assert_rows(
        result,
        linked
        + [(customer_id, customer_id, 1) for customer_id in (4, 5, 6, *range(30, 51))],
    )


PRICE_CHANGES = [
    make_feed_row(5, "set_price", product_id=1, price=10, logged_at=day(1)),
    make_feed_row(2, "set_price", product_id=1, price=99, logged_at=day(2)),
    *[make_feed_row(3, "upsert_product", product_id=1, price=12, logged_at=day(2))] * 2,
    make_feed_row(1, "set_price", product_id=1, price=None, logged_at=day(3)),
    make_feed_row(4, "set_price", product_id=9, price=3, logged_at=day(2)),
]


def test_product_price_history(run):
    result = run(
        "product_price_history",
        shop_products=[(1, "a", 10), (2, "b", None)],
        catalog_feed=PRICE_CHANGES,
    )
    assert_rows(
        result,
        [(1, 1, 10, None, day(2)), (1, 2, 12, day(2), None), (2, 1, None, None, None)],
    )


def test_list_price_at_sale(run):
    expected = [
        (1, 1, day(1, 23), 11, 10, -2),
        (2, 1, day(2), 11, 12, 2),
        (3, 1, day(4), None, 12, None),
        (4, 9, day(1), 1, None, None),
        (5, 9, day(2), 1, 3, 4),
        (6, None, day(2), 1, None, None),
    ]
    lines = [
        make_feed_row(
            seq,
            "place",
            product_id=product_id,
            logged_at=logged_at,
            unit_price=price,
            quantity=2,
        )
        for seq, product_id, logged_at, price, *_ in expected
    ]
    result = run(
        "list_price_at_sale",
        shop_products=[(1, "a", 10)],
        catalog_feed=PRICE_CHANGES,
        line_feed=lines * 2,
    )
    assert_rows(result, expected)


def test_line_price_outliers(run):
    prices = [(1, price) for price in (2, 3, 9, 20, 27, 28, None)] + [
        (2, price) for price in (1, 1, 1, 100, None)
    ]
    lines = [
        (line_id, None, product_id, None, price)
        for line_id, (product_id, price) in enumerate(prices)
    ]
    assert_rows(
        run("line_price_outliers", shop_order_lines=lines),
        [(0, None, 1, 2, 9, "low"), (5, None, 1, 28, 9, "high")],
    )


def test_price_elasticity(run):
    # When the price doubles, demand drops to a quarter for product 1 and is unchanged for product 2.
    sales = [
        (1, 8, 1),
        (1, 2, 2),
        (2, 3, 50),
        (2, 3, 100),
        (2, 0, 7),
        (2, 7, None),
        (3, 1, 5),
        (3, 9, 5),
        (4, 1, 1),
    ]
    result = run(
        "price_elasticity",
        shop_categories=[(1,), (2,), (3,)],
        shop_products=[
            (product_id, "p", 1, 1, category)
            for product_id, category in [(1, 1), (2, 1), (3, 2), (4, None)]
        ],
        shop_order_lines=[(line_id, None, *sale) for line_id, sale in enumerate(sales)],
    )
    assert_rows(result, [(1, 4, 2, -1.0), (2, 2, 1, None)])


def test_stock_cover(run):
    result = run(
        "stock_cover",
        shop_products=[(1, "a", 1, 2), (2, "b", 1, -3), (3, "c", 1, None)],
        shop_orders=[
            (1, 1, "2025-10-02 23:59"),
            (2, 1, "2025-10-03"),
            (3, 1, "2025-12-31 23:59"),
            (4, 1, day(1)),
        ],
        shop_order_lines=[
            (1, 1, 1, 99),
            (2, 2, 1, 12),
            (3, 3, 1, -2),
            (4, 4, 1, 99),
            (5, 2, 2, -1),
            (6, 2, 3, None),
        ],
    )
    assert_rows(result, [(1, 2, 10, 18.0, 2), (2, 0, -1, None, 0), (3, 0, 0, None, 0)])


def test_stockout_periods(run):
    movements = [
        (day(1), -9),
        (day(1), 9),
        (day(2), -2),
        (day(3), -4),
        (day(4), 5),
        (day(5), -1),
        (None, 50),
        (day(6), None),
    ]
    feed = [
        make_feed_row(seq, product_id=1, moved_at=moved_at, delta=delta)
        for seq, (moved_at, delta) in enumerate(movements)
    ]
    result = run(
        "stockout_periods",
        shop_products=[(1, "a", 1, 2), (2, "b", 1, None)],
        stock_movements=feed * 2,
    )
    assert_rows(
        result,
        [(1, 1, day(2), day(4), -4), (1, 2, day(5), None, 0), (2, 1, None, None, 0)],
    )


def test_stream_order_intake(run):
    expected = [
        (1, 7, 1, day(1, 1), None, "accepted", False),
        (2, 7, 1, day(1, 1) - timedelta(microseconds=1), None, "accepted", True),
        (3, None, None, None, None, "null_key", False),
        (4, 1, None, None, None, "duplicate_key", False),
        (5, 8, 99, day(1), None, "missing_parent", True),
    ]
    feed = [
        make_feed_row(
            seq,
            "place",
            order_id=order_id,
            customer_id=customer_id,
            ordered_at=ordered_at,
            logged_at=day(1, 2),
        )
        for seq, order_id, customer_id, ordered_at, *_ in expected
    ]
    assert_rows(
        run(
            "stream_order_intake",
            **SHOP,
            order_feed=[*feed, *feed, make_feed_row(6, "update", order_id=1)],
        ),
        expected,
    )


def test_stream_monthly_order_counts(run):
    feed = [
        make_feed_row(1, "delete", order_id=8),
        make_feed_row(2, "place", order_id=8, ordered_at=day(1)),
        make_feed_row(4, "place", order_id=7, ordered_at=day(1)),
        make_feed_row(3, "place", order_id=7),
        make_feed_row(5, "place", order_id=1, ordered_at=day(1)),
        make_feed_row(6, "delete", order_id=4),
        make_feed_row(7, "place", ordered_at=day(1)),
    ]
    assert_rows(
        run("stream_monthly_order_counts", **SHOP, order_feed=feed),
        [(DECEMBER, 1), (JANUARY, 2), (None, 3)],
    )


def test_stream_category_sales(run):
    lines = [
        (1, 2, None, 1),
        (1, 1, 7, 1),
        (2, 5, None, 1),
        (3, None, 4, 2),
        (4, 1, 1, 2),
        (None, 1, 1, 2),
    ]
    feed = [
        make_feed_row(
            seq,
            "place",
            product_id=product_id,
            quantity=units,
            unit_price=price,
            logged_at=day(day_of_month, 23),
        )
        for seq, (product_id, units, price, day_of_month) in enumerate(lines)
    ]
    expected = [
        (date(2026, 1, 1), 1, "Kitap", 3, 8, 27),
        (date(2026, 1, 2), 2, "Kitap", 1, 0, 0),
    ]
    assert_rows(run("stream_category_sales", **SHOP, line_feed=feed * 2), expected)


def test_stream_best_sellers(run):
    lines = [
        (2, 5, day(10, 23)),
        (1, 5, day(16)),
        (3, None, day(10)),
        (None, 9, day(10)),
    ]
    feed = [
        make_feed_row(
            seq, "place", product_id=product_id, quantity=units, logged_at=logged_at
        )
        for seq, (product_id, units, logged_at) in enumerate(lines)
    ]
    rankings = [
        *((start, 1, 2) for start in range(4, 10)),
        (10, 2, 2),
        *((start, 1, 1) for start in range(10, 17)),
    ]
    expected = [
        (day(start).date(), rank, product_id, 5) for start, rank, product_id in rankings
    ]
    assert_rows(run("stream_best_sellers", line_feed=feed * 2), expected)
