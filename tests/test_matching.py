"""Tests for interval joins, edit distance joins, skylines and purchase sequences against brute-force results."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, format_string, lit

from tests.support import brute_force
from tests.support.compare import assert_rows, executed_plan, collect_rows, settings
from tests.support.inputs import make_feed_row
from tillwork.functions.dates import timestamp_literal
from tillwork.operators.baskets.jobs import frequent_purchase_sequences
from tillwork.operators.customers.jobs import search_customers_with_typos
from tillwork.plans.edit_distance import edit_distance_join
from tillwork.plans.intervals import overlap_join
from tillwork.plans.scratch import materialize
from tillwork.plans.skyline import skyline


def frame(spark, rows, ddl):
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), [field.split()[0] for field in ddl.split(", ")]), ddl
    )


def test_overlap_join_returns_each_pair_once_for_any_interval_length(spark):
    rng = random.Random(0)
    timestamps = [
        datetime(2026, 3, 8)
        + timedelta(microseconds=rng.randint(-4, 4) << rng.randrange(52))
        for _ in range(90)
    ]
    timestamps += [None] * 9 + [datetime.min, datetime.max]
    left, right = (
        [
            (rng.choice([1, 1, 2, None]), n, *rng.choices(timestamps, k=2))
            for n in range(300)
        ]
        for _ in range(2)
    )

    def overlaps(*intervals):
        return all(
            None in (a[2], b[3]) or a[2] < b[3] for a in intervals for b in intervals
        )

    input_dfs = (
        frame(
            spark,
            rows,
            f"key long, {side} long, {side}_from timestamp_ntz, {side}_to timestamp_ntz",
        )
        for side, rows in (("a", left), ("b", right))
    )
    pairs_df = overlap_join(
        *input_dfs, "key", ("a_from", "a_to"), ("b_from", "b_to")
    ).select("a", "b")
    assert_rows(
        pairs_df,
        [
            (a[1], b[1])
            for a in left
            for b in right
            if a[0] and a[0] == b[0] and overlaps(a, b)
        ],
    )
    assert "NestedLoop" not in executed_plan(
        pairs_df
    ) and "Cartesian" not in executed_plan(pairs_df)


def test_overlap_join_avoids_cross_product_on_hot_key(spark):
    def make_intervals(side, offset):
        start = timestamp_literal("2026-01-01") + lit(timedelta(seconds=1)) * (
            col("id") * 2 + offset
        )
        columns = lit(1), start, start + lit(timedelta(seconds=2))
        return (
            spark.range(200_000)
            .select(*columns)
            .toDF("key", f"{side}_from", f"{side}_to")
        )

    pairs_df = overlap_join(
        make_intervals("a", 0),
        make_intervals("b", 1),
        "key",
        ("a_from", "a_to"),
        ("b_from", "b_to"),
    )
    assert pairs_df.count() == 399_999


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_edit_distance_join_finds_all_pairs_of_short_and_long_strings(
    spark, max_distance
):
    rng = random.Random(max_distance)

    def add_typos(text):
        for _ in range(rng.randint(0, 4)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *"abş🎁"])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    candidates = {
        "".join(rng.choices("abş🎁", k=length)) for length in [*range(26)] * 3 + [600]
    }
    queries = {add_typos(text) for text in sorted(candidates) for _ in range(8)}
    distances = (
        (query, candidate, brute_force.edit_distance(query, candidate, max_distance))
        for query in queries
        for candidate in candidates
    )
    input_dfs = frame(spark, zip(queries), "a string"), frame(
        spark, zip(candidates), "b string"
    )
    assert_rows(
        edit_distance_join(*input_dfs, max_distance),
        [row for row in distances if row[2] <= max_distance],
    )


def test_edit_distance_join_does_not_broadcast_exploded_signatures_of_small_table(
    spark,
):
    input_dfs = (
        materialize(spark.range(10).select(format_string("text %d", "id").alias(name)))
        for name in "ab"
    )
    pairs_df = edit_distance_join(*input_dfs, 2)
    assert "Broadcast" not in executed_plan(pairs_df)
    assert len(pairs_df.collect()) == 100


def test_names_are_normalized_and_ranked_by_turkish_collation(spark, inputs):
    # Synthetic names, one of which has a dotted capital I in decomposed (NFD) form.
    names = [
        "Zak",
        "ÇAK",
        "Dak",
        "Iak",
        "éak",
        "-ak",
        "Cak",
        "Ak",
        "İak",
        " I\u0307AK  ",
        "",
    ]
    feed = [
        make_feed_row(1, "upsert", last_name="BAK "),
        make_feed_row(2, "upsert", first_name=" "),
        make_feed_row(3, "x", last_name="Zak"),
    ]
    data_dir = inputs(shop_customers=list(enumerate(names)), customer_feed=feed)
    ranked = collect_rows(
        search_customers_with_typos(spark, data_dir),
        "place",
        "matched_name",
        "customer_count",
    )
    expected = ["-ak", "éak", "ak", "cak", "çak", "dak", "ıak", "iak", "zak"]
    assert ranked == [
        (rank, name, 1 + (name == "iak")) for rank, name in enumerate(expected, 1)
    ]


@pytest.mark.usefixtures("split_groups")
def test_skyline_across_many_slabs_keeps_ties_and_drops_dominated_points(spark):
    rng = random.Random(0)
    xy_points = [
        (rng.choice([1, 1, 1, 2, None]), rng.randrange(30), rng.randrange(30))
        for _ in range(1500)
    ]
    rows = [
        (group, x, y, 60 - x - y + rng.choice([0, 0, 1, 3, 25]))
        for group, x, y in xy_points
    ]
    rows += [(3, 7, y, -y // 2) for y in range(100)]

    def dominates(point, other):
        return (
            point != other
            and point[0] == other[0]
            and all(a <= b for a, b in zip(point[1:], other[1:]))
        )

    points_df = frame(
        spark, [*rows, (1, None, 0, 0)], "shelf long, x long, y long, z long"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        result_df = skyline(
            points_df, "shelf", [col(axis) for axis in "xyz"], slab_size=40
        )
    assert_rows(
        result_df,
        [
            row
            for row in rows
            if row[0] and not any(dominates(other, row) for other in rows)
        ],
    )


@pytest.mark.usefixtures("split_groups")
def test_purchase_sequences_with_histories_spanning_multiple_pages(spark, inputs):
    rng, orders, lines = random.Random(0), [], []
    for customer in range(12):
        baskets = [rng.sample([-1, 2, 10, 11], rng.randint(1, 3)) for _ in range(4)]
        baskets += [
            [rng.choice([2, 10] if customer == 0 else [11])]
            for _ in range(200 * (customer < 2))
        ]
        rng.shuffle(baskets)
        for day, basket in enumerate(baskets):
            for product in basket:
                orders.append(
                    (len(orders), customer, datetime(2025, 1, 1) + timedelta(day))
                )
                lines.append((len(lines), len(lines), product))
    data_dir = inputs(shop_orders=orders, shop_order_lines=lines)
    expected = brute_force.frequent_purchase_sequences(data_dir, min_customers=4)
    assert any("," in pattern and steps > 2 for pattern, steps, *_ in expected)
    assert_rows(frequent_purchase_sequences(spark, data_dir, min_customers=4), expected)
