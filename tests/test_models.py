"""Tests for model quality on held-out data and for the absence of data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, when

from tests.support.compare import (
    assert_rows,
    executed_plan,
    query,
    collect_rows,
    settings,
)
from tests.support.messy_shop import messy_shop
from tillwork import open_shop
from tillwork.operators.models import anomalies, jobs, recommendations
from tillwork.plans.scratch import materialize
from tillwork.plans.skew import MIN_HEAVY_ROWS_KEY, find_heavy_keys
from tillwork.schema import ORDER_LINES, ORDERS

PURCHASES_SQL = """
    SELECT DISTINCT o.ordered_at < TIMESTAMP '2025-10-01', c.id, p.id
    FROM shop_order_lines l
    JOIN shop_orders o ON o.id = l.order_id
    JOIN shop_customers c ON c.id = o.customer_id
    JOIN shop_products p ON p.id = l.product_id
    WHERE o.ordered_at IS NOT NULL
"""
EARLY_BUYERS_SQL = """
    SELECT c.id, count(*) FILTER (o.ordered_at < TIMESTAMP '2025-10-01') AS past_orders,
           bool_or(o.ordered_at::DATE BETWEEN DATE '2025-10-01' AND DATE '2025-12-31')
    FROM shop_orders o JOIN shop_customers c ON c.id = o.customer_id
    GROUP BY c.id HAVING past_orders > 0
"""
DAILY_UNITS_SQL = """
    SELECT p.category_id, o.ordered_at::DATE, coalesce(sum(l.quantity), 0)
    FROM shop_order_lines l JOIN shop_orders o ON o.id = l.order_id JOIN shop_products p ON p.id = l.product_id
    GROUP BY ALL
"""
BUYERS_SQL = """
    SELECT c.id, DATE '2026-01-01' - max(o.ordered_at)::DATE, count(*), coalesce(sum(o.total_amount), 0)
    FROM shop_orders o JOIN shop_customers c ON c.id = o.customer_id
    WHERE o.ordered_at < TIMESTAMP '2026-01-01'
    GROUP BY c.id
"""


def ids(data_dir, table):
    return {row_id for (row_id,) in query(data_dir, f"SELECT id FROM {table}")}


def keep_orders_before(tables, cutoff):
    return {
        **tables,
        "shop_orders": [
            order
            for order in tables["shop_orders"]
            if (order["ordered_at"] or cutoff) < cutoff
        ],
    }


def recommendation_hits(spark, data_dir):
    """Validate the recommendation lists and return the hit counts of the model and a popularity baseline."""
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    recs_by_customer = defaultdict(list)
    for is_train, customer, product in query(data_dir, PURCHASES_SQL):
        (train_purchases if is_train else test_purchases)[customer].add(product)
    for customer, *rec in collect_rows(jobs.recommend_products(spark, data_dir)):
        recs_by_customer[customer].append(rec)
    products = ids(data_dir, "shop_products")
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    popular_products = sorted(
        products, key=lambda product: (-buyer_counts[product], product)
    )

    assert set(recs_by_customer) == {
        customer
        for customer, purchased in train_purchases.items()
        if purchased != products
    }
    hits = baseline_hits = 0
    for customer, recs in recs_by_customer.items():
        ranks, recommended, scores = zip(*recs)
        assert ranks == tuple(
            range(1, min(10, len(products) - len(train_purchases[customer])) + 1)
        )
        assert len(
            products.intersection(recommended) - train_purchases[customer]
        ) == len(ranks)
        assert np.isfinite(scores).all() and list(scores) == sorted(
            scores, reverse=True
        )
        hits += not test_purchases[customer].isdisjoint(recommended)
        baseline_recs = (
            product
            for product in popular_products
            if product not in train_purchases[customer]
        )
        baseline_hits += not test_purchases[customer].isdisjoint(
            islice(baseline_recs, 10)
        )
    return hits, baseline_hits


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    hits, baseline_hits = recommendation_hits(spark, sample_dir)
    assert hits > 1.25 * baseline_hits


@pytest.mark.usefixtures("split_groups")
def test_recommendations_consider_every_purchased_category(spark, inputs):
    # The customer bought all of categories 1 to 3, one of the two products of category 4, and none of category 5.
    data_dir = inputs(
        shop_customers=[(1,)],
        shop_products=[
            (product, "p", 1, 1, category)
            for product, category in enumerate([5, 1, 2, 3, 4, 4])
        ],
        shop_orders=[(1, 1, "2025-01-01")],
        shop_order_lines=[(product, 1, product) for product in (1, 2, 3, 4)],
    )
    assert collect_rows(
        jobs.recommend_products(spark, data_dir), "place", "product_id"
    ) == [(1, 5), (2, 0)]


def test_recommendations_page_candidates_for_heavy_buyers_and_ignore_future_orders(
    spark, messy_dir, inputs, monkeypatch
):
    monkeypatch.setattr(recommendations, "_PAGE", 7)
    recommendation_hits(spark, messy_dir)
    train_dir = inputs(**keep_orders_before(messy_shop(seed=1), datetime(2025, 10, 1)))
    assert_rows(
        jobs.recommend_products(spark, train_dir),
        collect_rows(jobs.recommend_products(spark, messy_dir)),
    )


def category_accuracy(spark, data_dir):
    rows = collect_rows(jobs.suggest_product_category(spark, data_dir))
    categories = ids(data_dir, "shop_categories")
    assert [row[:2] for row in rows] == query(
        data_dir, "SELECT id, category_id FROM shop_products ORDER BY id"
    )
    assert {predicted for *_, predicted in rows} <= {
        label for _, label, _ in rows
    } & categories
    return np.mean(
        [label == predicted for _, label, predicted in rows if label in categories]
    )


def test_category_suggestions_meet_accuracy_threshold(spark, sample_dir):
    assert category_accuracy(spark, sample_dir) > 0.8


def test_category_suggestion_ignores_own_label(spark, inputs):
    def predict_category(label):
        others = [
            (2, "mavi kablo", 5, 1, 1),
            (3, "mavi ceket", 5, 1, 2),
            (4, None, None, 1, 1),
            (5, "", -1, 1, 2),
        ]
        data_dir = inputs(
            shop_categories=[(1,), (2,), (3,)],
            shop_products=[(1, "mavi tava", 5, 1, label), *others],
        )
        category_accuracy(spark, data_dir)
        return collect_rows(jobs.suggest_product_category(spark, data_dir))[0][2]

    assert {predict_category(label) for label in (1, 2, 3, None)} == {1}


def test_category_suggestions_handle_one_or_zero_labels(spark, inputs):
    products = [(1, "tava", 5, 1, 1), (2, "kablo", 5, 1, 9)]
    for categories, expected in [([(1,)], 1), ([], None)]:
        result_df = jobs.suggest_product_category(
            spark, inputs(shop_categories=categories, shop_products=products)
        )
        assert_rows(result_df, [(1, 1, expected), (2, 9, expected)])


def repeat_purchase_quality(spark, data_dir):
    """Return the ROC AUC and the absolute difference between the mean probability and the actual repeat rate."""
    predictions_df = jobs.predict_repeat_purchase(spark, data_dir)
    assert_rows(predictions_df.drop("probability"), query(data_dir, EARLY_BUYERS_SQL))
    labels, probabilities = map(
        pd.Series, zip(*collect_rows(predictions_df, "ordered_again", "probability"))
    )
    assert probabilities.between(0, 1).all()
    auc = (probabilities.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    return auc, abs(probabilities.mean() - labels.mean())


def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    auc, bias = repeat_purchase_quality(spark, sample_dir)
    assert auc > 0.85 and bias < 0.05


def test_repeat_purchase_model_trains_only_on_orders_before_cutoff(
    spark, messy_dir, inputs
):
    def predict_probabilities(data_dir):
        return jobs.predict_repeat_purchase(spark, data_dir).drop("ordered_again")

    repeat_purchase_quality(spark, messy_dir)
    train_dir = inputs(**keep_orders_before(messy_shop(seed=1), datetime(2025, 10, 1)))
    assert_rows(
        predict_probabilities(train_dir),
        collect_rows(predict_probabilities(messy_dir)),
        1e-6,
    )


def test_repeat_purchase_scoring_works_in_session_with_observed_metrics(
    spark, messy_dir
):
    spark.range(1).observe(Observation(), count("*")).collect()
    probabilities = {
        p
        for (p,) in collect_rows(
            jobs.predict_repeat_purchase(spark, messy_dir), "probability"
        )
    }
    assert len(probabilities) > 1 and all(0 < p < 1 for p in probabilities)


def test_repeat_purchase_probability_defaults_to_half_without_training_data(
    spark, inputs
):
    data_dir = inputs(
        shop_customers=[(1,)], shop_orders=[(1, 1, "2025-09-30 23:59:59")]
    )
    assert_rows(jobs.predict_repeat_purchase(spark, data_dir), [(1, 1, False, 0.5)])


def forecast_errors(spark, data_dir):
    """Return the total absolute error of the forecast and of a naive baseline that repeats the last week."""
    start = date(2025, 12, 4)
    units = Counter({row[:2]: row[2] for row in query(data_dir, DAILY_UNITS_SQL)})
    keys = [
        (category, start + timedelta(day))
        for category in sorted(ids(data_dir, "shop_categories"))
        for day in range(28)
    ]
    rows = collect_rows(jobs.forecast_category_demand(spark, data_dir))
    assert [row[:3] for row in rows] == [(*key, units[key]) for key in keys]
    seen_categories = {category for category, day in units if day and day < start}
    assert all(
        0 <= forecast < np.inf if category in seen_categories else forecast == 0
        for category, *_, forecast in rows
    )
    baseline = [
        units[category, start + timedelta((day - start).days % 7 - 7)]
        for category, day in keys
    ]
    return sum(abs(row[2] - row[3]) for row in rows), sum(
        abs(row[2] - naive) for row, naive in zip(rows, baseline)
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    error, naive_error = forecast_errors(spark, sample_dir)
    assert error < 0.9 * naive_error


def test_forecast_captures_category_seasonality_on_noise_free_data(spark, inputs):
    days = [date(2023, 1, 1) + timedelta(day_index) for day_index in range(1096)]

    def simulate_units(day_index, category):
        seasonality = 1 + 0.2 * np.cos(2 * np.pi * (day_index / 365.25 + category / 5))
        promo_uplift = (
            3 if days[day_index].month == 11 and 10 <= days[day_index].day <= 13 else 1
        )
        return int(
            (10_000 + 7 * day_index)
            * seasonality
            * promo_uplift
            * (1 + days[day_index].weekday() / 10)
        )

    data_dir = inputs(
        shop_categories=[(i,) for i in range(4)],
        shop_products=[(i, "thing", 1, 1, i) for i in range(4)],
        shop_orders=[(day_index, 1, day) for day_index, day in enumerate(days)],
        shop_order_lines=[
            (line, *divmod(line, 4), simulate_units(*divmod(line, 4)))
            for line in range(4 * len(days))
        ],
    )
    error, naive_error = forecast_errors(spark, data_dir)
    assert error < 0.75 * naive_error


def test_forecast_ignores_orders_in_forecast_horizon(spark, messy_dir, inputs):
    def run_forecast(data_dir):
        return jobs.forecast_category_demand(spark, data_dir).drop("actual_units")

    forecast_errors(spark, messy_dir)
    train_dir = inputs(**keep_orders_before(messy_shop(seed=1), datetime(2025, 12, 4)))
    assert_rows(run_forecast(train_dir), collect_rows(run_forecast(messy_dir)))


def segment_quality(spark, data_dir):
    """Return the fraction of buyers assigned to their nearest centroid and the within-segment share of variance."""
    segments_df = jobs.segment_customers(spark, data_dir)
    assert_rows(segments_df.drop("segment"), query(data_dir, BUYERS_SQL))
    values = np.array(collect_rows(segments_df), dtype=float)
    features, segments = np.log1p(values[:, 1:4].clip(0)), values[:, 4].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    return (
        np.mean(nearest == segments),
        ((features - centroids[segments]) ** 2).sum() / (features**2).sum(),
    )


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    nearest_centroid_rate, within_variance_ratio = segment_quality(spark, sample_dir)
    assert nearest_centroid_rate >= 0.95 and within_variance_ratio <= 0.35


def test_identical_buyers_share_a_segment(spark, inputs):
    orders = [(i, i, "2025-12-31", -5) for i in range(3)]
    segments_df = jobs.segment_customers(
        spark, inputs(shop_customers=[(i,) for i in range(3)], shop_orders=orders)
    )
    assert_rows(segments_df, [(i, 1, 1, -5, 0) for i in range(3)])


def test_anomalies_are_scored_against_per_customer_baseline(spark, inputs):
    # Synthetic profiles: even customer IDs place cheap orders at noon by card, odd IDs expensive ones at night in cash.
    rng = random.Random(1)
    profiles = [(12, 20, "card", 0, 1), (2, 2000, "cash", 1, 1)]
    normal_orders = [
        (customer, *profiles[customer % 2])
        for customer in range(10)
        for _ in range(120)
    ]
    outliers = {
        "value": (0, 12, 2000, "card", 0, 1),
        "units": (1, 2, 2000, "cash", 1, 40),
        "hour": (2, 2, 20, "card", 0, 1),
        "payment": (3, 2, 2000, "card", 1, 1),
        "category": (4, 12, 20, "card", 1, 1),
    }
    orders, lines = [], []
    for order_id, (customer, hour, value, payment, product, units) in enumerate(
        [*outliers.values(), *normal_orders]
    ):
        orders.append(
            (
                order_id,
                customer,
                datetime(2025, 1, 1, hour),
                round(value * rng.uniform(0.9, 1.1)),
                payment,
            )
        )
        lines.append((order_id, order_id, product, units))
    data_dir = inputs(
        shop_customers=[(i,) for i in range(10)],
        shop_products=[(i, "thing", 1, 1, i) for i in range(2)],
        shop_orders=orders,
        shop_order_lines=lines,
    )
    flagged_df = jobs.flag_unusual_orders(spark, data_dir, min_score=2.5)
    assert collect_rows(flagged_df, "order_id", "main_reason") == list(
        enumerate(outliers)
    )
    ranks, scores = zip(*collect_rows(flagged_df, "place", "score"))
    assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)


def test_injected_bulk_orders_rank_among_top_anomalies(spark, sample_dir):
    shop = open_shop(spark, sample_dir)
    orders_with_lines_sql = "SELECT id FROM shop_orders WHERE id IN (SELECT order_id FROM shop_order_lines) ORDER BY id"
    outlier_ids = [
        order_id
        for (order_id,) in random.Random(1).sample(
            query(sample_dir, orders_with_lines_sql), 20
        )
    ]

    def inflate(df, key, column):
        return df.withColumn(
            column, when(col(key).isin(outlier_ids), 100).otherwise(1) * col(column)
        )

    orders_df = inflate(shop.orders, "id", "total_amount")
    lines_df = inflate(shop.order_lines, "order_id", "quantity")
    flagged_df = anomalies.flag_unusual_orders(
        shop.with_tables({ORDERS: orders_df, ORDER_LINES: lines_df})
    )
    assert (
        flagged_df.where(
            col("order_id").isin(outlier_ids) & (col("place") <= 40)
        ).count()
        >= 18
    )
    assert flagged_df.count() < 0.03 * shop.orders.count()


def test_anomaly_scores_use_one_shuffle_and_match_when_hot_keys_are_split(
    spark, messy_dir
):
    features_df = materialize(
        anomalies._build_order_features(open_shop(spark, messy_dir))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        unsplit_df = anomalies._with_anomaly_scores(features_df)
        assert (
            executed_plan(unsplit_df).count("Exchange hashpartitioning(customer_id")
            == 1
        )
    with settings(spark, {MIN_HEAVY_ROWS_KEY: 3}):
        assert find_heavy_keys(features_df, "customer_id")
        assert_rows(anomalies._with_anomaly_scores(features_df), unsplit_df.collect())
