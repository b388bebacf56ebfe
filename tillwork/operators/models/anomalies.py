"""Detect orders that are anomalous relative to the customer's other orders.

Each order feature gets an anomaly score: how much less likely its value is than the customer's typical
behavior, on a natural log scale. The customer's baseline is estimated from their other orders
(leave-one-out) and smoothed toward a shop-wide prior, which dominates when they have few orders.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    hour,
    lit,
    log,
    log1p,
    struct,
    trim,
    when,
)

from tillwork.functions.text import lower_ascii
from tillwork.plans.joins import left_join_parent
from tillwork.plans.parallel import run_concurrently
from tillwork.plans.scratch import materialize
from tillwork.plans.sequences import RunningTotal, scan_all
from tillwork.plans.skew import (
    find_heavy_keys,
    estimate_partition_count,
    split_by_heavy_keys,
)
from tillwork.schema import CUSTOMERS, ORDERS, PRODUCTS
from tillwork.sources.shop import Shop

# Weight of the shop-wide prior, as an equivalent number of the customer's own orders.
PRIOR_ORDERS = 5
# Unusually small orders are low risk, so their scores are down-weighted relative to large orders.
SMALL_ORDER_WEIGHT = 0.25

_NUMERIC_FEATURES = ("value", "units")
_CATEGORICAL_FEATURES = ("category", "hour", "payment")
_FEATURES = (*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES)
_HOURS_PER_BUCKET = 3
# Variance floor on the log scale; prevents unbounded scores when all other orders are identical.
_MIN_VARIANCE = 0.01


def flag_unusual_orders(shop: Shop, min_score: float = 8.0) -> DataFrame:
    """Return orders of existing customers with a total anomaly score of at least ``min_score``, highest first.

    Each row has its rank (``place``), total ``score``, per-feature scores and top feature (``main_reason``).
    """
    feature_scores = {feature: col(f"{feature}_surprise") for feature in _FEATURES}
    score_structs = [
        struct(score.alias("surprise"), lit(feature).alias("trait"))
        for feature, score in feature_scores.items()
    ]
    scored = _with_anomaly_scores(materialize(_build_order_features(shop))).select(
        "order_id",
        *ORDERS.columns[1:],
        F.round(reduce(add, feature_scores.values()), 6).alias("score"),
        greatest(*score_structs).trait.alias("main_reason"),
        *(
            F.round(score, 6).alias(f"{feature}_surprise")
            for feature, score in feature_scores.items()
        ),
    )
    flagged = materialize(scored.where(col("score") >= min_score)).withColumn(
        "descending", -col("score")
    )
    return scan_all(
        flagged, "descending", "order_id", place=RunningTotal(lit(1))
    ).select("place", *scored.columns)


def _with_anomaly_scores(orders: DataFrame) -> DataFrame:
    moments = [avg(term).alias(name) for name, term in _power_columns().items()]
    global_stats = orders.agg(count("*").alias("orders"), *moments).first()
    frequencies_by_feature = run_concurrently(
        orders.sparkSession,
        lambda feature: _compute_value_frequencies(
            orders, feature, global_stats.orders
        ),
        _CATEGORICAL_FEATURES,
    )
    scored = _with_customer_stats(
        orders, estimate_partition_count(orders.sparkSession, global_stats.orders)
    )
    scored = scored.withColumns(
        {
            f"{feature}_surprise": _numeric_anomaly_score(feature, global_stats)
            for feature in _NUMERIC_FEATURES
        }
    )
    for feature, frequencies in frequencies_by_feature.items():
        scored = scored.join(frequencies, feature)
        scored = scored.withColumn(
            f"{feature}_surprise", _categorical_anomaly_score(feature)
        ).drop(*frequencies.columns)
    return scored


def _build_order_features(shop: Shop) -> DataFrame:
    """Return one row of features per order.

    An order's category is that of its highest-value line. Nulls in a categorical feature form their own value.
    """
    amount = col("quantity") * coalesce("unit_price", "price").cast("double")
    lines = shop.order_lines.select("order_id", "product_id", "quantity", "unit_price")
    baskets = (
        left_join_parent(
            lines,
            shop.keyed(PRODUCTS, "price", "category_id"),
            "product_id",
            find_heavy_keys(lines, "product_id"),
        )
        .groupBy("order_id")
        .agg(
            F.sum(amount).alias("amount"),
            F.sum("quantity").alias("quantity"),
            F.max(struct(amount, "category_id")).category_id.alias("category_id"),
        )
    )
    numeric_features = {
        "value": coalesce("total_amount", "amount"),
        "units": col("quantity"),
    }
    categorical_features = {
        "category": col("category_id"),
        "hour": floor(hour("ordered_at") / _HOURS_PER_BUCKET),
        "payment": lower_ascii(trim("payment_type")),
    }
    return (
        shop.keyed(ORDERS, *ORDERS.columns[1:])
        .join(shop.keyed(CUSTOMERS), "customer_id", "left_semi")
        .join(baskets, "order_id", "left")
        .withColumns(
            {
                name: log1p(greatest(expr, lit(0)))
                for name, expr in numeric_features.items()
            }
        )
        .withColumns(
            {
                name: coalesce(expr.cast("string"), lit(""))
                for name, expr in categorical_features.items()
            }
        )
        .drop(*baskets.columns[1:])
    )


def _power_columns() -> dict[str, Column]:
    return {
        f"{feature}_{power}": F.pow(feature, power)
        for feature in _NUMERIC_FEATURES
        for power in (1, 2)
    }


def _with_customer_stats(orders: DataFrame, num_partitions: int) -> DataFrame:
    """Add per-customer statistics: categorical value counts, the order count, and numeric sums and sums of squares.

    All window aggregates share one shuffle. Only customers with too many orders for a single task are
    aggregated separately and joined back.
    """
    aggs_by_keys = {
        ("customer_id", feature): {f"{feature}_times": count("*")}
        for feature in _CATEGORICAL_FEATURES
    }
    aggs_by_keys[("customer_id",)] = {
        "orders": count("*"),
        **{name: F.sum(term) for name, term in _power_columns().items()},
    }
    non_skewed, skewed = split_by_heavy_keys(orders, "customer_id")
    non_skewed = non_skewed.repartition(num_partitions, "customer_id")
    for keys, aggregates in aggs_by_keys.items():
        non_skewed = non_skewed.withColumns(
            {
                name: expr.over(Window.partitionBy(*keys))
                for name, expr in aggregates.items()
            }
        )
    if skewed is None:
        return non_skewed

    def aggregate_skewed(keys: tuple[str, ...]) -> DataFrame:
        return materialize(
            skewed.groupBy(*keys).agg(
                *(expr.alias(name) for name, expr in aggs_by_keys[keys].items())
            )
        )

    joined = skewed
    for keys, aggregates in run_concurrently(
        orders.sparkSession, aggregate_skewed, aggs_by_keys
    ).items():
        joined = joined.join(aggregates, list(keys))
    return non_skewed.unionByName(joined)


def _numeric_anomaly_score(feature: str, global_stats: Row) -> Column:
    """Return half the squared z-score, as under a normal distribution, down-weighted for values below the mean."""

    def smoothed_moment(power: int) -> Column:
        leave_one_out_sum = col(f"{feature}_{power}") - F.pow(feature, power)
        prior = lit(global_stats[f"{feature}_{power}"]).cast("double")
        return (leave_one_out_sum + PRIOR_ORDERS * prior) / (
            col("orders") - 1 + PRIOR_ORDERS
        )

    deviation = col(feature) - smoothed_moment(1)
    variance = greatest(
        smoothed_moment(2) - F.pow(smoothed_moment(1), 2), lit(_MIN_VARIANCE)
    )
    return (
        when(deviation < 0, SMALL_ORDER_WEIGHT).otherwise(1.0)
        * F.pow(deviation, 2)
        / variance
        / 2
    )


def _compute_value_frequencies(
    orders: DataFrame, feature: str, num_orders: int
) -> DataFrame:
    """Return the relative frequency (``share``) of each feature value, and the distribution's ``entropy``."""
    frequencies = materialize(
        orders.groupBy(feature).agg((count("*") / num_orders).alias("share"))
    )
    (entropy,) = frequencies.agg(-F.sum(col("share") * log("share"))).first()
    return frequencies.withColumn("entropy", lit(entropy).cast("double"))


def _categorical_anomaly_score(feature: str) -> Column:
    """Return the value's negative log-probability for the customer minus the shop-wide entropy, floored at zero."""
    probability = (col(f"{feature}_times") - 1 + PRIOR_ORDERS * col("share")) / (
        col("orders") - 1 + PRIOR_ORDERS
    )
    return greatest(-log(probability) - col("entropy"), lit(0.0))
