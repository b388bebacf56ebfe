"""Predict the probability that a customer makes a repeat purchase."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log,
    log1p,
    when,
)

from tillwork.functions.dates import TimestampLike, timestamp_literal, truncate_to_day
from tillwork.plans.scratch import materialize
from tillwork.schema import CUSTOMERS
from tillwork.sources.shop import Shop


def predict_repeat_purchase(
    shop: Shop, as_of: TimestampLike, months: int = 3
) -> DataFrame:
    """Return each past buyer's ``probability`` of ordering in the ``months`` from ``as_of``, and the actual outcome.

    Trains a logistic regression on snapshots at two earlier cutoffs whose labels were known by ``as_of``:
    the latest possible cutoff, and one a year before ``as_of`` to capture seasonality.
    """
    as_of_date = timestamp_literal(as_of).cast("date")
    cutoffs = [
        add_months(as_of_date, -months_back)
        for months_back in sorted({0, months, max(months, 12)})
    ]
    features = _feature_columns()
    snapshots = materialize(
        _build_customer_snapshots(shop, cutoffs, months)
    ).withColumns(features)
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(snapshots)
    training_df = assembled.where(col("cutoff") < as_of_date).withColumn(
        "label", col("ordered_again").cast("double")
    )
    scoring_df = assembled.where(col("cutoff") == as_of_date)

    sample_count, positive_count = training_df.agg(
        count("*"), count_if("ordered_again")
    ).first()
    if 0 < positive_count < sample_count:
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(training_df)
        # Drop the training summary: it references the session, which fails task serialization once it has observed metrics.
        model._java_obj.setSummary(shop.spark._jvm.scala.Option.empty())
        scored = model.transform(scoring_df).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    else:
        scored = scoring_df.withColumn(
            "probability", lit((positive_count + 1) / (sample_count + 2))
        )
    return scored.select("customer_id", "past_orders", "ordered_again", "probability")


def _build_customer_snapshots(
    shop: Shop, cutoffs: list[Column], months: int
) -> DataFrame:
    """Build order history features and the label per existing customer and cutoff after their first order."""
    age_days = datediff("cutoff", truncate_to_day("ordered_at"))
    in_label_window = (age_days <= 0) & (
        truncate_to_day("ordered_at") < add_months("cutoff", months)
    )
    return (
        shop.orders.where(col("ordered_at").isNotNull())
        .withColumn("cutoff", explode(array(cutoffs)))
        .groupBy("customer_id", "cutoff")
        .agg(
            count_if(age_days > 0).alias("past_orders"),
            count_if(age_days.between(1, 90)).alias("orders_90d"),
            count_if(age_days.between(1, 365)).alias("orders_365d"),
            F.min(when(age_days > 0, age_days)).alias("days_since_last"),
            F.max(age_days).alias("days_since_first"),
            bool_or(in_label_window).alias("ordered_again"),
        )
        .where(col("past_orders") > 0)
        .join(shop.keyed(CUSTOMERS), "customer_id", "left_semi")
    )


def _feature_columns() -> dict[str, Column]:
    """Return log-scaled features: order counts, recency, tenure, order rate while active, and orders overdue."""
    base_columns = (
        "past_orders",
        "orders_90d",
        "orders_365d",
        "days_since_last",
        "days_since_first",
    )
    # Pad the active period by 60 days so that a single order does not imply an infinite rate.
    order_rate = col("past_orders") / (
        col("days_since_first") - col("days_since_last") + 60
    )
    derived_features = {
        "log_pace": log(order_rate),
        "log_overdue": log1p(order_rate * col("days_since_last")),
    }
    return {f"log_{name}": log1p(name) for name in base_columns} | derived_features
