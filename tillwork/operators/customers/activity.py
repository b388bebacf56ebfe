"""Customer activity metrics: inactivity, cohort retention, RFM scores and active customer counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
)

from tillwork.functions.amounts import unit_sum
from tillwork.functions.dates import (
    TimestampLike,
    timestamp_literal,
    truncate_to_day,
    in_period,
    truncate_to_month,
    calendar_months_between,
)
from tillwork.operators.reports.orders import order_aggregates
from tillwork.plans.joins import union_all
from tillwork.plans.scratch import materialize
from tillwork.plans.sequences import PreviousValue, Sequences, RunningTotal
from tillwork.schema import CUSTOMERS, ORDERS, WIDE_MONEY
from tillwork.sources.shop import Shop

ACTIVE_WINDOW_DAYS = (1, 7, 30)
SCORE_LEVELS = 5


def customers_without_orders(
    shop: Shop, start: TimestampLike | None = None, end: TimestampLike | None = None
) -> DataFrame:
    """Return customers with no order in ``[start, end)``; ``ever_ordered`` flags those with any other order."""
    order_counts = shop.orders.groupBy(col("customer_id").alias("id")).agg(
        count_if(in_period("ordered_at", start, end)).alias("orders_in_period")
    )
    orders_in_period = col("orders_in_period")
    return (
        shop.customers.join(order_counts, "id", "left")
        .where(orders_in_period.isNull() | (orders_in_period == 0))
        .select(*CUSTOMERS.columns, orders_in_period.isNotNull().alias("ever_ordered"))
    )


def cohort_retention(shop: Shop) -> DataFrame:
    """Compute the share of each monthly registration cohort that orders 0, 1, 2, ... months later."""
    customer_cohorts = shop.keyed(
        CUSTOMERS, truncate_to_month("registered_at").alias("cohort_month")
    ).dropna()
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    return (
        shop.orders.dropna(subset=["customer_id", "ordered_at"])
        .groupBy("customer_id", truncate_to_month("ordered_at").alias("order_month"))
        .count()
        .join(customer_cohorts, "customer_id")
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "order_month").alias(
                "month_offset"
            ),
        )
        .agg(count("*").alias("active_customers"), F.sum("count").alias("order_count"))
        .where(col("month_offset") >= 0)
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "active_customers",
            "order_count",
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def summarize_buyers(shop: Shop, as_of: TimestampLike) -> DataFrame:
    """Compute ``recency_days``, ``order_count`` and ``total_amount`` per existing customer from orders before ``as_of``."""
    recency = datediff(
        timestamp_literal(as_of).cast("date"), F.max(truncate_to_day("ordered_at"))
    )
    return (
        shop.orders.where(in_period("ordered_at", end=as_of))
        .groupBy("customer_id")
        .agg(recency.alias("recency_days"), *order_aggregates())
        .join(shop.keyed(CUSTOMERS), "customer_id", "left_semi")
    )


def customer_rfm_scores(shop: Shop, as_of: TimestampLike) -> DataFrame:
    """Score each buyer's recency, frequency and spend by quintile.

    A score is 1, plus 1 for every 20% of buyers that rank strictly lower. The twelve exact quintile
    thresholds are computed first and each buyer is compared against them, which avoids sorting the buyers.
    """
    buyers = materialize(summarize_buyers(shop, as_of))
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "money_score": col("total_amount"),
    }
    histogram = (
        buyers.select(
            [metric.cast(WIDE_MONEY).alias(score) for score, metric in metrics.items()]
        )
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    count_below = col("at_most") - col("count")

    def build_thresholds(score: str) -> Column:
        conditions = [
            count_below * SCORE_LEVELS >= col("buyers") * level
            for level in range(1, SCORE_LEVELS)
        ]
        return array(
            [
                F.min(when((col("score") == score) & condition, col("merit")))
                for condition in conditions
            ]
        )

    def compute_score(score: str) -> Column:
        return 1 + size(
            F.filter(col("steps")[score], lambda threshold: metrics[score] >= threshold)
        )

    thresholds = (
        Sequences.of(histogram, "score", "merit")
        .scan(at_most=RunningTotal(col("count")))
        .rows.withColumn("buyers", buyers.agg(count("*")).scalar())
        .agg(struct([build_thresholds(score).alias(score) for score in metrics]))
    )
    scored = buyers.withColumn("steps", thresholds.scalar()).withColumns(
        {score: compute_score(score) for score in metrics}
    )
    return scored.drop("steps")


def customer_order_sequence(shop: Shop) -> DataFrame:
    """Number each customer's dated orders by time, then id, adding days since the previous order and cumulative spend."""
    orders = shop.keyed(ORDERS, "customer_id", "ordered_at", "total_amount").where(
        col("customer_id").isNotNull() & col("ordered_at").isNotNull()
    )
    numbered = Sequences.of(orders, "customer_id", "ordered_at", "order_id").scan(
        order_number=RunningTotal(lit(1)),
        previous_day=PreviousValue(truncate_to_day("ordered_at")),
        running_amount=RunningTotal(col("total_amount")),
    )
    return numbered.rows.select(
        "order_id",
        "customer_id",
        "ordered_at",
        "order_number",
        datediff(truncate_to_day("ordered_at"), "previous_day").alias(
            "days_since_previous"
        ),
        col("running_amount").cast(WIDE_MONEY),
    )


def rolling_active_customers(shop: Shop) -> DataFrame:
    """Compute exact daily counts of distinct customers who ordered in the trailing 1, 7 and 30 days.

    Each order day starts an interval that lasts until the customer's next one, so a customer is counted
    at most once per day. Intervals are pre-aggregated by start and length before being exploded into
    dates, which avoids a 30x fan-out of the orders.
    """
    order_days = (
        shop.orders.where(
            col("customer_id").isNotNull() & col("ordered_at").isNotNull()
        )
        .select("customer_id", truncate_to_day("ordered_at").alias("day"))
        .distinct()
    )
    # Window partitions are bounded: a customer has at most one row per calendar day.
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    length = least(
        datediff(lead("day").over(customer_window), "day"), lit(max(ACTIVE_WINDOW_DAYS))
    )
    interval_days = (
        order_days.select(
            "day",
            length.alias("length"),
            lag("day").over(customer_window).isNull().alias("first"),
        )
        .groupBy("day", "length", "first")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("length") - 1)))
        .withColumn("order_date", date_add("day", "age"))
    )
    date_spine = (
        order_days.agg(
            F.min("day").alias("start"),
            datediff(F.max("day"), F.min("day")).alias("days"),
        )
        .withColumn("offset", explode(sequence(lit(0), "days")))
        .select(
            date_add("start", "offset").alias("order_date"), lit(True).alias("in_range")
        )
    )

    def count_customers(condition: Column) -> Column:
        return unit_sum(when(condition, col("count")))

    return (
        union_all([date_spine, interval_days])
        .groupBy("order_date")
        .agg(
            *(
                count_customers(col("age") < days).alias(f"active_{days}d")
                for days in ACTIVE_WINDOW_DAYS
            ),
            count_customers(col("first") & (col("age") == 0)).alias(
                "first_time_buyers"
            ),
            bool_or("in_range").alias("in_range"),
        )
        .where("in_range")
        .drop("in_range")
    )
