"""Customer analytics and data cleansing jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tillwork.operators.customers import activity, identity, search
from tillwork.schema import CUSTOMER_FEED
from tillwork.sources.shop import open_shop, read_table


def customers_without_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str | None = "2025-01-15",
    end: str | None = "2025-04-15"
) -> DataFrame:
    """Find customers with no orders in a period, and flag whether they have ever ordered."""
    return activity.customers_without_orders(open_shop(spark, data_dir), start, end)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each registration cohort."""
    return activity.cohort_retention(open_shop(spark, data_dir))


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, *, as_of: str = "2026-01-01"
) -> DataFrame:
    """Score buyers from 1 to 5 on recency, frequency and spend."""
    return activity.customer_rfm_scores(open_shop(spark, data_dir), as_of)


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders, with days since the previous order and cumulative spend."""
    return activity.customer_order_sequence(open_shop(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active customers for every day."""
    return activity.rolling_active_customers(open_shop(spark, data_dir))


def standardize_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map free-text city names to their most frequent spelling, so that reports group them together."""
    return identity.standardize_cities(open_shop(spark, data_dir))


def customer_identity_groups(
    spark: SparkSession, data_dir: str, *, max_sharing: int = 20
) -> DataFrame:
    """Resolve customer accounts linked by shared email addresses into identity groups."""
    feed = read_table(spark, data_dir, CUSTOMER_FEED)
    return identity.customer_identity_groups(
        open_shop(spark, data_dir), feed, max_sharing
    )


def search_customers_with_typos(
    spark: SparkSession,
    data_dir: str,
    *,
    names: list[str] | None = None,
    max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match names against existing customers, defaulting to all names in the customer feed."""
    if names is None:
        search_names = search.get_incoming_names(
            read_table(spark, data_dir, CUSTOMER_FEED)
        )
    else:
        search_names = spark.range(1).select(explode(lit(names).cast("array<string>")))
    return search.search_customers_with_typos(
        open_shop(spark, data_dir), search_names, max_distance
    )
