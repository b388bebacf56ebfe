"""Standardization and identity resolution for customer-entered data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, min_by, struct

from tillwork.functions.text import normalize_email, normalize_spelling
from tillwork.plans.components import connected_components
from tillwork.plans.scratch import materialize
from tillwork.schema import CUSTOMERS
from tillwork.sources.feeds import entries
from tillwork.sources.shop import Shop


def standardize_cities(shop: Shop) -> DataFrame:
    """Map each customer's city to the most frequent of the spellings that differ only in case, accents or spaces.

    Normalization runs once per distinct spelling rather than per customer. Ties are broken by code point order.
    """
    spellings = materialize(
        shop.customers.groupBy("city")
        .count()
        .withColumn("city_key", normalize_spelling("city"))
    )
    most_frequent = min_by("city", struct(-col("count"), "city"))
    standard_cities = spellings.groupBy("city_key").agg(
        most_frequent.alias("standard_city")
    )
    return (
        shop.keyed(CUSTOMERS, "city")
        .join(materialize(spellings.join(standard_cities, "city_key")), "city", "left")
        .select("customer_id", "city", "city_key", "standard_city")
    )


def _find_shared_emails(emails: DataFrame, max_sharing: int) -> DataFrame:
    """Return each ``address`` shared by 2 to ``max_sharing`` customers, with their lowest id as ``first_owner``."""
    owner_counts = emails.groupBy("address").agg(
        F.min("customer_id").alias("first_owner"),
        count_distinct("customer_id").alias("owners"),
    )
    return materialize(
        owner_counts.where(col("owners").between(2, max_sharing)).drop("owners")
    )


def customer_identity_groups(
    shop: Shop, customer_feed: DataFrame, max_sharing: int = 20
) -> DataFrame:
    """Group existing customers into connected components linked by shared current or historical email addresses.

    Matching ignores case and surrounding spaces. An address shared by more than ``max_sharing`` customers
    is treated as a placeholder and ignored. ``group_id`` is the lowest customer id in the group.
    """
    customers = shop.keyed(CUSTOMERS)
    past_emails = (
        entries(customer_feed, "upsert")
        .select("customer_id", "email")
        .join(customers, "customer_id", "left_semi")
    )
    emails = (
        shop.keyed(CUSTOMERS, "email")
        .unionByName(past_emails)
        .select("customer_id", normalize_email("email").alias("address"))
        .dropna()
    )
    edges = emails.join(_find_shared_emails(emails, max_sharing), "address").select(
        "customer_id", "first_owner"
    )
    non_root_members = connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = materialize(
        non_root_members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    )
    return (
        customers.join(non_root_members, "customer_id", "left")
        .withColumn("group_id", coalesce("group_id", "customer_id"))
        .join(group_sizes, "group_id", "left")
        .select("customer_id", "group_id", "group_size")
        .fillna(1, ["group_size"])
    )
