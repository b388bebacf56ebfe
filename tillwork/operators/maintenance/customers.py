"""Customer management."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, substring_index

from tillwork.functions.text import normalize_email, normalize_spelling
from tillwork.operators.change import Change, build_rejects
from tillwork.operators.maintenance.merge import Merge, MergeRule
from tillwork.operators.outcomes import PLACEHOLDER
from tillwork.plans.joins import prepare_for_skew_join
from tillwork.plans.scratch import materialize
from tillwork.schema import CUSTOMERS, ORDERS
from tillwork.sources.feeds import entries
from tillwork.sources.shop import Shop

# Email local parts (before the @) that users enter instead of a real address.
PLACEHOLDER_EMAILS = (
    "yok",
    "bilinmiyor",
    "none",
    "noemail",
    "noreply",
    "no-reply",
    "unknown",
    "test",
)


def upsert_customers(shop: Shop, customer_feed: DataFrame) -> Change:
    """Insert new customers and update existing ones, preserving their registration date."""
    rule = MergeRule(
        CUSTOMERS, CUSTOMERS.columns[1:], insert=True, set_once=["registered_at"]
    )
    return Merge(shop, rule, entries(customer_feed, "upsert")).change()


def merge_duplicate_customers(
    shop: Shop, placeholders: Collection[str] = PLACEHOLDER_EMAILS
) -> Change:
    """Deduplicate accounts by email address and name, merging each group into the account with the lowest id.

    The surviving account gets all their orders and the earliest registration date. Name matching ignores case,
    accents and spacing. The report lists each removed account with its ``merged_into`` id and ``moved_orders``
    count. ``placeholders`` are dummy addresses or local parts (before the ``@``). An account that would be
    merged based on a placeholder address is left unchanged and listed in the rejects.
    """
    candidates = materialize(_find_duplicate_accounts(shop))
    denylist = [placeholder.lower() for placeholder in placeholders]
    is_placeholder = col("address").isin(denylist) | substring_index(
        "address", "@", 1
    ).isin(denylist)
    rejected = candidates.where(
        is_placeholder & (col("customer_id") != col("merged_into"))
    )
    accounts = candidates.where(~is_placeholder)
    duplicates = accounts.where(col("customer_id") != col("merged_into")).select(
        "customer_id", "merged_into"
    )
    customers = (
        shop.customers.join(accounts, col("id") == col("customer_id"), "left")
        .where(col("id") == coalesce("merged_into", "id"))
        .withColumn("registered_at", coalesce("first_registered_at", "registered_at"))
    )
    orders = shop.orders.join(duplicates, "customer_id", "left")
    orders = orders.withColumn("customer_id", coalesce("merged_into", "customer_id"))
    order_counts = shop.orders.groupBy("customer_id").agg(
        count("*").alias("moved_orders")
    )
    return Change(
        duplicates.join(order_counts, "customer_id", "left").fillna(
            0, ["moved_orders"]
        ),
        replaced={
            CUSTOMERS: customers.select(CUSTOMERS.columns),
            ORDERS: orders.select(ORDERS.columns),
        },
        refused=[
            build_rejects(
                rejected.withColumn("outcome", lit(PLACEHOLDER)),
                CUSTOMERS,
                "customer_id",
                candidates.columns,
            )
        ],
    )


def _find_duplicate_accounts(shop: Shop) -> DataFrame:
    """Return accounts that share an email and full name, with each group's lowest id and earliest registration date."""
    match_keys = {
        "address": normalize_email("email"),
        **{name: normalize_spelling(name) for name in ("first_name", "last_name")},
    }
    key_columns = (value.alias(name) for name, value in match_keys.items())
    accounts = materialize(shop.keyed(CUSTOMERS, "registered_at", *key_columns))
    groups = accounts.groupBy(*match_keys).agg(
        F.min("customer_id").alias("merged_into"),
        F.min("registered_at").alias("first_registered_at"),
        count("*").alias("accounts"),
    )
    duplicates = accounts.join(
        prepare_for_skew_join(groups.where(col("accounts") > 1)), list(match_keys)
    )
    return duplicates.select(
        "customer_id", "address", "merged_into", "first_registered_at"
    )
