"""A live customer table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillwork.operators.change import log_rejects, build_rejects
from tillwork.operators.outcomes import HAS_CHILDREN, NULL_KEY
from tillwork.plans.scratch import materialize
from tillwork.schema import CUSTOMERS
from tillwork.sources.feeds import entries, latest
from tillwork.sources.shop import Shop
from tillwork.sources.warehouse import Release, Writes
from tillwork.streaming.parts import BUCKET_COLUMN, BucketedLookup, Reach
from tillwork.streaming.runner import LiveTables, deduplicate_stream

LIVE_CUSTOMERS = "live_customers"
DELETED_CUSTOMERS = "deleted_customers"


def customer_changes(shop: Shop, customer_feed: DataFrame) -> LiveTables:
    """Merge upserts and deletes into the stored customers. Per id the highest ``seq`` decides.

    Customers with stored orders cannot be deleted. Every row remembers its ``last_seq``, and so does
    every deletion, so an older entry that arrives late neither overwrites nor revives a customer.
    """
    changes = deduplicate_stream(
        entries(customer_feed, "upsert", "delete").drop("logged_at")
    )
    deletes = col("op") == "delete"
    untouched = shop.keyed(
        CUSTOMERS, *CUSTOMERS.columns[1:], lit(None).cast("bigint").alias("last_seq")
    )
    buyers = (
        shop.orders.select("customer_id")
        .dropna()
        .distinct()
        .withColumn("has_orders", lit(True))
    )
    registrations = shop.keyed(CUSTOMERS, stored_registration="registered_at")
    stored = BucketedLookup(
        "stored_customers", registrations.join(buyers, "customer_id", "full")
    )

    def update(current: Release, batch: DataFrame) -> Writes:
        reach = Reach(current, batch, "customer_id")
        customers = reach.read(LIVE_CUSTOMERS, untouched)
        versions = customers.select("customer_id", "last_seq").where(
            col("last_seq").isNotNull()
        )
        versions = versions.union(
            reach.read(DELETED_CUSTOMERS, versions.limit(0))
        ).toDF("id", "last_seq")
        outdated = (col("customer_id") == col("id")) & (col("seq") <= col("last_seq"))

        outcome = when(col("customer_id").isNull(), NULL_KEY).when(
            deletes & col("has_orders"), HAS_CHILDREN
        )
        decided = batch.join(stored.named_by(reach), "customer_id", "left").withColumn(
            "outcome", outcome
        )
        winners = materialize(
            latest(decided.where(col("outcome").isNull()), "customer_id")
            .join(versions, outdated, "left_anti")
            .withColumn(
                "registered_at", coalesce("stored_registration", "registered_at")
            )
            .withColumnRenamed("seq", "last_seq")
        )
        upserted = winners.where(~deletes).select(customers.columns)
        merged = customers.join(winners, "customer_id", "left_anti").union(upserted)
        return {
            LIVE_CUSTOMERS: reach.rewritten(LIVE_CUSTOMERS, merged),
            DELETED_CUSTOMERS: reach.appended(
                winners.where(deletes).select("customer_id", "last_seq")
            ),
            **stored.writes(reach),
            **log_rejects(
                build_rejects(decided, CUSTOMERS, "customer_id", batch.columns),
                customer_changes.__name__,
            ),
        }

    def result(release: Release) -> DataFrame:
        return (
            release.read(LIVE_CUSTOMERS)
            .drop(BUCKET_COLUMN)
            .withColumnRenamed("customer_id", "id")
        )

    return LiveTables("customer_changes", changes, update, result)
