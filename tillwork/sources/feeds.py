"""Helpers for reading change feeds with at-least-once, out-of-order delivery."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from tillwork.schema import CHANGE_FEEDS, FEED_BY_TABLE, Table


def feeds_by_table(
    customer_feed: DataFrame,
    catalog_feed: DataFrame,
    order_feed: DataFrame,
    line_feed: DataFrame,
) -> dict[Table, DataFrame]:
    """Map each of the six shop tables to its change feed."""
    feed_dfs = dict(
        zip(CHANGE_FEEDS, (customer_feed, catalog_feed, order_feed, line_feed))
    )
    return {table: feed_dfs[feed] for table, feed in FEED_BY_TABLE.items()}


def entries(feed: DataFrame, *ops: str) -> DataFrame:
    """Filter the feed to the given operations, without deduplicating."""
    return feed.where(col("op").isin(*ops))


def latest(df: DataFrame, key: str) -> DataFrame:
    """Return the row with the highest ``seq`` per key. Partial aggregation reduces hot keys before the shuffle."""
    return (
        df.groupBy(key)
        .agg(max_by(struct(*df.drop(key).columns), "seq").alias("row"))
        .select(key, "row.*")
    )
