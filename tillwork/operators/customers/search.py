"""Fuzzy customer name search based on edit distance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    regexp_replace,
    row_number,
    trim,
)

from tillwork.functions.text import normalize_nfc, lower_turkish, turkish_sort_key
from tillwork.plans.edit_distance import edit_distance_join
from tillwork.plans.parallel import run_concurrently
from tillwork.plans.scratch import materialize
from tillwork.sources.feeds import entries
from tillwork.sources.shop import Shop


def get_incoming_names(customer_feed: DataFrame) -> DataFrame:
    """Return the raw full name from each upsert in the feed."""
    return entries(customer_feed, "upsert").select(_full_name())


def search_customers_with_typos(
    shop: Shop, names: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match a single column of full ``names`` to all customer names within an edit distance of ``max_distance``.

    Case, spacing and Unicode form are normalized, and empty names are ignored. Each match includes its customer
    count, its lowest customer id and its rank (``place``) by distance, then Turkish alphabetical order.
    """
    # Names are highly repetitive, so deduplicate them before normalizing.
    search_names = (
        names.toDF("name")
        .distinct()
        .select(_normalize_name().alias("search_name"))
        .distinct()
    )
    spellings = shop.customers.groupBy(_full_name()).agg(
        count("*").alias("customers"), F.min("id").alias("id")
    )
    stored_names = spellings.withColumn("matched_name", _normalize_name()).groupBy(
        "matched_name"
    )
    stored_names = stored_names.agg(
        F.sum("customers").alias("customer_count"),
        F.min("id").alias("first_customer_id"),
    )
    search_names, stored_names = run_concurrently(
        shop.spark, materialize, (search_names, stored_names)
    ).values()

    candidates = stored_names.select("matched_name").where(col("matched_name") != "")
    pairs = edit_distance_join(
        search_names.where(col("search_name") != ""), candidates, max_distance
    )
    # Window partitions are bounded: each holds only the distinct names within a few edits of one search name.
    rank_window = Window.partitionBy("search_name").orderBy(
        "distance", turkish_sort_key("matched_name")
    )
    rank = row_number().over(rank_window).alias("place")
    # Force a sort-merge join: names compress well, so a small file can still be far too large to broadcast.
    matches = pairs.join(stored_names.hint("merge"), "matched_name")
    return matches.select(*pairs.columns, "customer_count", "first_customer_id", rank)


def _full_name() -> Column:
    return concat_ws(" ", "first_name", "last_name").alias("name")


def _normalize_name() -> Column:
    return lower_turkish(regexp_replace(trim(normalize_nfc("name")), " +", " "))
