"""Live reports over new order lines, using ``logged_at`` for the sales date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, date_add, date_sub, explode, when

from tillwork.functions.amounts import (
    line_totals,
    zero_if_null,
    rollup_totals,
    unit_sum,
)
from tillwork.functions.dates import truncate_to_day
from tillwork.plans.ranking import top_k_per_group
from tillwork.plans.scratch import materialize
from tillwork.schema import CATEGORIES, PRODUCTS
from tillwork.sources.feeds import entries
from tillwork.sources.shop import Shop
from tillwork.sources.warehouse import Release, Write, Writes
from tillwork.streaming.runner import (
    LiveTables,
    filter_by_date_ranges,
    deduplicate_stream,
)

DAILY_CATEGORY_SALES = "daily_category_sales"
DAILY_PRODUCT_UNITS = "daily_product_units"
BEST_SELLERS = "sliding_best_sellers"


def _deduplicate_placed_lines(line_feed: DataFrame) -> DataFrame:
    """Return deduplicated placed lines with a non-null ``product_id``."""
    lines = entries(line_feed, "place").where(col("product_id").isNotNull())
    columns = [
        "seq",
        truncate_to_day("logged_at").alias("sales_date"),
        "product_id",
        "quantity",
        "unit_price",
    ]
    return deduplicate_stream(lines.select(columns))


def category_sales(shop: Shop, line_feed: DataFrame) -> LiveTables:
    """Aggregate lines, units and revenue per day and stored category. Missing prices default to the catalogue price."""

    def aggregate_by_day_and_category(df: DataFrame) -> DataFrame:
        aggregates = [F.sum("line_count").alias("line_count"), *rollup_totals()]
        return df.groupBy("sales_date", "category_id").agg(*aggregates)

    def update(release: Release, batch: DataFrame) -> Writes:
        unpriced_units = unit_sum(when(col("unit_price").isNull(), col("quantity")))
        batch_totals = aggregate_by_day_and_category(
            batch.groupBy("sales_date", "product_id")
            .agg(
                count("*").alias("line_count"),
                *line_totals(),
                unpriced_units.alias("unpriced_units")
            )
            .join(shop.keyed(PRODUCTS, "category_id", "price"), "product_id")
            .withColumn(
                "revenue",
                col("revenue") + zero_if_null(col("unpriced_units") * col("price")),
            )
        )
        previous_totals = release.read(
            DAILY_CATEGORY_SALES, default=batch_totals.limit(0)
        ).select(batch_totals.columns)
        report = (
            aggregate_by_day_and_category(previous_totals.union(batch_totals))
            .join(shop.keyed(CATEGORIES, category_name="name"), "category_id")
            .select(
                "sales_date",
                "category_id",
                "category_name",
                "line_count",
                "units_sold",
                "revenue",
            )
        )
        return {DAILY_CATEGORY_SALES: Write(report)}

    return LiveTables(
        "category_sales",
        _deduplicate_placed_lines(line_feed),
        update,
        lambda release: release.read(DAILY_CATEGORY_SALES),
    )


def best_sellers(line_feed: DataFrame, k: int = 10, window_days: int = 7) -> LiveTables:
    """Rank the top ``k`` products by units sold in sliding windows of ``window_days`` days, starting every midnight.

    Units are stored per day, and only the windows affected by a batch are re-ranked.
    """

    def explode_to_windows(df: DataFrame) -> DataFrame:
        window_starts = array(
            [date_sub("sales_date", offset) for offset in range(window_days)]
        )
        return df.withColumn("window_start", explode(window_starts)).drop("sales_date")

    def update(release: Release, batch: DataFrame) -> Writes:
        batch_units = materialize(
            batch.groupBy("sales_date", "product_id").agg(
                F.sum("quantity").alias("units_sold")
            )
        )
        affected_windows = explode_to_windows(
            batch_units.select("sales_date").distinct()
        )
        date_ranges = affected_windows.select(
            "window_start", date_add("window_start", window_days - 1)
        )
        previous_units = filter_by_date_ranges(
            release.read(DAILY_PRODUCT_UNITS, default=batch_units.limit(0)),
            date_ranges,
            "sales_date",
        )
        window_units = (
            explode_to_windows(previous_units)
            .join(affected_windows, "window_start", "left_semi")
            .unionByName(explode_to_windows(batch_units))
            .groupBy("window_start", "product_id")
            .agg(F.sum("units_sold").alias("units_sold"))
        )
        rankings = top_k_per_group(
            window_units, k, "window_start", "units_sold", "product_id"
        )
        rankings = rankings.select("window_start", "place", "product_id", "units_sold")
        unchanged_rankings = release.read(BEST_SELLERS, default=rankings.limit(0)).join(
            affected_windows, "window_start", "left_anti"
        )
        return {
            BEST_SELLERS: Write(unchanged_rankings.union(rankings)),
            DAILY_PRODUCT_UNITS: Write(batch_units, append=True),
        }

    lines = _deduplicate_placed_lines(line_feed.where(col("quantity").isNotNull()))
    return LiveTables(
        "best_sellers", lines, update, lambda release: release.read(BEST_SELLERS)
    )
