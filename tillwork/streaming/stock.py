"""Live stock levels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from tillwork.functions.amounts import zero_if_null
from tillwork.schema import PRODUCTS, TIME
from tillwork.sources.shop import Shop
from tillwork.sources.warehouse import Release, Writes
from tillwork.streaming.parts import BUCKET_COLUMN, Reach
from tillwork.streaming.runner import LiveTables, deduplicate_stream

STOCK_LEVELS = "stock_levels"


def stock_levels(
    shop: Shop, stock_movements: DataFrame, low_stock_threshold: int = 5
) -> LiveTables:
    """Apply movements to each stored product's stock, flagging ``low_stock`` at or below ``low_stock_threshold``.

    Movements are never rejected for insufficient stock, so a level may be negative.
    """
    movements = deduplicate_stream(
        stock_movements.drop("logged_at").dropna(subset=["product_id", "delta"])
    )
    movement_defaults = {
        "movement_count": lit(0),
        "last_moved_at": lit(None).cast(TIME),
    }
    initial_levels = shop.keyed(PRODUCTS, "stock").withColumns(movement_defaults)

    def process_batch(current: Release, batch: DataFrame) -> Writes:
        affected_buckets = Reach(current, batch, "product_id")
        movement_totals = batch.groupBy("product_id").agg(
            F.sum("delta").alias("delta"),
            count("*").alias("movements"),
            F.max("moved_at").alias("moved_at"),
        )
        levels = (
            affected_buckets.read(STOCK_LEVELS, initial_levels)
            .join(movement_totals, "product_id", "left")
            .select(
                "product_id",
                (zero_if_null("stock") + zero_if_null("delta")).alias("stock"),
                (col("movement_count") + zero_if_null("movements")).alias(
                    "movement_count"
                ),
                greatest("last_moved_at", "moved_at").alias("last_moved_at"),
            )
        )
        return {
            STOCK_LEVELS: affected_buckets.rewritten(
                STOCK_LEVELS,
                levels.withColumn("low_stock", col("stock") <= low_stock_threshold),
            )
        }

    return LiveTables(
        "stock_levels",
        movements,
        process_batch,
        lambda release: release.read(STOCK_LEVELS).drop(BUCKET_COLUMN),
    )
