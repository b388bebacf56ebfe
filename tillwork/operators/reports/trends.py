"""Sales reports over time and across dimensions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    desc,
    explode,
    grouping,
    lag,
    lit,
    rank,
    sequence,
    transform,
    when,
    year,
)

from tillwork.functions.amounts import (
    line_amount,
    line_totals,
    money_sum,
    safe_divide,
    rollup_totals,
    unit_sum,
)
from tillwork.functions.dates import truncate_to_month, calendar_months_between
from tillwork.plans.skew import split_by_heavy_keys
from tillwork.schema import CATEGORIES, ORDERS, PRODUCTS
from tillwork.sources.shop import Shop


def _get_lines_with_month(shop: Shop) -> DataFrame:
    """Return order lines with ``order_month``, excluding those whose order is missing or undated."""
    dated_orders = shop.keyed(ORDERS, "ordered_at").where(col("ordered_at").isNotNull())
    return shop.order_lines.join(
        dated_orders.select(
            "order_id", truncate_to_month("ordered_at").alias("order_month")
        ),
        "order_id",
    )


def category_month_best_sellers(shop: Shop, k: int = 3) -> DataFrame:
    """Return the top ``k`` products by units sold per month and category. Ties share a rank and are all included."""
    products = shop.keyed(PRODUCTS, "category_id").join(
        shop.keyed(CATEGORIES), "category_id", "left_semi"
    )
    monthly_units = (
        _get_lines_with_month(shop)
        .groupBy("order_month", "product_id")
        .agg(unit_sum("quantity").alias("units_sold"))
        .join(products, "product_id")
    )
    # Any number of products may tie, so compute ranks on the top k rows per group and join them back.
    rank_window = Window.partitionBy("order_month", "category_id").orderBy(
        desc("units_sold")
    )
    ranks = (
        monthly_units.withColumn("place", F.row_number().over(rank_window))
        .where(col("place") <= k)
        .groupBy("order_month", "category_id", "units_sold")
        .agg(F.min("place").alias("place"))
    )
    return (
        monthly_units.join(ranks, ["order_month", "category_id", "units_sold"])
        .join(shop.keyed(PRODUCTS, product_name="name"), "product_id")
        .select(
            "order_month",
            "category_id",
            "product_id",
            "product_name",
            "units_sold",
            "place",
        )
    )


def category_sales_trend(shop: Shop) -> DataFrame:
    """Return revenue and growth for every category and every month from the first order to the last.

    Growth is null when the comparison month is out of range or has no positive revenue.
    """
    month_range = shop.orders.agg(
        F.min(truncate_to_month("ordered_at")).alias("first"),
        F.max(truncate_to_month("ordered_at")).alias("last"),
    )
    offsets = sequence(lit(0), calendar_months_between("first", "last"))
    months = month_range.select(
        transform(offsets, lambda offset: add_months("first", offset))
    ).scalar()
    category_months = shop.keyed(CATEGORIES, months.alias("order_month")).withColumn(
        "order_month", explode("order_month")
    )
    revenue = (
        _get_lines_with_month(shop)
        .join(shop.keyed(PRODUCTS, "category_id"), "product_id")
        .groupBy("category_id", "order_month")
        .agg(money_sum(line_amount()).alias("revenue"))
    )
    # Each window partition holds only one row per month.
    category_window = Window.partitionBy("category_id").orderBy("order_month")
    ytd_window = Window.partitionBy("category_id", year("order_month")).orderBy(
        "order_month"
    )

    def compute_growth(months_back: int) -> Column:
        prior_revenue = lag("revenue", months_back).over(category_window)
        return safe_divide(col("revenue") - prior_revenue, prior_revenue)

    return (
        category_months.join(revenue, ["category_id", "order_month"], "left")
        .fillna(0, ["revenue"])
        .withColumns(
            {"month_growth": compute_growth(1), "year_growth": compute_growth(12)}
        )
        .withColumn("year_to_date", F.sum("revenue").over(ytd_window))
        .select(
            "category_id",
            "order_month",
            "revenue",
            "year_to_date",
            "month_growth",
            "year_growth",
        )
    )


def sales_cube(shop: Shop) -> DataFrame:
    """Return order count, units and revenue for every grouping set of month, category and payment type.

    An order has one month and one payment type, so distinct orders only need to be counted per category
    and across all categories. The other subtotals roll up from this small pre-aggregate, which avoids
    shuffling eight copies of every line as a cube with a distinct count would.
    """
    categories = shop.keyed(PRODUCTS, "category_id")
    regular_lines, heavy_lines = split_by_heavy_keys(shop.order_lines, "order_id")
    sales = regular_lines.join(categories, "product_id").select(
        "order_id",
        "category_id",
        col("quantity").alias("units_sold"),
        line_amount().alias("revenue"),
    )
    if heavy_lines is not None:
        # Pre-aggregate heavy orders to one row per category before partitioning by order.
        sales = sales.union(
            heavy_lines.join(categories, "product_id")
            .groupBy("order_id", "category_id")
            .agg(*line_totals())
        )

    order_window = Window.partitionBy("order_id").orderBy("category_id")
    row_number = F.row_number().over(order_window)
    dimensions = ["order_month", "category_id", "payment_type"]
    pre_aggregated = (
        sales.withColumns(
            {
                "opens_order": row_number == 1,
                "opens_category": row_number == rank().over(order_window),
            }
        )
        .join(
            shop.keyed(
                ORDERS,
                truncate_to_month("ordered_at").alias("order_month"),
                "payment_type",
            ),
            "order_id",
        )
        .groupBy(*dimensions)
        .agg(
            count_if("opens_category").alias("orders"),
            count_if("opens_order").alias("orders_once"),
            *rollup_totals(),
        )
    )
    grouping_flags = ["all_months", "all_categories", "all_payments"]
    order_count = when(grouping("category_id") == 1, F.sum("orders_once")).otherwise(
        F.sum("orders")
    )
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            *(
                (grouping(dimension) == 1).alias(flag)
                for dimension, flag in zip(dimensions, grouping_flags)
            ),
            order_count.alias("order_count"),
            *rollup_totals(),
        )
        .select(*grouping_flags, *dimensions, "order_count", "units_sold", "revenue")
    )
