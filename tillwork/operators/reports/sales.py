"""Sales reports by product, category and seller. Revenue always uses the price on the order line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from tillwork.functions.amounts import line_totals, money_sum, rollup_totals
from tillwork.plans.joins import union_all
from tillwork.plans.ranking import top_k
from tillwork.plans.scratch import materialize
from tillwork.plans.sequences import RunningTotal, scan_all
from tillwork.schema import CATEGORIES, KEY_NAMES, ORDERS, PRODUCTS, SELLERS, Table
from tillwork.sources.shop import Shop


def product_sales(lines: DataFrame) -> DataFrame:
    """Aggregate order lines into ``units_sold`` and ``revenue`` per ``product_id``."""
    return lines.groupBy("product_id").agg(*line_totals())


def best_selling_products(
    shop: Shop, k: int = 10, with_ties: bool = False
) -> DataFrame:
    """Return the top ``k`` existing products by units sold, excluding products with no order lines."""
    sales = product_sales(shop.order_lines).join(
        shop.keyed(PRODUCTS, product_name="name"), "product_id"
    )
    return top_k(
        sales.select("product_id", "product_name", "units_sold"),
        k,
        "units_sold",
        "product_id",
        with_ties,
    )


def sales_by_category(shop: Shop) -> DataFrame:
    """Return units sold and revenue per category, with zeros for categories without sales."""
    return _sales_by_parent(shop, CATEGORIES).withColumnRenamed("name", "category_name")


def sales_by_seller(shop: Shop) -> DataFrame:
    """Return units sold and revenue per seller, with zeros for sellers without sales."""
    return _sales_by_parent(shop, SELLERS).withColumnRenamed("name", "seller_name")


def _sales_by_parent(shop: Shop, parent: Table) -> DataFrame:
    join_key = KEY_NAMES[parent]
    sales = product_sales(shop.order_lines).join(
        shop.keyed(PRODUCTS, join_key), "product_id"
    )
    totals = sales.groupBy(join_key).agg(*rollup_totals())
    return (
        shop.keyed(parent, "name")
        .join(totals, join_key, "left")
        .fillna(0, ["units_sold", "revenue"])
    )


def product_abc_classes(
    shop: Shop, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by revenue and assign ABC classes by the cumulative revenue share of higher-ranked products.

    A product is ``A`` if that share is below ``a_percent``, ``B`` if below ``b_percent``, otherwise ``C``.
    Products with zero or negative revenue are ``C`` and have a null ``place``.
    """
    sales = shop.keyed(PRODUCTS).join(
        product_sales(shop.order_lines), "product_id", "left"
    )
    products = materialize(sales.select("product_id", "revenue").fillna(0, ["revenue"]))
    products_with_revenue = products.where(col("revenue") > 0)
    total_revenue = products_with_revenue.agg(F.sum("revenue")).scalar()

    def is_preceding_share_below(percent: int) -> Column:
        return (col("running_revenue") - col("revenue")) * 100 < col("total") * percent

    ranked = scan_all(
        products_with_revenue.withColumn("descending", -col("revenue")),
        "descending",
        "product_id",
        place=RunningTotal(lit(1)),
        running_revenue=RunningTotal(col("revenue")),
    )
    abc_class = (
        when(is_preceding_share_below(a_percent), "A")
        .when(is_preceding_share_below(b_percent), "B")
        .otherwise("C")
    )
    all_products = union_all(
        [ranked.withColumn("total", total_revenue), products.where(col("revenue") <= 0)]
    )
    return all_products.select(
        "product_id",
        "revenue",
        "place",
        "running_revenue",
        abc_class.alias("abc_class"),
    )


def seller_scorecard(shop: Shop) -> DataFrame:
    """Return each seller's product, sold-out, order, buyer and repeat buyer counts, revenue and top product.

    Orphaned order lines are excluded. A repeat buyer has at least two orders with the same seller.
    """
    products = shop.keyed(PRODUCTS, "seller_id", "stock")
    lines = shop.order_lines.join(shop.keyed(ORDERS, "customer_id"), "order_id")
    units_sort_key = when(
        col("units_sold").isNotNull(), struct(-col("units_sold"), "product_id")
    )
    product_metrics = (
        products.join(product_sales(lines), "product_id", "left")
        .groupBy("seller_id")
        .agg(
            count("*").alias("product_count"),
            count_if(col("stock") <= 0).alias("sold_out_count"),
            money_sum("revenue").alias("revenue"),
            min_by("product_id", units_sort_key).alias("best_product_id"),
        )
    )
    buyer_metrics = (
        lines.join(products, "product_id")
        .groupBy("seller_id", "customer_id")
        .agg(count_distinct("order_id").alias("orders"))
        .groupBy("seller_id")
        .agg(
            F.sum("orders").alias("order_count"),
            count("customer_id").alias("buyer_count"),
            count(when(col("orders") >= 2, col("customer_id"))).alias(
                "repeat_buyer_count"
            ),
        )
    )
    metric_columns = [
        "product_count",
        "sold_out_count",
        "order_count",
        "buyer_count",
        "repeat_buyer_count",
        "revenue",
    ]
    return (
        shop.keyed(SELLERS)
        .join(product_metrics, "seller_id", "left")
        .join(buyer_metrics, "seller_id", "left")
        .select("seller_id", *metric_columns, "best_product_id")
        .fillna(0, metric_columns)
    )
