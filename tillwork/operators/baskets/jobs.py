"""Market basket analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillwork.operators.baskets import centrality, itemsets, pairs, purchase_sequences
from tillwork.sources.shop import open_shop


def products_bought_together(
    spark: SparkSession, data_dir: str, *, min_orders: int = 3
) -> DataFrame:
    """List product pairs that co-occur in orders, with confidence and lift, for cross-selling."""
    return pairs.products_bought_together(open_shop(spark, data_dir), min_orders)


def frequent_product_sets(
    spark: SparkSession, data_dir: str, *, min_orders: int = 5, one_in: int = 2000
) -> DataFrame:
    """List frequent itemsets of two or more products, for bundling."""
    return itemsets.frequent_product_sets(
        open_shop(spark, data_dir), min_orders, one_in
    )


def product_centrality(
    spark: SparkSession, data_dir: str, *, min_orders: int = 2
) -> DataFrame:
    """Score each product's centrality in the co-purchase graph, to select anchor products for promotions."""
    return centrality.product_centrality(open_shop(spark, data_dir), min_orders)


def frequent_purchase_sequences(
    spark: SparkSession, data_dir: str, *, min_customers: int = 30, one_in: int = 200
) -> DataFrame:
    """List frequent sequential purchase patterns of two or more steps, for next-purchase analysis."""
    return purchase_sequences.frequent_purchase_sequences(
        open_shop(spark, data_dir), min_customers, one_in
    )
