"""Connected components using alternating large-star and small-star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain converges
in a number of iterations logarithmic in its length, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillwork.plans.joins import prepare_for_skew_join
from tillwork.plans.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a two-column DataFrame of undirected edges.

    The root is the lowest node of the component and has no row of its own.
    """
    src_col, dst_col = links.columns
    edges = links.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = materialize(edges.where(col("high") != col("low")))
    while True:
        edges = materialize(_small_star(_large_star(edges)).distinct(), replacing=edges)
        if _is_star_forest(edges):
            return edges.toDF("node", "root")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the lowest node in its neighbourhood."""
    joined = edges.join(_find_min_neighbours(edges), col("low") == col("node"), "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    joined = edges.join(_find_min_neighbours(edges), col("high") == col("node"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("points", "node"))
    return (
        endpoints.groupBy("node")
        .agg(((F.max("points") == 1) & (count("*") > 1)).alias("open"))
        .where("open")
        .isEmpty()
    )
