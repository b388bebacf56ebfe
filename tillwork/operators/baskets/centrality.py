"""Weighted PageRank over the product co-purchase graph."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillwork.operators.baskets.pairs import get_basket_items, count_product_pairs
from tillwork.plans.joins import union_all
from tillwork.plans.scratch import materialize
from tillwork.sources.shop import Shop

_EDGES_PER_CHUNK = 1_000
_CONVERGENCE_CHECK_INTERVAL = 8


def product_centrality(
    shop: Shop, min_orders: int = 2, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank of each product that shares at least ``min_orders`` baskets with another.

    Scores average 1, and each has a relative error of at most ``tolerance``.
    """
    if not (0 <= damping < 1 and tolerance >= 1e-9):
        raise ValueError(
            "damping must be from 0 to below 1, and tolerance at least 1e-9"
        )
    pairs = materialize(count_product_pairs(get_basket_items(shop), min_orders))
    edges = pairs.union(pairs.select("product_b", "product_a", "order_count")).toDF(
        "product_id", "target", "weight"
    )
    products = materialize(
        edges.groupBy("product_id")
        .agg(count("*").alias("neighbour_count"), F.sum("weight").alias("strength"))
        .withColumn("bundles", ceil(col("neighbour_count") / _EDGES_PER_CHUNK))
    )
    adjacency = materialize(_build_adjacency_chunks(edges, products))

    # Without damping, scores would be proportional to strength (weighted degree), so it is a good initial estimate.
    initial_score = (
        1 - damping + damping * col("strength") / products.agg(avg("strength")).scalar()
    )
    scores = products.select(
        "product_id",
        "bundles",
        initial_score.alias("score"),
        initial_score.alias("earlier"),
    )
    extrapolation_weights = _chebyshev_weights(damping)
    while True:
        next_scores = scores
        for weight in islice(extrapolation_weights, _CONVERGENCE_CHECK_INTERVAL):
            next_scores = _run_pagerank_step(next_scores, adjacency, damping, weight)
        scores = materialize(next_scores, replacing=scores)
        scored_products = products.join(scores, "product_id")
        if _has_converged(scored_products, damping, tolerance):
            return scored_products.select(
                "product_id", "neighbour_count", col("stepped").alias("score")
            )


def _build_adjacency_chunks(edges: DataFrame, products: DataFrame) -> DataFrame:
    """Group each product's edges, with their ``share`` of its score, into chunks that spread hubs across tasks.

    A self-loop with a null ``share`` passes each product its own state along with its neighbours' scores.
    """
    normalized_edges = edges.join(products, "product_id").withColumn(
        "share", col("weight") / col("strength")
    )
    return (
        union_all([normalized_edges, products.withColumn("target", col("product_id"))])
        .groupBy("product_id", pmod(xxhash64("target"), "bundles").alias("bundle"))
        .agg(collect_list(struct("target", "share")).alias("links"))
    )


def _run_pagerank_step(
    scores: DataFrame, adjacency: DataFrame, damping: float, weight: float
) -> DataFrame:
    """Run one standard PageRank iteration from ``earlier`` to ``stepped``, then extrapolate the next ``score``."""
    vertex_state = {
        name: F.max(when(col("share").isNull(), col(name)))
        for name in ("bundles", "score", "earlier")
    }
    updated_score = 1 - damping + damping * F.sum(col("score") * col("share"))
    return (
        scores.withColumn("bundle", explode(sequence(lit(0), col("bundles") - 1)))
        # A sort-merge join lets all iterations between convergence checks reuse one shuffle of the adjacency chunks.
        .join(adjacency.hint("merge"), ["product_id", "bundle"])
        .select(*vertex_state, inline("links"))
        .groupBy(col("target").alias("product_id"))
        .agg(
            vertex_state["bundles"].alias("bundles"),
            vertex_state["score"].alias("earlier"),
            updated_score.alias("stepped"),
            (weight * updated_score + (1 - weight) * vertex_state["earlier"]).alias(
                "score"
            ),
        )
    )


def _has_converged(
    scored_products: DataFrame, damping: float, tolerance: float
) -> bool:
    """Return whether the last iteration's residuals are small enough to guarantee the tolerance.

    Errors propagate through the graph as scores do. A residual of ``1 - damping`` at every product accumulates
    to the exact scores, and a residual of ``1 - damping`` times the strength accumulates to the strengths.
    Each term gets half the tolerance; the second prevents hubs from requiring ever more iterations.
    """
    min_ratio = scored_products.agg(F.min(col("stepped") / col("strength"))).scalar()
    max_residual = (1 - damping) * tolerance / 2 * (1 + min_ratio * col("strength"))
    return scored_products.where(
        F.abs(col("stepped") - col("earlier")) > max_residual
    ).isEmpty()


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield the extrapolation weights of the Chebyshev semi-iterative method (Golub and Varga, 1961).

    The method applies because the graph is undirected. With a damping of 0.85, each iteration leaves 56% of
    the error rather than 85%, which saves more than two thirds of the joins.
    """
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight
