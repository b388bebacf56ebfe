"""Tests for the query plan and intermediate data size of recommendations on a large catalog."""

from tests.support.compare import executed_plan, collect_rows, settings
from tillwork.operators.models.jobs import recommend_products


def test_candidate_join_avoids_shuffle_when_catalog_exceeds_broadcast_threshold(
    spark, inputs
):
    data_dir = inputs(
        shop_customers=[(1,)],
        shop_products=[(product, "p", 1, 1, product % 2) for product in range(6000)],
        shop_orders=[(1, 1, "2025-01-01")],
        shop_order_lines=[(1, 1, 0)],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        recommendations_df = recommend_products(spark, data_dir)
        assert "hashpartitioning(shelf" not in executed_plan(recommendations_df)
        assert (
            spark.read.schema("shelf string")
            .parquet(*recommendations_df.inputFiles())
            .count()
            < 100
        )
        assert collect_rows(recommendations_df, "place", "product_id") == [
            (rank, 2 * rank) for rank in range(1, 11)
        ]
