"""Property-based tests that check invariants on randomly generated shop data."""

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.compare import collect_rows
from tests.support.messy_shop import messy_shop
from tillwork import open_shop, read_table
from tillwork.operators.browsing.filters import line_amounts
from tillwork.operators.loading.jobs import setup_shop_and_report
from tillwork.operators.maintenance import catalog, customers, orders
from tillwork.operators.quality.checks import check_foreign_keys
from tillwork.schema import CATALOG_FEED, CUSTOMER_FEED, LINE_FEED, ORDER_FEED

shop_strategy = st.integers(0, 2**32).map(messy_shop)
few_examples = settings(
    max_examples=3,
    deadline=None,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


@few_examples
@given(rows=shop_strategy)
def test_feed_merge_is_idempotent(spark, inputs, rows):
    data_dir = inputs(**rows)
    shop = open_shop(spark, data_dir)
    for merge, feed in [
        (customers.upsert_customers, CUSTOMER_FEED),
        (catalog.upsert_products, CATALOG_FEED),
        (orders.update_orders, ORDER_FEED),
        (orders.upsert_order_lines, LINE_FEED),
    ]:
        first_run = merge(shop, read_table(spark, data_dir, feed))
        second_run = merge(
            first_run.applied_to(shop), read_table(spark, data_dir, feed)
        )
        assert all(
            collect_rows(second_run.replaced[table]) == collect_rows(df)
            for table, df in first_run.replaced.items()
        )


@few_examples
@given(rows=shop_strategy)
def test_loaded_shop_has_valid_foreign_keys_and_report_totals_reconcile(
    spark, inputs, tmp_path_factory, rows
):
    output_dir = str(tmp_path_factory.mktemp("warehouse"))
    summary_df = setup_shop_and_report(spark, inputs(**rows), output_dir)
    totals = {
        row[0]: row[1:]
        for row in collect_rows(summary_df.groupBy("section").sum("figure", "revenue"))
    }
    shop = open_shop(spark, output_dir)
    assert check_foreign_keys(shop).isEmpty()
    assert totals["monthly_orders"][0] == shop.orders.count()
    assert [totals["category_sales"]] == collect_rows(
        line_amounts(shop).agg(F.sum("quantity"), F.sum("amount"))
    )
