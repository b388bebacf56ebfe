"""Report on sales and orders."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tillwork import files
from tillwork.operators.reports import adhoc, orders, sales, settlement, trends
from tillwork.schema import REPORT_STATEMENTS
from tillwork.sources.shop import open_shop, read_table, table_path
from tillwork.sources.warehouse import Warehouse


def best_selling_products(
    spark: SparkSession, data_dir: str, *, k: int = 10, with_ties: bool = False
) -> DataFrame:
    """Rank the products with the most units sold."""
    return sales.best_selling_products(open_shop(spark, data_dir), k, with_ties)


def top_customers_by_orders(
    spark: SparkSession, data_dir: str, *, k: int = 10, with_ties: bool = False
) -> DataFrame:
    """Rank the customers with the most orders."""
    return orders.top_customers_by_orders(open_shop(spark, data_dir), k, with_ties)


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units sold and revenue by category."""
    return sales.sales_by_category(open_shop(spark, data_dir))


def monthly_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per calendar month."""
    return orders.monthly_order_counts(open_shop(spark, data_dir))


def sales_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units sold and revenue by seller."""
    return sales.sales_by_seller(open_shop(spark, data_dir))


def sales_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buyer count, order count and spend by city."""
    return orders.sales_by_city(open_shop(spark, data_dir))


def sales_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count and spend by payment type."""
    return orders.sales_by_payment_type(open_shop(spark, data_dir))


def monthly_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and average order value per calendar month."""
    return orders.monthly_order_value(open_shop(spark, data_dir))


def top_customers_by_spend(
    spark: SparkSession, data_dir: str, *, k: int = 10, with_ties: bool = False
) -> DataFrame:
    """Rank the customers who spent the most."""
    return orders.top_customers_by_spend(open_shop(spark, data_dir), k, with_ties)


def monthly_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new customers per calendar month."""
    return orders.monthly_registrations(open_shop(spark, data_dir))


def category_month_best_sellers(
    spark: SparkSession, data_dir: str, *, k: int = 3
) -> DataFrame:
    """Rank the best-selling products per category and month, including ties."""
    return trends.category_month_best_sellers(open_shop(spark, data_dir), k)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month, category and payment type, with all subtotals."""
    return trends.sales_cube(open_shop(spark, data_dir))


def category_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per category, with year-to-date totals and growth."""
    return trends.category_sales_trend(open_shop(spark, data_dir))


def product_abc_classes(
    spark: SparkSession, data_dir: str, *, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes to products by cumulative revenue share."""
    return sales.product_abc_classes(open_shop(spark, data_dir), a_percent, b_percent)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each seller's product, order and buyer counts and best-selling product in one row."""
    return sales.seller_scorecard(open_shop(spark, data_dir))


def settle_seller_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Allocate each order's total among its sellers to the cent, and publish a ledger and monthly statements."""
    return settlement.publish_settlement(
        open_shop(spark, data_dir), Warehouse(spark, output_dir)
    )


def run_adhoc_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sql_file: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run a file of SQL queries against the six tables, writing each result or reporting its error.

    Without ``sql_file``, uses the ``report_statements`` input table, or the bundled examples if it is missing.
    With ``strict``, any failing statement fails the job and nothing is published.
    """
    if sql_file is not None:
        script = files.read_text(spark, sql_file)
    elif files.exists(spark, table_path(data_dir, REPORT_STATEMENTS)):
        script = adhoc.build_sql_script(read_table(spark, data_dir, REPORT_STATEMENTS))
    else:
        script = (
            resources.files(__package__)
            .joinpath("example_reports.sql")
            .read_text(encoding="utf-8")
        )
    statements = adhoc.parse_named_statements(script)
    return adhoc.run_reports(
        open_shop(spark, data_dir), statements, Warehouse(spark, output_dir), strict
    )
