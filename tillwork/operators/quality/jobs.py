"""Check the quality of stored and incoming data."""

from pyspark.sql import DataFrame, SparkSession

from tillwork.operators.quality import checks, profile
from tillwork.schema import IMPORT_RECORDS
from tillwork.sources.shop import open_shop, read_table


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every value in the raw dump as its column's type and flag invalid values."""
    return checks.conform_types(read_table(spark, data_dir, IMPORT_RECORDS))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the null and duplicate ids that would exist after appending the raw dump without validation."""
    return checks.check_primary_keys(
        open_shop(spark, data_dir), read_table(spark, data_dir, IMPORT_RECORDS)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned rows whose customer, order, product, category or seller is missing."""
    return checks.check_foreign_keys(open_shop(spark, data_dir))


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose recorded total does not match the sum of their lines."""
    return checks.reconcile_order_totals(open_shop(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column for nulls, blanks, duplicates and maximum length."""
    return profile.profile_columns(open_shop(spark, data_dir))
