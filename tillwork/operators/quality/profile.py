"""Column profiling with exact statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, trim, when

from tillwork.functions.amounts import zero_if_null, unit_sum
from tillwork.plans.joins import union_all
from tillwork.schema import SHOP_TABLES, TEXT, Table
from tillwork.sources.shop import Shop


def profile_columns(shop: Shop) -> DataFrame:
    """Return null, distinct and blank counts, top value frequency and maximum length per column of the six tables.

    With Parquet column pruning, the scans together read each table once. Partial aggregation
    reduces a frequent value to one row per task before the shuffle.
    """
    return union_all(
        _profile_column(shop[table], table, column)
        for table in SHOP_TABLES
        for column in table.columns
    )


def _profile_column(df: DataFrame, table: Table, column: str) -> DataFrame:
    value, count = col(column), col("count")
    is_text = table.types[column] == TEXT

    def count_rows_where(condition: Column) -> Column:
        return unit_sum(when(condition, count))

    return (
        df.groupBy(column)
        .count()
        .agg(
            lit(table.name).alias("table_name"),
            lit(column).alias("column_name"),
            unit_sum(count).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            F.count(value).alias("distinct_count"),
            zero_if_null(F.max(when(value.isNotNull(), count))).alias("top_count"),
            (
                count_rows_where(trim(value) == "")
                if is_text
                else lit(None).cast("bigint")
            ).alias("blank_count"),
            (F.max(length(value)) if is_text else lit(None).cast("int")).alias(
                "max_length"
            ),
        )
    )
