"""Skew detection: find heavy keys, which have too many rows for one task."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

MIN_HEAVY_ROWS_KEY = "spark.tillwork.minHeavyRows"
DEFAULT_MIN_HEAVY_ROWS = 15_000

_SAMPLES_PER_HEAVY_KEY = 300
_ROWS_PER_TASK = 500_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the session's shuffle partition count, increased if needed so each task can sort its rows in memory."""
    return max(get_shuffle_partitions(spark), n_rows // _ROWS_PER_TASK + 1)


def find_heavy_keys(df: DataFrame, key: str) -> list:
    """Return the keys with more rows than an average shuffle partition, estimated from a sample.

    There are therefore fewer heavy keys than partitions. Keys with at most ``spark.tillwork.minHeavyRows``
    rows are not worth splitting and are excluded. The estimate affects only the query plan, never the results.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_HEAVY_ROWS_KEY, str(DEFAULT_MIN_HEAVY_ROWS)))
    fraction = _SAMPLES_PER_HEAVY_KEY / max(min_rows, _SAMPLES_PER_HEAVY_KEY)
    counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    above_minimum = col("count") > min_rows * fraction
    above_average = (
        col("count") * get_shuffle_partitions(spark)
        > counts.agg(F.sum("count")).scalar()
    )
    return [row[key] for row in counts.where(above_minimum & above_average).collect()]


def null_safe_isin(column: str, values: Collection) -> Column:
    """Return an ``isin`` predicate that treats null as a value and never evaluates to null."""
    matches_non_null = col(column).isNotNull() & col(column).isin(
        [value for value in values if value is not None]
    )
    return (
        matches_non_null | col(column).isNull() if None in values else matches_non_null
    )


def split_by_heavy_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular and heavy-key rows. The latter is ``None`` if :func:`find_heavy_keys` finds no keys."""
    heavy_keys = find_heavy_keys(df, key)
    return (
        (
            df.where(~null_safe_isin(key, heavy_keys)),
            df.where(null_safe_isin(key, heavy_keys)),
        )
        if heavy_keys
        else (df, None)
    )
