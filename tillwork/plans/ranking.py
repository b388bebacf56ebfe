"""Top-k rankings. Each task keeps only its local top k, which avoids sorting all rows in a single partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    posexplode,
    row_number,
    sort_array,
    struct,
)


def top_k(
    df: DataFrame, k: int, metric_col: str, key: str, with_ties: bool = False
) -> DataFrame:
    """Return the ``k`` rows with the highest ``metric_col`` and their rank as ``place``. The lower ``key`` wins a tie.

    With ``with_ties``, equal values share a rank and all rows up to rank ``k`` are included.
    """
    entry = struct(
        (-col(metric_col)).alias("descending"), key, struct(*df.columns).alias("row")
    )
    top_rows = (
        df.orderBy(desc(metric_col), key)
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries").alias("position", "entry"))
        .select("entry.row.*", (col("position") + 1).alias("place"))
    )
    if not with_ties:
        return top_rows
    # Any number of rows may tie, but there are at most k distinct metric values to broadcast.
    ranks = top_rows.groupBy(metric_col).agg(F.min("place").alias("place"))
    return df.join(broadcast(ranks), metric_col).select(top_rows.columns)


def top_k_per_group(
    df: DataFrame, k: int, group_col: str, metric_col: str, key: str
) -> DataFrame:
    """Return the :func:`top_k` rows per ``group_col``. For ``k`` up to 1,000, Spark limits groups before the shuffle."""
    rank_window = Window.partitionBy(group_col).orderBy(desc(metric_col), key)
    return df.withColumn("place", row_number().over(rank_window)).where(
        col("place") <= k
    )
