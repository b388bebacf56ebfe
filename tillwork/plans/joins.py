"""Skew-aware foreign key joins.

Adaptive query execution (AQE) splits a heavy key across tasks only if it is on the left of an outer,
semi or anti join, or on either side of an inner join, and both sides come directly from a shuffle. These
helpers use only those plan shapes. None of them forces a broadcast; Spark decides based on size.
"""

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when, xxhash64

from tillwork.plans.skew import null_safe_isin, get_shuffle_partitions

_SALT_COLUMN = "_piece"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_match_flag(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add ``flag_col``, true if the row's key is in ``keys``, which must be a single column of unique values."""
    joined = df.join(keys.withColumn(flag_col, lit(True)), keys.columns, "left")
    return joined.withColumn(flag_col, col(flag_col).isNotNull())


def left_join_children(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Compute ``parents LEFT JOIN children``, where a parent may have arbitrarily many children.

    AQE cannot split skewed partitions on the right of a left join, so matches come from an inner join,
    and childless parents from a join against the distinct child keys.
    """
    matched = children.join(parents, key)
    # Key-only rows take few shuffle bytes, so coalescing partitions by size would leave each task sorting many millions.
    repartitioned_parents = parents.repartition(
        get_shuffle_partitions(parents.sparkSession), key
    )
    # Use a match flag because Spark would push an anti join below the repartition.
    childless = with_match_flag(
        repartitioned_parents, children.select(key).distinct(), "_has_child"
    ).where(~col("_has_child"))
    return union_all([matched, childless]).select(
        *parents.columns, *children.drop(key).columns
    )


def left_join_parent(
    children: DataFrame, parents: DataFrame, key: str, heavy_keys: Collection
) -> DataFrame:
    """Compute ``children LEFT JOIN parents``, where ``parents`` is a dimension table and the foreign key is skewed.

    With a shuffle hash join, each task holds only its partition of the parents and streams the children unsorted.
    ``heavy_keys`` are salted across all tasks, since AQE would split them only at hundreds of compressed megabytes.
    """
    if not heavy_keys:
        return children.join(parents.hint("shuffle_hash"), key, "left")
    salt_count = when(
        null_safe_isin(key, heavy_keys), get_shuffle_partitions(children.sparkSession)
    ).otherwise(1)
    salted_children = children.withColumn(
        _SALT_COLUMN, pmod(xxhash64(*children.columns), salt_count).cast("int")
    )
    replicated_parents = parents.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), salt_count - 1))
    )
    return salted_children.join(
        replicated_parents.hint("shuffle_hash"), [key, _SALT_COLUMN], "left"
    ).drop(_SALT_COLUMN)


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back to rows that may be skewed on its grouping key.

    Otherwise Spark would reuse the aggregate's partitioning for the join and could not split skewed partitions.
    """
    return aggregated.hint("rebalance")
