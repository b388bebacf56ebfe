"""Split large groups into bounded-size blocks to distribute pair generation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillwork.plans.scratch import materialize
from tillwork.plans.skew import get_shuffle_partitions

BLOCK_SIZE_KEY = "spark.tillwork.pairBlockSize"
DEFAULT_BLOCK_SIZE = 512


def get_block_size(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BLOCK_SIZE_KEY, str(DEFAULT_BLOCK_SIZE)))


def split_into_blocks(
    members: DataFrame, group_col: str, member_col: str, group_size_col: str
) -> DataFrame:
    """Return ``(group_col, block, members)``, with up to roughly :func:`get_block_size` members per block."""
    block_id = pmod(
        xxhash64(member_col), ceil(col(group_size_col) / get_block_size(members))
    )
    return members.groupBy(group_col, block_id.alias("block")).agg(
        collect_list(member_col).alias("members")
    )


def expand_to_member_pairs(
    group_pairs: DataFrame, blocks: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    """Expand ``(group_a, group_b)`` pairs into member pairs, with the lower member in ``first_col``.

    A group may be paired with itself. Each block pair is a bounded unit of work, and block pairs are
    distributed across all tasks. Other columns of ``group_pairs`` are preserved.
    """
    same_group = col("group_a") == col("group_b")
    block_pairs = (
        group_pairs.join(blocks.toDF("group_a", "block_a", "members_a"), "group_a")
        .join(blocks.toDF("group_b", "block_b", "members_b"), "group_b")
        .where(~same_group | (col("block_a") <= col("block_b")))
        .repartition(
            get_shuffle_partitions(blocks.sparkSession),
            "group_a",
            "group_b",
            "block_a",
            "block_b",
        )
    )
    return (
        block_pairs.withColumn("a", explode("members_a"))
        .withColumn("b", explode("members_b"))
        .where(~same_group | (col("block_a") != col("block_b")) | (col("a") < col("b")))
        .select(
            least("a", "b").alias(first_col),
            greatest("a", "b").alias(second_col),
            *group_pairs.drop("group_a", "group_b").columns,
        )
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames where a join key may have many rows on both sides.

    Adaptive query execution (AQE) detects skew by input size, so it would let one task generate millions of
    pairs from a few thousand rows. Such keys are split into blocks on both sides instead, and each block
    pair is joined independently.

    Neither side is ever broadcast: Spark estimates exploded rows, such as signatures, at their pre-explode count.
    """
    block_size = get_block_size(left)
    sides = {"_left": left, "_right": right}
    tagged_keys = left.select(*keys, lit("_left").alias("_side")).union(
        right.select(*keys, lit("_right"))
    )
    block_counts = tagged_keys.groupBy(*keys).agg(
        *((count_if(col("_side") == side) / block_size).alias(side) for side in sides)
    )
    heavy_keys = materialize(block_counts.where(col("_left") * col("_right") > 1))
    if heavy_keys.isEmpty():
        return left.join(right.hint("merge"), list(keys))

    def salt_and_replicate(this_side: str, other_side: str) -> DataFrame:
        this_block_count, other_block_count = (
            coalesce(ceil(side), lit(1)) for side in (this_side, other_side)
        )
        return (
            sides[this_side]
            .join(heavy_keys, list(keys), "left")
            .withColumn(
                this_side, pmod(xxhash64(*sides[this_side].columns), this_block_count)
            )
            .withColumn(other_side, explode(sequence(lit(0), other_block_count - 1)))
            .repartition(get_shuffle_partitions(left.sparkSession), *keys, *sides)
        )

    return (
        salt_and_replicate("_left", "_right")
        .join(salt_and_replicate("_right", "_left").hint("merge"), [*keys, *sides])
        .drop(*sides)
    )
