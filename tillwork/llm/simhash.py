"""SimHash fingerprints (Charikar, 2002) and a bucket index split into size-bounded tiles."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    inline_outer,
    least,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from tillwork.llm.corpus import with_row_id
from tillwork.llm.text import lower_ascii, or_empty, extract_words
from tillwork.plans.blocks import get_block_size
from tillwork.plans.scratch import materialize
from tillwork.plans.skew import get_shuffle_partitions

FINGERPRINT_BITS = 64

# Each 64-bit sum packs the vote counts for two bits, one in its lower half and one in its upper half.
_HALF_BITS = FINGERPRINT_BITS // 2
_HALVES_LSB_MASK = 1 << _HALF_BITS | 1
_LOWER_HALF_MASK = (1 << _HALF_BITS) - 1


def simhash(
    df: DataFrame,
    keys: Sequence[str],
    shingle_size: int,
    weight: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``(*keys, fingerprint)`` for each row, computed from its ASCII-lowercased ``text``.

    Shingles are all n-grams of ``shingle_size`` words, or the whole text if it is shorter. Each votes with
    its ``weight`` (default 1) for the bits set in its XXH64 hash and against the others. A bit needs a strict
    majority, so a text with no words hashes to zero. A row's votes are summed in the task that reads it.
    """
    source = with_row_id(df.select(*keys, or_empty("text").alias("_text")), "_row")
    tokenized = source.select(
        "_row", *keys, extract_words(lower_ascii(col("_text"))).alias("_words")
    )
    n_shingles = greatest(size("_words") - (shingle_size - 1), lit(1))
    word_columns = [f"_word{offset}" for offset in range(shingle_size)]
    shifted = (
        F.slice("_words", offset + 1, n_shingles) for offset in range(shingle_size)
    )
    shingles = tokenized.select(
        "_row", *keys, inline_outer(arrays_zip(*shifted)).alias(*word_columns)
    )

    shingle = concat_ws(" ", *word_columns)
    shingle_weight = when(col(word_columns[0]).isNull(), 0).otherwise(
        weight(shingle) if weight else 1
    )
    votes = shingles.select(
        "_row",
        *keys,
        xxhash64(shingle).alias("_hash"),
        shingle_weight.cast("long").alias("_weight"),
    )
    packed_votes = [
        F.sum(shiftright("_hash", bit).bitwiseAND(_HALVES_LSB_MASK) * col("_weight"))
        for bit in range(_HALF_BITS)
    ]
    vote_totals = votes.groupBy("_row", *keys).agg(
        F.sum("_weight").alias("_all"), array(*packed_votes).alias("_ayes")
    )
    return vote_totals.select(
        *keys, _majority_vote_bits(col("_ayes"), col("_all")).alias("fingerprint")
    )


def _majority_vote_bits(packed_votes: Column, total_weight: Column) -> Column:
    def append_bit_pair(fingerprint: Column, vote_pair: Column) -> Column:
        lower_bit = (vote_pair.bitwiseAND(_LOWER_HALF_MASK) * 2 > total_weight).cast(
            "long"
        )
        upper_bit = (shiftright(vote_pair, _HALF_BITS) * 2 > total_weight).cast("long")
        return bitwise_or_all(
            [shiftleft(fingerprint, 1), lower_bit, shiftleft(upper_bit, _HALF_BITS)]
        )

    return aggregate(reverse(packed_votes), lit(0).cast("long"), append_bit_pair)


def bitwise_or_all(values: Sequence[Column]) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), values)


def apply_mask(fingerprint: Column, mask: int) -> Column:
    """Return the bitwise AND of ``fingerprint`` and the unsigned ``mask``."""
    return fingerprint.bitwiseAND(
        lit(mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)).cast("long")
    )


def to_hex(fingerprint: Column | str) -> Column:
    return lower(lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def build_bucket_tiles(members: DataFrame, masks: Sequence[int]) -> DataFrame:
    """Index ``members``, unique by ``fingerprint``, in one table per mask and return ``(table, diagonal, left, right)``.

    Members share a bucket if their masked fingerprints are equal. An oversized bucket is split into blocks,
    and each pair of blocks forms a tile with the arrays ``left`` and ``right``. A ``diagonal`` tile holds
    a single block, in ``left``. Each pair of members in a bucket is therefore covered by exactly one tile,
    and tiles are distributed across all tasks regardless of bucket skew.
    """
    buckets = array(*(apply_mask(col("fingerprint"), mask) for mask in masks))
    entries = members.select(
        struct("*").alias("member"), posexplode(buckets).alias("table", "bucket")
    )
    block_counts = entries.groupBy("table", "bucket").agg(
        ceil(count("*") / get_block_size(members)).alias("blocks")
    )
    oversized_buckets = materialize(block_counts.where(col("blocks") > 1))

    n_blocks = coalesce("blocks", lit(1))
    block_id = pmod(xxhash64("member.fingerprint"), n_blocks)
    tile_keys = ["table", "bucket", "low", "high"]
    return (
        entries.join(oversized_buckets, ["table", "bucket"], "left")
        .select(
            "*",
            block_id.alias("own"),
            explode(sequence(lit(0), n_blocks - 1)).alias("other"),
        )
        .withColumns({"low": least("own", "other"), "high": greatest("own", "other")})
        .select(*tile_keys, "member", (col("own") == col("low")).alias("is_left"))
        .repartition(get_shuffle_partitions(members.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            collect_list(when(col("is_left"), col("member"))).alias("left"),
            collect_list(when(~col("is_left"), col("member"))).alias("right"),
        )
        .where(size("left") + size("right") > 1)
        .select("table", (col("low") == col("high")).alias("diagonal"), "left", "right")
    )
