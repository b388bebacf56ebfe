"""Weighted SimHash document fingerprints and neighbour search within a Hamming radius.

The search follows Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
The bits are split into blocks, and fingerprints within the radius differ in at most ``radius`` blocks.
There is one table for each combination of the remaining blocks that can be permuted to the front, bucketed
by the values of those leading blocks. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    concat,
    explode,
    inline,
    least,
    lit,
    octet_length,
    size,
    struct,
    transform,
    when,
)

from tillwork.llm.simhash import (
    FINGERPRINT_BITS,
    build_bucket_tiles,
    apply_mask,
    simhash,
)
from tillwork.plans.scratch import materialize


def fingerprint(
    documents: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    term_words: int = 2,
    max_weight: int = 24,
) -> DataFrame:
    """Return ``(*keys, fingerprint)`` with the weighted SimHash of each row's ``text`` as a long.

    A term is an n-gram of ``term_words`` words. Its weight is its frequency times its length in bytes, with
    the length capped at ``max_weight``. Length is a proxy for rarity, so short, common terms have little
    influence, while a fingerprint depends only on its own text and can be compared across corpora.

    Null, empty and blank texts hash to zero, and a bit whose weights tie is zero. Every row gets a result,
    including duplicates and rows with null keys. Texts are never truncated. Empty input returns no rows.
    Other columns are ignored.
    """
    return simhash(
        documents,
        keys,
        term_words,
        lambda term: least(octet_length(term), lit(max_weight)),
    )


def hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def find_near_pairs(
    fingerprints: DataFrame, radius: int = 3, leading_blocks: int = 3
) -> DataFrame:
    """Return ``(fingerprint, neighbour, distance)`` once per pair of distinct fingerprints within ``radius`` bits.

    Fingerprints are deduplicated first, so duplicate documents add no rows. Increasing ``leading_blocks``
    gives more tables with smaller buckets without changing the result. Null fingerprints have no neighbours.
    """
    neighbours = _find_neighbours(
        _count_by_fingerprint(fingerprints), radius, leading_blocks
    )
    pairs = neighbours.select(
        "fingerprint", explode("near.fingerprint").alias("neighbour")
    )
    unique_pairs = pairs.where(col("fingerprint") < col("neighbour"))
    return unique_pairs.withColumn(
        "distance", hamming_distance(col("fingerprint"), col("neighbour"))
    )


def count_neighbours(
    fingerprints: DataFrame, radius: int = 3, leading_blocks: int = 3
) -> DataFrame:
    """Return ``(fingerprint, n_near)``, counting the other rows within ``radius`` bits of a row with that value."""
    counts = _count_by_fingerprint(fingerprints)
    n_near_rows = aggregate(
        "near.count", lit(0).cast("long"), lambda acc, count: acc + count
    )
    near_counts = _find_neighbours(counts, radius, leading_blocks).select(
        "fingerprint", n_near_rows.alias("count")
    )
    duplicate_counts = counts.withColumn("count", col("count") - 1)
    return (
        duplicate_counts.unionByName(near_counts)
        .groupBy("fingerprint")
        .agg(F.sum("count").alias("n_near"))
    )


def _count_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    return materialize(
        fingerprints.where(col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .count()
    )


def _find_neighbours(counts: DataFrame, radius: int, leading_blocks: int) -> DataFrame:
    """Return ``(fingerprint, near)``. Each neighbour appears exactly once across a fingerprint's ``near`` arrays."""
    n_blocks = radius + leading_blocks
    if radius < 0 or leading_blocks < 1 or n_blocks > FINGERPRINT_BITS:
        raise ValueError(
            f"radius may not be negative, and needs 1 to {FINGERPRINT_BITS} - radius leading blocks"
        )
    boundaries = (FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1))
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    masks = [sum(leading) for leading in combinations(block_masks, leading_blocks)]

    def is_first_match(xor: Column) -> Column:
        matching_tables = (
            when(apply_mask(xor, mask) == 0, table) for table, mask in enumerate(masks)
        )
        return bit_count(xor).between(1, radius) & (
            coalesce(*matching_tables) == col("table")
        )

    def probe(query_column: str, candidate_column: str) -> Column:
        def with_neighbours(query: Column) -> Column:
            near = F.filter(
                candidate_column,
                lambda member: is_first_match(query.bitwiseXOR(member["fingerprint"])),
            )
            return struct(query.alias("fingerprint"), near.alias("near"))

        return transform(f"{query_column}.fingerprint", with_neighbours)

    cross_matches = concat(probe("left", "right"), probe("right", "left"))
    matches = when(col("diagonal"), probe("left", "left")).otherwise(cross_matches)
    return build_bucket_tiles(counts, masks).select(
        inline(F.filter(matches, lambda match: size(match["near"]) > 0))
    )
