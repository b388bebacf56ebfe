"""Near-duplicate grouping with MinHash (Broder, 1997), using built-in Spark functions like the rest of this package."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline_outer,
    lit,
    lower,
    size,
    xxhash64,
)

from tillwork.llm.text import evaluate_once, extract_words
from tillwork.plans.components import connected_components
from tillwork.plans.scratch import materialize

_SHINGLE_WORDS = 4
_NUM_HASHES = 64
_HASHES_PER_BAND = 4
_MIN_MATCHING_HASHES = 40


def with_near_duplicate_groups(df: DataFrame) -> DataFrame:
    """Add a ``group`` id shared by rows whose ``text`` values have most of their four-word shingles in common.

    Each text is compared only with the lowest node id in each of its LSH buckets, so the cost stays
    linear regardless of group size. Texts must be non-null and are never truncated.
    """
    keyed_df = df.withColumn("node", evaluate_once(xxhash64("text")))
    signatures = materialize(_compute_minhash_signatures(keyed_df))
    band_hashes = (
        xxhash64(F.slice("signature", start + 1, _HASHES_PER_BAND))
        for start in range(0, _NUM_HASHES, _HASHES_PER_BAND)
    )
    bands = signatures.select("node", explode(array(*band_hashes)).alias("band"))
    buckets = (
        bands.groupBy("band")
        .agg(F.min("node").alias("first"), count("*").alias("size"))
        .where("size > 1")
    )
    candidate_pairs = (
        bands.join(buckets, "band")
        .where(col("node") != col("first"))
        .select("node", "first")
        .distinct()
    )
    signature_pairs = candidate_pairs.join(signatures, "node").join(
        signatures.toDF("first", "other"), "first"
    )
    n_matching_hashes = size(array_intersect("signature", "other"))
    components = connected_components(
        signature_pairs.where(n_matching_hashes >= _MIN_MATCHING_HASHES).select(
            "node", "first"
        )
    )
    return keyed_df.join(components, "node", "left").select(
        *df.columns, coalesce("root", "node").alias("group")
    )


def _compute_minhash_signatures(keyed_df: DataFrame) -> DataFrame:
    """Compute ``(node, signature)`` from ``(node, text)``. A text shorter than the shingle size yields one shingle."""
    words_df = keyed_df.select("node", extract_words(lower("text")).alias("words"))
    n_shingles = greatest(size("words") - (_SHINGLE_WORDS - 1), lit(1))
    word_cols = [f"word{offset}" for offset in range(_SHINGLE_WORDS)]
    shifted_words = (
        F.slice("words", offset + 1, n_shingles) for offset in range(_SHINGLE_WORDS)
    )
    shingles = words_df.select(
        "node", inline_outer(arrays_zip(*shifted_words)).alias(*word_cols)
    )
    shingle_hashes = shingles.select("node", xxhash64(*word_cols).alias("shingle"))
    min_hashes = (F.min(xxhash64(lit(seed), "shingle")) for seed in range(_NUM_HASHES))
    return shingle_hashes.groupBy("node").agg(array(*min_hashes).alias("signature"))
