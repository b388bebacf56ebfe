"""Near-duplicate detection using an inverted index over the bytes of SimHash fingerprints.

Two fingerprints at Hamming distance ``d`` match in at least ``8 - d`` of their eight byte positions.
The index maps each (position, byte) to a posting list of fingerprints. A pair's match count is the number
of posting lists containing both, and the exact distance is computed only for pairs that reach that minimum.

With only 2,048 posting lists, a single index would enumerate a constant fraction of all pairs. The index
is therefore sharded by the first few bytes a pair has in common (its *anchor*), and each shard indexes the
positions after the anchor. Shards are built for every possible anchor, so there are no false negatives.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, struct

from tillwork.llm.batches import expand_counts, slice_by_budget
from tillwork.llm.corpus import document_key, filter_documents
from tillwork.llm.simhash import build_bucket_tiles, simhash
from tillwork.plans.components import connected_components
from tillwork.plans.joins import prepare_for_skew_join
from tillwork.plans.scratch import materialize

_FINGERPRINT_BYTES = 8
_TYPICAL_SHARD_SIZE = 128
_PAIR_BATCH_SIZE = 500_000


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, keeper)`` for each ``(doc_id, text)`` row.

    Two documents share an edge if their fingerprints differ in at most ``max_distance`` bits, and each group
    is a connected component. ``component_id`` is the group's lowest id, and ``keeper`` is that document's key.

    Null, empty and blank texts have fingerprint zero and therefore form one group. Duplicate rows each produce
    an output row, and rows with the same id are fingerprinted independently. ``component_id`` is null only if the
    group has no non-null id. Texts are never truncated. Empty input returns no rows. Other columns are ignored.
    """
    return _cluster_fingerprints(
        _compute_fingerprints(documents, shingle_words), max_distance
    ).drop("key")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the lowest-id row of each group from :func:`find_near_duplicate_groups`, preserving all columns."""
    groups = _cluster_fingerprints(
        _compute_fingerprints(documents, shingle_words), max_distance
    )
    keep_flags = groups.select("key", (col("key") == col("keeper")).alias("kept"))
    return filter_documents(documents, document_key("text"), keep_flags)


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    keyed_df = documents.select(document_key("text").alias("key"), "text").select(
        "key.*", "text"
    )
    return materialize(simhash(keyed_df, ["doc_id", "digest"], shingle_words))


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    key = struct("doc_id", "digest").alias("key")
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), key)
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(
        find_fingerprint_edges(distinct_df.select("fingerprint"), max_distance)
    )
    clustered_df = distinct_df.join(
        components.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    clustered_df = clustered_df.withColumn("root", coalesce("root", "fingerprint"))
    representatives = prepare_for_skew_join(
        clustered_df.groupBy("root").agg(F.min("first")["key"].alias("keeper"))
    )
    return fingerprints.join(
        clustered_df.join(representatives, "root"), "fingerprint"
    ).select(
        "doc_id",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        "keeper",
        key,
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, anchor_bytes: int | None = None
) -> DataFrame:
    """Return edges between distinct fingerprints with the same connectivity as all pairs within ``max_distance``.

    Each task reduces its matching pairs to a spanning forest, so dense components produce few rows.
    ``anchor_bytes`` affects performance only; the default scales with the input to keep shards small.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must be from 0 to {_FINGERPRINT_BYTES - 1}, or no byte need be shared"
        )
    min_matches = _FINGERPRINT_BYTES - max_distance
    target_width = anchor_bytes or math.ceil(
        math.log(max(fingerprints.count() / _TYPICAL_SHARD_SIZE, 2), 256)
    )
    anchor_width = min(target_width, min_matches)
    anchors = list(combinations(range(max_distance + anchor_width), anchor_width))
    anchor_ends = np.array([anchor[-1] for anchor in anchors])

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
            for row_slice in slice_by_budget(
                shard_sizes * shard_sizes // 2, _PAIR_BATCH_SIZE
            ):
                hashes = batch["members"][row_slice].flatten().to_numpy()
                shard_ids, _ = expand_counts(shard_sizes[row_slice])
                member_anchor_ends = anchor_ends[batch["table"][row_slice].to_numpy()][
                    shard_ids
                ]
                src, dst = _find_candidate_pairs(
                    hashes, shard_ids, member_anchor_ends, min_matches - anchor_width
                )
                is_match = (
                    np.bitwise_count((hashes[src] ^ hashes[dst]).view(np.uint64))
                    <= max_distance
                )
                yield pa.record_batch(
                    _build_spanning_forest(hashes, src[is_match], dst[is_match]),
                    names=["one", "other"],
                )

    tiles = build_bucket_tiles(
        fingerprints,
        [sum(0xFF << 8 * position for position in anchor) for anchor in anchors],
    )
    shards = tiles.select(
        "table", concat("left.fingerprint", "right.fingerprint").alias("members")
    )
    return shards.mapInArrow(generate_edges, "one long, other long")


def _find_candidate_pairs(
    fingerprints: np.ndarray,
    shard_ids: np.ndarray,
    anchor_ends: np.ndarray,
    min_matches: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs in the same shard that match in at least ``min_matches`` bytes after the anchor."""
    if min_matches == 0:
        return _find_equal_value_pairs(shard_ids)
    indices, positions = np.nonzero(
        np.arange(_FINGERPRINT_BYTES) > anchor_ends[:, None]
    )
    posting_keys = (shard_ids[indices] * _FINGERPRINT_BYTES + positions) << 8 | (
        fingerprints[indices] >> 8 * positions
    ) & 0xFF
    order = np.argsort(posting_keys, kind="stable")
    postings = indices[order]
    left, right = _find_equal_value_pairs(posting_keys[order])
    pairs, match_counts = np.unique(
        postings[left] * len(fingerprints) + postings[right], return_counts=True
    )
    return np.divmod(pairs[match_counts >= min_matches], len(fingerprints))


def _find_equal_value_pairs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``i < j`` with equal values in an array sorted in ascending order."""
    left, offsets = expand_counts(
        np.searchsorted(sorted_values, sorted_values, side="right")
        - np.arange(len(sorted_values))
        - 1
    )
    return left, left + offsets + 1


def _build_spanning_forest(
    fingerprints: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> list[np.ndarray]:
    """Pair each non-root fingerprint with its component's minimum. ``src`` and ``dst`` index into ``fingerprints``."""
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    src = node_ids[src]
    dst = node_ids[dst]
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    has_parent = roots != np.arange(len(nodes))
    return [nodes[has_parent], nodes[roots[has_parent]]]
