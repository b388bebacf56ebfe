"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

Documents are randomly assigned to groups of bounded size, and each group is packed independently. Each group
has the same length distribution as the corpus, so the result is nearly as dense as global packing, and the
assignment also shuffles the training data. Token ids are shuffled in the smallest dtype that fits the vocabulary.
"""

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count_distinct,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillwork import files
from tillwork.llm.batches import (
    to_binary_array,
    expand_counts,
    rebatch_by_size,
    lengths_to_offsets,
    broadcast_with_code,
)
from tillwork.llm.corpus import with_row_id, select_texts
from tillwork.llm.tokens import TextEncoder
from tillwork.plans.skew import get_shuffle_partitions

TOKEN_ID_DTYPE = np.dtype("<u4")

_ROW_OVERHEAD_BYTES = 32
_GROUPS_PER_TASK = 16
_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class BinTournamentTree:
    """Tournament tree over bins, where each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, count: int, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << max(count - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def put(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin with enough capacity and return the bin index and the item's offset."""
        remaining, node = self._room, 1
        if size > remaining[node]:
            raise ValueError(f"no bin has room for {size}")
        while node < self._leaves:
            node = 2 * node if remaining[2 * node] >= size else 2 * node + 1
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def pack(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 4096,
    group_bytes: int = 4 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack ``(doc_id, text)`` rows into sequences, returning one row per chunk.

    The output columns are ``(doc_id, start, length, doc_tokens, ids, sequence_id, offset)``.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than a sequence
    are split, into full-length chunks and a remainder. ``ids`` holds a chunk's token ids as little-endian
    32-bit integers. Sequence ids are not contiguous. Each group holds about ``group_bytes`` of text.
    ``tokenizer_file`` is a ``tokenizers`` JSON file and does not need to be accessible from executors.

    A null or empty text encodes to just ``end_id``. Chunks of equal length are ordered by id. Every row is
    packed, including duplicates and rows with a null id; group assignment depends on input partitioning only
    when ids are duplicated or null. Empty input returns no rows. Other columns are ignored.
    """
    if sequence_length < 1 or group_bytes < 1:
        raise ValueError("sequence_length and group_bytes must be positive")
    spark = documents.sparkSession
    texts_df = select_texts(documents)
    total_bytes, ids_are_unique = texts_df.agg(
        F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES),
        count_distinct("doc_id") == F.count("*"),
    ).first()
    n_groups = math.ceil((total_bytes or 1) / group_bytes)
    encoder = TextEncoder(files.read_text(spark, tokenizer_file))
    compact_dtype = np.min_scalar_type(max(encoder.largest_id(), end_id)).newbyteorder(
        "<"
    )
    broadcast_encoder = broadcast_with_code(spark, encoder)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Default to single-threaded tokenization, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in rebatch_by_size(batches, "text"):
            yield _tokenize_and_chunk(
                batch, broadcast_encoder.value, end_id, sequence_length, compact_dtype
            )

    def pack_group(group: pa.Table) -> pa.Table:
        return _upcast_token_ids(
            _pack_first_fit_decreasing(group, sequence_length), compact_dtype
        )

    keyed_df = (
        texts_df.withColumn("row", col("doc_id"))
        if ids_are_unique
        else with_row_id(texts_df)
    )
    chunks = keyed_df.mapInArrow(tokenize_batches, f"{_CHUNK_SCHEMA}, row long")
    group_id = pmod(xxhash64(lit(seed), "row", "start"), lit(n_groups)).cast("int")
    assigned_df = chunks.withColumn("group", group_id).drop("row")
    n_tasks = max(
        math.ceil(n_groups / _GROUPS_PER_TASK),
        min(n_groups, get_shuffle_partitions(spark)),
    )
    # Assign groups to partitions round-robin. Hash partitioning on so few keys would cause heavy skew.
    groups = assigned_df.repartitionById(n_tasks, "group").groupBy("group")
    return groups.applyInArrow(
        pack_group, f"{_CHUNK_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Concatenate the chunks from :func:`pack` into ``(sequence_id, ids, n_tokens, doc_ids, offsets)``.

    ``ids`` is padded to ``sequence_length`` unless its token count is a power of two. ``offsets`` marks the
    document boundaries that attention should not cross.
    """
    grouped_df = chunks.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    target_length = when(
        bit_count("n_tokens") == 1, col("n_tokens").cast("int")
    ).otherwise(sequence_length)
    padded_ids = rpad(
        concatenated_ids,
        target_length * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    boundary_cols = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return grouped_df.select(
        "sequence_id", padded_ids.alias("ids"), "n_tokens", *boundary_cols
    )


def _tokenize_and_chunk(
    batch: pa.RecordBatch,
    encoder: TextEncoder,
    end_id: int,
    sequence_length: int,
    id_dtype: np.dtype,
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(batch["text"])
    ids_with_eos = np.insert(ids, offsets[1:], end_id).astype(id_dtype, copy=False)
    doc_tokens = np.diff(offsets) + 1
    doc_indices, chunk_indices = expand_counts(
        (doc_tokens + sequence_length - 1) // sequence_length
    )
    starts = chunk_indices * sequence_length
    lengths = np.minimum(doc_tokens[doc_indices] - starts, sequence_length)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_binary_array(ids_with_eos, lengths_to_offsets(lengths)),
            "row": batch["row"].take(doc_indices),
        }
    )


def _upcast_token_ids(chunks: pa.Table, id_dtype: np.dtype) -> pa.Table:
    ids = np.frombuffer(b"".join(chunks["ids"].to_pylist()), id_dtype).astype(
        TOKEN_ID_DTYPE
    )
    upcast_ids = to_binary_array(ids, lengths_to_offsets(chunks["length"].to_numpy()))
    return chunks.set_column(chunks.column_names.index("ids"), "ids", upcast_ids)


def _pack_first_fit_decreasing(group: pa.Table, capacity: int) -> pa.Table:
    tiebreakers = [
        (column, "ascending") for column in ("doc_id", "start", "doc_tokens", "ids")
    ]
    chunks = group.sort_by([("length", "descending"), *tiebreakers])
    bins = BinTournamentTree(len(chunks), capacity)
    bin_indices, offsets = np.array(
        [bins.put(length) for length in chunks["length"].to_pylist()]
    ).T
    packed = chunks.append_column(
        "sequence_id",
        pa.array(chunks["group"].to_numpy().astype(np.int64) << 32 | bin_indices),
    )
    return packed.append_column("offset", pa.array(offsets)).drop_columns("group")
