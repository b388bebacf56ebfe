"""Mix sources to target weights, interleaved so that any contiguous range approximates those weights.

Each source is shuffled, repeated as needed to reach its target and split into blocks of equal word count.
The mix is a sequence of slots. Slot ``i`` is assigned to the source whose share of the unit interval contains
the ``i``-th van der Corput point, and a source's ``n``-th slot holds its ``n``-th block.

Everything runs in built-in Spark functions on document sizes rather than texts. No step gathers all
documents of a source, or all sources, in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    conv,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    reverse,
    sequence,
    struct,
    xxhash64,
)

from tillwork.llm.corpus import document_key, join_documents
from tillwork.llm.text import WORD_PATTERN, count_matches, or_empty
from tillwork.plans.scratch import materialize
from tillwork.plans.sequences import Sequences, RunningTotal, scan_all

_MIN_CELLS = 4096


@dataclass(frozen=True)
class Mix:
    """A weighted mix of ``documents``.

    ``pieces`` defines the training order. Each row places ``length`` words of ``doc_id``, beginning at word
    ``start``, at ``offset`` within ``slot``. ``epoch`` is the pass over ``source`` that the piece comes from.
    """

    documents: DataFrame
    sizes: DataFrame
    targets: DataFrame
    pieces: DataFrame

    def report(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, source, first_slot)`` for every input row."""
        usage = self.pieces.groupBy("row").agg(
            F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
        )
        report_df = (
            self.sizes.join(self.targets, "origin")
            .join(usage, "row", "left")
            .fillna({"taken": 0})
        )
        return report_df.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "origin.source",
            "first_slot",
        )

    def whole_documents(self) -> DataFrame:
        """Return each input row once per time it is sampled, ordered by the slot that contains its midpoint.

        If a source reaches its target mid-document, that document is included if at least half of it is sampled.
        """
        midpoint_offset = floor((col("size") - 1) / 2) - col("start")
        midpoint_pieces = self.pieces.where(
            midpoint_offset.between(0, col("length") - 1)
        )
        positions = midpoint_pieces.select("key", "slot", "offset")
        joined = join_documents(
            self.documents, document_key("source", "text"), positions, self.sizes
        )
        return joined.orderBy("slot", "offset").select("document.*")


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to sources sorted by code point, nulls last."""
    source = col("source").cast("string")
    sources = documents.select(
        source.alias("source"), source.isNull().alias("unnamed")
    ).distinct()
    ranked = scan_all(sources, "unnamed", "source", place=RunningTotal(lit(1)))
    weight = get(
        lit([float(weight) for weight in cycle]),
        ((col("place") - 1) % len(cycle)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_epochs: float = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Mix ``(doc_id, source, text)`` rows according to ``weights``, a DataFrame of ``(source, weight)``.

    A total of ``budget`` times the corpus word count is allocated to the sources by weight. Each source is
    capped at ``max_epochs`` times its size, and any excess is redistributed among the others. Each source then
    contributes its target, rounded to the nearest word. The result is deterministic for the same rows and
    ``seed``, regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight and null or blank texts contribute
    nothing. Every row counts as a document, including duplicates and rows with a null id. Long texts span
    multiple blocks. Empty input produces an empty mix. Other columns do not affect the mix.
    """
    if budget < 0 or max_epochs <= 0 or block_words < 1:
        raise ValueError(
            "budget may not be negative, and max_epochs and block_words must be positive"
        )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("source")).alias("origin")
    word_count = count_matches(or_empty("text"), WORD_PATTERN).alias("size")
    word_counts = documents.select(
        document_key("source", "text").alias("key"), source_key, word_count
    )
    sizes = materialize(word_counts.withColumn("row", monotonically_increasing_id()))

    source_sizes = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(source_key).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = source_sizes.join(source_weights, "origin", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    targets = materialize(
        _compute_source_targets(materialize(sources), budget, max_epochs)
    )

    block_ranges = materialize(_compute_block_ranges(targets, block_words))
    pieces = _blocks(sizes, block_ranges, block_words, seed).join(
        _build_block_schedule(block_ranges), ["first_block", "block"]
    )
    return Mix(documents, sizes, targets, pieces.drop("first_block", "block"))


def _compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by water-filling. Return ``(origin, source_size, target, quota)``, with ``quota`` in whole words.

    Sources reach their caps in order of cap per unit of weight. For each source, assuming that all earlier ones
    are capped gives a lower bound on the words per unit of weight, and the largest of these bounds is exact.
    """
    word_cap = col("source_size") * float(max_epochs)
    weighted = sources.where(col("weight") > 0).withColumn(
        "lasts", word_cap / col("weight")
    )
    cumulative = scan_all(
        weighted,
        "lasts",
        "origin",
        limits=RunningTotal(word_cap),
        weights=RunningTotal(col("weight")),
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    remaining_words = lit((total_words or 0) * float(budget)) - (
        col("limits") - word_cap
    )
    remaining_weight = greatest(
        lit(total_weight or 0.0) - col("weights"), lit(0.0)
    ) + col("weight")
    (words_per_weight,) = cumulative.agg(
        F.max(remaining_words / remaining_weight)
    ).first()
    target = least(word_cap, col("weight") * (words_per_weight or 0.0))
    quota = least(F.round(target).cast("long"), floor(word_cap))
    return sources.select(
        "origin", "source_size", target.alias("target"), quota.alias("quota")
    )


def _compute_block_ranges(targets: DataFrame, block_words: int) -> DataFrame:
    """Assign each source with a positive quota a contiguous range of ``blocks`` blocks, starting at ``first_block``."""
    active_sources = targets.where(col("quota") > 0).withColumn(
        "blocks", ceil(col("quota") / block_words)
    )
    cumulative = scan_all(active_sources, "origin", end=RunningTotal(col("blocks")))
    return cumulative.withColumn("first_block", col("end") - col("blocks")).drop(
        "end", "target"
    )


def _build_block_schedule(block_ranges: DataFrame) -> DataFrame:
    """Return ``(slot, first_block, block)``: each slot's source and its rank among that source's slots.

    The first ``2 ** bits`` points are at most one block width apart, so each source gets at least
    as many slots as it has blocks. A source's surplus slots come last and stay empty.
    """
    n_sources, n_blocks = block_ranges.agg(
        count("*"), coalesce(F.sum("blocks"), lit(1))
    ).first()
    bits = max((n_blocks - 1).bit_length(), 1)
    bit_reversed = conv(reverse(lpad(F.bin("id"), bits, "0")), 2, 10).cast(
        "decimal(18,0)"
    )
    point = call_function("div", bit_reversed * n_blocks, lit(1 << bits))
    points = block_ranges.sparkSession.range(1 << bits).select(
        col("id").alias("slot"), point.alias("point")
    )

    # Bin into equal-width cells to turn the point-in-interval range join into a balanced equi-join.
    cell_width = max(n_blocks // max(n_sources, _MIN_CELLS), 1)
    first_block = col("first_block")
    last_block = col("first_block") + col("blocks") - 1
    cells = block_ranges.withColumn(
        "cell",
        explode(
            sequence(floor(first_block / cell_width), floor(last_block / cell_width))
        ),
    )
    candidates = points.withColumn("cell", floor(col("point") / cell_width)).join(
        cells, "cell"
    )
    slots = candidates.where(col("point").between(first_block, last_block)).select(
        "slot", "first_block"
    )
    ranked = (
        Sequences.sliced(slots, "first_block", "slot")
        .scan(block=RunningTotal(lit(1)))
        .rows
    )
    return ranked.withColumn("block", col("block") - 1)


def _blocks(
    sizes: DataFrame, block_ranges: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split documents into the pieces that fill each ``block`` of each source, reshuffling in every epoch."""
    epochs = sequence(lit(0), ceil(col("quota") / col("source_size")) - 1)
    document_epochs = (
        sizes.where(col("size") > 0)
        .join(block_ranges, "origin")
        .withColumn("epoch", explode(epochs))
    )
    with_shuffle_key = document_epochs.withColumn(
        "draw", xxhash64(lit(seed), "epoch", "key")
    ).drop("source_size", "blocks")
    with_offsets = (
        Sequences.sliced(with_shuffle_key, "first_block", "epoch", "draw", "row")
        .scan(end=RunningTotal(col("size")))
        .rows
    )

    doc_start = col("end") - col("size")
    doc_end = least("end", "quota")
    spanned_blocks = sequence(
        floor(doc_start / block_words), floor((doc_end - 1) / block_words)
    )
    block_start = col("block") * block_words
    piece_start = greatest(doc_start, block_start)
    return (
        with_offsets.where(doc_start < col("quota"))
        .withColumn("block", explode(spanned_blocks))
        .select(
            *(
                "first_block",
                "block",
                "key.doc_id",
                "origin.source",
                "epoch",
                "size",
                "row",
                "key",
            ),
            (piece_start - doc_start).alias("start"),
            (least(doc_end, block_start + block_words) - piece_start).alias("length"),
            (piece_start - block_start).alias("offset"),
        )
    )
