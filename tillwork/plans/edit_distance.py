"""Edit-distance similarity join that finds every match without a cross join.

Each reference string is split into three segments per allowed edit. An edit changes at most one segment, so the
remaining segments appear intact in a matching query string, shifted by at most a few positions. Each combination
of intact segments is a signature of the reference, and the query generates one for every possible edit placement.
A signature covers two thirds of a string, so false positives are rare, and the number of signatures does not
depend on string length.
"""

import json
from itertools import combinations, combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    from_json,
    inline,
    length,
    levenshtein,
    lit,
    substring,
    xxhash64,
)

from tillwork.plans.blocks import many_to_many_join
from tillwork.plans.parallel import ensure_parallelism

_SEGMENTS_PER_EDIT = 3
_ALIGNMENTS_TYPE = (
    "array<struct<growth: int, segments: array<int>, shifts: array<int>>>"
)

# (length minus the reference string's length, indices of intact segments, shift of each intact segment)
Alignment = tuple[int, tuple[int, ...], tuple[int, ...]]


def edit_distance_join(
    queries: DataFrame, references: DataFrame, max_distance: int
) -> DataFrame:
    """Return distinct string pairs within ``max_distance`` from two single-column DataFrames, with their ``distance``.

    Uses Levenshtein distance over code points. Both DataFrames are read twice.
    """
    if max_distance < 0:
        raise ValueError("max_distance may not be negative")
    segment_count = max(_SEGMENTS_PER_EDIT * max_distance, 1)
    reference_alignments = {
        (0, intact, (0,) * len(intact))
        for intact in combinations(range(segment_count), segment_count - max_distance)
    }
    query_alignments = _enumerate_alignments(segment_count, max_distance)
    candidates = many_to_many_join(
        _with_signatures(queries, query_alignments, segment_count),
        _with_signatures(references, reference_alignments, segment_count),
        ["_sign"],
    )
    (query_col,), (reference_col,) = queries.columns, references.columns
    distances = candidates.select(
        query_col,
        reference_col,
        levenshtein(query_col, reference_col, max_distance).alias("distance"),
    )
    return distances.where(col("distance") >= 0).distinct()


def _enumerate_alignments(segment_count: int, max_edits: int) -> set[Alignment]:
    """Enumerate the alignments for all edit combinations. Each edit changes one segment's length by -1, 0 or 1."""
    alignments = set()
    for edits in combinations_with_replacement(
        product(range(segment_count), (-1, 0, 1)), max_edits
    ):
        intact = tuple(
            sorted(set(range(segment_count)) - {segment for segment, _ in edits})[
                : segment_count - max_edits
            ]
        )
        shifts = tuple(
            sum(delta for edited_segment, delta in edits if edited_segment < segment)
            for segment in intact
        )
        alignments.add((sum(delta for _, delta in edits), intact, shifts))
    return alignments


def _with_signatures(
    texts: DataFrame, alignments: set[Alignment], segment_count: int
) -> DataFrame:
    """Emit one ``_sign`` per string and alignment: a hash of the reference string's length and intact segments."""
    (text_col,), sorted_alignments = texts.columns, sorted(alignments)
    alignments_json = json.dumps(
        [
            dict(zip(("growth", "segments", "shifts"), alignment))
            for alignment in sorted_alignments
        ]
    )

    def get_segment_start(segment: Column) -> Column:
        return call_function("div", col("size") * segment, lit(segment_count)).cast(
            "int"
        )

    def extract_intact_segment(index: int) -> Column:
        segment = col("segments")[index]
        return substring(
            text_col,
            get_segment_start(segment) + col("shifts")[index] + 1,
            get_segment_start(segment + 1) - get_segment_start(segment),
        )

    return (
        ensure_parallelism(texts)
        .select(text_col, inline(from_json(lit(alignments_json), _ALIGNMENTS_TYPE)))
        .withColumn("size", length(text_col).cast("bigint") - col("growth"))
        .where(col("size") >= 0)
        .select(
            text_col,
            xxhash64(
                "size",
                "segments",
                *map(extract_intact_segment, range(len(sorted_alignments[0][1])))
            ).alias("_sign"),
        )
    )
