"""Distributed conversation repair. Edit planning sends only turn symbols to Python; the text stays in the JVM.

Min-plus matrix products are associative, so a conversation too large for one task is planned in parts. Each
part receives its entry state and the cost matrix of all subsequent parts, so it selects exactly the same
edits as planning the whole conversation at once.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import count, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    every,
    get,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    sha2,
    struct,
    transform,
    try_sum,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillwork.llm.repair.edits import (
    DELETE,
    INSERT,
    START,
    STATES,
    EditCosts,
    Matrix,
    EditPlanner,
)
from tillwork.llm.repair.faults import COUNT_COLUMNS, group_conversations
from tillwork.plans.scratch import materialize

_PART_KEY = ["chat", "part"]
_MATRIX_TYPE = "array<array<double>>"
_PLAN_SCHEMA = (
    "struct<cost: long, audit: string, picks: array<struct<row: int, role: string>>>"
)


def repair_conversations(
    conversations: DataFrame, costs: EditCosts = EditCosts(), part_bytes: int = 1 << 20
) -> DataFrame:
    """Repair each conversation in ``(conv_id, turn, role, text)`` to an optional system turn plus user-assistant pairs.

    Returns ``(conv_id, part, gaps, blank, duplicate, truncated, illegal, cost, audit, turns)``. Each input row is
    classified by the first fault that applies: ``blank`` text, a ``duplicate`` of an earlier role and text, or
    ``truncated`` text that does not end in ``.``, ``!`` or ``?``. Blank and duplicate rows are always deleted.
    ``gaps`` counts skipped turn numbers (null on 64-bit overflow), and ``illegal`` counts invalid role transitions
    between adjacent turns. ``audit`` is the minimum-cost edit script, with one letter per Keep, Rerole, Delete or
    Insert; ties are broken alphabetically. ``turns`` is the repaired conversation as ``(turn, role, text)``, where
    inserted turns have a null turn number and empty text.

    ``part`` is null unless the conversation exceeds ``part_bytes``. It is then split into numbered parts whose
    metrics can be summed and whose audits and turns can be concatenated in order. A single text is never split.

    Roles are identified by their first letter. Null roles and texts are treated as empty, and rows with a null id
    form one conversation. Null turn numbers sort first; ties are ordered by role, then by text prefix and hash.
    Repeated rows count as duplicates. Empty input returns no rows. Other columns are ignored.
    """
    if part_bytes < 1:
        raise ValueError("part_bytes must be positive")
    unsplit_df, parts = group_conversations(conversations, part_bytes)
    repaired_df = _repair_parts(
        unsplit_df.withColumns(
            {"state": lit(START), "rest": lit(None).cast(_MATRIX_TYPE)}
        ),
        costs,
    )
    return (
        repaired_df
        if parts is None
        else repaired_df.union(_repair_parts(_with_part_context(parts, costs), costs))
    )


def build_audit_report(repaired_df: DataFrame) -> DataFrame:
    """Summarize :func:`repair_conversations` output as one row per conversation, replacing its turns with a digest.

    ``repaired_sha256`` hashes the newline-joined ``role:text`` lines. SHA-256 digests cannot be merged, so the
    turns of a split conversation are streamed through a single task, which buffers only the audit string.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )
    metric_cols = [*COUNT_COLUMNS, "cost"]
    digest = sha2(concat_ws("\n", lines), 256).alias("repaired_sha256")
    unsplit_df = repaired_df.where(col("part").isNull()).select(
        "conv_id", *metric_cols, "audit", digest
    )

    def hash_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, records in groupby(rows, lambda row: row["conv_id"]):
            audit_parts = []
            hasher = hashlib.sha256()
            separator = ""
            for record in records:
                if record["audit"]:
                    audit_parts.append(record["audit"])
                if record["line"] is not None:
                    hasher.update((separator + record["line"]).encode())
                    separator = "\n"
            row = {
                "id": pa.array([conv_id], pa.int64()),
                "audit": ["".join(audit_parts)],
                "digest": [hasher.hexdigest()],
            }
            yield pa.record_batch(row)

    parts = repaired_df.where(col("part").isNotNull())
    if parts.isEmpty():
        return unsplit_df
    digests = (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .select("conv_id", "audit", posexplode_outer(lines).alias("number", "line"))
        .select(
            "conv_id",
            when(coalesce("number", lit(0)) == 0, col("audit")).alias("audit"),
            "line",
        )
        .mapInArrow(hash_conversations, "id long, audit string, digest string")
    )
    totals = parts.groupBy("conv_id").agg(
        *(when(every(isnotnull(name)), try_sum(name)) for name in metric_cols)
    )
    return unsplit_df.union(
        totals.join(digests, col("conv_id").eqNullSafe(col("id"))).drop("id")
    )


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    def build_turn(pick: Column) -> Column:
        row = get("rows", pick["row"])
        role = coalesce(pick["role"], row["role"])
        text = coalesce(row["text"], lit(""))
        return struct(row["turn"].alias("turn"), role.alias("role"), text.alias("text"))

    planned_df = parts.withColumn(
        "plan",
        _make_planner_udf(_plan_edits, _PLAN_SCHEMA, costs)("symbols", "state", "rest"),
    )
    turns = transform("plan.picks", build_turn).alias("turns")
    return planned_df.select(
        "chat.conv_id", "part", *COUNT_COLUMNS, "plan.cost", "plan.audit", turns
    )


def _plan_edits(
    planner: EditPlanner, symbols: str, state: int, rest: Matrix | None
) -> dict:
    """Plan a part's edits. ``picks`` holds each output turn's source row index and new role; either may be null."""
    edits = planner.plan(symbols, state, rest)
    row_counter = count()
    source_indices = [
        None if edit.letter == INSERT else next(row_counter) for edit in edits
    ]
    return {
        "cost": sum(edit.cost for edit in edits),
        "audit": "".join(edit.letter for edit in edits),
        "picks": [
            (row_index, edit.role)
            for row_index, edit in zip(source_indices, edits)
            if edit.letter != DELETE
        ],
    }


def _compute_exit_states(
    planner: EditPlanner, symbols: str, rest: Matrix | None
) -> list[int]:
    """Return a part's exit state for each possible entry state."""
    return [planner.plan(symbols, state, rest)[-1].state for state in STATES]


def _make_planner_udf(
    func: Callable, return_type: str, costs: EditCosts
) -> Callable[..., Column]:
    """Wrap ``func(planner, *values)`` in an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def planner_udf(*columns: pa.Array) -> pa.Array:
        planner = EditPlanner(costs)
        return pa.array(
            [
                func(planner, *values)
                for values in zip(*(column.to_pylist() for column in columns))
            ],
            arrow_type,
        )

    return planner_udf


def _with_part_context(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each part's entry ``state`` and ``rest``, the transfer matrix of all later parts in its conversation."""
    symbols = parts.select(*_PART_KEY, "symbols")
    (max_part,) = parts.agg(F.max("part")).first()
    transfer_matrices = symbols.select(
        *_PART_KEY,
        _make_planner_udf(EditPlanner.transfer, _MATRIX_TYPE, costs)("symbols")
    )
    suffix_matrices = _exclusive_scan_parts(
        transfer_matrices, _min_plus_product, 1, max_part
    ).toDF(*_PART_KEY, "rest")
    exit_states = symbols.join(suffix_matrices, _PART_KEY, "left").select(
        *_PART_KEY,
        _make_planner_udf(_compute_exit_states, "array<int>", costs)("symbols", "rest")
    )
    prefix_transitions = _exclusive_scan_parts(
        exit_states,
        lambda current, previous: transform(previous, lambda state: current[state]),
        -1,
        max_part,
    )
    joined_df = parts.join(suffix_matrices, _PART_KEY, "left").join(
        prefix_transitions.toDF(*_PART_KEY, "route"), _PART_KEY, "left"
    )
    return joined_df.withColumn("state", coalesce(col("route")[START], lit(START)))


def _exclusive_scan_parts(
    values: DataFrame, combine: Callable[..., Column], direction: int, max_part: int
) -> DataFrame:
    """For each part, reduce all later (``direction=1``) or earlier (``-1``) parts with ``combine(nearer, farther)``.

    Each self-join doubles the number of parts aggregated per row. ``max_part`` is the highest part number.
    """

    def shift_parts(offset: int) -> DataFrame:
        return values.select("chat", col("part") - direction * offset, "value").toDF(
            *_PART_KEY, "beyond"
        )

    values, stride = materialize(values.toDF(*_PART_KEY, "value")), 1
    while stride < max_part:
        current, shifted = col("value"), col("beyond")
        merged = (
            when(shifted.isNull(), current)
            .otherwise(combine(current, shifted))
            .alias("value")
        )
        values = materialize(
            values.join(shift_parts(stride), _PART_KEY, "left").select(
                *_PART_KEY, merged
            ),
            replacing=values,
        )
        stride *= 2
    return shift_parts(1)


def _min_plus_product(first: Column, second: Column) -> Column:
    def multiply_row(row: Column) -> Column:
        return array(
            [
                least(*(row[via] + second[via][state] for via in STATES))
                for state in STATES
            ]
        )

    return transform(first, multiply_row)
