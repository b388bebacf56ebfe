"""Sort conversation rows, detect their faults and group them into size-bounded parts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    greatest,
    least,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    substring,
    upper,
    when,
    xxhash64,
)

from tillwork.llm.repair.edits import FORCED_DELETE, OTHER_ROLE
from tillwork.llm.text import or_empty
from tillwork.plans.joins import with_match_flag
from tillwork.plans.scratch import materialize
from tillwork.plans.sequences import PreviousValue, Sequences, RunningTotal

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal")

_VALID_ROLE_PAIRS = ("su", "ua", "au")
_SENTENCE_TERMINATORS = (".", "!", "?")
_WHITESPACE = " \t\n\v\f\r"

_ROW_OVERHEAD_BYTES = 64
_SORT_PREFIX_CHARS = 64
_SORT_COLUMNS = ("turn", "role", "opening", "hash")


def group_conversations(
    conversations: DataFrame, part_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the conversations of at most ``part_bytes``, and the parts of any larger ones (``None`` if there are none).

    Both DataFrames have ``chat`` (the id wrapped in a struct for null-safe joins), ``part``, the
    :data:`COUNT_COLUMNS`, and the sorted ``rows`` with their ``symbols``. Parts are numbered from 0;
    an unsplit conversation has a null ``part``.
    """
    rows = conversations.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("chat"),
        col("turn").cast("long"),
        *(or_empty(name).alias(name) for name in ("role", "text")),
    )
    sizes = rows.groupBy("chat").agg(F.sum(_estimate_row_bytes()).alias("bytes"))
    oversized = materialize(sizes.where(col("bytes") > part_bytes).select("chat"))
    if oversized.isEmpty():
        return _group_whole_conversations(rows), None
    return _group_whole_conversations(
        rows.join(oversized, "chat", "left_anti")
    ), _split_into_parts(rows.join(oversized, "chat", "left_semi"), part_bytes)


def _group_whole_conversations(rows: DataFrame) -> DataFrame:
    """Aggregate each conversation into one row, reusing a single shuffle for all windows and the aggregation."""
    partitioned = _with_sort_keys(rows.repartition("chat"))
    ranked = _with_adjacent_turns(Sequences(partitioned, "chat", _SORT_COLUMNS)).rows
    is_first = (
        row_number().over(Window.partitionBy("chat", "role", "text").orderBy("place"))
        == 1
    )
    return _summarize_parts(
        ranked.withColumns({"is_first": is_first, "part": lit(None).cast("long")})
    )


def _split_into_parts(rows: DataFrame, part_bytes: int) -> DataFrame:
    """Split conversations into parts without sending a whole conversation, or all duplicates of a row, to one task."""
    rows_with_id = materialize(
        _with_sort_keys(rows).withColumn("copy", monotonically_increasing_id())
    )
    # Cap each row's size at one part so that part numbers stay contiguous.
    size = least(_estimate_row_bytes(), lit(part_bytes))
    scanned = _with_adjacent_turns(
        Sequences.sliced(rows_with_id, "chat", *_SORT_COLUMNS, "copy"),
        end=RunningTotal(size),
    ).rows
    part = call_function("div", col("end") - size, lit(part_bytes))
    ranked = materialize(scanned.withColumn("part", part), replacing=rows_with_id)
    first_occurrences = ranked.groupBy("chat", "role", sha2("text", 256)).agg(
        F.min("place").alias("place")
    )
    return materialize(
        _summarize_parts(
            with_match_flag(
                ranked, first_occurrences.select("chat", "place"), "is_first"
            )
        ),
        replacing=ranked,
    )


def _estimate_row_bytes() -> Column:
    return (
        octet_length("text").cast("long") + octet_length("role") + _ROW_OVERHEAD_BYTES
    )


def _with_sort_keys(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {"opening": left("text", lit(_SORT_PREFIX_CHARS)), "hash": xxhash64("text")}
    )


def _with_adjacent_turns(
    sequences: Sequences, **extra_totals: RunningTotal
) -> Sequences:
    lag_columns = {
        "turn_before": PreviousValue(col("turn")),
        "initial_before": PreviousValue(_role_initial()),
    }
    return sequences.scan(place=RunningTotal(lit(1)), **lag_columns, **extra_totals)


def _role_initial() -> Column:
    return left("role", lit(1))


def _summarize_parts(ranked: DataFrame) -> DataFrame:
    last_char = substring(rtrim("text", lit(_WHITESPACE)), -1, 1)
    fault = (
        when(last_char == "", BLANK)
        .when(~col("is_first"), DUPLICATE)
        .when(~last_char.isin(*_SENTENCE_TERMINATORS), TRUNCATED)
    )
    role = when(_role_initial().isin(*"sua"), _role_initial()).otherwise(OTHER_ROLE)
    symbol = (
        when(col("fault").isNull(), role)
        .when(col("fault") == TRUNCATED, upper(role))
        .otherwise(FORCED_DELETE)
    )
    missing_turns = greatest(
        col("turn").cast("decimal(20,0)") - col("turn_before") - 1, lit(0)
    )
    row = struct("place", symbol.alias("symbol"), "turn", "role", "text")
    return (
        ranked.withColumn("fault", fault)
        .groupBy("chat", "part")
        .agg(
            F.sum(missing_turns).try_cast("long").alias("gaps"),
            *(count_if(col("fault") == name).alias(name) for name in FAULTS),
            count_if(
                ~concat("initial_before", _role_initial()).isin(*_VALID_ROLE_PAIRS)
            ).alias("illegal"),
            sort_array(collect_list(row)).alias("rows"),
        )
        .withColumn("symbols", concat_ws("", "rows.symbol"))
    )
