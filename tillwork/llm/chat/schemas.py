"""Detect each record's layout from a fingerprint of its field paths, using built-in Spark functions.

Records are variants: use ``try_parse_json`` for JSON strings and :func:`to_variant_records` for typed columns.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    flatten,
    lit,
    map_entries,
    posexplode_outer,
    size,
    sort_array,
    struct,
    to_variant_object,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from tillwork.llm.chat.layouts import LAYOUTS, ChatLayout, elements
from tillwork.plans.scratch import materialize

_UNSUPPORTED_VARIANT_TYPE = re.compile(r"\bmap<(?!string)|\bvoid\b(?!:)")


def to_variant_records(
    df: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Return ``(conv_id, turn, record)``, packing the columns of ``df`` that any layout can read into a variant.

    Other columns are ignored, as are columns containing a void type or a map with non-string keys. If several
    layouts match, the first takes precedence, so extra columns never override ``role`` and ``text``.
    """
    supported_cols = [
        name for name, dtype in df.dtypes if not _UNSUPPORTED_VARIANT_TYPE.search(dtype)
    ]
    record_cols = set().union(
        *(layout.fields_among(supported_cols) for layout in layouts)
    )
    return df.select(
        "conv_id",
        "turn",
        to_variant_object(struct(*sorted(record_cols))).alias("record"),
    )


def infer_schemas(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Return ``(fingerprint, paths, n_records, layout)`` for each distinct schema in the ``record`` column.

    A schema is the set of field paths, up to the maximum depth the layouts require. Values, field order and
    array lengths are ignored. ``layout`` is null if none matches, which shows the schemas that still need one.
    """
    counts_df = records.groupBy(_record_field_paths(layouts).alias("paths")).agg(
        count("*").alias("n_records")
    )
    matches = (
        when(size(array_except(lit(layout.required), "paths")) == 0, layout.name)
        for layout in layouts
    )
    return counts_df.select(
        xxhash64("paths").alias("fingerprint"), "*", coalesce(*matches).alias("layout")
    )


def normalize_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Explode ``(conv_id, turn, record)`` into one ``(conv_id, turn, layout, position, role, text)`` row per turn.

    ``turn`` orders the records within a conversation, and ``position`` orders the turns within a record. A null
    role or text becomes an empty string. A record with no turns, such as a null record or one that matches no
    layout, yields one row with a null ``position``. Duplicate records yield duplicate turns. Empty input returns
    no rows. Other columns are ignored.
    """
    layout_lookup_df = materialize(
        infer_schemas(records, layouts).select("fingerprint", "layout")
    )
    keyed_df = records.select(
        "conv_id",
        "turn",
        "record",
        xxhash64(_record_field_paths(layouts)).alias("fingerprint"),
    )
    turns = coalesce(
        *(
            when(col("layout") == layout.name, layout.turns(col("record")))
            for layout in layouts
        )
    )
    return (
        keyed_df.join(layout_lookup_df, "fingerprint")
        .select(
            "conv_id",
            "turn",
            "layout",
            posexplode_outer(turns).alias("position", "said"),
        )
        .select("conv_id", "turn", "layout", "position", "said.*")
    )


def _record_field_paths(layouts: Sequence[ChatLayout]) -> Column:
    depth = max(path.count(".") + 1 for layout in layouts for path in layout.required)
    return sort_array(_nested_field_paths(col("record"), depth))


def _nested_field_paths(value: Column, depth: int) -> Column:
    def get_entry_paths(entry: Column) -> Column:
        name = entry["key"]
        if depth == 1:
            return array(name)
        nested = transform(
            _nested_field_paths(entry["value"], depth - 1),
            lambda path: concat_ws(".", name, path),
        )
        return concat(array(name), nested)

    objects = transform(
        elements(value),
        lambda element: try_variant_get(element, "$", "map<string, variant>"),
    )
    fields = flatten(
        transform(F.filter(objects, lambda obj: obj.isNotNull()), map_entries)
    )
    return array_distinct(flatten(transform(fields, get_entry_paths)))
