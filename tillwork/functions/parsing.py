"""Strict parsers for raw records and field values. Malformed input yields null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

from tillwork.schema import INT, LONG, MONEY, TEXT, TIME

# Required format for each type. A plain cast would also accept padding, exponents and
# extra decimal places, and silently change the value.
TYPE_PATTERNS = {
    LONG: r"-?[0-9]+",
    INT: r"-?[0-9]+",
    MONEY: r"-?[0-9]{1,16}(\.[0-9]{1,2})?",
    TIME: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

# A quoted field (inner quotes doubled) or an unquoted one. Possessive quantifiers avoid stack overflow on long fields.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_as_type(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed or out of range."""
    if data_type == TEXT:
        return text
    return when(
        text.rlike(rf"\A{TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )


def parse_csv_fields(payload: Column) -> Column:
    """Split a CSV record into unquoted fields, returning null if its quoting is malformed.

    ``from_csv`` is not used because it tolerates malformed quoting.
    """

    def unquote(field: Column) -> Column:
        content = substring(field, 2, length(field) - 2)
        return when(
            field.startswith('"'), replace(content, lit('""'), lit('"'))
        ).otherwise(field)

    terminated = concat(payload, lit(","))
    fields = transform(
        regexp_extract_all(terminated, lit(f"({_CSV_FIELD}),"), 1), unquote
    )
    is_well_formed = terminated.rlike(rf"\A(?:{_CSV_FIELD},)++\z")
    return when(~payload.contains('"'), split(payload, ",")).when(
        is_well_formed, fields
    )


def parse_json_object(payload: Column) -> Column:
    """Parse a single JSON object into a map of strings, returning null for any other input.

    ``from_json`` ignores trailing content, so the payload is wrapped in an array. An unmatched ``]`` could
    close that array early; this is detected by appending a sentinel element and checking that it is parsed.
    """

    def parse_as_array(suffix: str) -> Column:
        return from_json(
            concat(lit("["), payload, lit(suffix)),
            "array<map<string,string>>",
            _STRICT_JSON_OPTIONS,
        )

    single_object = transform(
        array(parse_as_array("]")),
        lambda objects: when(size(objects) == 1, get(objects, 0)),
    )
    return when(
        ~payload.contains("]") | (size(parse_as_array(",{}]")) == 2), single_object[0]
    )
