"""Column expressions for text normalization and word splitting."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    transform,
    when,
)

# In Java regexes, whitespace is the space plus the characters from tab to carriage return.
WORD_PATTERN = r"\S+"


def or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged. Several times faster than ``translate``."""
    runs = extract_words(text, r"[\x00-\x7F]+|[^\x00-\x7F]+")
    return concat_ws(
        "", transform(runs, lambda run: when(run < "\x80", lower(run)).otherwise(run))
    )


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element inside a higher-order function."""
    return transform(array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` for use in a ``select`` so that Catalyst does not inline it into downstream filters."""
    return explode(array(value))
