"""Detect and remove benchmark contamination using an Aho-Corasick automaton over all test items.

Text is normalized to space-delimited words with A-Z lowercased, so matching ignores ASCII case, punctuation and
whitespace. The patterns are sliding word windows (n-grams) over the items. Each document is scanned once, without
a shuffle, and matches are mapped back to character offsets in the original text.

Each worker needs about 50 times the size of the patterns in memory. Larger benchmarks are sharded across
several automata, which each take one pass over the corpus and together produce the same result.
"""

import math
import re
from collections.abc import Iterator, Sequence
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    substr,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from tillwork.llm.batches import rebatch_by_size, broadcast_with_code
from tillwork.llm.corpus import select_texts
from tillwork.llm.text import (
    evaluate_once,
    bind_once,
    lower_ascii,
    or_empty,
    extract_words,
)
from tillwork.plans.joins import union_all
from tillwork.plans.scratch import materialize

# Matches runs of ASCII digits, ASCII letters and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_BYTE_NORMALIZATION_TABLE = bytes(
    byte if re.match(WORD_PATTERN, chr(byte)) else ord(" ") for byte in range(256)
).lower()
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>"
_MATCH_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64()))),
    }
)


class PatternMatcher:
    """Matches text against a table of ``(window, item_id)`` patterns. Each worker builds the automaton once."""

    def __init__(self, patterns: pa.Table) -> None:
        self._patterns = patterns

    def match(self, text: bytes) -> dict:
        """Scan UTF-8 text and return its ``n_words``, the matching ``item_ids`` and the matched word ``spans``."""
        words = text.translate(_BYTE_NORMALIZATION_TABLE).split()
        # Latin-1 maps each byte to one character. The surrounding spaces restrict matches to whole words.
        normalized_text = b" ".join([b"", *words, b""]).decode("latin-1")
        max_length_by_end, item_id_lists = {}, {}
        for end, (length, item_ids) in (
            self._automaton.iter(normalized_text) if self._patterns.num_rows else ()
        ):
            max_length_by_end[end] = max(length, max_length_by_end.get(end, 0))
            item_id_lists[id(item_ids)] = item_ids
        return {
            "n_words": len(words),
            "item_ids": list(set().union(*item_id_lists.values()) - {None}),
            "spans": (
                _matched_spans(text.decode(), words, max_length_by_end)
                if max_length_by_end
                else []
            ),
        }

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for window, item_id in zip(
            *(column.to_pylist() for column in self._patterns.columns)
        ):
            pattern = f" {window} ".encode().decode("latin-1")
            if pattern not in automaton:
                automaton.add_word(pattern, (window.count(" ") + 1, []))
            automaton.get(pattern)[1].append(item_id)
        automaton.make_automaton()
        return automaton


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 10,
    max_pattern_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids, spans)`` for each ``(doc_id, text)`` row.

    ``benchmark`` must have an ``item_id`` and the ``fields`` columns, such as a question and its answer. A window
    is any ``window_words`` consecutive words of a field; a shorter, non-empty field is a single window. A word
    is matched if it falls within an occurrence of a window. ``spans`` lists the maximal runs of matched words in
    order, as ``(first_word, end_word, start, end)``: word offsets and code point offsets into the original text,
    both end-exclusive. ``item_ids`` is a sorted array of strings. Each automaton holds at most roughly
    ``max_pattern_bytes`` of windows.

    Null or empty text has no words, and long text is never truncated. Every document yields a row, including
    duplicates and those with a null id. Items that share an id count as one; an item with a null id can match but
    is not listed. An empty benchmark matches nothing, and an empty corpus returns no rows. Other columns are ignored.
    """
    matches_df = _find_matches(
        documents, benchmark, fields, window_words, max_pattern_bytes
    )
    item_ids = sort_array("item_ids").alias("item_ids")
    return matches_df.select(
        "doc_id", "n_words", _count_matched_words().alias("n_hit"), item_ids, "spans"
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = 10,
    max_pattern_bytes: int = 8 << 20,
    max_hit_share: float = 0.5,
) -> DataFrame:
    """Remove the spans detected by :func:`find_contamination` from the ``text`` of ``documents``.

    A document is dropped if more than ``max_hit_share`` of its words are matched, or if removing its spans
    creates a new match. The result therefore contains no benchmark windows. All other rows and columns are
    unchanged, including null text and duplicate rows.
    """

    def find_contaminated(df: DataFrame) -> DataFrame:
        return _find_matches(
            df, benchmark, fields, window_words, max_pattern_bytes
        ).where(F.size("spans") > 0)

    exceeds_threshold = _count_matched_words() > col("n_words") * max_hit_share
    spans_df = materialize(
        find_contaminated(documents)
        .select("key", "spans", exceeds_threshold.alias("is_spoilt"))
        .distinct()
    )
    keyed_df = documents.select(_key().alias("key"), struct("*").alias("document"))
    text = col("document.text")
    segment_starts = array_prepend("spans.end", 0)
    segment_ends = array_append("spans.start", F.length(text))
    clean_segments = zip_with(
        segment_starts,
        segment_ends,
        lambda start, end: substr(text, start + 1, end - start),
    )
    redacted_document = (
        col("document")
        .withField("text", array_join(clean_segments, ""))
        .alias("document")
    )
    redacted_df = materialize(
        keyed_df.join(spans_df.where(~col("is_spoilt")), "key").select(
            redacted_document
        )
    )

    new_match_keys = materialize(
        find_contaminated(redacted_df.select("document.*")).select("key").distinct()
    )
    clean_df = (
        redacted_df.select("document", text)
        .withColumn("key", _key())
        .join(new_match_keys, "key", "left_anti")
    )
    return (
        keyed_df.join(spans_df, "key", "left_anti")
        .select("document.*")
        .union(clean_df.select("document.*"))
    )


def _find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str],
    window_words: int,
    max_pattern_bytes: int,
) -> DataFrame:
    if window_words < 1 or max_pattern_bytes < 1:
        raise ValueError("window_words and max_pattern_bytes must be positive")
    texts_df = select_texts(documents).withColumn("key", _key())
    patterns = materialize(_build_windows(benchmark, fields, window_words))
    (total_bytes,) = patterns.agg(
        F.sum(octet_length(concat_ws(" ", *patterns.columns)))
    ).first()
    n_shards = math.ceil((total_bytes or 1) / max_pattern_bytes)
    shard_id = pmod(xxhash64(*patterns.columns), lit(n_shards))

    def match_shard(shard: int) -> DataFrame:
        matcher = broadcast_with_code(
            texts_df.sparkSession,
            PatternMatcher(patterns.where(shard_id == shard).toArrow()),
        )

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_size(batches, "text"):
                matches = [
                    matcher.value.match(text)
                    for text in batch["text"].cast(pa.binary()).to_pylist()
                ]
                columns = pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA).columns
                yield pa.record_batch(
                    [batch["doc_id"], batch["key"], *columns],
                    ["doc_id", "key", *_MATCH_SCHEMA.names],
                )

        matches_df = texts_df.mapInArrow(
            scan,
            f"doc_id long, key binary, n_words long, item_ids array<string>, spans {_SPANS_TYPE}",
        )
        if shard:
            matches_df = materialize(
                matches_df.where(F.size("spans") > 0)
                .select("key", "item_ids", "spans")
                .distinct()
            )
            matcher.destroy()
        return matches_df

    return (
        match_shard(0)
        if n_shards == 1
        else _merge_matches(
            match_shard(0), union_all(map(match_shard, range(1, n_shards)))
        )
    )


def _build_windows(
    benchmark: DataFrame, fields: Sequence[str], window_words: int
) -> DataFrame:
    """Return the distinct ``(window, item_id)`` pairs, with the words of each window joined by single spaces."""
    items_df = benchmark.select(
        col("item_id").cast("string"),
        explode(array(*map(or_empty, fields))).alias("text"),
    )
    words_df = items_df.select(
        "item_id",
        evaluate_once(extract_words(lower_ascii(col("text")), WORD_PATTERN)).alias(
            "words"
        ),
    )
    starts = sequence(lit(1), greatest(F.size("words") - window_words + 1, lit(1)))
    windows = transform(
        starts, lambda start: concat_ws(" ", F.slice("words", start, window_words))
    )
    return (
        words_df.where(F.size("words") > 0)
        .select(explode(windows).alias("window"), "item_id")
        .distinct()
    )


def _matched_spans(
    original_text: str, words: list[bytes], max_length_by_end: dict[int, int]
) -> list[tuple[int, int, int, int]]:
    """Return the runs of matched words, given the word count of the longest match ending at each normalized offset."""
    trailing_space_offsets = np.cumsum([len(word) + 1 for word in words])
    ends = np.searchsorted(trailing_space_offsets, list(max_length_by_end)) + 1
    size = len(words) + 1
    coverage = np.cumsum(
        np.bincount(ends - list(max_length_by_end.values()), None, size)
        - np.bincount(ends, None, size)
    )
    runs = np.flatnonzero(np.diff(coverage > 0, prepend=False)).reshape(-1, 2).tolist()
    word_offsets = [word.span() for word in re.finditer(WORD_PATTERN, original_text)]
    return [
        (first, end, word_offsets[first][0], word_offsets[end - 1][1])
        for first, end in runs
    ]


def _merge_matches(first_shard_df: DataFrame, other_shards_df: DataFrame) -> DataFrame:
    """Merge the first shard's results (all rows) with those of the other shards (matched texts only)."""
    array_cols = ("item_ids", "spans")
    extra_df = other_shards_df.groupBy("key").agg(
        *(flatten(collect_list(name)).alias(f"more_{name}") for name in array_cols)
    )
    item_ids, spans = (
        coalesce(array_union(name, f"more_{name}"), name) for name in array_cols
    )
    joined_df = first_shard_df.join(materialize(extra_df), "key", "left")
    return joined_df.withColumns(
        {"item_ids": item_ids, "spans": _merge_spans(spans)}
    ).select(first_shard_df.columns)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. With starts and ends sorted separately, a gap is a start after the previous end."""

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]

        def is_gap(index: Column) -> Column:
            return ~(
                get(starts, index)["first_word"] <= get(ends, index - 1)["end_word"]
            ).eqNullSafe(True)

        run_starts = F.filter(starts, lambda _, i: is_gap(i))
        run_ends = F.filter(ends, lambda _, i: is_gap(i + 1))
        return zip_with(
            run_starts,
            run_ends,
            lambda a, b: struct(a["first_word"], b["end_word"], a["start"], b["end"]),
        )

    def sort_bounds(*names: str) -> Column:
        return sort_array(
            transform(
                spans, lambda span: struct(*(span[name].alias(name) for name in names))
            )
        )

    bounds = struct(
        sort_bounds("first_word", "start").alias("starts"),
        sort_bounds("end_word", "end").alias("ends"),
    )
    return bind_once(bounds, merge).cast(_SPANS_TYPE)


def _key() -> Column:
    """Hash the text into a join key. Identical texts have identical matches, regardless of their ids."""
    return unhex(sha2(or_empty("text"), 256))


def _count_matched_words() -> Column:
    return aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
