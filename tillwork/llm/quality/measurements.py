"""Text metrics used by the quality rules, computed per row with built-in Spark functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    replace,
    right,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from tillwork.llm.text import count_matches, bind_once, extract_words

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the be to of and that have with is in it for
    der die das und ist zu den von mit nicht
    le la les de et un une des que est
    el los las en y por con una
""".split()

# English insults and profanity. Some have benign uses, so rules should require multiple matches.
ABUSIVE_WORDS = """
    asshole bastard bitch bullshit clown cretin cunt dickhead disgusting dumbass fuck fucker fucking idiot
    idiots imbecile jerk loser losers moron morons motherfucker pathetic scum scumbag shit slut stupid trash
    twat wanker whore worthless
""".split()

_NGRAM_SIZE = 3
_POSITION_BITS = 31


def extract_terms(text: Column) -> Column:
    """Tokenize ``text`` into lowercase alphabetic terms, matching the format of word list entries."""
    return extract_words(lower(text), r"\p{L}+")


def compute_text_metrics(text: Column, toxic_terms: Sequence[str] = ()) -> Column:
    """Return a struct of count metrics over the full ``text``, which must be non-null."""
    tokenized = struct(
        extract_words(text).alias("words"),
        extract_terms(text).alias("terms"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    )
    return bind_once(
        tokenized,
        lambda tokens: _build_metrics_struct(
            text, tokens["words"], tokens["terms"], tokens["lines"], toxic_terms
        ),
    )


def _build_metrics_struct(
    text: Column,
    words: Column,
    terms: Column,
    lines: Column,
    toxic_terms: Sequence[str],
) -> Column:
    def count_chars(strings: Column) -> Column:
        return length(concat_ws("", strings))

    def ends_with_ellipsis(line: Column) -> Column:
        return right(rtrim(line, lit(" \t\r")), lit(3)).rlike(r"(\.\.\.|…)\z")

    def count_terms_in(word_list: Sequence[str]) -> Column:
        return size(F.filter(terms, lambda term: term.isin(list(word_list))))

    counts = {
        "n_words": size(words),
        "word_chars": count_chars(words),
        "n_symbols": count_matches(text, r"[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_lines": size(lines),
        "line_chars": count_chars(lines),
        "dup_line_chars": count_chars(lines) - count_chars(array_distinct(lines)),
        "n_distinct_words": size(array_distinct(words)),
        "n_letters": count_chars(terms),
        "n_capitals": count_matches(text, r"\p{Lu}"),
        "n_stop_words": count_terms_in(STOP_WORDS),
        "n_abusive_words": count_terms_in(ABUSIVE_WORDS),
        "n_toxic_terms": count_terms_in(toxic_terms),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"\A\s*[-*•‣◦▪]\s"))
        ),
        "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
        "n_undecodable": length(text) - length(replace(text, lit("�"))),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Each n-gram is packed into an integer with its hash in the high bits and its position in the low bits.
    Sorting these finds candidates cheaply; comparing the candidates' words then rules out hash collisions.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [get(words, position + offset) for offset in range(_NGRAM_SIZE)]

    def unpack_ngram(packed: Column) -> Column:
        position = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(position)).alias("words"), position.alias("place")
        )

    start_words = F.slice(words, 1, greatest(size(words) - (_NGRAM_SIZE - 1), lit(0)))
    packed_hashes = transform(
        start_words,
        lambda _, position: shiftleft(xxhash64(*get_ngram(position)), _POSITION_BITS)
        + position,
    )
    candidates = _filter_duplicate_entries(
        packed_hashes, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    repeated_ngrams = _filter_duplicate_entries(
        transform(candidates, unpack_ngram), lambda candidate: candidate["words"]
    )
    covered_positions = transform(
        repeated_ngrams["place"],
        lambda position: sequence(position, position + (_NGRAM_SIZE - 1)),
    )
    return size(array_distinct(flatten(covered_positions)))


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose ``key`` occurs more than once. Their natural sort order must start with that key."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return (key(entry) == key(get(sorted_entries, index - 1))) | (
                key(entry) == key(get(sorted_entries, index + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return bind_once(sort_array(entries), keep_duplicates)
