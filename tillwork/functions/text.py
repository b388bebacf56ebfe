"""Locale-independent text normalisation."""

import string
import sys
import unicodedata
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    col,
    concat_ws,
    instr,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    substr,
    transform,
    translate,
    trim,
    when,
)

# The Turkish alphabet, with q, w and x in their Latin alphabet positions.
_TURKISH_LOWER = "abcçdefgğhıijklmnoöpqrsştuüvwxyz"
_TURKISH_UPPER = "ABCÇDEFGĞHIİJKLMNOÖPQRSŞTUÜVWXYZ"


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only; ``lower`` would also expand İ into two characters."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def lower_turkish(text: Column | str) -> Column:
    """Lowercase only the letters of the Turkish alphabet: I becomes ı, and İ becomes i."""
    return translate(text, _TURKISH_UPPER, _TURKISH_LOWER)


def turkish_sort_key(text: Column | str) -> Column:
    """Return a sort key for lowercase text: non-Turkish characters by code point, then Turkish letters alphabetically.

    Spark's ``tr`` collation would instead interleave foreign letters with the Turkish ones.
    """

    def rank(char: Column) -> Column:
        position = instr(lit(_TURKISH_LOWER), char)
        return when(position > 0, sys.maxunicode + position).otherwise(F.ascii(char))

    return transform(regexp_extract_all(text, lit("(?s)."), 0), rank)


def normalize_nfc(column: Column | str) -> Column:
    """Normalise text to Unicode NFC. Uses a UDF because Spark has no built-in equivalent."""

    @arrow_udf("string")
    def compose(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and unicodedata.normalize("NFC", text) for text in texts.to_pylist()],
            pa.string(),
        )

    return compose(column)


@cache
def _build_folding_table() -> tuple[str, str]:
    """Build the ``translate`` arguments that map characters to their base form and remove combining marks.

    Spark has no Unicode normalisation; this table emulates it and keeps the work in the JVM.
    """
    characters = [chr(code_point) for code_point in range(sys.maxunicode + 1)]
    combining_marks = {
        char for char in characters if unicodedata.category(char)[0] == "M"
    }
    case_map = dict(zip(string.ascii_uppercase + "ı", string.ascii_lowercase + "i"))
    folding_map = dict(case_map)
    for char in filter(unicodedata.decomposition, characters):
        base_chars = [
            part
            for part in unicodedata.normalize("NFD", char)
            if part not in combining_marks
        ]
        if len(base_chars) == 1 and base_chars[0] != char:
            folding_map[char] = case_map.get(base_chars[0], base_chars[0])
    return "".join([*folding_map, *sorted(combining_marks)]), "".join(
        folding_map.values()
    )


def _decompose_hangul(text: Column) -> Column:
    """Decompose Hangul syllables into jamo. No other characters decompose into multiple letters under NFD.

    Unicode indexes them as 19 leading consonants by 21 vowels by 28 trailing consonants, the first of which is empty.
    """

    def get_jamo(base_code_point: int, count: int, index: Column) -> Column:
        return substr(
            lit("".join(map(chr, range(base_code_point, base_code_point + count)))),
            index.cast("int") + 1,
            lit(1),
        )

    def decompose_syllable(char: Column) -> Column:
        syllable_index = F.ascii(char) - 0xAC00
        jamo = concat_ws(
            "",
            get_jamo(0x1100, 19, syllable_index / (21 * 28)),
            get_jamo(0x1161, 21, syllable_index % (21 * 28) / 28),
            when(syllable_index % 28 > 0, get_jamo(0x11A7, 28, syllable_index % 28)),
        )
        return when(syllable_index.between(0, 19 * 21 * 28 - 1), jamo).otherwise(char)

    characters = regexp_extract_all(text, lit("(?s)."), 0)
    has_syllables = text.rlike(r"\p{InHangulSyllables}")
    return when(
        has_syllables, array_join(transform(characters, decompose_syllable), "")
    ).otherwise(text)


def folded(column: str) -> Column:
    """Decompose the text (NFD), drop combining marks, map dotless ı to i and lowercase ASCII letters."""
    return translate(_decompose_hangul(col(column)), *_build_folding_table())


def distinct_words(column: str) -> Column:
    """Return the sorted, distinct ASCII alphanumeric tokens of the folded text."""
    return sort_array(
        array_distinct(regexp_extract_all(folded(column), lit("[a-z0-9]+"), 0))
    )


def normalize_spelling(column: str) -> Column:
    """Fold and trim the text and collapse repeated spaces, returning null if the result is empty."""
    return nullif(regexp_replace(trim(folded(column)), " +", " "), lit(""))


def normalize_email(column: str) -> Column:
    """Trim an email address and lowercase its ASCII letters, returning null if it has no ``@``."""
    return when(col(column).contains("@"), lower_ascii(trim(column)))
