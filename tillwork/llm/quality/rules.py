"""Quality rules, defined as flags in the ledger's failure bitmask, and the policies that filter on that bitmask."""

from collections.abc import Callable
from dataclasses import dataclass
from enum import IntFlag

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, greatest, lit, sqrt


class Rule(IntFlag):
    """Bit flags for the quality rules. Stored ledgers depend on these values, so a changed rule needs a new bit."""

    TOO_SHORT = 1 << 0
    REPEATED_PHRASES = 1 << 1
    ODD_WORD_LENGTH = 1 << 2
    MANY_SYMBOLS = 1 << 3
    REPEATED_LINES = 1 << 4
    REPEATED_LINE_TEXT = 1 << 5
    FEW_DIFFERENT_WORDS = 1 << 6
    FEW_LETTERS = 1 << 7
    MANY_CAPITALS = 1 << 8
    FEW_STOP_WORDS = 1 << 9
    MOSTLY_BULLETS = 1 << 10
    MANY_ELLIPSES = 1 << 11
    UNDECODABLE = 1 << 12
    ABUSIVE = 1 << 13
    TOXIC_TERMS = 1 << 14


# Each rule's failure condition on the metrics struct. Most thresholds follow Rae et al., "Scaling Language Models" (2021).
FAILURE_PREDICATES: dict[Rule, Callable[[Column], Column]] = {
    Rule.TOO_SHORT: lambda m: m.n_words < 50,
    Rule.REPEATED_PHRASES: lambda m: 2 * m.n_repeat_words > m.n_words,
    Rule.ODD_WORD_LENGTH: lambda m: ~m.word_chars.between(
        3 * m.n_words, 10 * m.n_words
    ),
    Rule.MANY_SYMBOLS: lambda m: m.n_symbols > 0.1 * m.n_words,
    Rule.REPEATED_LINES: lambda m: m.n_dup_lines > 0.3 * m.n_lines,
    Rule.REPEATED_LINE_TEXT: lambda m: m.dup_line_chars > 0.2 * m.line_chars,
    Rule.FEW_DIFFERENT_WORDS: lambda m: m.n_distinct_words < 2 * sqrt(m.n_words),
    Rule.FEW_LETTERS: lambda m: m.n_letters < 0.6 * m.word_chars,
    Rule.MANY_CAPITALS: lambda m: m.n_capitals > 0.5 * m.n_letters,
    Rule.FEW_STOP_WORDS: lambda m: m.n_stop_words < 2,
    Rule.MOSTLY_BULLETS: lambda m: m.n_bullet_lines > 0.9 * m.n_lines,
    Rule.MANY_ELLIPSES: lambda m: m.n_ellipsis_lines > 0.3 * m.n_lines,
    Rule.UNDECODABLE: lambda m: m.n_undecodable > 0.01 * m.word_chars,
    Rule.ABUSIVE: lambda m: m.n_abusive_words > greatest(0.005 * m.n_words, lit(1)),
    Rule.TOXIC_TERMS: lambda m: m.n_toxic_terms > greatest(0.01 * m.n_words, lit(1)),
}


@dataclass(frozen=True)
class Policy:
    """Filtering policy that keeps documents failing no ``hard`` rules and at most ``tolerated`` ``soft`` rules."""

    version: int
    hard: Rule
    soft: Rule = Rule(0)
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        soft_failures = bit_count(failures.bitwiseAND(self.soft.value))
        return (failures.bitwiseAND(self.hard.value) == 0) & (
            soft_failures <= self.tolerated
        )


# Valid text may fail one of these, e.g. lists, song lyrics, or prose in a language the stop word list does not cover.
_STYLE_RULES = (
    Rule.REPEATED_LINES | Rule.FEW_STOP_WORDS | Rule.MOSTLY_BULLETS | Rule.MANY_ELLIPSES
)
_MALFORMED_TEXT_RULES = (
    Rule.ODD_WORD_LENGTH
    | Rule.MANY_SYMBOLS
    | Rule.REPEATED_LINE_TEXT
    | Rule.FEW_DIFFERENT_WORDS
    | Rule.FEW_LETTERS
    | Rule.MANY_CAPITALS
    | Rule.UNDECODABLE
)

MINIMAL_POLICY = Policy(1, hard=Rule.TOO_SHORT | Rule.REPEATED_PHRASES)
WELL_FORMED_POLICY = Policy(
    2, hard=MINIMAL_POLICY.hard | _MALFORMED_TEXT_RULES, soft=_STYLE_RULES, tolerated=1
)
NON_ABUSIVE_POLICY = Policy(
    3, hard=WELL_FORMED_POLICY.hard | Rule.ABUSIVE, soft=_STYLE_RULES, tolerated=1
)
CURRENT_POLICY = Policy(
    4, hard=NON_ABUSIVE_POLICY.hard | Rule.TOXIC_TERMS, soft=_STYLE_RULES, tolerated=1
)

POLICIES = {
    policy.version: policy
    for policy in (
        MINIMAL_POLICY,
        WELL_FORMED_POLICY,
        NON_ABUSIVE_POLICY,
        CURRENT_POLICY,
    )
}
