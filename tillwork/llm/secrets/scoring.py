"""Score how likely a name is to hold a secret, and a literal to be one. Both scores range from 0 to 1."""

import math
import re
from collections import Counter
from typing import NamedTuple

# Words found in names, scored by how strongly they indicate a secret.
_SENSITIVE_WORD_SCORES = {
    **dict.fromkeys(
        "password passwd passphrase passwort secret credential credentials apikey".split(),
        1.0,
    ),
    **dict.fromkeys("token pwd authorization bearer".split(), 0.9),
    **dict.fromkeys("pass pw auth cred creds psk".split(), 0.8),
    **dict.fromkeys("key salt".split(), 0.52),
}
_SECRET_KEY = re.compile(
    r"(?:api|access|private|signing|encryption|master|account|license|client|app|ssh|aes)key"
)
_SENSITIVE_SUFFIX = re.compile(r"(?:password|passwd|secret|token)$")

# A name ending in one of these holds metadata about a secret, not the secret itself.
_METADATA_WORDS = frozenset(
    """name id file path dir url uri endpoint type kind length size count field label prompt hint policy pattern
    regex header prefix env var expiry expires ttl timeout method format message error""".split()
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PLACEHOLDER = re.compile(
    r"""^(?:none|null|true|false|undefined|required|optional|string|password|secret|(?:bearer|basic)\ ?)$
    | ^<.*>$ | ^\[.*\]$ | ^%.*[%s]$ | ^(?:https?:/|[.~]?)/[a-z0-9_./-]*$""",
    re.IGNORECASE | re.VERBOSE,
)
_PLACEHOLDER_MARKER = re.compile(
    r"(?i)your[_ -]|example|placeholder|change[_ -]?me|redacted|dummy|xxxx|\*{4}|\.{3}"
)
_VARIABLE_OR_WORD = re.compile(r"(?:[^\W\d]|[.-])+[!?]?|[\d.-]+")

# Names that may hold a multi-word passphrase, unless the value itself mentions a password, as prompts and messages do.
_PASSWORD_NAME = re.compile(r"(?i)passw|passphrase|pwd")

_MIN_SECRET_CHARS = 4
_FULL_SCORE_ENTROPY_BITS = 72

# Must exceed the longest substring whose character order matters to any check on a literal.
_EDGE_CHARS = 16


class LiteralFeatures(NamedTuple):
    """The features needed to score a string, bounded in size regardless of its length.

    ``outline`` is the prefix and suffix with the characters between them deduplicated. ``lead`` is the prefix
    after leading whitespace. ``marked`` is true if the string contains a placeholder marker. The character
    ``counts`` saturate once further characters could not raise the score.
    """

    outline: str
    lead: str
    marked: bool
    spaces: int
    counts: Counter


def score_name(name: str) -> float:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in _METADATA_WORDS or "public" in words:
        return 0.0
    if _SECRET_KEY.search("".join(words)):
        return 1.0
    return max(
        _SENSITIVE_WORD_SCORES.get(word, 0.9 * bool(_SENSITIVE_SUFFIX.search(word)))
        for word in words
    )


def extract_features(value: str) -> LiteralFeatures:
    has_placeholder = bool(_PLACEHOLDER_MARKER.search(value))
    return LiteralFeatures(
        _condense_value(value),
        value.lstrip()[:_EDGE_CHARS],
        has_placeholder,
        min(value.count(" "), 2),
        Counter(value),
    )


def concatenated(left: LiteralFeatures, right: LiteralFeatures) -> LiteralFeatures:
    """Merge the features of two strings into the features of their concatenation."""
    right_prefix, counts = right.outline[:_EDGE_CHARS], left.counts
    if _total_entropy_bits(counts) < _FULL_SCORE_ENTROPY_BITS:
        counts = Counter(
            {
                char: min(count, 1 << _FULL_SCORE_ENTROPY_BITS)
                for char, count in (counts + right.counts).items()
            }
        )
    return LiteralFeatures(
        outline=_condense_value(left.outline + right.outline),
        lead=(left.lead + right_prefix)[:_EDGE_CHARS] if left.lead else right.lead,
        marked=left.marked
        or right.marked
        or bool(_PLACEHOLDER_MARKER.search(left.outline[-_EDGE_CHARS:] + right_prefix)),
        spaces=min(left.spaces + right.spaces, 2),
        counts=counts,
    )


def score_literal(features: LiteralFeatures, quoted: bool, name: str = "") -> float:
    """Score a literal by length and entropy. Placeholders, sentences and possible variable names score zero."""
    is_passphrase = _PASSWORD_NAME.search(name) and not _PASSWORD_NAME.search(
        features.outline
    )
    is_sentence = (
        features.spaces > 1
        and not is_passphrase
        and not features.lead.startswith("-----BEGIN")
    )
    if (
        not features.lead
        or is_sentence
        or features.marked
        or _PLACEHOLDER.search(features.outline)
    ):
        return 0.0
    if not quoted and _VARIABLE_OR_WORD.fullmatch(features.outline):
        return 0.0
    return 0.5 * min(len(features.outline) / _MIN_SECRET_CHARS, 1) + 0.5 * min(
        _total_entropy_bits(features.counts) / _FULL_SCORE_ENTROPY_BITS, 1
    )


def _condense_value(value: str) -> str:
    if len(value) <= 2 * _EDGE_CHARS:
        return value
    return "".join(
        [
            value[:_EDGE_CHARS],
            *dict.fromkeys(value[_EDGE_CHARS:-_EDGE_CHARS]),
            value[-_EDGE_CHARS:],
        ]
    )


def _total_entropy_bits(counts: Counter) -> float:
    length = counts.total()
    return sum(count * math.log2(length / count) for count in counts.values())
