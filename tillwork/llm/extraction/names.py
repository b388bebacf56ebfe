"""Infer an element's page region from its class names, id and role attributes."""

import re
from typing import NamedTuple

# Keywords commonly used in these attributes, grouped by the page region they suggest.
HINTS = {
    "comments": "comment comments reply replies respond responses discussion thread reactions feedback reviews",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "notice": "cookie cookies consent gdpr notice alert modal popup overlay dialog disclaimer paywall",
    "form": "form newsletter subscribe subscription signup login search cta",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toc topbar toolbar skip",
    "related": "related recommended recommendations popular trending teaser teasers",
    "meta": "share sharing social byline author bio meta date tags",
    "sidebar": "sidebar side aside widget widgets rail complementary",
    "footer": "footer foot contentinfo copyright legal colophon",
    "header": "header masthead banner logo brand",
    "content": "article content main post entry story prose body text",
}
# Words that describe only the shape or position of a region.
LAYOUT_WORDS = """area bar block bottom box button buttons card col column container icons inline inner item items label
    layout left link links list outer page panel posts primary right row secondary section site slot top unit wrap
    wrapper""".split()

_HINT_BY_WORD = {
    word: hint for hint, keywords in HINTS.items() for word in keywords.split()
}
_KNOWN_WORDS = frozenset([*_HINT_BY_WORD, *LAYOUT_WORDS])
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Keywords that are unambiguous even as a substring of a longer word.
_SUBSTRING_HINTS = re.compile(
    r"comment(?!ary)|sidebar|footer|advert|cookie|newsletter|breadcrumb|menu|content|article"
)
# Modifier names describe an element's state or topic, not its region.
_MODIFIER = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")


class NameHints(NamedTuple):
    """Region hints parsed from an element's names.

    ``hints`` holds all matches. ``plain`` holds those from names made up only of known words, such as
    ``social-links`` but not ``social-policy``. A comments hint is always plain, since comment sections can be
    arbitrarily long and look just like an article. ``is_content`` is true if any name suggests only content.
    """

    hints: frozenset[str]
    plain: frozenset[str]
    is_content: bool


def parse_name_hints(names: str) -> NameHints:
    hints, plain, is_content = set(), set(), False
    for name in _MODIFIER.sub("", names).split():
        words = split_name(name)
        matched = {
            _HINT_BY_WORD[word]
            for word in words + _SUBSTRING_HINTS.findall(name)
            if word in _HINT_BY_WORD
        }
        hints |= matched
        plain |= matched if _KNOWN_WORDS.issuperset(words) else matched & {"comments"}
        is_content |= matched == {"content"}
    return NameHints(frozenset(hints), frozenset(plain), is_content)


def split_name(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(name)]
