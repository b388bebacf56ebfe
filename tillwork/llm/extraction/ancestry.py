"""Derive a block's context from the tags and names (class, id, role) of its ancestors.

Names can be misleading: a wrapper may be named after an adjacent sidebar, an article after its author, or a section
after its topic. A name is therefore treated as ambiguous when the page structure contradicts it. The block then keeps
the zone of its other ancestors, and the type of ambiguity (``doubt``) becomes a feature whose weight the model learns.
Text volume alone never overrides a name.
"""

from typing import NamedTuple

from tillwork.llm.extraction.blocks import Block, Element, Page
from tillwork.llm.extraction.names import HINTS, NameHints, split_name, parse_name_hints

# Prose threshold for an opening paragraph, chosen to be longer than a byline.
OPENING_CHARS = 60

_HINT_BY_TAG = {
    **{
        "article": "content",
        "main": "content",
        "nav": "menu",
        "menu": "menu",
        "aside": "sidebar",
    },
    **{
        "header": "header",
        "footer": "footer",
        "address": "footer",
        "dialog": "notice",
        "time": "meta",
    },
    **{"form": "form", "search": "form", "button": "form", "label": "form"},
}
_INFORMATIVE_TAGS = frozenset(
    [*_HINT_BY_TAG, "section", "ul", "ol", "table", "blockquote", "figure", "small"]
)
_BOILERPLATE_TAGS = frozenset(["nav", "menu", "aside", "footer", "dialog", "button"])
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_CONTENT_HINTS = frozenset(["content"])


class Ancestry(NamedTuple):
    """The informative tags and hints of an element and its ancestors, plus the innermost hint and ambiguity type."""

    tags: frozenset[str] = frozenset()
    hints: frozenset[str] = frozenset()
    nearest: str = "none"
    doubt: str = "none"

    @property
    def zone(self) -> str:
        if self.hints <= _CONTENT_HINTS:
            return "content" if self.hints else "unmarked"
        return "content header" if self.hints == {"content", "header"} else "furniture"


def prose_score(block: Block) -> float:
    """Score a block by its number of non-link characters, with a bonus for ``<p>`` elements."""
    return (len(block.text) + OPENING_CHARS * (block.element.tag == "p")) * (
        1 - block.link_share
    )


def compute_ancestries(page: Page) -> list[Ancestry]:
    """Return the :class:`Ancestry` of each block."""
    name_hints = {
        names: parse_name_hints(names)
        for names in {element.names for element in page.elements}
    }
    element_hints = {
        element: _element_hints(element, name_hints[element.names].hints)
        for element in page.elements
    }
    headline_idx = _find_headline_index(page, element_hints)
    ambiguities = {
        element: _classify_name_ambiguity(page, element)
        for element, hints in element_hints.items()
        if hints - _CONTENT_HINTS
        and name_hints[element.names].plain <= _CONTENT_HINTS
        and _resembles_body_text(page, element, headline_idx)
    }
    element_hints |= {
        element: element_hints[element] & _CONTENT_HINTS for element in ambiguities
    }
    lead_idx = _find_lead_index(page, element_hints, name_hints, headline_idx)
    ancestries: dict[Element | None, Ancestry] = {None: Ancestry()}
    for element in page.elements:
        ancestries[element] = inherited = ancestries[element.parent]
        hints, ambiguity = element_hints[element], ambiguities.get(
            element, inherited.doubt
        )
        if (
            not hints
            and ambiguity == inherited.doubt
            and element.tag not in _INFORMATIVE_TAGS
        ):
            continue
        if element.tag == "article" and "article" in inherited.tags:
            hints |= {"comments"}
        if hints - _CONTENT_HINTS and element.holds(lead_idx):
            hints, ambiguity = hints & _CONTENT_HINTS, "around the lead"
        nearest = next((hint for hint in HINTS if hint in hints), inherited.nearest)
        tags = inherited.tags | (_INFORMATIVE_TAGS & {element.tag})
        ancestries[element] = Ancestry(
            tags, inherited.hints | hints, nearest, ambiguity
        )
    return [ancestries[block.inner] for block in page.blocks]


def _element_hints(element: Element, name_hints: frozenset[str]) -> frozenset[str]:
    if element.tag in ("html", "body"):
        return frozenset()
    return (
        name_hints | {_HINT_BY_TAG[element.tag]}
        if element.tag in _HINT_BY_TAG
        else name_hints
    )


def _find_lead_index(
    page: Page,
    element_hints: dict[Element, frozenset[str]],
    name_hints: dict[str, NameHints],
    headline_idx: int,
) -> int:
    """Return the index of the first prose block after the headline whose nearest hinted ancestor is eligible, or -1.

    An ancestor is eligible if it also contains the headline or is marked as content. Without a headline, only a tag
    can override an ineligible name on an outer ancestor.
    """
    is_eligible: dict[Element | None, bool | None] = {None: True}
    for element in page.elements:
        parent_eligible = is_eligible[element.parent]
        hints = element_hints[element]
        if parent_eligible is None or element.tag in _BOILERPLATE_TAGS:
            is_eligible[element] = None
        elif not hints:
            is_eligible[element] = parent_eligible
        elif element.holds(headline_idx):
            is_eligible[element] = element.tag != "header" and hints != {"header"}
        elif hints & {"comments", "related"}:
            # Exclude the whole subtree, since comments and teasers are often marked up as articles themselves.
            is_eligible[element] = None
        else:
            has_content_name = name_hints[element.names].is_content and (
                parent_eligible or headline_idx >= 0
            )
            is_eligible[element] = has_content_name or element.tag in (
                "article",
                "main",
            )
    candidates = enumerate(page.blocks[headline_idx + 1 :], headline_idx + 1)
    return next(
        (
            index
            for index, block in candidates
            if is_eligible[block.inner] and prose_score(block) > OPENING_CHARS
        ),
        -1,
    )


def _find_headline_index(
    page: Page, element_hints: dict[Element, frozenset[str]]
) -> int:
    """Return the block index of the most likely article headline, or -1 if no heading qualifies."""
    outside_boilerplate: dict[Element | None, bool] = {None: True}
    for element in page.elements:
        hints = element_hints[element]
        outside_boilerplate[element] = (
            "content" in hints if hints else outside_boilerplate[element.parent]
        )

    def score_heading(index: int) -> tuple[bool, ...]:
        block = page.blocks[index]
        is_h1 = block.element.tag == "h1"
        return (
            page.title.startswith(block.text),
            is_h1 and outside_boilerplate[block.inner],
            is_h1 and block.link_share < 1,
        )

    heading_indices = (
        index
        for index, block in enumerate(page.blocks)
        if block.element.tag in ("h1", "h2")
    )
    return max(
        (index for index in heading_indices if any(score_heading(index))),
        key=score_heading,
        default=-1,
    )


def _resembles_body_text(page: Page, element: Element, headline_idx: int) -> bool:
    """Return whether an element follows the headline and is structured like a section or paragraph of body text."""
    if not headline_idx < element.first < element.end or element.tag in _HINT_BY_TAG:
        return False
    return (
        element.tag in ("section", "p")
        or page.blocks[element.first].element.tag in _HEADINGS
    )


def _classify_name_ambiguity(page: Page, element: Element) -> str:
    """Classify a name that may describe the element's topic, such as an anchor that repeats its heading."""
    is_anchor = set(split_name(element.names)).issuperset(
        split_name(page.blocks[element.first].text) or [""]
    )
    return (
        "anchor"
        if is_anchor
        else f"subject of {'heading' if element.tag in _HEADINGS else element.tag}"
    )
