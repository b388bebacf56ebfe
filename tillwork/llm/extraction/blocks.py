"""Parse a page into leaf blocks: runs of visible text between block-level element boundaries.

An inline control or ad within a run is an *inset*. It is emitted as a separate block after the surrounding text.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

from tillwork.llm.extraction.names import parse_name_hints

# Element categories from the HTML standard.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_TAGS = frozenset(["button", "label"])
_NON_RENDERED_TAGS = frozenset(
    """audio canvas datalist iframe noframes noscript object script select style svg template textarea title
    video""".split()
)

# Elements with optional end tags: start tag -> (open tags it implicitly closes, tags that limit its scope).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Python's HTMLParser fails on these two constructs.
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")
_MARKED_SECTION = "<!["


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element containing the blocks in ``[first, end)``. ``names`` joins attributes such as class, id and role.

    ``insets`` counts the inset blocks directly inside it. ``inset`` is the enclosing inset (possibly itself), if any.
    """

    tag: str
    names: str
    parent: "Element | None"
    first: int
    end: int = 0
    hidden: bool = False
    block_depth: int = 0
    inset: "Element | None" = None
    insets: int = 0
    is_link: bool = False

    def holds(self, block_idx: int) -> bool:
        return self.first <= block_idx < self.end


class Block(NamedTuple):
    """A text block. ``element`` is its block-level element, and ``inner`` the innermost element containing all its text."""

    text: str
    link_share: float
    element: Element
    inner: Element


class Page(NamedTuple):
    title: str
    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Parse HTML, tolerating malformed input. Decodes character references and collapses whitespace in each block."""
    parser = _BlockParser()
    parser.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", html).replace(_MARKED_SECTION, "<!"))
    return parser.finish()


@dataclass(slots=True)
class _TextRun:
    """The buffered text of the current block and the elements that contributed to it."""

    pieces: list[str] = field(default_factory=list)
    holders: set[Element] = field(default_factory=set)
    chars: int = 0
    link_chars: int = 0


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._open = [Element("html", "", None, 0)]
        self._elements = [*self._open]
        self._blocks = []
        self._title = []
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._runs: dict[Element | None, _TextRun] = {None: _TextRun()}
        self._after_break = False

    def finish(self) -> Page:
        # close() would emit a truncated tag or comment as text.
        if not _MARKUP_START.match(self.rawdata):
            self.close()
        self._end_block()
        for element in self._open:
            element.end = len(self._blocks)
        return Page(
            " ".join("".join(self._title).split()), self._blocks, self._elements
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._break_line()
        elif tag == "a":
            self.handle_endtag(tag)
        elif tag in _BLOCK_TAGS:
            self._end_implied(tag)
        if tag in _VOID_TAGS or tag == "head":
            return
        parent = self._open[-1]
        depth = len(self._open)
        attr_map = dict(attrs)
        names = (
            " ".join(
                attr_map[name] for name in _NAMING_ATTRIBUTES if attr_map.get(name)
            )
            if attr_map
            else ""
        )
        hidden = (
            parent.hidden
            or tag in _NON_RENDERED_TAGS
            or "hidden" in attr_map
            or _HIDDEN_STYLE.search(attr_map.get("style") or "")
        )
        block_depth = (
            depth if tag in _BLOCK_TAGS and not parent.hidden else parent.block_depth
        )
        element = Element(
            tag,
            names,
            parent,
            len(self._blocks),
            hidden=bool(hidden),
            block_depth=block_depth,
        )
        is_inset = tag in _CONTROL_TAGS or (
            tag not in _BLOCK_TAGS
            and names
            and "advert" in parse_name_hints(names).plain
        )
        element.inset = parent.inset or (element if is_inset else None)
        element.is_link = parent.is_link or (tag == "a" and "href" in attr_map)
        self._depths[tag].append(depth)
        self._open.append(element)
        self._elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        depths = self._depths[tag]
        # An unmatched inline end tag must not close the enclosing block.
        if depths and (tag in _BLOCK_TAGS or depths[-1] > self._open[-1].block_depth):
            self._close_to(depths[-1])

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.hidden:
            if element.tag == "title" and not element.parent.hidden:
                self._title.append(data)
            return
        run = self._runs.get(element.inset) or self._runs.setdefault(
            element.inset, _TextRun()
        )
        run.pieces.append(data)
        if n_chars := len(data.strip()):
            run.chars += n_chars
            run.link_chars += n_chars if element.is_link else 0
            run.holders.add(element)
            self._after_break = False

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace, and end the block after two consecutive ones."""
        if self._after_break:
            self._end_block()
        self.handle_data(" ")
        self._after_break = True

    def _end_implied(self, tag: str) -> None:
        def get_innermost_depth(tags: tuple[str, ...]) -> int:
            return max(
                (self._depths[name][-1] for name in tags if self._depths[name]),
                default=0,
            )

        block_depth = self._open[-1].block_depth
        if self._open[-1].hidden and not self._open[block_depth].hidden:
            return
        self._end_block()
        if self._open[block_depth].tag == "p":
            self._close_to(block_depth)
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(get_innermost_depth, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close_to(close_depth)

    def _close_to(self, depth: int) -> None:
        if depth <= self._open[-1].block_depth:
            self._end_block()
        while len(self._open) > depth:
            element = self._open.pop()
            element.end = len(self._blocks)
            self._depths[element.tag].pop()

    def _end_block(self) -> None:
        element = self._open[self._open[-1].block_depth]
        non_empty_runs = [
            (inset, run) for inset, run in self._runs.items() if run.chars
        ]
        for inset, run in non_empty_runs:
            inner = run.holders.pop() if len(run.holders) == 1 else inset or element
            text = " ".join("".join(run.pieces).split())
            self._blocks.append(Block(text, run.link_chars / run.chars, element, inner))
            element.insets += inset is not None
        if non_empty_runs or len(self._runs) > 1:
            self._runs, self._after_break = {None: _TextRun()}, False
