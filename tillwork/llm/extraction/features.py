"""Extract model features for each block from its ancestors' tags and names, its text, and its position in the page."""

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

from tillwork.llm.extraction.ancestry import (
    OPENING_CHARS,
    Ancestry,
    compute_ancestries,
    prose_score,
)
from tillwork.llm.extraction.blocks import Element, Page

# Boilerplate phrases by category. Opening cues match at the start of a block; inner cues match anywhere in it.
_OPENING_CUES = re.compile(
    r"""(?P<talk>(?:\d+\ |reader\ )?(?:comments?|responses|replies|kommentare|commentaires|comentarios)\b
        |reply\b|leave\ a\ )
    | (?P<lure>(?:advertisement|sponsored|related|share|subscribe|sign\ up|read\ more|you\ may\ also|follow\ us)\b)""",
    re.VERBOSE,
)
_INNER_CUES = {
    **dict.fromkeys(["©", "all rights reserved", "privacy policy", "cookies"], "legal"),
    **dict.fromkeys(["says:", "said:", "wrote:", " ago ", " ago.", " ago,"], "talk"),
}
_TRANSPARENT_TAGS = ("ul", "ol", "blockquote")


def extract_features(page: Page) -> list[tuple[str, ...]]:
    """Return the feature names for each block. Most are crossed with the zone, as they matter most without semantic markup."""
    ancestries = compute_ancestries(page)
    zones = [ancestry.zone for ancestry in ancestries]
    markup_type = (
        "article"
        if any("article" in ancestry.tags for ancestry in ancestries)
        else str("content" in zones)
    )
    block_features = []
    for block, ancestry, zone, position_features in zip(
        page.blocks, ancestries, zones, _position_features(page, ancestries)
    ):
        n_words = block.text.count(" ") + 1
        cue = _detect_cue(block.text)
        base_features = (
            f"tag={block.element.tag}",
            f"links={bisect((0.01, 0.4, 0.75), block.link_share)}",
            f"cue={cue and (cue, bisect((8, 32, 64), n_words))}",
            f"doubt={ancestry.doubt}",
        )
        zone_features = (
            f"page={markup_type},{'article' in ancestry.tags}",
            f"words={bisect((2, 4, 8, 16, 32), n_words)}",
            f"sentence={block.text[-1] in '.!?'}",
        )
        block_features.append(
            (
                *base_features,
                *(
                    f"{zone}: {feature}"
                    for feature in base_features + zone_features + position_features
                ),
                *(f"in={tag}" for tag in sorted(ancestry.tags)),
                *(f"hint={hint}" for hint in sorted(ancestry.hints)),
                f"nearest={ancestry.nearest}",
                f"inset={block.inner.inset is not None}",
            )
        )
    return block_features


def _detect_cue(text: str) -> str | None:
    lowered = f"{text.lower()} "
    prefix_match = _OPENING_CUES.match(lowered)
    return (
        prefix_match.lastgroup
        if prefix_match
        else next(
            (cue for phrase, cue in _INNER_CUES.items() if phrase in lowered), None
        )
    )


def _position_features(
    page: Page, ancestries: list[Ancestry]
) -> Iterator[tuple[str, ...]]:
    """Yield each block's position relative to the headline, the lead paragraph and the container with the most prose."""
    blocks = page.blocks
    zones = [ancestry.zone for ancestry in ancestries]
    prose_scores = [
        prose_score(block) if zone in ("content", "unmarked") else 0
        for block, zone in zip(blocks, zones)
    ]
    containers = [_find_container(block.element) for block in blocks]
    prose_by_container = Counter()
    prose_by_markup = Counter()
    links_by_container = Counter()
    for block, container, score in zip(blocks, containers, prose_scores):
        prose_by_container[container] += score
        prose_by_markup[block.element.tag, block.element.names] += score
        links_by_container[container] += block.link_share > 0.5
    top_container, top_markup = (
        max(totals, key=totals.get, default=None)
        for totals in (prose_by_container, prose_by_markup)
    )
    # Comments and teasers are repeated structures: siblings with the same block count and leading tag.
    signatures = {
        el: (*_element_signature(el), el.end - el.first, blocks[el.first].inner.tag)
        for el in prose_by_container
    }
    signature_counts = Counter(signatures.values())
    headline_idx, article = _locate_article(page, zones, prose_scores)
    lead_candidates = (
        containers[index]
        for index in range(headline_idx + 1, len(blocks))
        if prose_scores[index] > OPENING_CHARS
    )
    lead_container = next(lead_candidates, top_container) if article else top_container

    for index, (block, container) in enumerate(zip(blocks, containers)):
        to_top, to_article, to_lead = (
            _relative_position(index, container, el)
            for el in (top_container, article, lead_container)
        )
        is_wrapped = container not in (block.element, block.element.parent)
        yield (
            f"headline={article and (index > headline_idx) - (index < headline_idx)}",
            f"story={to_article}",
            f"doubted={ancestries[index].doubt},{to_article}",
            f"richest={to_top},{to_article}",
            f"opening={to_lead},{to_article}",
            f"wrapped={is_wrapped},{block.element.tag}",
            f"usual={(block.element.tag, block.element.names) == top_markup},{container is top_container}",
            f"prose={bisect((0.1, 0.3, 0.6), prose_by_container[container] / (prose_by_container[top_container] + 1))}",
            f"alike={min(signature_counts[signatures[container]], 3)}",
            f"begins={blocks[container.first].inner.tag},{container is lead_container}",
            f"container={container.tag if container is not lead_container else None}",
            f"peers={links_by_container[container] > 0},{blocks[container.first].text.count(' ') < 3}",
            f"continues={index > 0 and container is containers[index - 1]}",
        )


def _element_signature(element: Element) -> tuple:
    """Return a key shared by siblings with the same tag and names."""
    return element.parent, element.tag, element.names


def _relative_position(
    block_idx: int, container: Element, reference: Element | None
) -> str:
    """Classify the position of the block at ``block_idx``, in ``container``, relative to ``reference``."""
    if reference is None:
        return "none"
    if container is reference:
        return "child"
    if reference.first <= block_idx < reference.end:
        return "inside"
    return (
        "twin"
        if _element_signature(container) == _element_signature(reference)
        else "outside"
    )


def _find_container(element: Element) -> Element:
    """Return the element that groups a block with its siblings, skipping lists, blockquotes and single-block wrappers."""
    while element.parent and (
        element.end - element.first - element.insets <= 1
        or element.tag in _TRANSPARENT_TAGS
    ):
        element = element.parent
    return element


def _locate_article(
    page: Page, zones: list[str], prose_scores: list[float]
) -> tuple[int, Element | None]:
    """Return the headline's block index and its innermost ancestor that contains the start of the article body."""

    def score_heading(index: int) -> tuple[bool, bool, bool]:
        block = page.blocks[index]
        return (
            zones[index] != "furniture",
            block.text in page.title,
            block.element.tag == "h1",
        )

    heading_indices = (
        index
        for index, block in enumerate(page.blocks)
        if block.element.tag in ("h1", "h2")
    )
    headline_idx = max(heading_indices, key=score_heading, default=None)
    if headline_idx is None or not any(score_heading(headline_idx)[1:]):
        return 0, None
    cumulative_prose = [
        0,
        *accumulate(
            score * (index != headline_idx) for index, score in enumerate(prose_scores)
        ),
    ]
    article = page.blocks[headline_idx].element
    threshold = min(cumulative_prose[-1] / 10, OPENING_CHARS)
    while (
        article.parent
        and cumulative_prose[article.end] - cumulative_prose[article.first] <= threshold
    ):
        article = article.parent
    return headline_idx, article
