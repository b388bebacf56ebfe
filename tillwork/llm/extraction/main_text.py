"""Train a CRF on labelled pages and use it to extract the main text of web pages."""

from collections.abc import Iterator
from difflib import SequenceMatcher
from enum import IntEnum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, octet_length, pmod, xxhash64

from tillwork.llm.batches import rebatch_by_size
from tillwork.llm.extraction.blocks import Page, parse_page
from tillwork.llm.extraction.crf import RandomField
from tillwork.llm.extraction.features import compute_ancestries, extract_features
from tillwork.llm.extraction.layouts import practice_page
from tillwork.llm.text import or_empty

_MAX_PARSED_BYTES = 1 << 20
_MARGIN = 3.0


class Label(IntEnum):
    """Block labels. Three boilerplate labels let the CRF learn that a page has one, possibly interrupted, article."""

    BEFORE = 0
    MAIN = 1
    BETWEEN = 2
    AFTER = 3


def train_extractor(
    pages: DataFrame,
    label_column: str | None = None,
    max_pages: int = 200,
    max_page_bytes: int = 200_000,
    practice_pages: int = 1600,
) -> RandomField:
    """Fit the model on a sample of ``pages`` plus ``practice_pages`` synthetic pages.

    ``label_column`` holds a page's main text, one block per line. Without it, a page is used only if its
    markup identifies the article unambiguously. The sample has at most ``max_pages`` pages of at most
    ``max_page_bytes`` each, and does not depend on how ``pages`` is partitioned.
    """
    label = col(label_column) if label_column else lit(None).cast("string")
    candidates = pages.where(label.isNotNull()) if label_column else pages
    sample_key = pmod(xxhash64("page_id", "html"), lit(1 << 62)) / (1 << 62)
    keyed = candidates.select(sample_key.alias("draw"), "html", label.alias("text"))
    prefilter = (col("draw") * candidates.count() < 2 * max_pages) & (
        octet_length("html") <= max_page_bytes
    )
    sample = (
        keyed.where(prefilter)
        .orderBy("draw")
        .limit(max_pages)
        .select("html", "text")
        .collect()
    )

    features, labels = [], []
    for html, text in [*sample, *map(practice_page, range(practice_pages))]:
        page = parse_page(html)
        main_indices = (
            _find_article_blocks(page)
            if text is None
            else _find_matching_blocks(page, text)
        )
        if main_indices is not None:
            features.append(extract_features(page))
            labels += _label_blocks(main_indices, len(page.blocks))
    if not labels:
        raise ValueError("there are no labelled pages to learn from")
    is_main = np.array(Label) == Label.MAIN
    return RandomField.fit(
        features, labels, len(Label), margins=_MARGIN * (is_main[:, None] != is_main)
    )


def extract_main_text(pages: DataFrame, model: RandomField) -> DataFrame:
    """Return ``(page_id, url, text, n_chars)`` for each row of ``(page_id, url, html)``.

    ``text`` contains the blocks that the model labels as main text, in page order, one per line. It is empty
    if there are none, as for null or empty HTML. Every page is processed independently and in full, even if it
    is very long, truncated, duplicated or has null keys. Ties between equally likely label sequences are broken
    in favour of the lower labels. Empty input returns no rows. Other columns are ignored.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "html", _MAX_PARSED_BYTES):
            parsed = [parse_page(html) for html in batch["html"].to_pylist()]
            is_main = iter(
                (
                    model.decode([extract_features(page) for page in parsed])
                    == Label.MAIN
                ).tolist()
            )
            texts = [
                "\n".join(block.text for block in page.blocks if next(is_main))
                for page in parsed
            ]
            yield batch.drop_columns("html").append_column("text", pa.array(texts))

    inputs = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        or_empty("html").alias("html"),
    )
    extracted = inputs.mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def _find_matching_blocks(page: Page, text: str) -> set[int]:
    """Return the indices of the blocks that match the lines of ``text``."""
    lines = [" ".join(line.split()) for line in text.split("\n")]
    matcher = SequenceMatcher(None, [block.text for block in page.blocks], lines)
    return {
        start + offset
        for start, _, size in matcher.get_matching_blocks()
        for offset in range(size)
    }


def _find_article_blocks(page: Page) -> set[int] | None:
    """Return the indices of the ``article`` blocks, or ``None`` unless they are plain text under a single parent."""
    blocks = {
        index: block
        for index, (block, ancestry) in enumerate(
            zip(page.blocks, compute_ancestries(page))
        )
        if "article" in ancestry.tags and ancestry.zone != "furniture"
    }
    is_plain = all(
        block.link_share < 0.4 and block.element.tag != "div"
        for block in blocks.values()
    )
    return (
        set(blocks)
        if is_plain and len({block.element.parent for block in blocks.values()}) == 1
        else None
    )


def _label_blocks(main_indices: set[int], n_blocks: int) -> list[Label]:
    start = min(main_indices, default=n_blocks)
    end = max(main_indices, default=n_blocks - 1) + 1
    span_labels = [
        Label.MAIN if index in main_indices else Label.BETWEEN
        for index in range(start, end)
    ]
    return [Label.BEFORE] * start + span_labels + [Label.AFTER] * (n_blocks - end)
