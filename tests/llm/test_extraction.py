"""Tests for main text extraction. All pages in this file are synthetic and held out from the model's training set."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import frame
from tests.support.compare import assert_rows, collect_rows
from tillwork.llm import jobs
from tillwork.llm.corpus import read_corpus
from tillwork.llm.extraction.blocks import parse_page
from tillwork.llm.extraction.crf import RandomField
from tillwork.llm.extraction.features import extract_features
from tillwork.llm.extraction.layouts import practice_page
from tillwork.llm.extraction.main_text import extract_main_text, train_extractor

PAGES = "page_id long, url string, html string"
STORY = [
    "The harbour reopens",
    "After eleven months of repairs the old harbour opened again on Monday, and the first ferry left on time.",
    "Not all agree.",
    "Fishing crews say that the new quay is too high for small boats, and have asked the council for a second ramp.",
]
PARTS = {
    "h": STORY[0],
    "a": STORY[1],
    "b": STORY[2],
    "c": STORY[3].replace("the council", '<a href="/council">the council</a>'),
    "links": '<a href="/">Home</a> <a href="/news">News</a> <a href="/sport">Sport and leisure</a>',
    "talk": "I have lived here for thirty years and never seen such a waste of money, whatever they may tell us now.",
    "blurb": "Our paper has served the coast since 1921 and is owned by its readers, who meet once a year.",
}
PAGE_TEMPLATES = [
    """<header><h1>Coast Post</h1><nav>{links}</nav></header><main><article><header><h1>{h}</h1>
    <p class="byline">By A. Writer</p></header><p>{a}<p>{b}<div class="ad-slot"><p>{blurb}</p></div><p>{c}</p>
    <footer>Filed under harbours.</footer></article><section id="comments"><h2>Opinions</h2>
    <article><p>{talk}</p></article></section></main><aside><p>{blurb}</p></aside><footer>&copy; 2024</footer>""",
    """<body class="has-sidebar"><div id="cookieBanner"><p>{blurb}</p></div><div class="top-menu">{links}</div>
    <div class="content-sidebar-wrap"><div class="post"><h1>{h}</h1><div class="entry-content"><p>{a}</p><p>{b}</p>
    <p>{c}</p></div></div><div class="comment-list"><div class="comment-body"><p>{talk}</p></div></div></div>""",
    """<div class="x1">{links}</div><div class="x2"><div class="x3"><h1>{h}</h1><p>{a}</p><p>{b}</p><p>{c}</p></div>
    <div class="x4"><h3>2 comments</h3><div class="x5"><b>Kim</b><p>{talk}</p></div><div class="x5"><b>Sam</b>
    <p>{talk}</p></div></div></div><div class="x6"><p>{blurb}</p>{links}</div>""",
    """<form id="page"><table><tr><td colspan=2>{links}<tr><td>{links}<td><h1>{h}</h1>{a}<br><br>{b}<br> <br>{c}
    <tr><td>Copyright 1999, all rights reserved</table></form>""",
    """<nav>{links}</nav><div role="main"><h1>{h}</h1><div>{a}</div><div>{b}</div><div>{c}</div>
    <form><p>{blurb}</p><button>Send</button></form></div><div role="contentinfo">{blurb}</div>""",
]
MISLEADING_TEMPLATES = [
    '<article class="post author-jane"><h2>{h}</h2><p>{a}</p><p>{b}</p><p>{c}</p></article>',
    '<article><h1>{h}</h1><p>{a}</p><section id="social-policy"><h2>{b}</h2><p>{c}</p></section></article>',
    '<article><h1>{h}</h1><p>{a}</p><section id="search-and-rescue"><p>{b}</p><p>{c}</p></section></article>',
    '<article><h1>{h}</h1><section id="legal-history"><p>{a}</p></section><h2 id="side-effects">{b}</h2>'
    "<p>{c}</p></article>",
    '<h1>{h}</h1><div class="layout sidebar-right"><article><p>{a}</p><p>{b}</p><p>{c}</p></article></div>',
    '<div class="content-sidebar-wrap"><article><h1>{h}</h1><p>{a}</p><p>{b}</p><p>{c}</p></article></div>',
    '<div class="comments-open"><div class="menu-pusher"><h1>{h}</h1><p>{a}</p><p>{b}</p><p>{c}</p></div></div>',
    '<main class="ad-free"><h1>{h}</h1><div class="story-body paywall"><p>{a}</p><p>{b}</p><p>{c}</p></div></main>',
    "<article><a name=top><h1>{h}</h1><p>{a}</p><p>{b}</p><p>{c}</p></article>",
    '<article><h1>{h}</h1><p>{a} <button>Subscribe now</button><p>Not <span class="ad">Buy boats!</span> all agree.'
    "<p>{c}</p></article>",
    "<article><h1>{h}</h1><p>{a}<p>{b}<p>{c}</article><div>We use cookies on these pages. {blurb} {blurb}</div>",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(frame(spark, [], PAGES))


def extract_texts(spark, model, pages):
    rows = [(page_id, None, page) for page_id, page in enumerate(pages)]
    return [
        text
        for _, text in collect_rows(
            extract_main_text(frame(spark, rows, PAGES), model), "page_id", "text"
        )
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p> a\n\t<b>b</b>c&nbsp;&amp;amp; &lt;p&gt; &#233;<br>d </p>",
            ["a bc &amp; <p> é d"],
        ),
        (
            "<p><b>one<br><p>two</b> three<div>four</div>five",
            ["one", "two three", "four", "five"],
        ),
        (
            "<title>t</title><script>x='</p><p>'</script><style>p{}</style><!-- <p>c -->a<svg><text>s</svg>b",
            ["ab"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f</table>g<hr>h",
            [*"abcdefgh"],
        ),
        (
            '<p hidden>a<p title="x>y">b<span style="display: none">c</span><noscript><p>d</p></noscript>e',
            ["be"],
        ),
        ("<![if x]><![odd[ y ]]>a &#" + "9" * 5000 + ";</div></p>", ["a �"]),
        ("<p>cut off <a href='/so", ["cut off"]),
        ("<p>1 < 2 <!-- never closed <p>x", ["1 < 2"]),
    ],
    ids=range(8),
)
def test_parses_page_into_text_blocks(page, blocks):
    assert [block.text for block in parse_page(page).blocks] == blocks


@given(
    st.lists(
        st.sampled_from(
            [*'<>/ &;#!-x"', *"p a li td br h1 svg script article hidden".split()]
        )
    ).map("".join)
)
def test_extracts_features_from_arbitrary_markup(page):
    parsed = parse_page(page)
    assert len(extract_features(parsed)) == len(parsed.blocks)


def test_crf_uses_transitions_to_label_items_without_informative_features():
    sequences = [[(first,), ("plain",), ("plain",)] for first in ("on", "off")] * 10
    crf = RandomField.fit(sequences, [1, 1, 1, 0, 0, 0] * 10, n_labels=2)
    assert crf.decode(
        [[("on",), ("plain",), ("new",)], [], [("off",), ("plain",)]]
    ).tolist() == [1, 1, 1, 0, 0]


def test_extracts_article_from_handwritten_templates(spark, model):
    pages = [
        f"<title>{STORY[0]} | Coast Post</title>{template.format(**PARTS)}"
        for template in PAGE_TEMPLATES
    ]
    assert [text.split("\n") for text in extract_texts(spark, model, pages)] == [
        STORY
    ] * len(PAGE_TEMPLATES)


@pytest.mark.parametrize("n_comments", [0, 1, 2, 500])
def test_extraction_is_robust_to_misleading_markup_and_comment_count(
    spark, model, n_comments
):
    comment = (
        '<div class="comment"><b>Kim</b><div class="content"><p>{talk}</p></div></div>'
    )
    wrapper = f'<nav>{{links}}</nav>ARTICLE<div id="comments">{comment * n_comments}</div><footer>{{blurb}}</footer>'
    pages = [
        wrapper.replace("ARTICLE", template).format(**PARTS)
        for template in MISLEADING_TEMPLATES
    ]
    pages += [f"<title>{STORY[0]} | Coast Post</title>{page}" for page in pages]
    assert [text.split("\n") for text in extract_texts(spark, model, pages)] == [
        STORY
    ] * len(pages)


def test_crf_fit_maximizes_brute_force_regularized_likelihood():
    sequences = [[("a",), ("b",), ("a", "b")], [("b",)], [("a",), ("a",)]]
    labels = [(0, 1, 1), (1,), (0, 1)]
    crf = RandomField.fit(
        sequences, sum(labels, ()), n_labels=2, penalty=1.0, steps=600
    )

    def objective(scores):
        def score_path(items, path):
            emission_scores = (
                scores[3 + crf.features[name], label]
                for item, label in zip(items, path)
                for name in item
            )
            return sum(emission_scores) + sum(
                scores[1 + prev_label, label]
                for prev_label, label in zip((-1, *path), path)
            )

        path_scores = (
            [score_path(items, path) for path in product((0, 1), repeat=len(items))]
            for items in sequences
        )
        return (
            sum(map(score_path, sequences, labels))
            - sum(map(np.logaddexp.reduce, path_scores))
            - (scores**2).sum() / 2
        )

    for step in 1e-5 * np.eye(crf.scores.size).reshape(-1, *crf.scores.shape):
        assert (
            abs(objective(crf.scores + step) - objective(crf.scores - step)) / 2e-5
            < 0.01
        )


def test_accuracy_on_held_out_synthetic_pages(spark, model):
    pages, expected_texts = zip(*map(practice_page, range(10_000, 10_300)))
    actual, expected = (
        {
            (page_id, line)
            for page_id, text in enumerate(texts)
            for line in text.split("\n")
        }
        for texts in (extract_texts(spark, model, pages), expected_texts)
    )
    assert len(actual & expected) / len(actual | expected) > 0.97


def test_job_extracts_each_article_exactly(spark, sample_dir):
    def extract_article(page):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    pages = collect_rows(read_corpus(spark, sample_dir, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_rows(jobs.extract_pages(spark, sample_dir), expected)


def test_trains_on_provided_labels(spark):
    rows = [
        (i, None, f"<p>Body {i} of the page.</p><aside>Note {i}</aside>", f"Note {i}")
        for i in range(40)
    ]
    pages_df = frame(spark, rows, f"{PAGES}, wanted string", clashing=True)
    model = train_extractor(pages_df, "wanted", max_pages=10, practice_pages=0)
    assert extract_texts(spark, model, [row[2] for row in rows]) == [
        row[3] for row in rows
    ]


def test_handles_edge_case_rows(spark, model):
    paragraphs = [f"{STORY[1]} {i}." for i in range(12_000)]
    nested_html = "<div>" * 5000 + f"<article><p>{STORY[1]}"
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", nested_html),
        (2, "u", nested_html),
        (3, None, "<article><p>" + "<p>".join(paragraphs)),
    ]
    texts = ["", "", STORY[1], STORY[1], "\n".join(paragraphs)]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    assert_rows(
        extract_main_text(frame(spark, rows, PAGES, clashing=True), model), expected
    )


def test_empty_table(spark, model):
    assert extract_texts(spark, model, []) == []
