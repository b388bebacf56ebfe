"""Synthetic labelled pages in many common layouts, filled with random words.

They bootstrap the model without hand-labelled data. A page marks its regions with semantic tags, with
descriptive class names, or not at all, and may lack English boilerplate phrases. Some names and phrases are
misleading, and comments may be longer than the article. The model thus learns to use each kind of feature
without overfitting to any.
"""

from collections.abc import Callable
from random import Random
from typing import TypeVar

from tillwork.llm.extraction.names import HINTS, LAYOUT_WORDS

Option = TypeVar("Option")

_SYLLABLES = "ka lo mi ren tu sa vel or an de pri gu".split()
_WORDS = [head + tail for head in _SYLLABLES for tail in _SYLLABLES]
_ANONYMOUS_COMMENT_TEMPLATES = (
    "<div><p>{} {}</p></div>",
    "<p>{} {}</p>",
    "<li>{} {}</li>",
)
_SEMANTIC_TAGS = {
    **{"content": "article", "menu": "nav", "header": "header", "footer": "footer"},
    **{"sidebar": "aside", "related": "aside", "form": "form"},
}


def practice_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text."""
    generator = _SyntheticPageGenerator(seed)
    return generator.page(), "\n".join(generator.main_text)


class _SyntheticPageGenerator:
    def __init__(self, seed: int) -> None:
        self._random = Random(seed)
        self._markup = self._pick("semantic", "named", "bare", "bare")
        self._is_english = self._chance(0.4)
        self.main_text: list[str] = []

    def page(self) -> str:
        column = self._article() + self._some(
            0.2, self._share, self._advert, self._related, self._form, self._aside
        )
        column += self._some(0.5, self._comments)
        if self._chance(0.5):
            column = self._pick(
                f"<main>{column}</main>",
                f"<div>{column}</div>",
                self._named("content", column),
            )
        if self._chance(0.15):
            class_name = self._misleading([*LAYOUT_WORDS, "content"])
            column = f'<div class="{class_name}">{column}</div>'
        columns = [column, self._some(0.6, self._sidebar)]
        self._random.shuffle(columns)
        layout = self._pick(
            "{}{}",
            "{}{}",
            "<div>{}{}</div>",
            "<table><tr><td>{}</td><td>{}</td></tr></table>",
        )
        top = self._some(0.7, self._header, self._menu) + self._some(
            0.3, self._notice, self._advert, self._aside
        )
        bottom = self._some(0.25, self._aside, self._notice) + self._some(
            0.8, self._footer
        )
        return f"<html><head><title>{self.main_text[0]}</title></head><body>{top}{layout.format(*columns)}{bottom}"

    def _article(self) -> str:
        header = (
            self._main(self._pick("h1", "h1", "h1", "h2"), self._line(2, 10))
            if self._chance(0.8)
            else ""
        )
        header += self._some(0.3, self._byline) + self._some(
            0.1, lambda: self._main("p", self._line(8, 30))
        )
        if self._chance(0.2):
            header = self._part("header", header)
        template = self._pick(
            "{}",
            "{}",
            "{}",
            "<section>{}</section>",
            "<div>{}</div>",
            '<div class="c">{}</div>',
        )
        text_tag = self._pick("p", "p", "p", "p", "p", "div", "br")
        sections = [
            (
                self._titled_section(text_tag)
                if self._chance(0.1)
                else template.format(self._passages(text_tag))
            )
            + self._some(0.08, self._advert, self._related, self._form, self._share)
            for _ in range(self._random.randint(1, 3))
        ]
        html = header + self._pick("{}", "{}", "<div>{}</div>").format(
            "".join(sections)
        )
        html += self._some(0.06, lambda: self._part("footer", self._remark(2, 25, "©")))
        if self._chance(0.15):
            return self._pick(html, f"<main>{html}</main>")
        return self._part(
            "content",
            html + self._some(0.03 if self._markup == "bare" else 0.2, self._comments),
        )

    def _titled_section(self, text_tag: str) -> str:
        """Generate a main-text section whose id names its topic but resembles a boilerplate name."""
        section_id = self._misleading(_WORDS, "comments")
        tag, title = self._pick(
            ("section", section_id),
            ("section", self._words(1, 4)),
            ("div", section_id),
            ("h2", section_id),
        )
        has_heading = tag != "section" or self._chance(0.7)
        heading = (
            self._main("h2", title.replace("-", " ").capitalize())
            if has_heading
            else ""
        )
        if tag == "h2":
            return heading.replace("<h2>", f'<h2 id="{section_id}">') + self._passages(
                text_tag
            )
        return f'<{tag} id="{section_id}">{heading}{self._passages(text_tag)}</{tag}>'

    def _passages(self, text_tag: str) -> str:
        return "".join(
            self._passage(text_tag) for _ in range(self._random.randint(1, 5))
        )

    def _passage(self, text_tag: str) -> str:
        if self._chance(0.8):
            prefix = self._some(
                0.15,
                lambda: f"{self._words(5, 40)} {self._phrase('cookies', 'said:', 'long ago')} ",
            )
            return self._main(text_tag, prefix + self._line(1, self._pick(8, 40, 90)))
        tag = self._pick(
            "h2",
            "h2",
            "h3",
            "h4",
            "blockquote",
            "pre",
            "li",
            "li",
            "td",
            "dd",
            "figcaption",
        )
        parent_tag = {
            "li": self._pick("ul", "ol"),
            "td": "table",
            "dd": "dl",
            "figcaption": "figure",
        }.get(tag)
        if parent_tag is None:
            return self._main(tag, self._line(2, 8 if tag.startswith("h") else 40))
        items = "".join(
            self._main(tag, self._line(1, 25))
            for _ in range(self._random.randint(1, 4))
        )
        return f"<{parent_tag}>{items}</{parent_tag}>"

    def _main(self, tag: str, text: str) -> str:
        self.main_text.append(text)
        first_word, _, rest = text.partition(" ")
        inner_html = (
            f"<a href=/>{first_word}</a> {rest}" if rest and self._chance(0.2) else text
        )
        inner_html += self._some(0.03, self._inset)
        return (
            f"{inner_html}<br><br>" if tag == "br" else f"<{tag}>{inner_html}</{tag}>"
        )

    def _inset(self) -> str:
        class_name = self._pick(*HINTS["advert"].split())
        return self._pick(
            "<button>{}</button>", f'<span class="{class_name}">{{}}</span>'
        ).format(self._line(1, 12))

    def _comments(self) -> str:
        template = self._pick(
            f"<div><b>{{}} {self._phrase('says:', 'wrote:')}</b><p>{{}}</p></div>",
            f"<div><div><a href=/>{{}}</a></div><p>{{}}</p><a href=/>{self._phrase('Reply')}</a></div>",
            f"<li><div>{{}} {self._phrase('2 days ago')}</div><div>{{}}</div></li>",
            "<div><span>{}</span><p>{}</p></div>",
            "<article><h4>{}</h4><p>{}</p></article>",
            *_ANONYMOUS_COMMENT_TEMPLATES,
        )
        n_comments = self._random.randint(
            1, 5 if template in _ANONYMOUS_COMMENT_TEMPLATES else self._pick(5, 30)
        )
        comments = (
            template.format(self._words(1, 2), self._line(3, 90))
            for _ in range(n_comments)
        )
        return self._part(
            "comments", self._heading("Comments", "3 responses") + "".join(comments)
        )

    def _sidebar(self) -> str:
        about = self._some(0.5, lambda: self._heading("About") + self._remark(8, 70))
        return self._part(
            "sidebar",
            about
            + self._some(0.7, self._links)
            + self._some(0.2, self._advert, self._form),
        )

    def _aside(self) -> str:
        return self._part(
            self._pick("advert", "notice", "sidebar", "footer"), self._remark(4, 30)
        )

    def _header(self) -> str:
        template = self._pick(
            "<h1><a href=/>{}</a></h1>",
            "<h1>{}</h1>",
            "<div>{}</div>",
            "<a href=/>{}</a>",
        )
        site_name = template.format(self._words(1, 3))
        return self._part(
            "header",
            site_name
            + self._pick("", self._remark(3, 12))
            + self._some(0.5, self._menu),
        )

    def _footer(self) -> str:
        copyright_notice = self._remark(
            2, 30, self._pick("©", self._phrase("All rights reserved."))
        )
        return self._part("footer", self._some(0.4, self._links) + copyright_notice)

    def _notice(self) -> str:
        button = self._pick("<div><button>OK</button></div>", " <a href=/>OK</a>", "")
        return self._part(
            "notice",
            self._remark(5, self._pick(26, 90), self._phrase("We use cookies."))
            + button,
        )

    def _advert(self) -> str:
        templates = [
            "<a href=/>{}</a>",
            "Sponsored: {}",
            "<p>Advertisement</p><p><a href=/>{}</a></p>",
        ]
        plain_templates = [] if self._markup == "bare" else ["{}", "{}", "<p>{}</p>"]
        return self._part(
            "advert", self._pick(*templates, *plain_templates).format(self._line(3, 28))
        )

    def _form(self) -> str:
        fields = f"<div><label>{self._words(1, 2)}</label><input><button>{self._words(1, 2)}</button></div>"
        return self._part(
            "form",
            f"<form>{self._remark(3, 20, self._phrase('Subscribe'))}{fields}</form>",
        )

    def _related(self) -> str:
        return self._part(
            "related", self._heading("Related", "You may also like") + self._links(10)
        )

    def _byline(self) -> str:
        templates = [
            "<a href=/>{}</a>, 1 May",
            "<time>{}</time>",
            *([] if self._markup == "bare" else ["By {}"]),
        ]
        return self._part(
            self._pick("meta", "meta", "footer"),
            self._pick(*templates).format(self._words(2, 3)),
        )

    def _share(self) -> str:
        return self._part("meta", self._pick("Share: ", "") + self._links())

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _links(self, max_words: int = 2) -> str:
        wrapper, item = self._pick(
            ("<ul>{}</ul>", "<li>{}</li>"),
            ("<div>{}</div>", "{} | "),
            ("{}", "<p>{}</p>"),
        )
        links = (
            f"<a href=/>{self._line(1, max_words)}</a>"
            for _ in range(self._random.randint(2, 4))
        )
        return wrapper.format("".join(map(item.format, links)))

    def _part(self, hint: str, inner_html: str) -> str:
        if self._markup == "semantic" and hint in _SEMANTIC_TAGS:
            return f"<{_SEMANTIC_TAGS[hint]}>{inner_html}</{_SEMANTIC_TAGS[hint]}>"
        return self._named(hint, inner_html)

    def _named(self, hint: str, inner_html: str) -> str:
        class_name = self._pick(*HINTS[hint].split()) + self._some(
            0.3, lambda: f"-{self._pick(*LAYOUT_WORDS, *_WORDS)}"
        )
        if self._markup == "bare" or self._chance(0.1):
            class_name = self._pick("", f"c{self._random.randrange(99)}")
        if self._chance(0.15):
            return f'<table><tr><td class="{class_name}">{inner_html}</table>'
        tag = self._pick("div", "div", "div", "section")
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _misleading(self, other_words: list[str], *excluded_hints: str) -> str:
        hint = self._pick(
            *(hint for hint in HINTS if hint not in ("content", *excluded_hints))
        )
        return "-".join(
            self._random.sample(
                [self._pick(*HINTS[hint].split()), self._pick(*other_words)], 2
            )
        )

    def _heading(self, *phrases: str) -> str:
        return self._pick("", "<h2>{}</h2>", "<h3>{}</h3>", "<h4>{}</h4>").format(
            self._phrase(*phrases)
        )

    def _remark(self, min_words: int, max_words: int, prefix: str = "") -> str:
        template = self._pick(
            "{}",
            "{}",
            "<p>{}</p>",
            "<p>{}</p>",
            "<small>{}</small>",
            "<blockquote>{}</blockquote>",
        )
        return template.format(f"{prefix} {self._line(min_words, max_words)}")

    def _phrase(self, *english_phrases: str) -> str:
        return self._pick(*english_phrases) if self._is_english else self._words(1, 3)

    def _line(self, min_words: int, max_words: int) -> str:
        text = self._words(min_words, max_words)
        return text + "." * self._chance(0.85 if len(text) > 60 else 0.5)

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(_WORDS, k=self._random.randint(min_words, max_words))
        ).capitalize()

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _pick(self, *options: Option) -> Option:
        return self._random.choice(options)
