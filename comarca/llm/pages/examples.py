"""Generate labelled training pages without manual annotation.

Weak labels come from the semantic markup of real pages. These do not cover sites with little or no
semantic markup, so their words are also used to fill synthetic layouts, where the article blocks
are known by construction.
"""

import math
import random
from collections.abc import Callable, Sequence
from html import escape
from typing import NamedTuple

from comarca.llm.pages.blocks import (
    NON_CONTENT_MASK,
    PART_BITS,
    TAG_BITS,
    Block,
    leaf_blocks,
)
from comarca.llm.pages.markup import PAGE_SECTIONS

# Common boilerplate phrases for each non-content section.
_STOCK_PHRASES = {
    "menu": ("Home", "About us", "Contact", "News", "Log in", "Next page", "Privacy"),
    "sidebar": ("Related articles", "Most read", "You may also like", "Archives"),
    "notice": (
        "We use cookies to improve your experience.",
        "Please enable JavaScript.",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now and save!"),
    "form": (
        "Subscribe to our newsletter",
        "Search",
        "Your e-mail address",
        "Accept",
        "Send",
    ),
    "comments": ("Comments", "Leave a reply", "Reply", "wrote:", "says:", "days ago"),
    "footer": (
        "©",
        "Copyright ©",
        "All rights reserved.",
        "Terms of use",
        "Powered by",
    ),
    "trimmings": ("Share", "Posted by", "Tags:", "Print"),
}

# Sentinel that marks article text. It is stripped after the page is parsed into blocks.
_ARTICLE_MARKER = ""
_CONTENT_BIT = PART_BITS["content"]


class TrainingExample(NamedTuple):
    """A page's blocks and their labels: 1 for main text, 0 for boilerplate, NaN for unlabelled."""

    blocks: list[Block]
    labels: list[float]


def label_from_markup(blocks: list[Block]) -> TrainingExample:
    """Label blocks from their semantic markup, using NaN where it is missing or conflicting."""

    def label_block(block: Block) -> float:
        if not block.path & NON_CONTENT_MASK:
            return (
                1
                if block.path & TAG_BITS["article"] and block.link_share < 0.5
                else math.nan
            )
        is_headline = block.path & _CONTENT_BIT and block.nearest & PART_BITS["header"]
        return math.nan if block.nearest & _CONTENT_BIT or is_headline else 0

    return TrainingExample(blocks, [label_block(block) for block in blocks])


def generate_synthetic_example(words: Sequence[str], seed: int) -> TrainingExample:
    """Generate a labelled page with a random layout and text spans sampled from ``words``."""
    blocks = leaf_blocks(_SyntheticLayout(words, seed).page())
    unmarked = [
        block._replace(text=block.text.replace(_ARTICLE_MARKER, "")) for block in blocks
    ]
    return TrainingExample(
        unmarked, [float(_ARTICLE_MARKER in block.text) for block in blocks]
    )


class _SyntheticLayout:
    """HTML generator for one synthetic site, with random rates of semantic tag and class usage."""

    def __init__(self, words: Sequence[str], seed: int):
        self._words = words
        self._random = random.Random(seed)
        self._naming = self._pick(0, 0.5, 0.9, 1, 1)
        self._tagging = self._random.random()
        self._nameless_tag = self._pick("div", "div", "div", "section", "td")
        self._paragraph_tag = self._pick(*["p"] * 7, "p class=post-text", "div", "div")

    def page(self) -> str:
        before = self._some(
            0.4, self._menu, self._notice, self._advert, self._form, self._sidebar
        )
        after = self._some(
            0.4, self._sidebar, self._advert, self._form, self._notice, self._menu
        )
        above = self._some(0.15, self._menu, self._advert, self._notice)
        below = self._some(0.35, self._comments, self._sidebar, self._trimmings)
        column = self._wrapped(above + self._some(0.95, self._article) + below)
        body = self._some(0.7, self._header) + self._wrapped(before + column + after)
        body += self._some(0.2, self._comments) + self._some(0.85, self._footer)
        if self._nameless_tag == "td":
            body = f"<table><tr>{body}</table>"
        if self._chance(0.04):
            body = self._article() if self._chance(0.5) else self._paragraphs(1, 3)
        elif self._chance(0.12 * self._naming):
            body = self._sparse_body()
        return f"<html><body>{body}</body></html>" if self._chance(0.9) else body

    def _sparse_body(self) -> str:
        """Generate a body with a non-headline ``h1``: a site name or an interstitial's title."""
        heading = f"<h1>{self._text(1, 5)}</h1>"
        if self._chance(0.5):
            body = (
                self._named("header", heading + self._some(0.6, self._remark))
                + self._article()
            )
        else:
            section = self._pick("notice", "form")
            prompt = self._repeat(
                1, 3, lambda: f"<p>{self._phrase(section, 5, 70)}</p>"
            )
            button = self._pick("", f"<button>{self._phrase('form', 1, 2)}</button>")
            body = self._some(0.5, self._menu) + self._named(
                section, heading + prompt + button
            )
        return body + self._some(0.6, self._footer)

    def _article(self) -> str:
        headline_tag = self._pick("h1", "h1", "h1", "h1 class=post-title", "h2", "h2")
        headline = self._element(headline_tag, self._main_text(1, 12))
        header = headline + self._some(0.25 * self._naming, self._byline)
        if self._chance(0.25 * self._naming):
            header = self._named("header", header)
        if self._chance(0.1 * self._naming):
            short_body = f"<p>{self._main_text(1, 6)}{self._pick('.', '')}</p>"
            return self._named(
                "content", self._pick(short_body, header, header + short_body)
            )
        fragments = [self._paragraphs(1, 3)]
        for _ in range(self._pick(0, 0, 1, 2, 3, 5, 8)):
            is_inset = self._chance(0.3 * self._naming)
            fragments.append(
                self._inset() if is_inset else self._feature() + self._paragraphs(0, 4)
            )
        body = "".join(fragments) + self._paragraphs(0, 2)
        if self._chance(0.3):
            body = self._part("content", body)
        footer = self._some(0.25 * self._naming, self._inset)
        if headline_tag != "h2" and self._chance(0.12 * self._naming):
            return self._misnamed(header + body + footer)
        return self._part(
            "content", (header if self._chance(0.85) else "") + body + footer
        )

    def _misnamed(self, article: str) -> str:
        """Wrap an article in an element with a misleading class, such as ``post popular``."""
        _, keywords = PAGE_SECTIONS[
            self._pick("sidebar", "footer", "trimmings", "notice", "header", "form")
        ]
        tag, base_class = self._pick(("article", ""), ("main", ""), ("div", "post"))
        return self._element(
            f"{tag} class='{base_class} {self._pick(*keywords.split())}'", article
        )

    def _paragraphs(self, min_count: int, max_count: int) -> str:
        def make_paragraph() -> str:
            text = self._main_text(
                *self._pick((1, 4), (4, 25), (15, 60), (15, 60), (40, 120))
            )
            if self._chance(0.15):
                text += f" {self._link()} {self._text(2, 20)}"
            return self._element(
                self._paragraph_tag, text + self._pick(".", ".", ".", "")
            )

        return self._repeat(min_count, max_count, make_paragraph)

    def _feature(self) -> str:
        """Generate non-paragraph article content, such as a heading, list, quote or table."""

        def make_items(tag: str, max_words: int) -> str:
            return self._repeat(
                1, 4, lambda: self._element(tag, self._main_text(1, max_words))
            )

        def make_heading() -> str:
            return self._element(
                f"h{self._pick(2, 2, 3, 3, 4, 5, 6)}", self._main_text(1, 8)
            )

        def make_table() -> str:
            head = self._pick(
                "",
                "",
                f"<tr>{make_items('th', 2)}",
                f"<thead>{make_items('th', 2)}</thead>",
            )
            rows = self._repeat(
                1, 2, lambda: f"<tr>{make_items('td', self._pick(2, 8))}"
            )
            return f"<table>{head}{self._pick('', '<tbody>')}{rows}</table>"

        return self._pick(
            lambda: make_heading() + self._paragraphs(1, 2),
            lambda: f"<p><a>{self._main_text(2, 9)}</a></p>" + self._paragraphs(1, 2),
            lambda: self._element(
                self._pick("section", "div"), make_heading() + self._paragraphs(1, 3)
            ),
            lambda: self._element(self._pick("ul", "ol"), make_items("li", 15)),
            lambda: self._element("dl", make_items("dt", 3) + make_items("dd", 15)),
            lambda: self._element("blockquote", self._paragraphs(1, 2)),
            lambda: self._element(
                self._pick("blockquote", "pre"), self._main_text(3, 40)
            ),
            lambda: f"<figure><figcaption>{self._main_text(2, 15)}</figure>",
            make_table,
        )()

    def _inset(self) -> str:
        """Generate boilerplate inside an article, identifiable only by its tag or class."""
        section = self._pick(
            *(name for name in PAGE_SECTIONS if name not in ("content", "header"))
        )
        factories = (
            [self._replies] if section == "comments" else [self._remark, self._links]
        )
        return self._named(section, self._pick(*factories, self._remark)())

    def _byline(self) -> str:
        return self._named("trimmings", self._phrase("trimmings", 2, 6))

    def _header(self) -> str:
        site_name = self._link() if self._chance(0.5) else self._text(1, 4)
        brand = self._element(self._pick("h1", "div", "p"), site_name)
        return self._part(
            "header", brand + self._some(0.4, self._menu, self._form, self._remark)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links("menu"))

    def _sidebar(self) -> str:
        title = self._element(
            self._pick("h2", "h3", "h4", "b"), self._phrase("sidebar", 1, 4)
        )
        body = (
            self._some(0.6, self._links, self._remark, self._teasers) or self._links()
        )
        return self._part("sidebar", self._pick(title, title, "") + body)

    def _teasers(self) -> str:
        def make_teaser() -> str:
            return f"<{tag}><h3>{self._link(3, 9)}</h3><p>{self._text(8, 30)}</{tag}>"

        tag = "article" if self._naming == 1 and self._chance(0.4) else "div"
        return self._repeat(1, 3, make_teaser)

    def _notice(self) -> str:
        action = self._pick(
            "", self._link(), f"<button>{self._phrase('form', 1, 2)}</button>"
        )
        return self._part("notice", self._remark("notice") + action)

    def _advert(self) -> str:
        if self._naming == 1 and self._chance(0.35):
            promo = f"<h2>{self._text(2, 9)}</h2><p>{self._text(8, 60)}.</p>"
            return self._element(
                f"{self._pick('article', 'article', 'div')} class=promo", promo
            )
        return self._part(
            "advert", self._remark("advert") + self._some(0.4, self._link)
        )

    def _form(self) -> str:
        label, button = (self._phrase("form", 1, 4) for _ in range(2))
        fields = f"<label>{label}</label><input><button>{button}</button>"
        return self._named("form", self._some(0.4, self._remark) + fields)

    def _trimmings(self) -> str:
        return self._part("trimmings", self._links("trimmings"))

    def _comments(self) -> str:
        thread = self._replies() + self._some(0.3, self._form)
        if self._naming < 1 and self._chance(0.5):
            return self._element(self._nameless_tag, thread)
        return self._part("comments", thread)

    def _replies(self) -> str:
        def make_reply() -> str:
            author = (
                self._element(author_tag, self._phrase("comments", 1, 4))
                if author_tag
                else ""
            )
            text = self._repeat(1, 2, lambda: f"<p>{self._text(3, 70)}.</p>")
            return self._element(
                tag, author + text + (self._link(1, 1) if has_link else "")
            )

        extra_tags = (
            ["article", "article class=comment"] if self._naming == 1 else ["div"]
        )
        tag = self._pick("div", "div", "li", *extra_tags)
        author_tag = self._pick("", "b", "a", "div", "h4", "p")
        has_link = self._chance(0.5)
        title = self._element(self._pick("h2", "h3"), self._phrase("comments", 1, 3))
        return self._pick(title, title, "") + self._repeat(1, 5, make_reply)

    def _footer(self) -> str:
        extras = self._some(0.3, self._links, self._remark)
        return self._part("footer", extras + self._remark("footer"))

    def _wrapped(self, inner_html: str) -> str:
        """Optionally add a layout wrapper, whose tag or class may be misleading."""
        class_suffix = self._pick(
            "sidebar", "sidebar", "header", "footer", "nav", "ad", "form"
        )
        wrappers = ["main", "main", "div id=content", "div class=content-sidebar-wrap"]
        wrappers += (
            [f"div class=layout-{class_suffix}"] * 2 if "<h1" in inner_html else []
        )
        tag = self._pick(
            "", "", "div", "div", *(wrappers if self._chance(self._naming) else [])
        )
        return self._element(tag, inner_html) if tag else inner_html

    def _part(self, section: str, inner_html: str) -> str:
        if self._chance(self._naming):
            return self._named(section, inner_html)
        return self._element(self._nameless_tag, inner_html)

    def _named(self, section: str, inner_html: str) -> str:
        tags, keywords = (names.split() for names in PAGE_SECTIONS[section])
        attr = f" class={self._pick(*keywords)}"
        if tags and self._chance(self._tagging):
            return self._element(self._pick(tags[0], *tags[:2]), inner_html)
        if "<" not in inner_html and self._chance(0.5):
            return self._pick(
                f"<p{attr}>{inner_html}</p>", f"<p><span{attr}>{inner_html}</span></p>"
            )
        if inner_html.startswith("<li>"):
            return self._element(self._pick("ul", "ol") + attr, inner_html)
        return self._element(self._pick("div", "div", "section") + attr, inner_html)

    def _links(self, section: str = "menu") -> str:
        max_words = self._pick(1, 3, 9)
        template = self._pick("<li>{}", "<li>{}", "<li>{}", "{} | ", "{} ", "<p>{}</p>")
        links = self._repeat(
            1,
            6,
            lambda: template.format(f"<a>{self._phrase(section, 1, max_words)}</a>"),
        )
        return f"<ul>{links}</ul>" if template.startswith("<li>") else links

    def _link(self, min_words: int = 1, max_words: int = 4) -> str:
        return f" <a>{self._text(min_words, max_words)}</a>"

    def _remark(self, section: str = "advert") -> str:
        text = self._phrase(section, 2, self._pick(10, 25, 50)) + self._pick(".", "")
        return self._pick(text, f"<p>{text}</p>")

    def _phrase(self, section: str, min_words: int, max_words: int) -> str:
        stock = self._pick(*_STOCK_PHRASES[section])
        sampled = self._text(min_words, max_words)
        return self._pick(stock, f"{stock} {sampled}", sampled, sampled)

    def _main_text(self, min_words: int, max_words: int) -> str:
        return _ARTICLE_MARKER + self._text(min_words, max_words)

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        span = self._words[start : start + self._random.randint(min_words, max_words)]
        return escape(" ".join(span).replace(_ARTICLE_MARKER, "?"), quote=False)

    def _some(self, probability: float, *factories: Callable[[], str]) -> str:
        shuffled = self._random.sample(factories, len(factories))
        return "".join(factory() for factory in shuffled if self._chance(probability))

    def _repeat(
        self, min_count: int, max_count: int, factory: Callable[[], str]
    ) -> str:
        return "".join(
            factory() for _ in range(self._random.randint(min_count, max_count))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _pick[T](self, *choices: T) -> T:
        return self._random.choice(choices)

    @staticmethod
    def _element(start_tag: str, inner_html: str) -> str:
        return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"
