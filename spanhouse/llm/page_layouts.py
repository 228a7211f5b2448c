"""Generate synthetic labelled pages for a crawl that has no manual labels.

Text from the crawl is rendered in random layouts as both the article and its surrounding
boilerplate, so each page's main text is known. Because both draw on the same text, a model trained
on these pages must rely on structure rather than site-specific wording.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from functools import partial
from html import escape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanhouse.llm.block_features import REGION_KEYWORDS
from spanhouse.llm.corpus import text_or_empty
from spanhouse.llm.html_blocks import parse
from spanhouse.llm.tasks import (
    Batches,
    Columns,
    rows_to_columns,
    map_batches,
    batches_to_rows,
)

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "side": "aside",
}
_LIST_TAGS = (("ul", "li"), ("ol", "li"), ("dl", "dd"), ("tr", "td"))


def generate_synthetic_pages(
    pages: DataFrame, max_pages: int = 40, layouts_per_page: int = 16
) -> DataFrame:
    """Generate synthetic ``html`` and ``main_text`` from at most ``max_pages`` crawled pages."""
    html_df = pages.select(
        F.make_valid_utf8(text_or_empty(pages, "html")).alias("html")
    )
    sampled = (
        html_df.filter(F.col("html") != "").orderBy(F.xxhash64("html")).limit(max_pages)
    )
    return map_batches(
        sampled,
        partial(_render_pages, layouts=layouts_per_page),
        "html string, main_text string",
    )


def _render_pages(batches: Batches, layouts: int) -> Iterator[Columns]:
    for page_idx, (html,) in enumerate(batches_to_rows(batches)):
        words = [word for block in parse(html).blocks for word in block.text.split()]
        seeds = range(page_idx * layouts, (page_idx + 1) * layouts) if words else ()
        yield from rows_to_columns(
            Layout(words, random.Random(seed)).page() for seed in seeds
        )


class Layout:
    """Generates one random page whose regions use semantic tags, class names or minimal markup."""

    def __init__(self, words: Sequence[str], rng: random.Random):
        self._words, self._rng = words, rng
        self._style = rng.choice(("tags", "tags", "names", "names", "bare"))
        self._holder = "td" if self._style == "bare" and self._maybe(0.3) else "div"
        self._main: list[str] = []

    def page(self) -> tuple[str, str]:
        """Render the page and return its HTML and main text."""
        top = self._furniture(notice=0.3, header=0.7, menu=0.8, advert=0.4)
        content = self._article() + self._furniture(
            share=0.2, comments=0.5, form=0.2, side=0.4
        )
        if self._style != "bare" and self._maybe(0.4):
            content = self._wrap(
                "main" if self._style == "tags" else 'div id="main"', content
            )
        body = (
            top
            + content
            + self._furniture(side=0.3, advert=0.2, footer=0.9, notice=0.2)
        )
        if self._holder == "td":
            body = self._wrap("table", self._wrap("tr", body))
        if self._maybe(0.4):
            body = self._wrap('div class="page"', body)
        return self._wrap("html", self._wrap("body", body)), "\n".join(self._main)

    def _article(self) -> str:
        heading_tag = "h1" if self._maybe(0.85) else "h2"
        headline = self._main_block(heading_tag, 12) if self._maybe(0.9) else ""
        if self._style != "bare" and self._maybe(0.3):
            headline = self._wrap('header class="entry-header"', headline)
        sections = [
            self._passage() for _ in range(self._rng.choice((1, 1, 1, 1, 2, 3)))
        ]
        if len(sections) > 1 or self._maybe(0.3):
            section_tag = "section" if self._style == "tags" else "div"
            sections = [self._wrap(section_tag, section) for section in sections]
        class_name = self._rng.choice(REGION_KEYWORDS["content"].split())
        tag = {
            "tags": "article",
            "names": f'div class="{class_name}"',
            "bare": self._holder,
        }[self._style]
        if self._maybe(0.15):
            return headline + self._wrap(tag, "".join(sections))
        boilerplate = self._furniture(True, share=0.15, comments=0.15, footer=0.1)
        return self._wrap(tag, headline + "".join(sections) + boilerplate)

    def _passage(self) -> str:
        """Render paragraphs interleaved with headings, lists, quotes and boilerplate."""
        paragraph_tag = "div" if self._maybe(0.15) else "p"
        parts = []
        for _ in range(self._rng.randint(1, 6)):
            parts.append(
                self._main_block(paragraph_tag, self._rng.choice((3, 30, 80, 150)))
            )
            if self._maybe(0.25):
                tag = self._rng.choice(
                    ("h2", "h2", "h3", "h4", "blockquote", "pre", "figcaption")
                )
                parts.append(self._main_block(tag, 12))
            if self._maybe(0.12):
                list_tag, item_tag = self._rng.choice(_LIST_TAGS)
                items = self._wrap(
                    list_tag, "".join(self._main_block(item_tag, 10) for _ in range(3))
                )
                parts.append(self._wrap("table", items) if list_tag == "tr" else items)
            parts.append(
                self._furniture(True, advert=0.06, side=0.03, form=0.02, notice=0.02)
            )
        return "".join(parts)

    def _main_block(self, tag: str, max_words: int) -> str:
        words = self._phrase(max_words)
        self._main.append(" ".join(words))
        fragments = list(map(escape, words))
        if self._maybe(0.3):
            start = self._rng.randrange(len(fragments))
            inline_tag = self._rng.choice(('a href="/"', "b"))
            fragments[start : start + 4] = [
                self._wrap(inline_tag, " ".join(fragments[start : start + 4]))
            ]
        return self._wrap(tag, " ".join(fragments))

    def _furniture(self, force_markup: bool = False, **probabilities: float) -> str:
        regions = [
            region for region, prob in probabilities.items() if self._maybe(prob)
        ]
        return "".join(self._region(region, force_markup) for region in regions)

    def _region(self, region: str, force_markup: bool) -> str:
        if region == "form":
            tag = "form"
        elif not force_markup and self._maybe(0.7 if self._style == "bare" else 0.05):
            tag = self._holder
        elif self._style == "tags" and region in _SEMANTIC_TAGS:
            tag = _SEMANTIC_TAGS[region]
        else:
            container_tag = self._rng.choice(("div", "div", "section"))
            tag = f'{container_tag} class="{self._rng.choice(REGION_KEYWORDS[region].split())}"'
        if tag != self._holder and self._maybe(0.3):
            # Only the tag or class name distinguishes this region from article content.
            return self._wrap(tag, self._line(("p", "p", "div", "blockquote"), 120) * 2)
        return self._wrap(tag, self._filling(region))

    def _filling(self, region: str) -> str:
        if region in ("menu", "share"):
            return self._links(2)
        if region == "header":
            return self._line(("h1", "div", "p"), 4) + self._line(("p", "span"), 10)
        if region == "side":
            return (
                self._line(("h2", "h3", "h4"), 3)
                + self._links(8)
                + self._line(("p", "a"), 40)
            )
        if region == "comments":
            container_tag = self._rng.choice(
                ("div", "li", "article" if self._style == "tags" else "div")
            )
            comment = self._wrap(
                container_tag, self._line(("b", "div"), 3) + self._line(("p",), 60)
            )
            return self._line(("h2", "h3"), 2) + comment * self._rng.randint(1, 4)
        if region == "footer":
            line = self._line(("p", "span"), self._rng.choice((3, 25)))
            return self._rng.choice(("", self._links(2))) + line.replace(
                ">", ">&copy; ", 1
            )
        line = self._line(("p", "span"), 30)
        return line + self._rng.choice(("", self._line(("button", "a"), 2)))

    def _links(self, max_words: int) -> str:
        links = [
            self._line(('a href="/"',), max_words)
            for _ in range(self._rng.randint(2, 6))
        ]
        if self._maybe(0.3):
            return " | ".join(links)
        return self._wrap("ul", "".join(self._wrap("li", link) for link in links))

    def _line(self, tags: Sequence[str], max_words: int) -> str:
        return self._wrap(
            self._rng.choice(tags), escape(" ".join(self._phrase(max_words)))
        )

    def _phrase(self, max_words: int) -> list[str]:
        start = self._rng.randrange(len(self._words))
        num_words = self._rng.randint(1, max_words)
        words = [
            self._words[(start + offset) % len(self._words)]
            for offset in range(num_words)
        ]
        return (
            [*words[:-1], words[-1] + "."]
            if max_words > 12 and self._maybe(0.8)
            else words
        )

    def _maybe(self, probability: float) -> bool:
        return self._rng.random() < probability

    @staticmethod
    def _wrap(tag: str, content: str) -> str:
        return f"<{tag}>{content}</{tag.split()[0]}>"
