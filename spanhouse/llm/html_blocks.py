"""Parse HTML into the leaf text blocks of its element tree, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Modifier classes such as "has-sidebar" or "tag-menu" do not identify the element's own role.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")

# HTML element categories.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu"
    " nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_TAGS = frozenset("a button label".split())
_SKIPPED_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}

# Open elements that a start tag closes implicitly. Any block-level tag closes an open paragraph.
_TAGS_CLOSED_BY_CELL = ("p", "td", "th")
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": _TAGS_CLOSED_BY_CELL,
    "th": _TAGS_CLOSED_BY_CELL,
    "tr": (*_TAGS_CLOSED_BY_CELL, "tr"),
}


@dataclass(slots=True)
class Element:
    """A block-level element. ``names`` holds the tokens of its id, class, role and itemprop."""

    tag: str
    names: frozenset[str]
    parent: int


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags, with its count of link and button characters."""

    text: str
    element: int
    link_chars: int


@dataclass(frozen=True)
class Page:
    """Blocks and elements in document order. Parents precede children; element 0 is the root."""

    elements: list[Element]
    blocks: list[Block]


def parse(html: str) -> Page:
    """Parse HTML into a ``Page``, skipping scripts, styles, comments and hidden elements.

    Character references are decoded, and whitespace within a block, including line breaks, is
    collapsed to single spaces.
    """
    builder, position = _PageBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            builder.text(html[position : match.start()])
        closing_slash, tag, attributes = match.groups()
        tag, position = tag and tag.lower(), match.end()
        if closing_slash:
            builder.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            if not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        elif tag:
            builder.open(tag, attributes)
    builder.text(html[position:])
    builder.end_block()
    return builder.page


class _PageBuilder:
    """Builds a ``Page`` using a stack of open elements: (tag, element index, is_skipped, in_link)."""

    def __init__(self):
        self.page = Page([Element("", frozenset(), 0)], [])
        self._stack = [("", 0, False, False)]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ("p",))
            while (
                parent_tag := self.page.elements[self._stack[-1][1]].tag
            ) in tags_to_close:
                self.close(parent_tag)
        elif tag == "br":
            self.text(" ")
        if tag in _VOID_TAGS or (
            tag not in _BLOCK_TAGS and attributes.endswith("/") and tag != "a"
        ):
            return
        names, is_hidden = _parse_attributes(attributes)
        _, element_index, is_skipped, in_link = self._stack[-1]
        if tag in _BLOCK_TAGS:
            self.page.elements.append(Element(tag, names, element_index))
            element_index = len(self.page.elements) - 1
        self._stack.append(
            (
                tag,
                element_index,
                is_skipped or is_hidden or tag in _SKIPPED_TAGS,
                in_link or tag in _CONTROL_TAGS,
            )
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        """Close an element and its open descendants. An inline end tag never closes a block."""
        if tag in _BLOCK_TAGS:
            self.end_block()
        is_inline = tag not in _BLOCK_TAGS and tag not in _SKIPPED_TAGS
        while self._open.get(tag) and not (
            is_inline and self._stack[-1][0] in _BLOCK_TAGS
        ):
            closed_tag = self._stack.pop()[0]
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def text(self, raw: str) -> None:
        _, _, is_skipped, in_link = self._stack[-1]
        if not is_skipped:
            text = (
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._parts.append(text)
            self._link_chars += len(text.strip()) if in_link else 0

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                block = Block(
                    text, self._stack[-1][1], min(self._link_chars, len(text))
                )
                self.page.blocks.append(block)
            self._parts, self._link_chars = [], 0


@lru_cache(maxsize=4096)
def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return the tokens of an element's id, class, role and itemprop, and whether it is hidden."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    labels = " ".join(
        values.get(name, "") for name in ("id", "class", "role", "itemprop")
    ).split()
    label_text = " ".join(
        label for label in labels if not label.startswith(_MODIFIER_PREFIXES)
    )
    is_hidden = "hidden" in values or _HIDDEN_STYLE_PATTERN.search(
        values.get("style", "").lower()
    )
    return frozenset(
        part.lower() for part in _NAME_PART_PATTERN.findall(label_text)
    ), bool(is_hidden)
