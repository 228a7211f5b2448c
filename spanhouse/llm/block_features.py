"""Block features for the content extraction model: DOM ancestry, page position and text."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

from spanhouse.llm.html_blocks import Block, Page

# Tag names and id, class and role keywords that commonly identify each page region.
REGION_KEYWORDS = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager"
    " toolbar topbar topnav toc",
    "header": "header masthead banner logo branding hdr",
    "footer": "footer foot contentinfo copyright colophon legal imprint ftr",
    "side": "aside sidebar side complementary related widget rail popular trending recommended"
    " teaser",
    "notice": "dialog cookie cookies consent gdpr notice alert modal popup overlay disclaimer"
    " paywall announcement",
    "advert": "ad ads advert adverts advertisement advertising adslot adbox sponsor sponsored promo"
    " promotion",
    "form": "form newsletter subscribe signup login search",
    "comments": "comment comments commentlist reply replies discussion respond responses feedback",
    "share": "share sharing social tags",
    "content": "article main content post entry story prose",
}
_REGION_BY_KEYWORD = {
    word: region for region, words in REGION_KEYWORDS.items() for word in words.split()
}

# Layout containers, as opposed to elements that are paragraphs or just group them.
_CONTAINER_TAGS = frozenset(
    ("", *"article aside body div form html main section td".split())
)


class _Ancestry(NamedTuple):
    """The tags and page regions of an element and its ancestors."""

    tags: frozenset[str] = frozenset()
    regions: frozenset[str] = frozenset()
    nearest: str = "none"

    @property
    def is_furniture(self) -> bool:
        return not self.regions <= {"content", "headline"}


def extract_page_features(page: Page) -> list[tuple[str, ...]]:
    """Return the names of the active features for each block."""
    ancestries = _compute_ancestries(page)
    is_boilerplate = [ancestry.is_furniture for ancestry in ancestries]
    candidates = [block for block in page.blocks if not is_boilerplate[block.element]]
    headline = next(
        (block for block in candidates if page.elements[block.element].tag == "h1"),
        None,
    )
    default_zone = (
        "outside"
        if any(ancestries[block.element].regions for block in candidates)
        else "unmarked"
    )
    main_container = _find_main_container(page, candidates)
    article_root = _find_common_ancestor(
        page, main_container, headline.element if headline else main_container
    )
    in_main = _subtree_mask(page, main_container)
    in_article = _subtree_mask(page, article_root)

    features = []
    order = "before" if headline else "unknown"
    for block in page.blocks:
        index, ancestry = block.element, ancestries[block.element]
        zone = (
            "furniture"
            if is_boilerplate[index]
            else "content" if ancestry.regions else default_zone
        )
        order = (
            "headline"
            if block is headline
            else "after" if order == "headline" else order
        )
        nearness = "core" if in_main[index] else "story" if in_article[index] else "far"
        structural = _structural_features(
            ancestry, page.elements[index].tag, zone, order, nearness
        )
        features.append(structural + _text_features(block, zone))
    return features


def _compute_ancestries(page: Page) -> list[_Ancestry]:
    """Compute each element's ancestry.

    An element that wraps the headline and most of the text is never treated as boilerplate.
    """
    char_counts = [0] * len(page.elements)
    has_headline = [False] * len(page.elements)
    for block in page.blocks:
        if page.elements[block.element].tag == "h1":
            has_headline[block.element] = True
        else:
            char_counts[block.element] += len(block.text) - block.link_chars
    for index in range(len(page.elements) - 1, 0, -1):
        parent = page.elements[index].parent
        char_counts[parent] += char_counts[index]
        has_headline[parent] |= has_headline[index]
    ancestries = [_Ancestry()]
    for index, element in enumerate(page.elements[1:], 1):
        wraps = element.tag in ("html", "body") or (
            has_headline[index] and 2 * char_counts[index] > char_counts[0]
        )
        ancestries.append(
            _extend_ancestry(
                ancestries[element.parent], element.tag, element.names, wraps
            )
        )
    return ancestries


@lru_cache(maxsize=4096)
def _extend_ancestry(
    above: _Ancestry, tag: str, names: frozenset[str], wraps: bool
) -> _Ancestry:
    regions = {
        _REGION_BY_KEYWORD[word] for word in (tag, *names) if word in _REGION_BY_KEYWORD
    }
    if wraps:
        regions &= {"content"}
    elif "header" in regions and ("content" in regions or "content" in above.regions):
        regions = regions - {"header"} | {"headline"}
    nearest = min(regions - {"content"} or regions, default=above.nearest)
    return _Ancestry(above.tags | {tag}, above.regions | regions, nearest)


def _find_main_container(page: Page, blocks: list[Block]) -> int:
    """Return the index of the container with the most non-link text in its own paragraphs."""
    containers = [0]
    for index, element in enumerate(page.elements[1:], 1):
        containers.append(
            index if element.tag in _CONTAINER_TAGS else containers[element.parent]
        )
    scores = [0.0] * len(page.elements)
    for block in blocks:
        container = containers[block.element]
        num_chars = len(block.text) - block.link_chars
        if container == block.element:
            # Text directly inside a container may be its whole body or one paragraph of its parent.
            scores[container] += 0.6 * num_chars
            scores[containers[page.elements[container].parent]] += 0.5 * num_chars
        else:
            scores[container] += num_chars
    return scores.index(max(scores))


def _find_common_ancestor(page: Page, first: int, second: int) -> int:
    while first != second:
        first, second = min(first, second), page.elements[max(first, second)].parent
    return first


def _subtree_mask(page: Page, root: int) -> list[bool]:
    mask = [root == 0]
    for index, element in enumerate(page.elements[1:], 1):
        mask.append(index == root or mask[element.parent])
    return mask


@lru_cache(maxsize=4096)
def _structural_features(
    ancestry: _Ancestry, tag: str, zone: str, order: str, nearness: str
) -> tuple[str, ...]:
    return (
        f"tag={tag}",
        *(f"ancestor={ancestor_tag}" for ancestor_tag in sorted(ancestry.tags)),
        *(f"region={region}" for region in sorted(ancestry.regions)),
        f"nearest={ancestry.nearest}",
        f"zone={zone}",
        f"{zone} tag={tag}",
        f"{zone} order={order}",
        f"{zone} nearness={nearness}",
    )


def _text_features(block: Block, zone: str) -> tuple[str, ...]:
    text = block.text
    return (
        f"{zone} length={min(len(text).bit_length(), 9)}",
        f"{zone} links={5 * block.link_chars // len(text)}",
        f"sentence={text[-1] in '.!?。'}",
        f"copyright={'©' in text}",
    )
