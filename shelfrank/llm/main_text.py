"""Main text extraction from web pages using composite text density.

See Sun, Song and Liao, "DOM based content extraction via text density" (2011).
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfrank.llm.batches import map_texts
from shelfrank.llm.dom import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    PROSE_TAGS,
    Element,
    parse,
)
from shelfrank.plans.shipping import runs_on_executors

LANDMARK_BONUS = 4
PEER_SHARE = 0.25
LINK_LIST_SHARE = 2 / 3


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text`` with each page's article blocks in document order, separated by blank lines.

    Each element is scored by text density: characters per tag, penalized for links. The container
    with the highest sum of child densities is the article's core, and the lowest density on the
    path from the body to it is the threshold. Siblings along that path are included only if they
    reach the threshold, and link lists inside the article are dropped if they do not. Elements
    marked up as a menu, header, footer, sidebar, notice, advert, form or comment are boilerplate:
    they count as links and are never extracted.

    Character references are decoded. Whitespace within a block collapses to one space, as does a
    single ``br``; two in a row end the block. Null, empty or textless pages produce empty text.
    Malformed markup is parsed on a best-effort basis, with no limit on length or nesting depth.
    """
    return pages.withColumn(
        "text", map_texts(col(html), _extract_page_text, pa.string())
    )


@runs_on_executors
def _extract_page_text(html: str) -> str:
    elements = parse(html)
    _count_characters(elements)
    _unmark_content_wrappers(elements)
    _measure_densities(elements)
    path = [_find_densest_container(elements)]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(element.density for element in path)

    core, before, after = path[0], [], []
    for node in path[:-1]:
        siblings = node.parent.children
        index = siblings.index(node)
        before += [
            s
            for s in reversed(siblings[:index])
            if _is_article_continuation(s, node, core, threshold)
        ]
        after += [
            s
            for s in siblings[index + 1 :]
            if _is_article_continuation(s, node, core, threshold)
        ]
    blocks = _iter_text_blocks([*reversed(before), core, *after], threshold)
    return "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))


def _count_characters(elements: list[Element]) -> None:
    for element in reversed(elements):
        element.chars += _count_direct_chars(element)
        if element.parent:
            element.parent.chars += element.chars


def _unmark_content_wrappers(elements: list[Element]) -> None:
    """Clear the boilerplate flag on non-header wrappers of ``h1``/``main`` and most page text."""
    content_ancestors = set()
    for element in elements[:0:-1]:
        if element in content_ancestors or element.tag in ("h1", "main"):
            content_ancestors.add(element.parent)
    for element in content_ancestors:
        if element.tag != "header" and 2 * element.chars > elements[0].chars:
            element.is_furniture = False


def _measure_densities(elements: list[Element]) -> None:
    body = elements[0]
    for element in elements[:0:-1]:
        parent = element.parent
        is_link = element.tag == "a" or element.is_furniture
        if is_link:
            element.link_chars = element.chars
        parent.link_chars += element.link_chars
        parent.tags += element.tags + 1
        parent.links += element.links + is_link

    page_link_ratio = max(body.link_chars, 1) / max(body.chars, 1)
    for element in elements:
        if element.parent and element.parent.is_furniture:
            element.is_furniture = True
        if element.is_furniture:
            continue
        counts = (element.chars, element.link_chars, element.tags, element.links)
        element.density = _composite_density(*counts, page_link_ratio)
        element.density_sum = _composite_density(
            _count_direct_chars(element), 0, 0, 0, page_link_ratio
        )
        if element.parent:
            element.parent.density_sum += element.density


def _composite_density(
    chars: int, link_chars: int, tags: int, links: int, page_link_ratio: float
) -> float:
    if chars == link_chars:
        return 0.0
    tags = max(tags, 1)
    log_base = math.log(
        chars / (chars - link_chars) * link_chars + page_link_ratio * chars + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / max(link_chars, 1) * tags / max(links, 1), log_base)
    )


def _find_densest_container(elements: list[Element]) -> Element:
    containers = (
        e
        for e in elements
        if (e.tag in CONTAINER_TAGS or not e.parent) and not e.is_furniture
    )
    return max(
        containers,
        key=lambda e: e.density_sum * (LANDMARK_BONUS if e.in_landmark else 1),
    )


def _is_article_continuation(
    sibling: Element | str, node: Element, core: Element, threshold: float
) -> bool:
    """Check whether a sibling of ``node``, on the path to ``core``, belongs to the article."""
    if isinstance(sibling, str):
        return node.parent.tag == "article"
    if sibling.is_furniture:
        return False
    if (
        node.parent.tag == "article"
        or sibling.tag == node.tag in ("td", "tr")
        and node.in_landmark
    ):
        return True
    if sibling.tag in HEADING_TAGS or sibling.tag in PROSE_TAGS and node.parent.parent:
        return sibling.link_chars == 0 or sibling.density >= threshold
    if sibling.density < threshold:
        return False
    is_peer = (sibling.tag, sibling.classes) == (node.tag, node.classes)
    if node.parent.in_landmark or is_peer and (node.classes or node.tag == "section"):
        return True
    return (
        is_peer or sibling.tag in PROSE_TAGS
    ) and sibling.chars >= PEER_SHARE * core.chars


def _iter_text_blocks(nodes: list[Element | str], threshold: float) -> Iterator[str]:
    """Yield the text of each block. ``None`` on the stack is an end-of-block sentinel."""
    stack: list[Element | str | None] = [None, *reversed(nodes)]
    fragments, after_break = [], False
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            fragments.append(node)
            after_break = after_break and node.isspace()
            continue
        if node is None or node.tag in BLOCK_TAGS or node.tag == "br" and after_break:
            yield "".join(fragments)
            fragments = []
        elif node.tag == "br":
            fragments.append(" ")
            after_break = True
        if node and not node.is_furniture and not _is_link_list(node, threshold):
            stack += [None] * (node.tag in BLOCK_TAGS) + node.children[::-1]


def _is_link_list(element: Element, threshold: float) -> bool:
    return (
        (element.tag in CONTAINER_TAGS or element.tag in LIST_TAGS)
        and element.density <= threshold
        and element.link_chars > LINK_LIST_SHARE * element.chars
    )


def _count_direct_chars(element: Element) -> int:
    return sum(
        len(child.strip()) for child in element.children if isinstance(child, str)
    )
