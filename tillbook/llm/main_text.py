"""Main content extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Article content has many characters per tag and little link text. Each element is scored by this density, and the one
with the highest sum of child densities is the top candidate. The minimum density on its path to the body is the
threshold for other elements; for each element that meets it, the subtree with the highest density sum is kept.
The whole body is searched. A titled ``<article>`` or a ``<main>`` is a hint that can add text but never excludes any.
"""

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.kernels import sanitize_text, with_kernel_columns
from tillbook.llm.page_tree import BLOCK_TAGS, HEADING_TAGS, Element, parse_page

# A group of blocks with multiple links and at least this fraction of link text is a menu, even inside the article.
_MENU_LINK_DENSITY = 0.8
# Maximum length of a user comment's byline (name or date) or a site's copyright line.
_MAX_BYLINE_CHARS = 60
_LIST_AND_QUOTE_TAGS = ("blockquote", "dl", "ol", "ul")
# Matches numeric character references too long to be valid, which Python would refuse to convert to int.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{1000,};?")


def _flatten_subtree(root: Element, with_furniture: bool) -> list[Element]:
    """Return ``root`` and its descendants in breadth-first order, skipping boilerplate unless ``with_furniture``."""
    elements = [root]
    for element in elements:
        elements += (
            element.children
            if with_furniture
            else [child for child in element.children if not child.furniture]
        )
    return elements


def _compute_subtree_counts(elements: list[Element]) -> None:
    """Compute the character, tag, link character and link counts of each element's subtree in place."""
    for element in elements:
        element.chars = sum(
            [len(node.strip()) for node in element.content if isinstance(node, str)]
        )
        element.link_chars = element.tags = element.links = 0
    for element in reversed(elements[1:]):
        is_link = element.tag == "a"
        parent = element.parent
        if is_link:
            element.link_chars = element.chars
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.tags += element.tags + 1
        parent.links += element.links + is_link


def composite_density(element: Element, page_link_density: float) -> float:
    """Return characters per tag, penalized by the fraction of link text and link tags. Zero divisors count as one."""
    if not element.chars:
        return 0.0
    chars = element.chars
    tags = element.tags or 1
    link_chars = element.link_chars or 1
    links = element.links or 1
    noise = (
        chars / (chars - element.link_chars or 1) * link_chars
        + page_link_density * chars
    )
    return (
        chars
        / tags
        * math.log(chars / link_chars * tags / links, math.log(noise + math.e))
    )


def _unmark_content_wrappers(elements: list[Element]) -> None:
    """Clear the boilerplate flag on wrappers of the main content, such as forms or misnamed or unclosed elements."""
    wrappers, h1_ancestors = set(), set()
    for element in reversed(elements):
        if element.tag == "h1" or element in h1_ancestors:
            h1_ancestors.add(element.parent)
            if (
                element.tag == "article"
                or 2 * (element.chars - element.link_chars) > elements[0].chars
            ):
                wrappers.add(element)
        if element.tag == "main" or element in wrappers:
            wrappers.add(element.parent)
            element.furniture = False


def _has_block_children(element: Element) -> bool:
    return any(
        child.tag in BLOCK_TAGS and child.chars and not child.furniture
        for child in element.children
    )


def _is_comment_entry(element: Element) -> bool:
    children = [child for child in element.children if child.chars]
    if (
        element.tag not in ("article", "div", "li")
        or len(children) < 2
        or not _has_block_children(element)
    ):
        return False
    return children[0].chars <= _MAX_BYLINE_CHARS and (
        children[0].links > 0 or children[0].tag not in ("p", "h1", "h2", "h3")
    )


def _mark_comment_threads(elements: list[Element]) -> None:
    """Mark unlabelled comment threads as boilerplate.

    A thread is an element that follows other content and consists almost entirely of entries with bylines.
    """
    after_content = set()
    for element in elements:
        preceding_chars, seen_article = 0, False
        for child in element.children:
            if (
                element in after_content
                or seen_article
                or preceding_chars > _MAX_BYLINE_CHARS
            ):
                after_content.add(child)
            preceding_chars += 0 if child.furniture else child.chars - child.link_chars
            seen_article |= (
                child.tag == "article" and child.chars > 0 and not child.furniture
            )
        comment_lengths = [
            child.chars
            for child in element.children
            if element in after_content and _is_comment_entry(child)
        ]
        element.furniture |= (
            len(comment_lengths) > 1
            and element.chars - sum(comment_lengths) <= _MAX_BYLINE_CHARS
        )


def _find_densest_subtrees(
    elements: list[Element], page_link_density: float
) -> dict[Element, Element]:
    """Set each element's density and density sum, and map it to the element with the highest sum in its subtree.

    A paragraph's text counts as a single child, so the whole paragraph is selected rather than, say, a bold phrase.
    """
    densest = {}
    for element in reversed(elements):
        element.density = composite_density(element, page_link_density)
        children = [child for child in element.children if not child.furniture]
        if _has_block_children(element):
            has_direct_text = any(
                isinstance(node, str) and node.strip() for node in element.content
            )
            element.density_sum = (
                sum(child.density for child in children)
                + has_direct_text * element.density
            )
        elif element.tag in BLOCK_TAGS:
            element.density_sum = element.density
        densest[element] = max(
            [element, *(densest[child] for child in children)],
            key=lambda node: node.density_sum,
        )
    return densest


def _expand_selection(element: Element) -> list[Element]:
    """Return a selected element's enclosing article, or else the element and its immediately preceding headings.

    A list or quotation with sibling paragraphs is first expanded to its parent to include them.
    """
    if element.tag in _LIST_AND_QUOTE_TAGS and any(
        sibling.tag == "p" for sibling in element.parent.children
    ):
        element = element.parent
    if element.article or not element.parent:
        return [element.article or element]
    selected = [element]
    for sibling in reversed(
        element.parent.children[: element.parent.children.index(element)]
    ):
        if sibling.tag in HEADING_TAGS or sibling.tag == "header":
            selected.append(sibling)
        elif sibling.chars and not sibling.furniture:
            break
    return selected


def _is_copyright_line(element: Element) -> bool:
    """Check for an unlabelled footer: a short line outside any article that starts with a copyright sign."""
    direct_text = "".join(node for node in element.content if isinstance(node, str))
    return (
        not element.article
        and element.chars <= _MAX_BYLINE_CHARS
        and direct_text.lstrip().startswith("©")
    )


def _select_dense_subtrees(
    root: Element, densest: dict[Element, Element]
) -> set[Element]:
    """Select the top candidate under ``root`` and the densest subtree of each element that meets its threshold."""
    top_candidate = densest[root]
    threshold = min(element.density for element in top_candidate.lineage())
    candidates = [root]
    for element in candidates:
        if densest[element] is not element:
            blocks = (
                child
                for child in element.children
                if not child.furniture and densest[child].density_sum
            )
            candidates += [child for child in blocks if child.density >= threshold]
    return {top_candidate} | {
        densest[node] for node in candidates if not _is_copyright_line(densest[node])
    }


def _select_content_roots(body: Element) -> set[Element]:
    """Return the root elements of the main content."""
    all_elements = _flatten_subtree(body, with_furniture=True)
    _compute_subtree_counts(all_elements)
    page_link_density = body.link_chars / (body.chars or 1)
    _mark_comment_threads(all_elements)
    _unmark_content_wrappers(all_elements)
    elements = _flatten_subtree(body, with_furniture=False)
    _compute_subtree_counts(elements)
    densest = _find_densest_subtrees(elements, page_link_density)

    titled_articles = [
        element.article
        for element in elements
        if element.tag == "h1" and element.article
    ]
    landmarks = (
        titled_articles
        or [element for element in elements if element.tag == "main" and element.chars]
        or [body]
    )
    best_landmark = max(landmarks, key=lambda landmark: densest[landmark].density_sum)
    dense_subtrees = {
        subtree
        for root in {body, best_landmark}
        for subtree in _select_dense_subtrees(root, densest)
    }
    return {
        element for subtree in dense_subtrees for element in _expand_selection(subtree)
    }


def _is_menu(element: Element) -> bool:
    return (
        element.links > 1
        and element.link_chars >= _MENU_LINK_DENSITY * element.chars
        and _has_block_children(element)
    )


def main_text(html: str) -> str:
    """Extract a page's main text as blocks in document order, separated by blank lines, with whitespace collapsed."""
    body = parse_page(_OVERLONG_CHAR_REF.sub("\ufffd", html))
    content_roots = _select_content_roots(body)
    blocks: list[list[str]] = [[]]
    stack: list[tuple[Element | str | None, bool]] = [(body, False)]
    while stack:
        node, in_content = stack.pop()
        if node is None:
            blocks.append([])
        elif isinstance(node, str):
            blocks[-1].append(node if in_content else " ")
        else:
            if node.tag in BLOCK_TAGS:
                blocks.append([])
                stack.append((None, in_content))
            if not node.furniture and not (in_content and _is_menu(node)):
                stack += [
                    (child, in_content or node in content_roots)
                    for child in reversed(node.content)
                ]
    return "\n\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks if block))
    )


def extract_main_text(pages_df: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``text``: each page's main content, without menus, notices, ads, forms, comments, scripts or markup.

    Null, empty and boilerplate-only pages produce an empty string. Malformed, deeply nested and very long pages are
    processed in full. Ties in density sum go to the outermost subtree, then the first in document order. All rows,
    including duplicates, and all other columns are preserved; an existing ``text`` column is replaced. Empty input
    produces empty output.
    """

    def extract_batch(pages: pa.Array) -> list[list[str]]:
        return [[main_text(html) for html in pages.to_pylist()]]

    return with_kernel_columns(
        pages_df, [sanitize_text(html_column)], extract_batch, "text string"
    )
