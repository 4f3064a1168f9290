"""Lenient HTML parser that builds an element tree and flags boilerplate based on tags and attributes."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

# Standard HTML tags, grouped by how the parser handles them.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header label menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)

# Words commonly found in the class names and ids of boilerplate elements.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Words that mark a class name as a layout or state modifier, e.g. "page-with-sidebar" or "comments-open".
_MODIFIER_WORDS = frozenset("closed disabled enabled has no open with without".split())
# Prefixes of class names that describe a topic, e.g. "tag-cookies".
_TAXONOMY_WORDS = frozenset("category tag".split())
# Maximum number of words for an aria-label to count as a block name. Longer labels are titles.
_LABEL_WORDS = 2
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


@dataclass(eq=False, slots=True, repr=False)
class Element:
    """An HTML element with its content in document order and the counts and densities of its subtree."""

    tag: str
    parent: "Element | None" = None
    content: list["Element | str"] = field(default_factory=list)
    children: list["Element"] = field(default_factory=list)
    article: "Element | None" = None
    unread: bool = False
    furniture: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    def lineage(self) -> list["Element"]:
        """Return this element and its ancestors up to the body."""
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path


@lru_cache(maxsize=4096)
def _is_boilerplate_name(name: str, in_content: bool) -> bool:
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    if words in (["header"], ["site", "header"], ["main", "header"]):
        return not in_content
    if _BOILERPLATE_WORDS.isdisjoint(words):
        return False
    return _MODIFIER_WORDS.isdisjoint(words) and words[0] not in _TAXONOMY_WORDS


def _get_element_names(tag: str, attributes: dict[str, str | None]) -> list[str]:
    """Return an element's identifying names. Headings use only classes, as their id and label usually mirror the text."""
    classes, ids, properties, label = (
        (attributes.get(key) or "").split()
        for key in ("class", "id", "itemprop", "aria-label")
    )
    if tag in HEADING_TAGS:
        return classes
    return (
        classes
        + ids
        + properties
        + (label if tag in BLOCK_TAGS and len(label) <= _LABEL_WORDS else [])
    )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.body = self._current = Element("body")
        self._blocks = [self.body]
        self._open = Counter()
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            # Treat consecutive <br> tags as a block separator, like <hr>.
            self._current.content.append(Element("hr") if self._after_break else " ")
            self._after_break = True
        elif tag not in _DOCUMENT_TAGS:
            while tag in BLOCK_TAGS and (
                (block := self._blocks[-1].tag) == "p"
                or block in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.handle_endtag(block)
            self._enter(self._element(tag, dict(attrs)))
            if tag in _VOID_TAGS:
                self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._blocks[-1].tag in HEADING_TAGS:
            tag = self._blocks[-1].tag
        target_depth = self._open[tag] - 1
        while self._open[tag] > target_depth >= 0:
            self._open[self._current.tag] -= 1
            if self._current.tag in BLOCK_TAGS:
                self._blocks.pop()
            self._current = self._current.parent

    def handle_data(self, data: str) -> None:
        self._current.content.append(data)
        self._after_break &= data.isspace()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. Some versions of the base class raise instead."""
        return self.parse_bogus_comment(start, report)

    def _element(self, tag: str, attributes: dict[str, str | None]) -> Element:
        element = Element(
            tag,
            self._current,
            article=self._current.article,
            unread=tag in _SKIPPED_TAGS,
        )
        if tag == "article":
            element.article = element
        # A <header> inside <article> or <main> contains the title, so it is not boilerplate.
        in_content = bool(element.article or self._open["main"])
        element.furniture = tag in _BOILERPLATE_TAGS and not (
            tag == "header" and in_content
        )
        if attributes:
            # Inside code, classes such as "comment" are used for syntax highlighting.
            in_code = tag not in BLOCK_TAGS and (
                self._open["pre"] or self._open["code"]
            )
            names = [] if in_code else _get_element_names(tag, attributes)
            element.furniture |= attributes.get("role") in _BOILERPLATE_ROLES
            element.furniture |= any(
                _is_boilerplate_name(name, in_content) for name in names
            )
            element.unread |= "hidden" in attributes or bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
        return element

    def _enter(self, element: Element) -> None:
        if not element.unread:
            self._current.content.append(element)
            self._current.children.append(element)
        self._current = element
        self._open[element.tag] += 1
        if element.tag in BLOCK_TAGS:
            self._blocks.append(element)


def parse_page(html: str) -> Element:
    """Parse HTML and return the body, excluding scripts, styles, controls and hidden elements."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\ufeff"))
    builder.close()
    return builder.body
