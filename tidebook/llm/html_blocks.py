"""Parse HTML into blocks of visible text annotated with markup features. Accepts any input, even malformed HTML."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import NamedTuple

# Zones, from least to most likely to be main content. An article nested in boilerplate (FURNITURE) is ENCLOSED.
FURNITURE, ENCLOSED, UNMARKED, MAIN, ARTICLE = range(5)
# Bit flags for Block.marks: is an h1 heading; matches the page title; an ancestor has a boilerplate keyword.
HEADING, TITLE, DOUBTFUL = 1, 2, 4

# Groups of HTML elements.
_SKIPPED_TAGS_PATTERN = "script|style|title|textarea|noscript|iframe|noframes|noembed"
_INVISIBLE_TAGS = frozenset(
    "template svg canvas object audio video select button datalist".split()
)
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote ul ol li dl dt dd figure figcaption caption".split()
)
_CONTAINER_TAGS = frozenset(
    "html body main article section div center address details summary fieldset".split()
)
_BLOCK_TAGS = (
    _TEXT_BLOCK_TAGS
    | _CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | {"table", "tr", "td", "th", "br", "hr"}
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Keywords in a class, id or role. Ads and comments vary between pages, so repeated-text detection cannot catch them.
_NON_CONTENT_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo comment comments replies disqus".split()
)
# These identify the layout around an article. Inside one they only set DOUBTFUL, and repeated-text detection decides.
_LAYOUT_KEYWORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead footer contentinfo
    sidebar aside complementary cookie cookies consent gdpr popup modal""".split()
)
# These could also describe a section's topic, so anywhere in the main content they only set DOUBTFUL.
_AUXILIARY_KEYWORDS = frozenset(
    """header banner widget related recommended notice alert newsletter subscribe signup login search share sharing
    social reply discussion byline copyright""".split()
)
# A keyword counts only if the rest of its name is keywords or these words: "cookie-bar" matches, "related-work" does not.
_GENERIC_KEYWORDS = frozenset(
    """area articles bar block body bottom box button buttons container content form global inline inner item left
    links list main outer page panel post posts primary reader right secondary section site slot stories text thread
    top unit user wrap wrapper x""".split()
)
_KNOWN_KEYWORDS = (
    _NON_CONTENT_KEYWORDS | _LAYOUT_KEYWORDS | _AUXILIARY_KEYWORDS | _GENERIC_KEYWORDS
)

_MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<skipped>{_SKIPPED_TAGS_PATTERN})(?=[\s/>]).*?(?:</(?P=skipped)\s*>|\Z)
    | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_TITLE_PATTERN = re.compile(r"<title[^>]*>([^<]*)", re.IGNORECASE)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits. Eight digits already exceed the Unicode range, so truncate.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A block of visible text. ``slot`` is a hash of its DOM path, which is stable across pages with the same template.

    ``container`` is the ID, within the page, of the nearest enclosing container. ``depth`` is the number of
    enclosing containers, and ``shared_depth`` is how many of them also enclose the previous block.
    """

    text: str
    zone: int
    slot: int
    container: int
    depth: int
    shared_depth: int
    marks: int
    link_chars: int


class _Element(NamedTuple):
    tag: str = ""
    block_tag: str = ""
    zone: int = UNMARKED
    slot: int = 0
    container: int = 0
    depth: int = 0
    marks: int = 0
    is_link: bool = False
    is_hidden: bool = False


class _TagInfo(NamedTuple):
    """Context-independent properties of a start tag. ``claim`` is the zone it declares, which is never FURNITURE."""

    tag: str
    has_content: bool
    names: frozenset[str]
    claim: int
    slot_name: bytes
    is_link: bool
    is_hidden: bool


def parse_pages(pages: Iterable[str]) -> Iterator[list[Block]]:
    """Yield each page's blocks in order, with character references decoded and whitespace collapsed."""
    # Templates repeat their start tags, so cache the parsed tags across these pages.
    parse_tag = cache(_parse_start_tag)
    return (_parse_page(page, parse_tag) for page in pages)


def _parse_page(page: str, parse_tag: Callable[[str, str], _TagInfo]) -> list[Block]:
    parser, position = _BlockParser(), 0
    for markup in _MARKUP_PATTERN.finditer(page):
        parser.add_text(page[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.group("closes", "tag", "attributes")
        if not (tag or parser.title) and (title := _TITLE_PATTERN.match(markup[0])):
            parser.title = " ".join(_unescape_html(title[1]).split())
        elif closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(parse_tag(tag.lower(), attributes))
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks


def _unescape_html(text: str) -> str:
    return (
        html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.title = ""
        self._stack = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._shared_depth = self._opened = 0

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].is_hidden:
            self._pieces.append(_unescape_html(text))
            self._link_chars += len(self._pieces[-1]) * self._stack[-1].is_link

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            parent = self._stack[-1]
            link_chars = min(self._link_chars, len(text))
            # Match on a prefix because page titles often end with the site name.
            is_title = (
                not link_chars
                and 2 * len(text) > len(self.title)
                and self.title.startswith(text)
            )
            location = (
                parent.zone,
                parent.slot,
                parent.container,
                parent.depth,
                self._shared_depth,
            )
            self.blocks.append(
                Block(text, *location, parent.marks | TITLE * is_title, link_chars)
            )
            self._shared_depth = parent.depth
        self._pieces, self._link_chars = [], 0

    def open(self, tag_info: _TagInfo) -> None:
        if (tag := tag_info.tag) in _BLOCK_TAGS:
            self.end_block()
            current_tag = self._stack[-1].block_tag
            if (
                current_tag == "p" and tag != "br"
            ) or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(current_tag)
        if tag_info.has_content:
            self._opened += 1
            self._stack.append(
                _create_child_element(self._stack[-1], tag_info, self._opened)
            )
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost element with this tag and its open descendants. An unmatched end tag closes nothing."""
        if tag in _BLOCK_TAGS:
            self.end_block()
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(remaining, 0):
            if self._stack[-1].tag in _BLOCK_TAGS:
                self.end_block()
            self._open_tags[self._stack.pop().tag] -= 1
        self._shared_depth = min(self._shared_depth, self._stack[-1].depth)


def _create_child_element(
    parent: _Element, tag_info: _TagInfo, element_id: int
) -> _Element:
    tag = tag_info.tag
    is_page_root = tag_info.tag in ("html", "body")
    zone = parent.zone if is_page_root else _classify_zone(parent.zone, tag_info)
    is_link = parent.is_link or tag_info.is_link
    is_hidden = parent.is_hidden or tag_info.is_hidden
    if tag not in _BLOCK_TAGS:
        # Hide inline boilerplate now, since it has no block of its own to classify later.
        return _Element(
            tag, *parent[1:-2], is_link, is_hidden or zone == FURNITURE != parent.zone
        )
    container_fields = (
        (parent.container, parent.depth)
        if tag in _TEXT_BLOCK_TAGS
        else (element_id, parent.depth + 1)
    )
    flags = parent.marks | HEADING * (tag == "h1") | DOUBTFUL * bool(tag_info.names)
    if is_page_root or tag_info.claim != UNMARKED:
        flags = 0
    path_hash = zlib.crc32(tag_info.slot_name, parent.slot)
    return _Element(
        tag, tag, zone, path_hash, *container_fields, flags, parent.is_link, is_hidden
    )


def _parse_start_tag(tag: str, attributes: str) -> _TagInfo:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    labels = " ".join(
        attrs[name] for name in ("class", "id", "role") if name in attrs
    ).split()
    label_words = (
        set(map(str.lower, _NAME_PART_PATTERN.findall(label))) for label in labels
    )
    roles = tag, attrs.get("role")
    is_article = "article" in roles or attrs.get("itemprop") == "articleBody"
    return _TagInfo(
        tag=tag,
        has_content=tag not in _VOID_TAGS
        and not (tag in _INVISIBLE_TAGS and attributes.endswith("/")),
        names=frozenset().union(
            *(words for words in label_words if words <= _KNOWN_KEYWORDS)
        )
        - _GENERIC_KEYWORDS,
        claim=ARTICLE if is_article else MAIN if "main" in roles else UNMARKED,
        slot_name=f"{tag}.{attrs.get('class', '')}".encode(),
        is_link="href" in attrs,
        is_hidden=tag in _INVISIBLE_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))),
    )


def _classify_zone(parent_zone: int, tag_info: _TagInfo) -> int:
    is_non_content = not tag_info.names.isdisjoint(_NON_CONTENT_KEYWORDS)
    if tag_info.claim == ARTICLE:
        return ARTICLE if parent_zone >= UNMARKED and not is_non_content else ENCLOSED
    if tag_info.claim == MAIN:
        return max(parent_zone, MAIN)
    # An article's own header contains its headline, so it is not boilerplate.
    has_boilerplate_tag = tag_info.tag in _BOILERPLATE_TAGS and not (
        parent_zone >= MAIN and tag_info.tag == "header"
    )
    has_boilerplate_name = tag_info.names and (
        parent_zone < MAIN
        or (parent_zone < ARTICLE and tag_info.names & _LAYOUT_KEYWORDS)
    )
    return (
        FURNITURE
        if is_non_content or has_boilerplate_tag or has_boilerplate_name
        else parent_zone
    )
