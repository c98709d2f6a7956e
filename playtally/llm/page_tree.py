"""Parse HTML, even if malformed, into text blocks and the tree of containers that enclose them."""

import html
import re
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from itertools import takewhile

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = _HEADING_TAGS | {"p", "pre"}
# Elements that contain boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    """address article blockquote body caption center dd details div dl dt fieldset figcaption figure hgroup li main
    ol section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose text is fallback content, shown only if the browser cannot render the element.
_MEDIA_TAGS = frozenset("audio canvas object video".split())
# Elements with optional end tags, keyed by the start tag that implicitly closes them.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Keywords in classes, ids and roles that indicate boilerplate and article content, respectively.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog foot footer gdpr header masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split()
)
_ARTICLE_WORDS = frozenset(
    "article blog body content entry main post story text".split()
)
# Exact names that indicate boilerplate even if the element also has an article marker.
_NON_ARTICLE_WORDS = frozenset(
    "ad ads advert advertisement comments promo related replies reply sponsored".split()
)
# From one of these words onward, a name describes context or topic, as in "page-with-sidebar" and "tag-cookies".
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Combined with "sidebar", these may name a wrapper around both sidebar and article, as in "content-sidebar-wrap".
_LAYOUT_WORDS = frozenset("columns content layout main page".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|template|iframe|svg)(?=[\s/>])
        (?:[^<>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
    | <(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^<>])*+)(?:>|\Z)
    | <[!?/][^<>]*+>""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(
    r"\b(?:class|id|role|itemprop|hidden|style)\b", re.IGNORECASE
)
# No code point is this large, and Python refuses to parse integers with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_WORD_IN_NAME = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# A trailing slash on an unquoted attribute value is part of that value.
_CLOSING_SLASH = re.compile(r"""(?<![^\s"'])/\Z""")


class _SkipMode(IntEnum):
    """How much of an element's text to skip."""

    NOTHING = 0
    ALL_BUT_ARTICLES = 1
    ALL_BUT_HEADINGS = 2
    ALL = 3


@dataclass(eq=False, slots=True)
class Container:
    """An element that can contain paragraphs. It spans the page's blocks from `first` to `end` (exclusive)."""

    tag: str
    classes: str
    sounds_like_article: bool
    parent: "Container | None"
    first: int
    end: int = 0


@dataclass(slots=True)
class Block:
    """Whitespace-normalised text between two block boundaries, of which `link_length` characters are link text."""

    text: str
    link_length: int
    is_paragraph: bool
    container: Container


@dataclass(slots=True)
class _Element:
    tag: str
    container: Container
    mute: _SkipMode = _SkipMode.NOTHING
    in_link: bool = False
    in_paragraph: bool = False


@dataclass
class _BlockParser:
    blocks: list[Block] = field(default_factory=list)
    path: list[_Element] = field(
        default_factory=lambda: [_Element("", Container("", "", False, None, 0))]
    )
    depths: dict[str, list[int]] = field(default_factory=dict)
    pieces: list[str] = field(default_factory=list)
    link_length: int = 0

    def text(self, raw_text: str) -> None:
        if raw_text and not self.path[-1].mute:
            self.pieces.append(
                html.unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", raw_text))
            )
            self.link_length += (
                len(self.pieces[-1].strip()) if self.path[-1].in_link else 0
            )

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
        if tag == "br":
            self.text(" ")
        elif is_block or tag == "hr":
            self.end_block()
            while self.path[-1].in_paragraph and tag not in ("button", "select"):
                self.close()
            while self.path[-1].container.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close()
        elif tag == "a":
            self.end(tag)
        if tag in _VOID_TAGS or _CLOSING_SLASH.search(attributes[-2:]):
            return
        parent = self.path[-1]
        classes, skip_mode, has_article_marker = _classify_element(
            tag, _RELEVANT_ATTRIBUTE.search(attributes) and attributes
        )
        if skip_mode is _SkipMode.ALL_BUT_HEADINGS and (
            parent.mute is _SkipMode.ALL_BUT_ARTICLES or not self.depths.get("article")
        ):
            # Only an article's own header contains its headline.
            skip_mode = _SkipMode.ALL
        skip_mode = max(skip_mode, parent.mute)
        # Some sites wrap the whole page in a form, or in an element with a boilerplate-like name.
        is_wrapped_article = has_article_marker and (
            tag == "main" or skip_mode is _SkipMode.ALL_BUT_ARTICLES
        )
        if is_wrapped_article or (
            tag in _HEADING_TAGS and skip_mode is _SkipMode.ALL_BUT_HEADINGS
        ):
            skip_mode = _SkipMode.NOTHING
        container = parent.container
        if tag in _CONTAINER_TAGS:
            container = Container(
                tag, classes, has_article_marker, container, len(self.blocks)
            )
        in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
        self.depths.setdefault(tag, []).append(len(self.path))
        self.path.append(
            _Element(
                tag,
                container,
                skip_mode,
                in_link,
                parent.in_paragraph or tag in PARAGRAPH_TAGS,
            )
        )

    def end(self, tag: str) -> None:
        if tag in PARAGRAPH_TAGS:
            self.end_block()
        if depths := self.depths.get(tag):
            self.close_from(depths[-1])

    def close_from(self, depth: int) -> None:
        while len(self.path) > depth:
            self.close()

    def close(self) -> None:
        element = self.path[-1]
        if element.tag in PARAGRAPH_TAGS or element.tag in _CONTAINER_TAGS:
            self.end_block()
        element.container.end = len(self.blocks)
        self.depths[self.path.pop().tag].pop()

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            element = self.path[-1]
            self.blocks.append(
                Block(
                    text,
                    min(self.link_length, len(text)),
                    element.in_paragraph,
                    element.container,
                )
            )
        self.pieces, self.link_length = [], 0


def parse_blocks(page: str) -> list[Block]:
    """Return the text blocks in document order, excluding scripts, styles, hidden elements and marked boilerplate."""
    parser, position = _BlockParser(), 0
    for markup in _MARKUP.finditer(page):
        parser.text(page[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            parser.end(markup["tag"].lower())
        elif markup["tag"]:
            parser.start(markup["tag"].lower(), markup["attributes"])
    parser.text(page[position:])
    parser.end_block()
    parser.close_from(1)
    parser.path[0].container.end = len(parser.blocks)
    return parser.blocks


@lru_cache(maxsize=512)
def _classify_element(tag: str, attributes: str | None) -> tuple[str, _SkipMode, bool]:
    """Return an element's classes, its skip mode and whether it is marked as article content."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(attributes or "")
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    words = list(filter(None, map(_extract_name_keywords, names)))
    is_article = tag in ("article", "main") or any(
        _ARTICLE_WORDS.issuperset(name) for name in words
    )
    boilerplate_markers = _BOILERPLATE_WORDS.intersection(
        word for name in words for word in name
    )
    is_article &= (
        "comment" not in boilerplate_markers
        and _NON_ARTICLE_WORDS.isdisjoint(map(str.lower, names))
    )
    is_boilerplate = (
        bool(boilerplate_markers)
        and tag not in ("html", "body", "main")
        and not is_article
    )
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    is_hidden |= bool(_INVISIBLE_STYLE.search(values.get("style", "")))
    skip_mode = _SkipMode.ALL if is_hidden else _skip_mode_by_tag(tag)
    if is_boilerplate:
        skip_mode = max(skip_mode, *map(_skip_mode_by_name, words))
    return values.get("class", ""), skip_mode, is_article and not skip_mode


def _extract_name_keywords(name: str) -> set[str]:
    words = map(str.lower, _WORD_IN_NAME.findall(name))
    return set(takewhile(lambda word: word not in _MODIFIER_WORDS, words))


def _skip_mode_by_tag(tag: str) -> _SkipMode:
    if tag not in _BOILERPLATE_TAGS and tag not in _MEDIA_TAGS:
        return _SkipMode.NOTHING
    return {
        "form": _SkipMode.ALL_BUT_ARTICLES,
        "header": _SkipMode.ALL_BUT_HEADINGS,
    }.get(tag, _SkipMode.ALL)


def _skip_mode_by_name(words: set[str]) -> _SkipMode:
    if not (boilerplate_markers := words & _BOILERPLATE_WORDS):
        return _SkipMode.NOTHING
    if boilerplate_markers == {"sidebar"} and words & _LAYOUT_WORDS:
        return _SkipMode.ALL_BUT_ARTICLES
    return (
        _SkipMode.ALL_BUT_HEADINGS
        if boilerplate_markers == {"header"}
        else _SkipMode.ALL
    )
