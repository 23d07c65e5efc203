"""A lenient HTML parser that builds a tree of block-level elements and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Block-level elements, void elements, and elements implicitly closed by an opening tag.
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Tags, and keywords in class, id or role attributes, that indicate boilerplate (non-article content).
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
# Combined with one of these keywords, "header" refers to the article's own header, which contains the headline.
_ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
      | (script|style|title|textarea|select|noscript|template|iframe|svg)(?=[\s>])[^>]*+(?<!/).*?(?:</\1\s*>|\Z)
      | [!?][^>]*>?
      | (/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Unnamed layout containers are distinguished by their sibling index, capped at this value.
_LAYOUT_TAGS = ("div", "table", "td")
_MAX_PLACE = 8


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. Its ``role`` is a hash of the tags and first class names on its path from the root."""

    tag: str
    role: int
    parent: Element | None = None
    is_furniture: bool = False
    in_article: bool = False
    children: list[Element] = field(default_factory=list)


class Block(NamedTuple):
    """A whitespace-normalized text block, with a hash of its text and element role, and its link character count."""

    element: Element
    text: str
    token: int
    link_chars: int


class Page(NamedTuple):
    """A parsed page, with elements (root first) and blocks in document order.

    ``tokens`` is the sequence of element starts (``role``), element ends (``~role``) and text hashes.
    """

    elements: list[Element]
    blocks: list[Block]
    tokens: list[int]


class _Tag(NamedTuple):
    name: str
    is_furniture: bool
    is_hidden: bool


def parse_page(html: str) -> Page:
    """Parse an HTML page, ignoring text in scripts, styles, comments, form controls and hidden elements."""
    builder = _PageBuilder()
    parts = _MARKUP.split(html)
    builder.add_text(parts[0])
    for tag, attributes, text in zip(
        parts[2::4], parts[3::4], parts[4::4], strict=True
    ):
        if tag and tag[0] == "/":
            builder.close(tag[1:].lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


def _hash(text: str, seed: int) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _classify_tag(tag: str, attributes: str) -> _Tag:
    if not attributes:
        return _Tag("", tag in _BOILERPLATE_TAGS, False)
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    words = {word.lower() for word in _WORD.findall(" ".join(names))}
    if words & _ARTICLE_WORDS:
        words.discard("header")
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    name = "".join(_WORD.findall(names[0])) if names else ""
    return _Tag(
        name,
        tag in _BOILERPLATE_TAGS or not words.isdisjoint(_BOILERPLATE_WORDS),
        is_hidden,
    )


class _PageBuilder:
    """Builds a :class:`Page` from tags and text. Unmatched closing tags are ignored and missing ones are inferred."""

    def __init__(self) -> None:
        self._current = Element("", 0)
        self._page = Page([self._current], [], [0])
        self._open_tags: Counter[str] = Counter()
        self._fragments: list[str] = []
        self._link_chars, self._in_link = 0, False
        # The tag currently suppressing text, that tag's nesting depth before it opened, and its enclosing element.
        self._hider: tuple[str, int, Element] | None = None

    def add_text(self, text: str) -> None:
        if not self._hider:
            self._fragments.append(unescape(text))
            self._link_chars += len(self._fragments[-1].strip()) * self._in_link

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, HEADINGS)
            ):
                self._leave()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            self.add_text(" " * (tag == "br"))
            return
        tag_info = _classify_tag(tag, attributes)
        if not self._hider and (
            tag_info.is_hidden or tag_info.is_furniture and tag not in _BLOCK_TAGS
        ):
            self._hider = tag, self._open_tags[tag], self._current
        self._open_tags[tag] += 1
        self._in_link |= tag == "a" and "href" in attributes.lower()
        if tag in _BLOCK_TAGS:
            self._enter(tag, tag_info)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            target_depth = self._open_tags[tag] - 1
            while self._open_tags[tag] > max(target_depth, 0):
                self._leave()
        elif self._open_tags[tag]:
            self._in_link &= tag != "a"
            self._forget(tag)

    def finish(self) -> Page:
        self._end_block()
        while self._current.parent:
            self._leave()
        self._page.tokens.append(~0)
        return self._page

    def _enter(self, tag: str, tag_info: _Tag) -> None:
        parent = self._current
        position = (
            min(len(parent.children), _MAX_PLACE)
            if tag in _LAYOUT_TAGS and not tag_info.name
            else ""
        )
        role = _hash(f"<{tag} {tag_info.name}{position}", parent.role)
        in_article = parent.in_article or tag == "article"
        # A header inside an article contains the headline, so it is not boilerplate.
        is_boilerplate = tag_info.is_furniture and not (tag == "header" and in_article)
        self._current = Element(tag, role, parent, is_boilerplate, in_article)
        parent.children.append(self._current)
        self._page.elements.append(self._current)
        self._page.tokens.append(role)

    def _leave(self) -> None:
        self._forget(self._current.tag)
        if self._hider and self._hider[2] is self._current:
            self._hider = None
        self._page.tokens.append(~self._current.role)
        self._current, self._in_link = self._current.parent, False

    def _forget(self, tag: str) -> None:
        self._open_tags[tag] -= 1
        if self._hider and self._hider[:2] == (tag, self._open_tags[tag]):
            self._hider = None

    def _end_block(self) -> None:
        if self._fragments and (text := " ".join("".join(self._fragments).split())):
            token = _hash(f">{text}", self._current.role)
            self._page.blocks.append(
                Block(self._current, text, token, min(self._link_chars, len(text)))
            )
            self._page.tokens.append(token)
        self._fragments, self._link_chars = [], 0
