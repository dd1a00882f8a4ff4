"""Parse HTML into a flat list of text blocks, in one linear pass that accepts any input."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closing>/)?(?P<tag>[a-zA-Z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Classes such as "has-sidebar" and "tag-social" do not describe the element's own role.
_QUALIFIER = re.compile(r"(?<!\S)(?:tag|category|has|with|no)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python rejects integer strings with thousands of digits. Eight already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in _name_set("script style title textarea noscript noframes noembed iframe")
}
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_PARAGRAPH_TAGS = _HEADING_TAGS | _name_set(
    "p pre li dt dd caption figcaption summary legend"
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _name_set(
    "html head body main article section div center header footer nav aside address form fieldset "
    "dialog menu details blockquote figure hgroup hr ul ol dl table thead tbody tfoot tr td th"
)
# The document root and the elements that lay out unrelated content side by side.
_LAYOUT_TAGS = _name_set("html body tr") | {""}
_INVISIBLE_TAGS = _name_set(
    "template svg canvas object audio video select datalist button"
)
# Maps a start tag to the open tags it implicitly closes and the scope tags that stop the search.
_IMPLICIT_CLOSE_RULES = {
    "a": (_name_set("a"), _BLOCK_TAGS),
    "li": (_name_set("li"), _name_set("ul ol menu")),
    "tr": (_name_set("tr"), _name_set("table")),
    **dict.fromkeys(("dt", "dd"), (_name_set("dt dd"), _name_set("dl"))),
    **dict.fromkeys(("td", "th"), (_name_set("td th"), _name_set("tr table"))),
}
_MAX_LOOKBACK = 16

_BOILERPLATE_TAGS = _name_set("nav aside footer form dialog menu")
_HEADER_NAMES = _name_set("header masthead")
_BOILERPLATE_NAMES = _name_set(
    "nav navbar navigation topnav subnav menu menubar topbar toolbar breadcrumb breadcrumbs crumbs "
    "pagination pager footer foot contentinfo copyright legal sidebar side aside rail widget "
    "widgets complementary related recommended recommendations trending popular teaser ad ads "
    "advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner "
    "cookie cookies consent gdpr notice alert popup modal overlay dialog alertdialog newsletter "
    "subscribe signup login search share sharing social comment comments commentlist reply replies "
    "respond discussion disqus"
)
_ARTICLE_NAMES = _name_set("article post entry story")
_MAIN_NAMES = _name_set("main content")

UNMARKED, MAIN, ARTICLE = range(3)


@dataclass(slots=True)
class Element:
    """An HTML element that spans the page's blocks ``first:last``.

    ``is_furniture`` is true if its own tag or attributes mark it as boilerplate, such as a menu or
    advert. ``rank`` is how strongly it or an ancestor is marked as main content.
    """

    tag: str
    parent: Element | None = None
    first: int = 0
    last: int = 0
    rank: int = UNMARKED
    is_furniture: bool = False
    is_hidden: bool = False
    in_link: bool = False

    @property
    def blocks(self) -> range:
        """The indices of the element's blocks."""
        return range(self.first, self.last)


@dataclass(slots=True)
class Block:
    """The text between two block-level tags, with its innermost enclosing block-level element."""

    text: str
    words: int
    link_density: float
    element: Element

    @property
    def heading(self) -> int:
        """The heading level, or 0 if the block is not a heading."""
        return int(self.element.tag[1]) if self.element.tag in _HEADING_TAGS else 0

    @property
    def container(self) -> Element:
        """The element that contains this block and its sibling paragraphs.

        Skips single-block wrappers, stopping before a layout element or a lower-ranked ancestor.
        """
        element = (
            self.element.parent if self.element.tag in _PARAGRAPH_TAGS else self.element
        )
        while len(element.blocks) == 1 and (parent := element.parent):
            if parent.tag in _LAYOUT_TAGS or parent.rank < element.rank:
                break
            element = parent
        return element


class Page:
    """A parsed page: its visible ``blocks`` in order and its boilerplate elements (``furniture``).

    Character references are decoded and whitespace is collapsed. One ``<br>`` becomes a space, and
    two in a row end the block. Missing end tags are inferred and unmatched ones are ignored.
    """

    def __init__(self, html: str) -> None:
        self.blocks: list[Block] = []
        self.furniture: list[Element] = []
        self._open = [Element("")]
        self._open_blocks = self._open.copy()
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked_characters = 0
        self._after_break = False

        position = 0
        while match := _MARKUP.search(html, position):
            self._text(html[position : match.start()])
            position = match.end()
            tag = (match["tag"] or "").lower()
            if match["closing"]:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                if not match["attributes"].endswith("/"):
                    position = (
                        _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
                    )
            elif tag:
                self._start(tag, match["attributes"])
        self._text(html[position:])
        self._close(0)

    def _text(self, raw: str) -> None:
        if raw and not self._open[-1].is_hidden:
            text = unescape(_LONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
            self._pieces.append(text)
            self._after_break &= text.isspace()
            if self._open[-1].in_link:
                self._linked_characters += sum(map(len, text.split()))

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag == "br":
            self._text(" ")
            if self._after_break:
                self._flush()
            self._after_break = True
        if tag in _BLOCK_TAGS:
            self._end("p")
        if tag in _IMPLICIT_CLOSE_RULES:
            self._end_sibling(*_IMPLICIT_CLOSE_RULES[tag])
        if tag in _VOID_TAGS or (raw_attrs.endswith("/") and tag != "a"):
            return
        enclosing = self._open[-1]
        element = Element(
            tag, self._open_blocks[-1], len(self.blocks), rank=enclosing.rank
        )
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        element.is_hidden = enclosing.is_hidden or _is_hidden(tag, attrs)
        element.in_link = enclosing.in_link or (tag == "a" and "href" in attrs)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            _assign_role(element, attrs)
            self._open_blocks.append(element)
            if element.is_furniture:
                self.furniture.append(element)

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._flush()
        if self._open_tags[tag]:
            depths = reversed(range(len(self._open)))
            self._close(next(depth for depth in depths if self._open[depth].tag == tag))

    def _end_sibling(
        self, tags_to_close: frozenset[str], scope_tags: frozenset[str]
    ) -> None:
        for depth in reversed(range(len(self._open))[-_MAX_LOOKBACK:]):
            if self._open[depth].tag in tags_to_close:
                self._close(depth)
                return
            if self._open[depth].tag in scope_tags:
                return

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element is self._open_blocks[-1]:
                self._flush()
                self._open_blocks.pop().last = len(self.blocks)

    def _flush(self) -> None:
        if words := "".join(self._pieces).lstrip("\N{BYTE ORDER MARK}").split():
            text = " ".join(words)
            link_density = self._linked_characters / (len(text) - len(words) + 1)
            self.blocks.append(
                Block(text, len(words), link_density, self._open_blocks[-1])
            )
        self._pieces.clear()
        self._linked_characters = 0


def _is_hidden(tag: str, attrs: dict[str, str]) -> bool:
    if tag in ("html", "body"):
        return False
    return (
        tag in _INVISIBLE_TAGS
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_INVISIBLE_STYLE.search(attrs.get("style", "")))
    )


def _assign_role(element: Element, attrs: dict[str, str]) -> None:
    """Set the element's role from its tag and the tokens in its class, role, id and itemprop."""
    if element.tag in ("html", "body"):
        return
    keys = (
        ("class", "role")
        if element.tag in _HEADING_TAGS
        else ("class", "role", "id", "itemprop")
    )
    attr_text = " ".join(attrs[key] for key in keys if key in attrs)
    names = {
        element.tag,
        *map(str.lower, _NAME_PART.findall(_QUALIFIER.sub("", attr_text))),
    }
    is_article = bool(names & _ARTICLE_NAMES)
    # An article's own header contains its title, so it is not boilerplate.
    is_page_header = (
        bool(names & _HEADER_NAMES) and element.rank == UNMARKED and not is_article
    )
    element.is_furniture = element.tag != "main" and (
        element.tag in _BOILERPLATE_TAGS
        or is_page_header
        or bool(names & _BOILERPLATE_NAMES)
    )
    if not element.is_furniture:
        own_rank = ARTICLE if is_article else MAIN if names & _MAIN_NAMES else UNMARKED
        element.rank = max(element.rank, own_rank)
