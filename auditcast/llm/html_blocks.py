"""Fault-tolerant HTML parsing into text blocks and their tag paths."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from itertools import groupby
from typing import NamedTuple

# Tag categories: inline elements, void elements, raw text elements (content is not markup), elements whose content
# is ignored, and boilerplate around the main content.
INLINE_TAGS = frozenset("""
    a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr picture q ruby s
    samp small source span strike strong sub sup svg time tt u var wbr
    """.split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset("iframe noscript script style textarea title".split())
IGNORED_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)
# Keywords in a class, id or role attribute that flag an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset("""
    ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment commentlist
    comments complementary consent contentinfo cookie cookies dialog disclaimer disqus foot footer gdpr header masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
# Class names that describe an element's context or topic rather than the element itself.
IGNORED_NAME_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Matches a comment, tag or declaration. Unclosed markup consumes the rest of the page, keeping the search linear.
MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
    | <(?P<is_end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Python rejects integer strings with thousands of digits; code points over seven digits are out of range anyway.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class TagPath(NamedTuple):
    """The last segment of a path from the root: parent path index, tag, and class names with digits removed."""

    parent: int
    tag: str
    classes: str


class TextBlock(NamedTuple):
    """The text between two block boundaries, with its path index and the number of characters inside links."""

    path: int
    text: str
    n_linked: int


def parse_blocks(html: str) -> tuple[list[TagPath], list[TextBlock]]:
    """Return a page's distinct tag paths (parents first) and its non-boilerplate text blocks in document order."""
    parser = _BlockParser()
    parser.read(LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")))
    return list(parser.paths), parser.blocks()


@dataclass(slots=True)
class _Element:
    tag: str
    parent: _Element | None
    path: int
    block_depth: int
    is_unread: bool = False
    is_framing: bool = False
    holds_headline: bool = False
    n_chars: int = 0


class _BlockParser:
    """Stack-based HTML parser. The stdlib parser raises on some pages and takes quadratic time on others."""

    def __init__(self) -> None:
        self.paths = {TagPath(-1, "body", ""): 0}
        self._open = [_Element("body", None, 0, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._elements: list[_Element] = []
        self._texts: list[tuple[int, _Element, str, bool]] = []
        self._block_no = 0

    def read(self, html: str) -> None:
        """Parse a complete HTML page."""
        position = 0
        while markup := MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if not tag or (
                markup["attributes"].endswith("/")
                and tag in RAW_TEXT_TAGS | IGNORED_TAGS
            ):
                continue
            if markup["is_end"]:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS:
                end_tag_match = re.compile(rf"(?i)</{tag}\b[^>]*+>?|\Z").search(
                    html, position
                )
                position = end_tag_match.end()
            else:
                self._start(
                    tag,
                    {
                        name.lower(): value
                        for name, value in ATTRIBUTE_PATTERN.findall(
                            markup["attributes"]
                        )
                    },
                )
        self._add_text(html[position:])

    def blocks(self) -> list[TextBlock]:
        """Return the non-empty text blocks, with boilerplate removed and whitespace collapsed."""
        self._settle_framing()
        blocks = []
        for _, group in groupby(
            (node for node in self._texts if not node[1].is_framing),
            key=lambda node: node[0],
        ):
            _, elements, parts, link_flags = zip(*group)
            if text := " ".join("".join(parts).split()):
                n_link_chars = sum(
                    len(part.strip())
                    for part, is_link in zip(parts, link_flags)
                    if is_link
                )
                blocks.append(
                    TextBlock(elements[0].path, text, min(n_link_chars, len(text)))
                )
        return blocks

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if text and not element.is_unread:
            element.n_chars += len(text.strip())
            self._texts.append(
                (self._block_no, element, unescape(text), bool(self._depths["a"]))
            )

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        self._block_no += tag not in INLINE_TAGS
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag not in INLINE_TAGS:
            while (block := self._open[self._open[-1].block_depth]).tag in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_from(block.block_depth)
        self._enter(tag, attributes)

    def _end(self, tag: str) -> None:
        self._block_no += tag not in INLINE_TAGS
        depths = self._depths[tag]
        if depths and (
            tag not in INLINE_TAGS
            or tag in IGNORED_TAGS
            or depths[-1] > self._open[-1].block_depth
        ):
            self._close_from(depths[-1])

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        parent, depth = self._open[-1], len(self._open)
        element = _Element(
            tag,
            parent,
            parent.path,
            parent.block_depth,
            holds_headline=tag in ("h1", "main"),
        )
        if tag not in INLINE_TAGS:
            tag_path = TagPath(
                parent.path,
                tag,
                " ".join(NAME_TOKEN_PATTERN.findall(attributes.get("class", ""))),
            )
            element.path, element.block_depth = (
                self.paths.setdefault(tag_path, len(self.paths)),
                depth,
            )
        is_hidden = "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        )
        element.is_unread = parent.is_unread or tag in IGNORED_TAGS or bool(is_hidden)
        markers = _tokenize_attributes(
            attributes
        ) & BOILERPLATE_KEYWORDS | BOILERPLATE_TAGS & {tag}
        # A header inside <article> or <main> contains the headline, so it does not count as boilerplate.
        element.is_framing = bool(
            markers - {"header"}
            if self._depths["article"] or self._depths["main"]
            else markers
        )
        self._depths[tag].append(depth)
        self._open.append(element)
        self._elements.append(element)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _settle_framing(self) -> None:
        """Propagate boilerplate flags to descendants, exempting wrappers of the headline and most of the page text."""
        for element in reversed(self._elements):
            element.parent.n_chars += element.n_chars
            element.parent.holds_headline |= element.holds_headline
        half_page_chars = self._open[0].n_chars / 2
        for element in self._elements:
            is_wrapper = (
                element.holds_headline
                and element.n_chars > half_page_chars
                and element.tag not in ("header", "nav")
            )
            element.is_framing = element.parent.is_framing or (
                element.is_framing and not is_wrapper
            )


def _tokenize_attributes(attributes: dict[str, str]) -> set[str]:
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    return {
        token.lower()
        for token in NAME_TOKEN_PATTERN.findall(IGNORED_NAME_PATTERN.sub("", names))
    }
