"""Streaming HTML parser that splits a page into text lines and their enclosing block elements.

A line is the text between two block boundaries, so line wrapping in the source has no effect.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, which start and end a line.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never rendered as body text.
SILENT = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLICIT_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate is detected by tag, by ARIA role, or by a keyword in the class or id attribute.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies share sharing sidebar social sponsor
    sponsored subscribe toolbar widget""".split()
)

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Used to truncate numeric character references. Eight digits already exceed the Unicode range,
# and thousands of digits would make the integer conversion raise.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """A line of text and its markup statistics.

    ``prose`` is the number of non-link characters, ``tags`` the number of tags since the previous
    line, and ``inline`` the number of inline elements that start within the line.
    """

    text: str
    prose: int
    tags: int
    block: str
    inline: int


@dataclass(slots=True)
class Element:
    """An HTML element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive).

    ``furniture`` flags boilerplate, and ``silent`` flags an element whose text is skipped.
    """

    tag: str
    first: int
    furniture: bool = False
    silent: bool = False
    end: int = 0

    @property
    def lines(self) -> slice:
        return slice(self.first, self.end)


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page into its lines, in document order, and its block elements, in post-order."""
    parser = _LineParser()
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks: list[Element] = []
        self._open: list[Element] = []
        self._open_blocks = [""]
        self._open_tags: Counter[str] = Counter()
        self._silenced = 0
        self._text: list[str] = []
        self._linked = 0
        self._tags = 0
        self._inline = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._close("p")
            while self._open_blocks[-1] in IMPLICIT_END_TAGS.get(tag, ()):
                self._pop()
        elif tag == "a":
            self._close("a")
        if tag in BLOCK_TAGS or tag == "br":
            self._end_line()
        self._tags += 1
        if tag in VOID_TAGS or (
            tag == "a" and all(name != "href" for name, _ in attrs)
        ):
            return
        element = Element(tag, len(self.lines), tag in BOILERPLATE_TAGS, tag in SILENT)
        if attrs and tag not in ("html", "body"):
            _apply_attributes(element, attrs)
        self._open.append(element)
        self._open_tags[tag] += 1
        self._silenced += element.silent
        if tag in BLOCK_TAGS:
            self._open_blocks.append(tag)
        else:
            self._inline += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._silenced:
            self._text.append(data)
            if self._open_tags["a"]:
                self._linked += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...`` as a browser does. The inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._pop()
        self._end_line()

    def _close(self, tag: str) -> None:
        """Close an element and its descendants. A misplaced inline end tag never closes a block."""
        if not self._open_tags[tag]:
            return
        if tag in BLOCK_TAGS or tag in SILENT:
            while self._pop().tag != tag:
                pass
            return
        while self._open[-1].tag not in BLOCK_TAGS and self._pop().tag != tag:
            pass

    def _pop(self) -> Element:
        element = self._open.pop()
        if element.tag in BLOCK_TAGS:
            self._end_line()
            self._open_blocks.pop()
            element.end = len(self.lines)
            self.blocks.append(element)
        self._open_tags[element.tag] -= 1
        self._silenced -= element.silent
        return element

    def _end_line(self) -> None:
        if text := " ".join("".join(self._text).split()):
            non_link_chars = max(len(text) - self._linked, 0)
            self.lines.append(
                Line(
                    text,
                    non_link_chars,
                    self._tags,
                    self._open_blocks[-1],
                    self._inline,
                )
            )
            self._tags = 0
        self._text.clear()
        self._linked = self._inline = 0


def _apply_attributes(element: Element, attrs: list[tuple[str, str | None]]) -> None:
    for name, value in attrs:
        if name in ("class", "id") and value and element.tag not in HEADING_TAGS:
            words = map(str.lower, _NAME_PARTS.findall(value))
            element.furniture |= not BOILERPLATE_KEYWORDS.isdisjoint(words)
        elif name == "role":
            element.furniture |= value in BOILERPLATE_ROLES
        elif name == "style" and value:
            element.silent |= bool(_HIDDEN_STYLE.search(value))
        elif name == "hidden" or (name, value) == ("aria-hidden", "true"):
            element.silent = True
    element.silent |= element.furniture and element.tag not in BLOCK_TAGS
