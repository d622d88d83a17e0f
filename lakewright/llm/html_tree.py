"""Lenient HTML parser that produces an element tree and text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

# Element categories from the HTML standard that are relevant to text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# These tags wrap the whole page or contain no text, so they add no structural information.
IGNORED_TAGS = frozenset(("body", "head", "html"))
# Start tag -> (open tags it implicitly closes, scope tags that prevent this if opened later).
IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "li": (("li",), ("menu", "ol", "ul")),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+) (?:>|\Z)
           | !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.I) for tag in RAW_TEXT_TAGS
}


@dataclass(slots=True, eq=False)
class Element:
    """A tree node. ``parent`` and ``block`` (the nearest block element) index ``Page.elements``."""

    tag: str
    attributes: dict[str, str]
    parent: int
    block: int
    in_link: bool


@dataclass(slots=True)
class Page:
    """A parsed page: its elements in document order, root first, and its text blocks.

    A block is the text between two block boundaries, stored as (element index, text) runs.
    """

    elements: list[Element] = field(
        default_factory=lambda: [Element("", {}, -1, 0, False)]
    )
    blocks: list[list[tuple[int, str]]] = field(default_factory=lambda: [[]])


class _TreeBuilder:
    def __init__(self) -> None:
        self.page = Page()
        self._open = [0]
        self._open_by_tag: defaultdict[str, list[int]] = defaultdict(list)
        self._after_line_break = False

    def text(self, text: str) -> None:
        if not text.isspace():
            self._after_line_break = False
        self.page.blocks[-1].append((self._open[-1], unescape(text)))

    def start(self, tag: str, attribute_text: str) -> None:
        if tag == "br":
            if self._after_line_break:
                self._end_block()
            self.text(" ")
            self._after_line_break = True
        if tag in BLOCK_TAGS:
            self.end("p")
        if tag in IMPLIED_END_TAGS:
            close_index, scope_index = (
                max(map(self._innermost, tags), default=0)
                for tags in IMPLIED_END_TAGS[tag]
            )
            if close_index > scope_index:
                self._close(close_index)
        if tag in VOID_TAGS or (attribute_text.endswith("/") and tag != "a"):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attribute_text)
        }
        elements = self.page.elements
        index = len(elements)
        parent = elements[self._open[-1]]
        block = index if tag in BLOCK_TAGS else parent.block
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        elements.append(Element(tag, attributes, self._open[-1], block, in_link))
        self._open.append(index)
        self._open_by_tag[tag].append(index)

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        index = (
            max(map(self._innermost, HEADINGS))
            if tag in HEADINGS
            else self._innermost(tag)
        )
        if index:
            self._close(index)

    def _innermost(self, tag: str) -> int:
        indexes = self._open_by_tag.get(tag)
        return indexes[-1] if indexes else 0

    def _close(self, index: int) -> None:
        while self._open[-1] >= index:
            self._open_by_tag[self.page.elements[self._open.pop()].tag].pop()

    def _end_block(self) -> None:
        if self.page.blocks[-1]:
            self.page.blocks.append([])


def parse_html(html: str) -> Page:
    """Parse arbitrary text as HTML, in linear time and without recursion.

    Unclosed elements are closed with their parent and unmatched end tags are ignored. Comments,
    scripts and styles yield no text. A single ``<br>`` becomes a space; two in a row end the block.
    """
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            builder.text(html[position : match.start()])
        position = match.end()
        closing_slash, name, attribute_text = match.groups()
        if not name or (tag := name.lower()) in IGNORED_TAGS:
            continue
        if closing_slash:
            builder.end(tag)
        elif tag not in RAW_TEXT_TAGS:
            builder.start(tag, attribute_text)
        elif not attribute_text.endswith("/"):
            position = _RAW_TEXT_END[tag].search(html, position).end()
    if position < len(html):
        builder.text(html[position:])
    return builder.page
