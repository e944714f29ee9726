"""Parse HTML into text blocks, each linked to its ancestor elements.

Crawled pages are rarely well formed. Like a browser, the parser tolerates missing or unmatched end
tags and truncated input. It runs in time linear in the page size, regardless of nesting depth.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements without content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# End-tag patterns for elements whose content is never body text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style svg template textarea title".split()
}
# Start tag -> (tags it implicitly closes, scope boundary tags that prevent this if opened later).
_IMPLIED_END_TAGS = {
    "li": (["li"], ["ul", "ol", "menu"]),
    "dt": (["dt", "dd"], ["dl"]),
    "dd": (["dt", "dd"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
    "a": (["a"], []),
}
_MARKUP = re.compile(
    r"""<(?:
        (/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?
        | !--(?:-?>|.*?(?:--!?>|\Z))
        | [!?/][^>]*+>?
        | \Z
    )""",
    re.DOTALL | re.VERBOSE,
)
# Python refuses to parse integers with thousands of digits, and no code point needs that many.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``number`` is its index in document order, so parents precede children."""

    number: int
    tag: str
    attributes: str
    parent: "Element | None"


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, as (innermost element, text fragment) pairs."""

    element: Element
    pieces: list[tuple[Element, str]]


def parse(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements (synthetic root first) and text blocks, both in document order."""
    parser = _ParserState()
    for text, is_end_tag, tag, attributes in _tokenize(html):
        if text:
            parser.add_text(text)
        if tag == "br":
            parser.add_line_break()
        elif is_end_tag:
            parser.close(tag)
        elif tag:
            parser.open(tag, attributes)
    parser.end_block()
    return parser.elements, parser.blocks


def _tokenize(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. The tag name is empty for comments, scripts, etc."""
    position = 0
    while match := _MARKUP.search(html, position):
        text = html[position : match.start()]
        position = match.end()
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag in _RAW_TEXT_END_PATTERNS and not slash:
            if not attributes.endswith("/"):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
                position = end_match.end() if end_match else len(html)
            tag = ""
        yield text, bool(slash), tag, attributes
    yield html[position:], False, "", ""


class _ParserState:
    """The stack of open elements, plus the elements and blocks parsed so far."""

    def __init__(self):
        root = Element(0, "", "", None)
        self.elements = [root]
        self.stack = [root]
        self.open_blocks = [root]
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.blocks = []
        self.pieces = []
        self.after_break = False

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
        is_blank = text.isspace()
        if self.pieces or not is_blank:
            self.pieces.append((self.stack[-1], text))
            self.after_break &= is_blank

    def add_line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a paragraph break."""
        if self.after_break:
            self.end_block()
        self.add_text(" ")
        self.after_break = True

    def end_block(self) -> None:
        if self.pieces:
            self.blocks.append(Block(self.open_blocks[-1], self.pieces))
            self.pieces = []

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self.end_block()
            enclosing_tag = self.open_blocks[-1].tag
            if (
                enclosing_tag == "p"
                or enclosing_tag in HEADINGS
                and (tag == "p" or tag in HEADINGS)
            ):
                self._pop_to(self.depths[enclosing_tag][-1])
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._deepest, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self.close(self.stack[close_depth].tag)
        if tag in _VOID_TAGS or tag == "head":
            return
        element = Element(len(self.elements), tag, attributes, self.stack[-1])
        self.depths[tag].append(len(self.stack))
        self.elements.append(element)
        self.stack.append(element)
        if is_block:
            self.open_blocks.append(element)

    def close(self, tag: str) -> None:
        depth = self._deepest(HEADINGS if tag in HEADINGS else [tag])
        if tag in BLOCK_TAGS:
            if depth or tag == "p":
                self.end_block()
        elif self.stack[depth].number < self.open_blocks[-1].number:
            # An inline element's end tag does not close block elements opened inside it.
            return
        if depth:
            self._pop_to(depth)

    def _deepest(self, tags: frozenset[str] | list[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none does."""
        return max(
            [depths[-1] for tag in tags if (depths := self.depths.get(tag))], default=0
        )

    def _pop_to(self, depth: int) -> None:
        while len(self.stack) > depth:
            element = self.stack.pop()
            self.depths[element.tag].pop()
            if element is self.open_blocks[-1]:
                self.open_blocks.pop()
