"""Parse real-world HTML into an element tree and a list of text blocks.

Parsing runs in linear time and without recursion, even on malformed or deeply nested pages.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

# Tag categories: void elements (no content), non-rendered elements (raw text that is not
# displayed), and block-level elements (which start a new text block).
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Start tag -> (open tags it implicitly closes, containers that prevent this if nested in between).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ("div", "li", "p", "td")),
}

_MARKUP = re.compile(
    r"""<(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
          (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <!--(?:-?>|.*?(?:--!?>|\Z))
      | <[!?/][^>]*+>?""",
    re.VERBOSE | re.DOTALL,
)
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``number`` is its index in document order; parents precede children."""

    number: int
    tag: str
    attributes: str
    parent: int
    block: int
    in_link: bool


@dataclass(slots=True)
class Block:
    """One rendered paragraph, stored as text spans paired with their innermost elements."""

    element: Element
    pieces: list[tuple[Element, str]]


class Page:
    """A parsed page: ``elements`` and ``blocks`` in document order, with a synthetic root at 0."""

    def __init__(self, html: str):
        self.elements = [Element(0, "html", "", 0, 0, False)]
        self.blocks: list[Block] = []
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[tuple[Element, str]] = []

        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos = markup.end()
            closing, tag, attributes = markup.groups()
            if not tag:
                continue
            tag = tag.lower()
            if closing:
                self._end(tag)
            elif tag not in _NON_RENDERED_TAGS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                pos = _NON_RENDERED_END_PATTERNS[tag].search(html, pos).start()
        self._add_text(html[pos:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            # Truncate long numeric entities to stay under Python's int conversion digit limit.
            # Eight digits are already outside the Unicode range.
            text = unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))
        if text:
            self._pieces.append((self._open[-1], text))

    def _end_block(self) -> None:
        if self._pieces:
            self.blocks.append(Block(self.elements[self._open[-1].block], self._pieces))
            self._pieces = []

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end("p")
        if tag in _IMPLIED_END_TAGS:
            open_depth, container_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if open_depth > container_depth:
                self._close_down_to(open_depth)
        if tag == "br":
            self._add_text(" ")
        elif tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            parent, idx = self._open[-1], len(self.elements)
            block = idx if tag in _BLOCK_TAGS else parent.block
            in_link = parent.in_link or tag == "a" and "href" in attributes.lower()
            self.elements.append(
                Element(idx, tag, attributes, parent.number, block, in_link)
            )
            self._depths[tag].append(len(self._open))
            self._open.append(self.elements[-1])

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if depths := self._depths[tag]:
            # An inline end tag must not close a block that was opened inside that element.
            if (
                tag in _BLOCK_TAGS
                or self._open[depths[-1]].block == self._open[-1].block
            ):
                self._close_down_to(depths[-1])

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
