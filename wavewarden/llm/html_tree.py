"""Parse HTML into an element tree and text blocks, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from html.parser import HTMLParser

# HTML tag categories. Only block-level elements split text into separate blocks.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPH_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "li",
    "dt",
    "dd",
    "caption",
    "figcaption",
    "summary",
}
_BLOCK_TAGS = PARAGRAPH_TAGS | set(
    """address article aside blockquote body center details dialog div dl fieldset figure footer
    form header hgroup hr html legend main menu nav ol section table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open blocks it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
_NON_TEXT_TAGS = set(
    """audio button canvas datalist iframe noembed noframes noscript object script select style
    svg template textarea title video""".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Python's string-to-int conversion limit rejects numbers with thousands of digits.
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element. `block` is the element itself or its nearest block-level ancestor."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None" = None
    is_hidden: bool = False
    is_link: bool = False
    block: "Element | None" = None


@dataclass
class Block:
    """The text between two block boundaries, as fragments paired with their innermost element."""

    owner: Element
    pieces: list[tuple[Element, str]]

    @cached_property
    def text(self) -> str:
        return " ".join("".join(fragment for _, fragment in self.pieces).split())

    def without(self, excluded: set[Element]) -> "Block":
        fragments = [
            (element, text) for element, text in self.pieces if element not in excluded
        ]
        return (
            self if len(fragments) == len(self.pieces) else Block(self.owner, fragments)
        )


def parse(html: str) -> tuple[list[Element], list[Block]]:
    """Return all elements in pre-order from a synthetic root, and visible blocks in page order."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_REFERENCE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    builder.close()
    return builder.elements, builder.blocks


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.current = Element("#root", {})
        self.current.block = self.current
        self.elements, self.blocks = [self.current], []
        self.open_tags = Counter()
        self.at_boundary = True

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self.at_boundary = True
            while self.current.block.tag in _IMPLIED_END_TAGS.get(tag, {"p"}):
                self.handle_endtag(self.current.block.tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        parent, attributes = self.current, dict(attrs)
        is_hidden = parent.is_hidden or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        self.current = Element(tag, attributes, parent, is_hidden, is_link)
        self.current.block = self.current if tag in _BLOCK_TAGS else parent.block
        self.elements.append(self.current)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.at_boundary |= tag in _BLOCK_TAGS
        while self.open_tags[tag]:
            closed, self.current = self.current, self.current.parent
            self.open_tags[closed.tag] -= 1
            self.at_boundary |= closed.block is closed
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if self.current.is_hidden or (self.at_boundary and data.isspace()):
            return
        if self.at_boundary:
            self.blocks.append(Block(self.current.block, []))
            self.at_boundary = False
        self.blocks[-1].pieces.append((self.current, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...]>` as browsers do; the base class rejects unknown keywords."""
        return self.parse_bogus_comment(i, report)


def _is_hidden(attributes: dict) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )
