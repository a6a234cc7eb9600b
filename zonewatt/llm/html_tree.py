"""Single-pass HTML parser that builds an element tree and text blocks, and tolerates malformed markup."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Tag names, grouped by HTML parsing rules.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_IMPLIED_TAGS = frozenset(("html", "head", "body"))
# Start tag -> (tags it implicitly closes, scope tags). An element is not closed while a scope tag is open inside it.
_IMPLIED_END_TAGS = {
    "li": ("li", "ul ol menu"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "tr": ("tr", "table"),
    "td": ("td th", "table"),
    "th": ("td th", "table"),
    "a": ("a", ""),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `number` is its index in document order; `block` is its nearest block-level ancestor or self."""

    number: int
    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    block: "Element | None" = None


class TextRun(NamedTuple):
    """The text between two tags, with its parent element and whether it is part of a link."""

    text: str
    element: Element
    is_link: bool


class Page:
    """A parsed page: its `elements`, root first, and its `blocks`, which group text runs between block boundaries."""

    def __init__(self, html: str):
        root = Element(0, "body", {}, None)
        root.block = root
        self.elements, self.blocks = [root], [[]]
        self._open = [root]
        # Maps each tag to the indices of its open elements in the `_open` stack.
        self._depths = defaultdict(list)
        self._after_break = False
        position = 0
        while match := _MARKUP.search(html, position):
            self._add_text(html[position : match.start()])
            position, (closing_slash, tag, raw_attributes) = match.end(), match.groups(
                ""
            )
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag in _RAW_TEXT_END and not raw_attributes.endswith("/"):
                position = _RAW_TEXT_END[tag].search(html, position).end()
            elif tag and tag not in _IMPLIED_TAGS:
                self._start(tag, raw_attributes)
        self._add_text(html[position:])

    def _add_text(self, text: str) -> None:
        if text:
            anchor_depths = self._depths["a"]
            is_link = (
                bool(anchor_depths)
                and "href" in self._open[anchor_depths[-1]].attributes
            )
            self.blocks[-1].append(
                TextRun(_decode_references(text), self._open[-1], is_link)
            )
            self._after_break &= text.isspace()

    def _end_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag == "br":
            # A single <br> becomes a space. Two in a row end the block, as some pages use them instead of <p>.
            if self._after_break:
                self._end_block()
            self._add_text(" ")
            self._after_break = True
        if tag in BLOCK_TAGS:
            self._end_block()
            self._close_from(self._depth("p"))
            if self._open[-1].block.tag in HEADING_TAGS:
                self._close_from(self._depth(self._open[-1].block.tag))
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                self._depth(*names.split()) for names in _IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self._close_from(close_depth)
        if tag in _VOID_TAGS or (
            tag not in BLOCK_TAGS and tag != "a" and raw_attributes.endswith("/")
        ):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        element = Element(len(self.elements), tag, attributes, self._open[-1])
        element.block = element if tag in BLOCK_TAGS else element.parent.block
        self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def _end(self, tag: str) -> None:
        depth = self._depth(tag)
        # An inline end tag such as </b> does not close a block that was opened inside it.
        if (
            tag in BLOCK_TAGS
            or tag == "a"
            or self._open[depth].block is self._open[-1].block
        ):
            self._close_from(depth)

    def _depth(self, *tags: str) -> int:
        """Return the stack depth of the innermost open element matching one of `tags`, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_from(self, depth: int) -> None:
        while depth and len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            if element.block is element:
                self._end_block()


def _decode_references(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate numeric references: int() rejects thousands of digits, and no valid code point has more than seven.
    return unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
