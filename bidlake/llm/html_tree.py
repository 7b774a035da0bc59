"""Parse HTML, even if malformed, into an element tree and text blocks in linear time."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

# Element categories, based on the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))

# Maps a start tag to (open tags it implicitly closes, scope boundary tags that prevent this).
_IMPLIED_ENDS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Unterminated markup matches to the end of the input, so no match is ever retried.
_MARKUP = re.compile(
    r"<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+\"[^\"]*+\"?|=\s*+'[^']*+'?|=)*+)>?"
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_IRREGULAR_SPACE = re.compile(r"[\t-\r][ \t-\r]*| [ \t-\r]+")
_LONG_NUMBER = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. `box` is its nearest block-level ancestor, or itself if block-level."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    depth: int = 0
    box: Element | None = None
    in_link: bool = False


@dataclass(eq=False, slots=True)
class Block:
    """A run of inline content directly inside the block element `box`, stored as text fragments."""

    box: Element
    pieces: list[tuple[Element, str]] = field(default_factory=list)


def collapse_space(text: str) -> str:
    """Collapse each run of ASCII whitespace to a single space, and trim."""
    return _IRREGULAR_SPACE.sub(" ", text).strip(" ")


def _unescape(text: str) -> str:
    # Truncate to eight digits, already beyond the Unicode range, to avoid Python's int digit limit.
    return html.unescape(_LONG_NUMBER.sub(r"&#\1", text) if "&#" in text else text)


class Page:
    """A parsed page: `elements` in document order (parents before children) and text `blocks`."""

    def __init__(self, markup: str) -> None:
        root = Element("body", {}, None)
        root.box = root
        self.elements = [root]
        self.blocks: list[Block] = []
        self._open = [root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._in_block = self._after_break = False

        position = 0
        while match := _MARKUP.search(markup, position):
            self._text(markup[position : match.start()])
            position = match.end()
            is_end_tag, tag, attributes = match.groups("")
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS and not attributes.endswith("/"):
                position = _RAW_TEXT_END[tag].search(markup, position).start()
            elif tag and tag not in _DOCUMENT_TAGS:
                self._start(tag, attributes)
        self._text(markup[position:])

    def _text(self, text: str) -> None:
        is_blank = not text or text.isspace()
        if is_blank and not self._in_block:
            return
        if not self._in_block:
            self.blocks.append(Block(self._open[-1].box))
        self.blocks[-1].pieces.append((self._open[-1], _unescape(text)))
        self._in_block, self._after_break = True, self._after_break and is_blank

    def _depth(self, *tags: str) -> int:
        """Return the depth of the innermost open element matching `tags`, or 0 if there is none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths[tag])), default=0
        )

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            tag = self._open.pop().tag
            self._depths[tag].pop()
            self._in_block &= tag not in BLOCK_TAGS

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            # A single <br> is whitespace; two in a row start a new paragraph.
            self._text(" ")
            self._in_block &= not self._after_break
            self._after_break = True
        if tag in BLOCK_TAGS:
            self._in_block = False
            self._close_from(self._depth("p"))
        if tag in _IMPLIED_ENDS:
            tags_to_close, scope_tags = _IMPLIED_ENDS[tag]
            if self._depth(*tags_to_close) > self._depth(*scope_tags):
                self._close_from(self._depth(*tags_to_close))
        if tag in VOID_TAGS or (
            attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            return
        attr_map = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        parent = self._open[-1]
        element = Element(tag, attr_map, parent, len(self._open))
        element.box = element if tag in BLOCK_TAGS else parent.box
        element.in_link = parent.in_link or (tag == "a" and "href" in attr_map)
        self._depths[tag].append(element.depth)
        self._open.append(element)
        self.elements.append(element)

    def _end(self, tag: str) -> None:
        self._in_block &= tag not in BLOCK_TAGS
        self._close_from(
            self._depth(*HEADINGS) if tag in HEADINGS else self._depth(tag)
        )
