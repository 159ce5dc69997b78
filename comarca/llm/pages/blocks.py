"""Split an HTML page into leaf blocks: the runs of text between two block-level tags.

No DOM tree is built. A stack of open elements provides each block's path as a bitmask, so parsing
is linear in the page size, however deeply nested or malformed the markup is.
"""

import re
from collections import defaultdict
from functools import reduce
from html import unescape
from operator import and_, or_
from typing import NamedTuple

from comarca.llm.pages import markup

# One bit per page section, followed by one bit per block-level tag.
PATH_BITS = len(markup.PAGE_SECTIONS) + len(markup.BLOCK_TAGS)
PART_BITS = {section: 1 << bit for bit, section in enumerate(markup.PAGE_SECTIONS)}
NON_CONTENT_MASK = sum(PART_BITS.values()) - PART_BITS["content"]
TAG_BITS = {
    tag: 1 << bit
    for bit, tag in enumerate(markup.BLOCK_TAGS, len(markup.PAGE_SECTIONS))
}

_PART_OF_TAG, _PART_OF_WORD = (
    {
        name: PART_BITS[section]
        for section, names in markup.PAGE_SECTIONS.items()
        for name in names[kind].split()
    }
    for kind in range(2)
)

# An unclosed construct extends to the end of the page, as it does in a browser.
_MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(?P<raw>{'|'.join(markup.RAW_TAGS)})(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)"
    r"""|(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>?"""
    r"|[!?/][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A run of text and its position in the page structure.

    ``path`` is the bitmask of all enclosing elements, ``holder`` that of the innermost block-level
    element, and ``nearest`` the section bits of the innermost element that has any. ``parent``
    identifies the parent element, so siblings share its value. ``closed`` and ``opened`` count the
    nesting levels closed and opened since the previous block.
    """

    text: str
    path: int
    holder: int
    nearest: int
    parent: int
    link_share: float
    closed: int
    opened: int


class _Element(NamedTuple):
    tag: str = ""
    own: int = 0
    path: int = 0
    nearest: int = 0
    is_hidden: bool = False
    start: int = 0


def leaf_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in page order, with entities decoded and whitespace collapsed."""
    parser, position = _PageParser(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        is_end_tag, tag, attributes = match.group("end", "tag", "rest")
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes, position)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _PageParser:
    """Track the stack of open elements and buffer the text since the last block-level tag."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._holders = [0]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._texts: list[str] = []
        self._around: list[_Element] = []
        self._linked = 0
        self._last_level = self._lowest_level = 1

    def start(self, tag: str, attributes: str, position: int) -> None:
        if tag in TAG_BITS:
            self.end_block()
            self._end_implied(tag)
        elif tag == "br":
            self.add_text(" ")
        elif tag == "a":
            self.end(tag)
        if tag in markup.VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        # Classes on <html> and <body> describe the page layout, not the role of its text.
        section_bits, is_hidden = _parse_attributes(
            "" if tag in ("html", "body") else attributes
        )
        section_bits |= _PART_OF_TAG.get(tag, 0)
        parent = self._open[-1]
        own_bits = section_bits | TAG_BITS.get(tag, 0)
        is_hidden = is_hidden or parent.is_hidden or tag in markup.NON_RENDERED_TAGS
        self._depths[tag].append(len(self._open))
        if tag in TAG_BITS:
            self._holders.append(len(self._open))
        nearest = section_bits or parent.nearest
        self._open.append(
            _Element(
                tag, own_bits, own_bits | parent.path, nearest, is_hidden, position
            )
        )

    def end(self, tag: str) -> None:
        depth = self._innermost([tag])
        if tag in TAG_BITS:
            self.end_block()
        # Ignore unmatched end tags, and inline end tags for elements outside the current block.
        if depth > (0 if tag in TAG_BITS else self._holders[-1]):
            self._close(depth)

    def add_text(self, raw_text: str) -> None:
        if self._open[-1].is_hidden:
            return
        # Truncate long numeric references: int() rejects thousands of digits, and eight digits
        # already exceed the Unicode range.
        text = (
            unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._texts.append(text)
        if text.strip():
            self._around.append(self._open[-1])
            self._linked += len(text) if self._depths["a"] else 0

    def end_block(self) -> None:
        if self._around:
            text = " ".join("".join(self._texts).split())
            level = len(self._holders)
            block = Block(
                text,
                path=reduce(and_, (element.path for element in self._around)),
                holder=self._open[self._holders[-1]].own,
                nearest=reduce(and_, (element.nearest for element in self._around))
                or self._open[self._holders[-1]].nearest,
                parent=self._open[self._holders[-2:][0]].start,
                link_share=min(self._linked / len(text), 1),
                closed=self._last_level - self._lowest_level,
                opened=level - self._lowest_level,
            )
            self.blocks.append(block)
            self._last_level = self._lowest_level = level
        self._texts, self._around, self._linked = [], [], 0

    def _end_implied(self, tag: str) -> None:
        if self._open[self._holders[-1]].tag == "p":
            self._close(self._holders[-1])
        tags_to_close, scope_tags = markup.IMPLIED_END_TAGS.get(tag, ((), ()))
        if tags_to_close and (
            depth := self._innermost(tags_to_close)
        ) > self._innermost(scope_tags):
            self._close(depth)

    def _innermost(self, tags: list[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
        while self._holders[-1] >= depth:
            self._holders.pop()
        self._lowest_level = min(self._lowest_level, len(self._holders))


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return the page-section bitmask implied by an element's attributes, and whether it is hidden."""
    if not attributes:
        return 0, False
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    section_bits = 0
    for name in " ".join(
        values.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if words and not (
            words[0] in markup.STATE_PREFIXES or words[-1] in markup.STATE_SUFFIXES
        ):
            name_bits = reduce(or_, (_PART_OF_WORD.get(word, 0) for word in words))
            # Names like "main-menu" or "post-footer" are not content, but "content-sidebar" may be.
            is_more_specific = name_bits & ~(
                PART_BITS["content"] | PART_BITS["sidebar"]
            )
            section_bits |= (
                name_bits & ~PART_BITS["content"] if is_more_specific else name_bits
            )
    return section_bits, "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
