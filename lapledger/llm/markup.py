"""A lenient HTML parser that converts a page into a list of elements and a list of text fragments.

Parsing is non-recursive and runs in linear time on any input. Unclosed tags follow HTML's implied
end tag rules in the common cases. Unmatched end tags, comments, scripts and styles are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

_TOKEN_PATTERN = re.compile(
    r"""
    <(?: !--(?:-?>|.*?(?:-->|\Z))
       | [!?][^>]*+>?
       | (script|style|title|textarea|noscript|iframe|xmp)(?=[\s/>])[^>]*+(?:(?<=/)>|.*?(?:</\1\s*+>|\Z))
       | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
    ) | ([^<]++|<)
    """,
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
# Python rejects very long integer strings, and eight significant digits already exceed the Unicode range.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset("a b big code em font i s small span strong u".split())
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Start tag -> (sibling tags it implicitly closes, scope tags that stop the search for an open sibling).
_IMPLIED_END_TAGS = {
    "a": (("a",), ("td", "th")),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}


class Element:
    """An HTML element. Its text is the page's ``pieces[first:last]``, and ``parent`` is its parent's index."""

    __slots__ = ("tag", "attributes", "parent", "first", "last")

    def __init__(self, tag: str, attributes: str, parent: int, first: int):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.first = first
        self.last = first


class Page:
    """A parsed page, with its ``elements`` in document order, starting with the body.

    ``pieces`` holds the text fragments, with ``None`` marking block boundaries.
    ``own_chars`` holds each element's character count, excluding the text of its descendants.
    """

    def __init__(self, html: str):
        self.elements = [Element("body", "", 0, 0)]
        self.own_chars = [0]
        self.pieces: list[str | None] = []
        self._open = [0]
        self._depths_of: defaultdict[str, list[int]] = defaultdict(list)
        for _, closing_slash, name, attributes, text in _TOKEN_PATTERN.findall(
            html.removeprefix("\N{BYTE ORDER MARK}")
        ):
            if text:
                text = (
                    unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                    if "&" in text
                    else text
                )
                self.pieces.append(text)
                self.own_chars[self._open[-1]] += len(text.strip())
            elif not name or (tag := name.lower()) in _DOCUMENT_TAGS:
                continue
            elif tag == "br":
                self.pieces.append(" ")
            elif closing_slash:
                self._end(tag)
            else:
                self._start(tag, attributes)
        self._close_from(1)
        self.elements[0].last = len(self.pieces)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            sibling_tags, scope_tags = _IMPLIED_END_TAGS[tag]
            if (depth := self._innermost(sibling_tags)) and depth > self._innermost(
                scope_tags
            ):
                self._close_from(depth)
        if tag in BLOCK_TAGS:
            if paragraph_depths := self._depths_of["p"]:
                self._close_from(paragraph_depths[-1])
            self.pieces.append(None)
        self.elements.append(Element(tag, attributes, self._open[-1], len(self.pieces)))
        self.own_chars.append(0)
        if tag not in _VOID_TAGS and not (
            attributes == "/" or attributes.endswith((" /", '"/', "'/"))
        ):
            self._depths_of[tag].append(len(self._open))
            self._open.append(len(self.elements) - 1)

    def _end(self, tag: str) -> None:
        if tag in HEADING_TAGS:
            depth = self._innermost(HEADING_TAGS)
        else:
            depth = depths[-1] if (depths := self._depths_of[tag]) else 0
        # A misnested formatting end tag must not close a block that was opened after its start tag.
        if depth and (
            tag not in _FORMATTING_TAGS
            or self.elements[self._open[-1]].tag not in BLOCK_TAGS
        ):
            self._close_from(depth)

    def _innermost(self, tags: tuple[str, ...] | frozenset[str]) -> int:
        """Return the depth of the innermost open element matching any of ``tags``, or 0 if there is none."""
        max_depth = 0
        for tag in tags:
            if (depths := self._depths_of.get(tag)) and depths[-1] > max_depth:
                max_depth = depths[-1]
        return max_depth

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self.elements[self._open.pop()]
            self._depths_of[element.tag].pop()
            element.last = len(self.pieces)
            if element.tag in BLOCK_TAGS:
                self.pieces.append(None)
