"""Parsing of possibly malformed HTML into text blocks and their containing elements."""

import html
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements: those for text content, and containers for page layout.
TEXT_BLOCK_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary "
    "ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header main menu nav section "
    "table tbody td tfoot th thead tr".split()
)

# Elements whose content is not markup, and inline elements whose content is not readable text.
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
CONTROL_TAGS = frozenset("audio button canvas object select svg template video".split())
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# A start tag closes an open element in the first set, unless one in the second lies between them.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

_BLOCK_TAGS = TEXT_BLOCK_TAGS | CONTAINER_TAGS
_MARKUP = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element that can contain text. Elements with the same ``path`` have the same sequence
    of tags and classes from the root. ``names`` holds the class, id and role attribute values.
    """

    __slots__ = ("tag", "names", "parent", "depth", "path", "is_hidden")

    def __init__(
        self, tag: str, names: str, parent: "Element | None", path: int, is_hidden: bool
    ) -> None:
        self.tag = tag
        self.names = names
        self.parent = parent
        self.depth = parent.depth + 1 if parent else 0
        self.path = path
        self.is_hidden = is_hidden


class Block(NamedTuple):
    """Visible text between two block boundaries, with the innermost element that contains all of it
    and the number of characters inside links.
    """

    element: Element
    text: str
    link_chars: int


class Page:
    """A parsed HTML page: its ``elements``, parents first, and its ``blocks`` in document order."""

    def __init__(self, source: str) -> None:
        self.elements = [Element("body", "", None, 0, False)]
        self.blocks: list[Block] = []
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = {}
        self._paths: dict[tuple, int] = {}
        self._pieces: list[str] = []
        self._holder: Element | None = None
        self._link_chars = 0
        self._link_depth = 0
        for text, is_end_tag, tag, raw_attributes in _iter_tags(source):
            if text and not self._open[-1].is_hidden:
                self._read(text)
            if tag == "a":
                is_link = not is_end_tag and "href" in raw_attributes.lower()
                self._link_depth = len(self._open) if is_link else 0
            if tag == "br":
                self._pieces.append(" ")
            elif tag == "hr":
                self._end_block()
            elif is_end_tag:
                self._close(self._innermost(HEADINGS if tag in HEADINGS else (tag,)))
            elif tag not in VOID:
                self._start(tag, raw_attributes)
        self._end_block()

    def _read(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
        self._pieces.append(text)
        if text.isspace():
            return
        if self._link_depth:
            self._link_chars += len(text.strip())
        ancestor = self._holder or self._open[-1]
        while (
            ancestor.depth >= len(self._open)
            or self._open[ancestor.depth] is not ancestor
        ):
            ancestor = ancestor.parent
        self._holder = ancestor

    def _start(self, tag: str, raw_attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            self._close(self._innermost(("p",)))
            if tag in IMPLIED_END_TAGS:
                sibling_depth, boundary_depth = map(
                    self._innermost, IMPLIED_END_TAGS[tag]
                )
                self._close(sibling_depth if sibling_depth > boundary_depth else 0)
        elif tag in ("html", "head") or raw_attributes.endswith("/"):
            return
        attributes = {
            n.lower(): value.strip("\"'")
            for n, value in _ATTRIBUTE.findall(raw_attributes)
        }
        names = " ".join(
            attributes[name] for name in ("class", "id", "role") if name in attributes
        )
        parent = self._open[-1]
        is_hidden = (
            tag in CONTROL_TAGS
            or "hidden" in attributes
            or ("style" in attributes and bool(_INVISIBLE.search(attributes["style"])))
        )
        # Track an inline element only if it is hidden or named, or could close one that is.
        if is_block or is_hidden or names or self._depths.get(tag):
            path_key = (parent.path, tag, attributes.get("class"))
            path = self._paths.setdefault(path_key, len(self._paths) + 1)
            self.elements.append(
                Element(tag, names, parent, path, is_hidden or parent.is_hidden)
            )
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(self.elements[-1])

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching any of ``tags``, or 0 if none."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _close(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            self._depths[self._open.pop().tag].pop()
        if self._link_depth > len(self._open):
            self._link_depth = 0

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(self._holder, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._holder, self._link_chars = [], None, 0


def _iter_tags(source: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is end tag, tag name, raw attributes) for each tag.

    Comments, declarations, raw text elements and the end of input are yielded as unnamed end tags.
    """
    pos = 0
    while markup := _MARKUP.search(source, pos):
        text = source[pos : markup.start()]
        pos = markup.end()
        slash, tag, raw_attributes = markup.groups("")
        tag = tag.lower()
        if tag in RAW_TEXT_TAGS and not slash:
            if not raw_attributes.endswith("/"):
                end_match = re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE).search(
                    source, pos
                )
                pos = end_match.start()
            tag = ""
        yield text, bool(slash) or not tag, tag, raw_attributes
    yield source[pos:], True, "", ""
