"""Parse an HTML page into a tree of block elements, tolerating malformed markup like a browser.

Inline markup is flattened to text, except for hidden elements and ads, whose text is dropped. The
parser never recurses or rescans the stack of open elements, so it runs in linear time and has no
nesting limit.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from xxhash import xxh64

from railspark.llm.markings import AD_AND_COMMENT_WORDS, is_hidden, marks

# Elements that start a new block of text.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Void elements that end a line.
BREAK_TAGS = frozenset(["br", "hr"])
# Elements whose attributes never hide text: other void elements and those wrapping the whole page.
IGNORED_TAGS = frozenset(
    "area base body col embed html img input link meta source track wbr".split()
)
# Elements whose content is never page text. Unclosed raw text elements run to the end of the input.
RAW_TEXT_TAGS = frozenset(["script", "style", "textarea"])
SKIPPED_CONTENT_TAGS = RAW_TEXT_TAGS | frozenset(
    "audio button canvas iframe noscript object select svg template title video".split()
)
# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (/?)([a-zA-Z][^\s/>]*+) ((?:=\s*+"[^"]*+" | =\s*+'[^']*+' | [^>=]++ | =)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_END_TAGS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in SKIPPED_CONTENT_TAGS
}
_RELEVANT_ATTRIBUTE_HINT = re.compile("class|hidden|style", re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block element whose subtree contains the text blocks `Page.blocks[first:last]`."""

    tag: str
    attributes: dict[str, str]
    parent: int | None
    first: int
    last: int = 0
    digest: int = 0
    has_children: bool = False


@dataclass(slots=True)
class Block:
    """The text between two block boundaries. `owner` is the index of the enclosing element."""

    text: str
    owner: int


@dataclass
class Page:
    """A parsed page: its elements in document order, root first, and its text blocks.

    An element's `digest` hashes its tag and contents. Attributes are excluded because they often
    hold a page-specific id or mark the active menu item.
    """

    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def parse(source: str) -> Page:
    """Parse any string as HTML.

    Unclosed elements are closed with their parent, and unmatched end tags are ignored.
    """
    builder, position = _PageBuilder(), 0
    while match := _MARKUP.search(source, position):
        if match.start() > position:
            builder.add_text(source[position : match.start()])
        position = match.end()
        is_end_tag, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif tag not in SKIPPED_CONTENT_TAGS:
            builder.start(tag, attributes)
        elif tag not in builder.never_ended and not attributes.endswith("/"):
            if end_match := _END_TAGS[tag].search(source, position):
                position = end_match.end()
            elif tag in RAW_TEXT_TAGS:
                position = len(source)
            else:
                builder.never_ended.add(tag)
    builder.add_text(source[position:])
    return builder.finish()


def _parse_attributes(source: str) -> dict[str, str]:
    return {name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)}


@dataclass(slots=True)
class _SkippedInline:
    """An inline element being skipped: its tag, same-tag nesting count and block depth."""

    tag: str
    nested: int
    depth: int


class _PageBuilder:
    def __init__(self) -> None:
        self.never_ended: set[str] = set()
        self._page = Page()
        self._open: list[tuple[int, Element, xxh64]] = []
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._muted: _SkippedInline | None = None
        self._push("", {})

    def add_text(self, text: str) -> None:
        if self._muted:
            return
        if "&" in text:
            text = html.unescape(_OVERSIZED_CHAR_REF.sub("�", text))
        self._pieces.append(text)

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                innermost := self._open[-1][1].tag
            ) == "p" or innermost in IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            self._push(tag, _parse_attributes(attributes))
        elif tag in BREAK_TAGS:
            self._end_block()
        elif self._muted:
            self._muted.nested += tag == self._muted.tag
        elif (
            tag not in IGNORED_TAGS
            and _RELEVANT_ATTRIBUTE_HINT.search(attributes)
            and not attributes.endswith("/")
        ):
            parsed = _parse_attributes(attributes)
            if is_hidden(parsed) or marks(parsed, "class") & AD_AND_COMMENT_WORDS:
                self._muted = _SkippedInline(tag, 1, len(self._open))

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if tag in HEADING_TAGS and self._open[-1][1].tag in HEADING_TAGS:
                self._pop()
            elif self._open_tags[tag]:
                while self._pop() != tag:
                    pass
        elif self._muted and tag == self._muted.tag:
            self._muted.nested -= 1
            if not self._muted.nested:
                self._muted = None

    def finish(self) -> Page:
        self._end_block()
        while self._open:
            self._pop()
        return self._page

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                owner, _, hasher = self._open[-1]
                self._page.blocks.append(Block(text, owner))
                hasher.update(f"{text}\n")
            self._pieces = []

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1][0] if self._open else None
        element = Element(tag, attributes, parent, len(self._page.blocks))
        self._open.append((len(self._page.elements), element, xxh64(f"<{tag}>")))
        self._open_tags[tag] += 1
        self._page.elements.append(element)

    def _pop(self) -> str:
        _, element, hasher = self._open.pop()
        self._open_tags[element.tag] -= 1
        if self._muted and self._muted.depth > len(self._open):
            self._muted = None
        element.last, element.digest = len(self._page.blocks), hasher.intdigest()
        if self._open and element.last > element.first:
            _, parent, parent_hasher = self._open[-1]
            parent.has_children = True
            parent_hasher.update(hasher.digest())
        return element.tag
