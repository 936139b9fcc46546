"""Parse HTML into leaf blocks of visible text, tolerating malformed markup as browsers do."""

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import Self

VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_TEXT_TAGS = set("audio canvas datalist object select svg template video".split())
# Open elements that each start tag implicitly closes. Any block-level tag also closes a paragraph.
IMPLIED_END_TAGS = {
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    "li": {"li"},
    "body": {"head"},
}
# Tags that have their own bit in the path vector.
TAGS = (
    "a article aside blockquote button dd div figcaption footer form h1 h2 h3 h4 header label li "
    "main nav ol p pre section table td ul"
).split()
# Tags and class, id or role keywords that hint at the purpose of a page section.
HINTS = {
    "comments": "comment comments replies reply discussion responses thread kommentare comentarios",
    "advert": "ad ads advert advertisement advertising sponsor sponsored promo werbung pub anuncio",
    "notice": "notice cookie cookies consent gdpr banner alert popup modal dialog paywall",
    "form": "form newsletter subscribe signup login search button label",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar",
    "sidebar": "aside sidebar side rail widget related recommended share social tags complementary",
    "footer": "footer foot ftr bottom copyright legal colophon contentinfo",
    "header": "header masthead hdr topbar top logo byline",
    "article": "article main content post entry story",
}
NAME_BUCKETS = 24
PATH_BITS = len(TAGS) + len(HINTS) + NAME_BUCKETS
TAG_BIT = {tag: 1 << i for i, tag in enumerate(TAGS)}
HINT_BIT = {hint: 1 << len(TAGS) + i for i, hint in enumerate(HINTS)}

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``path`` is a bitmask of its and its ancestors' tags, hints and name hashes.

    ``hint`` is the innermost hint, and ``prose`` counts the non-link characters in the element.
    """

    tag: str
    parent: Self | None = None
    container: Self | None = None
    depth: int = 0
    path: int = 0
    hint: str | None = None
    unseen: bool = False
    prose: int = 0

    @property
    def block(self) -> Self:
        return self.container if self.tag in INLINE_TAGS else self


@dataclass(slots=True)
class Block:
    """A run of text starting at ``offset``, inside ``element`` and under the root ``page``.

    ``shared_depth`` is the depth of its lowest common ancestor with the previous block.
    """

    text: str
    offset: int
    element: Element
    page: Element
    path: int
    hint: str | None
    link_share: float
    shared_depth: int


def parse_leaf_blocks(html: str) -> list[Block]:
    """Return the page's blocks in order, with entities decoded and whitespace collapsed.

    Block-level tags and line breaks end a block. Scripts, styles and hidden elements are skipped.
    """
    parser = _PageParser()
    for offset, text, is_end_tag, tag, attributes in _tokenize(html):
        if text:
            parser.add_text(text, offset)
        if tag and tag not in INLINE_TAGS:
            parser.end_block()
        if tag and is_end_tag:
            parser.close(tag)
        elif tag:
            parser.open(tag, attributes)
    parser.end_block()
    while parser.current.parent:
        parser.leave()
    return parser.blocks


def _tokenize(html: str) -> Iterator[tuple[int, str, bool, str, str]]:
    """Yield each text run with its offset and next tag, skipping comments and raw text elements."""
    pos = 0
    while markup := _MARKUP.search(html, pos):
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        is_raw_text = tag in RAW_TEXT_TAGS
        yield pos, html[pos : markup.start()], bool(closing), (
            "" if is_raw_text else tag
        ), attributes
        pos = markup.end()
        if is_raw_text and not closing:
            pos = _RAW_TEXT_END[tag].search(html, pos).end()
    yield pos, html[pos:], False, "", ""


class _PageParser:
    """Tracks the open elements and the text fragments of the current block."""

    def __init__(self):
        self.current = self._root = Element("")
        self.blocks: list[Block] = []
        self._open = Counter()
        self._pieces = []
        self._shallowest = 0

    def add_text(self, text: str, offset: int) -> None:
        if not self.current.unseen:
            if "&" in text:
                text = unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
            self._pieces.append((text, offset, self.current))

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if not fragments or not (
            text := " ".join("".join(fragment[0] for fragment in fragments).split())
        ):
            return
        non_blank = [fragment for fragment in fragments if not fragment[0].isspace()]
        path = -1
        link_chars = 0
        hints = set()
        element = self.current.block
        for fragment, _, parent in non_blank:
            path &= parent.path
            hints.add(parent.hint)
            link_chars += len(fragment) if parent.path & TAG_BIT["a"] else 0
        link_chars = min(link_chars, len(text))
        element.prose += len(text) - link_chars
        hint = hints.pop() if len(hints) == 1 else element.hint
        location = non_blank[0][1], element, self._root
        self.blocks.append(
            Block(text, *location, path, hint, link_chars / len(text), self._shallowest)
        )
        self._shallowest = element.depth

    def open(self, tag: str, attributes: str) -> None:
        if (
            tag in VOID_TAGS
            or attributes.endswith("/")
            and (tag in NON_TEXT_TAGS or self.current.unseen)
        ):
            return
        if tag not in INLINE_TAGS:
            while (
                self.current.block.tag == "p"
                or self.current.block.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self.leave()
        elif tag == "a":
            self.close(tag)
        parent, (bits, hint, is_hidden) = self.current, _describe_element(
            tag, attributes
        )
        self.current = Element(
            tag,
            parent,
            parent.block,
            parent.depth + (tag not in INLINE_TAGS),
            parent.path | bits,
            hint or parent.hint,
            is_hidden or parent.unseen,
        )
        self._open[self._scope(tag, parent)] += 1

    def close(self, tag: str) -> None:
        """Close the element and its open descendants. Unmatched end tags are ignored."""
        if self._open[self._scope(tag, self.current)]:
            while self.leave() != tag:
                pass

    def leave(self) -> str:
        closed, self.current = self.current, self.current.parent
        self._open[self._scope(closed.tag, self.current)] -= 1
        self.current.prose += closed.prose
        self._shallowest = min(self._shallowest, self.current.depth)
        return closed.tag

    @staticmethod
    def _scope(tag: str, context: Element) -> object:
        """Return the tag's scope key. Inline elements can only be closed within their own block."""
        return (tag, context.block) if tag in INLINE_TAGS else tag


@lru_cache(maxsize=4096)
def _describe_element(tag: str, attributes: str) -> tuple[int, str | None, bool]:
    """Return an element's own path bits, its highest-priority hint and whether it is hidden."""
    attr_values = dict(
        _ATTRIBUTE.findall(re.sub(r"(?<=[a-z])(?=[A-Z])", "-", attributes).lower())
    )
    name_text = " ".join(
        attr_values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    names = set() if tag in ("html", "body") else set(re.findall("[a-z]+", name_text))
    hints = [
        hint
        for hint, words in HINTS.items()
        if not {tag, *names}.isdisjoint(words.split())
    ]
    bits = TAG_BIT.get(tag, 0) | sum(HINT_BIT[hint] for hint in hints)
    for name in names:
        bits |= 1 << PATH_BITS - 1 - zlib.crc32(name.encode()) % NAME_BUCKETS
    is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", "")
    return bits, next(iter(hints), None), is_hidden or tag in NON_TEXT_TAGS
