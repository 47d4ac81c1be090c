"""Parse pages into trees of block elements with text runs as leaves. Accepts any input and runs in linear time."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from functools import cached_property

import numpy as np

TEXT = "#text"
ROOT = "#root"

# In a labelled page, this attribute marks an element and its descendants as "content" or "boilerplate".
LABEL_ATTRIBUTE = "data-label"

# Void elements have no children, raw text elements hold no visible markup, and inline elements flow within a line.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style template textarea title".split()
)
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp
    small source span strike strong sub sup time tt u var wbr""".split()
)
# Tags that carry no structural information, since browsers insert and move them as needed.
_IMPLIED_TAGS = {"html", "head", "body"}
# The open elements that each start tag implicitly closes. Controls may appear inside a paragraph.
_TAGS_CLOSED_BY = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    "option": ("option",),
    **dict.fromkeys(("button", "label", "select", "svg", "math"), ()),
}

# Keywords in a class, id or role that hint at an element's purpose.
HINT_WORDS = {
    "content": "article articlebody body content entry main maincontent post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination skip tabs toc toolbar",
    "header": "brand branding hdr head header logo masthead top topbar",
    "footer": "bottom colophon contentinfo copyright foot footer ftr legal",
    "sidebar": "aside complementary rail side sidebar widget widgets",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle adslot advert advertisement advertising adverts banner promo sponsor sponsored",
    "form": "form login newsletter search signin signup subscribe subscription",
    "comments": "comment commentlist comments discussion disqus feedback replies reply respond responses",
    "related": "more popular recommended related share sharing social tags teaser teasers trending",
}
HINTS = {name: 1 << index for index, name in enumerate([*HINT_WORDS, "hidden"])}
_HINT_OF_WORD = {
    word: HINTS[name] for name, words in HINT_WORDS.items() for word in words.split()
}
# An inline element gets its own node only if it may need to be removed from the surrounding text.
_INLINE_BOILERPLATE_HINTS = HINTS["hidden"] | HINTS["advert"]

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
           | !--.*?(?:--!?>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Names such as "has-sidebar" or "category-social" describe a page, not the element.
_DESCRIPTIVE_NAME = re.compile(
    r"(?<!\S)(?:category|tag)[-_]\S*|(?<![a-z])(?:has|no|with|without)[-_]\S*"
)
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
# A decimal character reference this long is far outside the Unicode range and can exceed the digit limit of int().
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{1000,};?")


class Forest:
    """The DOM nodes of several pages, stored in document order with parents before their children.

    Every node has a ``tag``, ``parent`` (-1 for a root), ``depth``, ``hints`` and ``label``. A leaf also has ``text``,
    with a leading space if it starts a block, and ``linked``, the number of its characters inside links.
    """

    def __init__(self, pages: Iterable[str]):
        nodes, attribute_cache = [], {"": (0, None)}
        for page in pages:
            _PageParser(nodes, attribute_cache).read(page)
        self.tag, parent, depth, hints, self.label, self.text, linked = zip(*nodes)
        self.parent, self.depth, self.hints, self.linked = map(
            np.array, (parent, depth, hints, linked)
        )
        self.roots = np.flatnonzero(self.parent < 0)
        self.page = np.cumsum(self.parent < 0) - 1

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, excluding the roots."""
        by_depth = np.argsort(self.depth, kind="stable")
        return np.split(by_depth, np.cumsum(np.bincount(self.depth))[:-1])[1:]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(float)
        for nodes in reversed(self.levels):
            np.add.at(sums, self.parent[nodes], sums[nodes])
        return sums

    def within(self, flags: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that are flagged or have a flagged ancestor."""
        inherited = flags.copy()
        for nodes in self.levels:
            inherited[nodes] |= inherited[self.parent[nodes]]
        return inherited


class _PageParser:
    """Parses one page into a shared node list, recovering from missing and unmatched end tags much like a browser."""

    def __init__(
        self, nodes: list[tuple], attribute_cache: dict[str, tuple[int, str | None]]
    ):
        self._nodes = nodes
        self._attributes = attribute_cache
        self._open = [(ROOT, len(nodes), None)]
        self._open_counts = Counter()
        self._pieces, self._linked = [], 0
        self._link_depth = 0
        nodes.append((ROOT, -1, 0, 0, None, "", 0))

    def read(self, page: str) -> None:
        position = 0
        while markup := _MARKUP.search(page, position):
            if markup.start() > position:
                self._add_text(page[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, attributes = markup.groups()
            if tag is None or (tag := tag.lower()) in _IMPLIED_TAGS:
                continue
            if is_end_tag:
                self._end(tag)
            elif tag not in _RAW_TEXT_TAGS:
                self._start(tag, attributes)
            elif not _is_self_closing(attributes):
                position = _RAW_END[tag].search(page, position).end()
        self._add_text(page[position:])
        self._end_run()

    def _add_text(self, text: str) -> None:
        self._pieces.append(
            html.unescape(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", text))
            if "&" in text
            else text
        )
        if self._link_depth:
            self._linked += len(self._pieces[-1].strip())

    def _end_run(self, ends_block: bool = True) -> None:
        text = "".join(self._pieces)
        if text and not text.isspace():
            _, parent, label = self._open[-1]
            self._nodes.append(
                (TEXT, parent, len(self._open), 0, label, text, self._linked)
            )
            text = ""
        self._pieces, self._linked = [" "] if ends_block or text else [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if attributes not in self._attributes:
            self._attributes[attributes] = _parse_attributes(attributes)
        hints, label = self._attributes[attributes]
        is_inline = tag in _INLINE_TAGS
        if tag == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else 0
        if tag == "br":
            self._pieces.append(" ")
            return
        if (
            is_inline
            and not hints & _INLINE_BOILERPLATE_HINTS
            and not self._open_counts[tag]
        ):
            return
        self._end_run(ends_block=not is_inline)
        while not is_inline and self._open[-1][0] in _TAGS_CLOSED_BY.get(tag, ("p",)):
            self._close()
        _, parent, parent_label = self._open[-1]
        self._nodes.append(
            (tag, parent, len(self._open), hints, label or parent_label, "", 0)
        )
        if tag not in _VOID_TAGS and not _is_self_closing(attributes):
            self._open.append((tag, len(self._nodes) - 1, label or parent_label))
            self._open_counts[tag] += 1

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_counts[tag]:
            self._end_run(ends_block=tag not in _INLINE_TAGS)
            while self._close() != tag:
                pass
        elif tag in ("p", "br"):
            self._pieces.append(" ")

    def _close(self) -> str:
        if self._link_depth == len(self._open):
            self._link_depth = 0
        tag, _, _ = self._open.pop()
        self._open_counts[tag] -= 1
        return tag


def _is_self_closing(attributes: str) -> bool:
    """Check for a self-closing slash. A slash directly after an unquoted value is part of that value."""
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))


def _parse_attributes(source: str) -> tuple[int, str | None]:
    """Parse a tag's attributes into a hint bitmask and a label."""
    values = {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(source)
    }
    names = " ".join(
        values[name] for name in ("class", "id", "role", "itemprop") if name in values
    )
    hints = 0
    for word in _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", names)):
        hints |= _HINT_OF_WORD.get(word.lower(), 0)
    if "hidden" in values or _INVISIBLE_STYLE.search(values.get("style", "")):
        hints |= HINTS["hidden"]
    return hints, values.get(LABEL_ATTRIBUTE)
