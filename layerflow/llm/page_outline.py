"""Parse an HTML page into a tree of layout containers with text blocks at the leaves."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

TEXT_LABEL = "#text"

# HTML elements grouped by layout role.
_CONTAINERS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav "
    "ol section table td ul".split()
)
_TEXT_BLOCKS = frozenset(
    "address blockquote br caption dd dt figcaption h1 h2 h3 h4 h5 h6 hgroup hr legend li p pre "
    "summary tbody tfoot th thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
# Elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright footer gdpr login "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
# Keywords that mark a header as part of the article.
_ARTICLE_WORDS = frozenset("article content entry post story".split())

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
         | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
         | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
         | [!?][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Very long numeric references can exceed Python's int parsing limit and are not valid code points.
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Node:
    """A container or its direct text content. ``path`` identifies the node across pages."""

    label: str
    parent: Node | None
    path: int
    depth: int = 0
    is_furniture: bool = False
    in_article: bool = False
    has_headline: bool = False
    chars: int = 0
    link_chars: int = 0
    children: list[str] = field(default_factory=list)
    counts: dict[str, int] = field(default_factory=dict)
    text: Node | None = None


class _Element(NamedTuple):
    """A parsed start tag. Only elements with a ``label`` become nodes."""

    tag: str
    label: str | None
    is_block: bool
    is_void: bool
    is_furniture: bool
    is_header: bool
    is_article: bool


class _OpenElement(NamedTuple):
    """An open element, its nearest enclosing node and block, and whether its text is dropped."""

    tag: str
    node: Node
    block_depth: int
    is_muted: bool


class Outline:
    """A parsed page: ``nodes`` (parents first) and text ``blocks`` paired with their leaf nodes.

    Accepts any string, including malformed HTML. As in a browser, an end tag also closes any open
    descendants, and unmatched end tags are ignored.
    """

    def __init__(self, html: str) -> None:
        self.nodes = [Node("page", None, 0)]
        self.blocks: list[tuple[Node, str]] = []
        self._stack = [_OpenElement("", self.nodes[0], 0, False)]
        self._open: Counter[str] = Counter()
        self._pending: list[str] = []
        self._link_chars = 0
        pos = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > pos:
                self._add_text(html[pos : markup.start()])
            pos = markup.end()
            _, is_end_tag, tag, attributes = markup.groups()
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(_parse_start_tag(tag, attributes))
        self._add_text(html[pos:])
        self._end_block()
        for node in reversed(self.nodes[1:]):
            node.parent.chars += node.chars
            node.parent.has_headline |= node.has_headline

    def _add_text(self, text: str) -> None:
        if self._stack[-1].is_muted:
            return
        if "&" in text:
            text = unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text))
        if self._open["a"]:
            self._link_chars += len(text.strip())
        self._pending.append(text)

    def _start(self, element: _Element) -> None:
        if element.is_block:
            self._end_block()
            tags_to_close = (
                ()
                if element.is_void
                else ("p", *_IMPLIED_END_TAGS.get(element.tag, ()))
            )
            while (
                self._stack[depth := self._stack[-1].block_depth].tag in tags_to_close
            ):
                self._close_from(depth)
        if element.is_void:
            return
        _, node, depth, skip_text = self._stack[-1]
        if element.label:
            node = self._add_node(node, element.label)
            # A header inside an article holds the headline, so it is not boilerplate by default.
            node.is_furniture = (
                element.is_furniture or element.is_header and not node.in_article
            )
            node.in_article |= element.is_article
        if element.is_block:
            depth = len(self._stack)
        else:
            skip_text |= element.is_furniture
        self._stack.append(_OpenElement(element.tag, node, depth, skip_text))
        self._open[element.tag] += 1

    def _end(self, tag: str) -> None:
        if self._open[tag]:
            depth = len(self._stack) - 1
            while self._stack[depth].tag != tag:
                depth -= 1
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        if self._stack[-1].block_depth >= depth:
            self._end_block()
        while len(self._stack) > depth:
            self._open[self._stack.pop().tag] -= 1

    def _end_block(self) -> None:
        if text := self._pending and " ".join("".join(self._pending).split()):
            container = self._stack[-1].node
            leaf = container.text = container.text or self._add_node(
                container, TEXT_LABEL
            )
            leaf.chars += len(text)
            leaf.link_chars += self._link_chars
            leaf.has_headline |= self._open["h1"] > 0
            self.blocks.append((leaf, text))
        self._pending, self._link_chars = [], 0

    def _add_node(self, parent: Node, label: str) -> Node:
        occurrence = parent.counts[label] = parent.counts.get(label, 0) + 1
        parent.children.append(label)
        path = digest(f"{parent.path}/{label}/{occurrence}")
        self.nodes.append(
            Node(label, parent, path, parent.depth + 1, in_article=parent.in_article)
        )
        return self.nodes[-1]


def digest(text: str) -> int:
    """Return a signed 64-bit hash of the text."""
    return int.from_bytes(
        blake2b(text.encode(), digest_size=8).digest(), "big", signed=True
    )


@lru_cache(maxsize=2**12)
def _parse_start_tag(tag: str, source: str) -> _Element:
    tag = tag.lower()
    attributes = {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(source)
    }
    names = " ".join(attributes.get(name, "") for name in ("id", "class", "role"))
    words = [word.lower() for word in _NAME_PART.findall(names)]
    is_block = tag in _CONTAINERS or tag in _TEXT_BLOCKS
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    is_node = tag in _CONTAINERS or is_block and (words or is_hidden)
    has_boilerplate_name = is_block and not _BOILERPLATE_WORDS.isdisjoint(words)
    return _Element(
        tag=tag,
        label=".".join([tag, *words]) if is_node else None,
        is_block=is_block,
        is_void=tag in _VOID_TAGS or source.endswith("/") and tag != "a",
        is_furniture=tag in _BOILERPLATE_TAGS or is_hidden or has_boilerplate_name,
        is_header="header" in (tag, *words) and _ARTICLE_WORDS.isdisjoint(words),
        is_article=tag in ("article", "main")
        or attributes.get("role") in ("article", "main"),
    )
