"""Parse an HTML page into a tree of layout nodes and a list of text blocks.

Containers and elements with a class become nodes. Plain paragraphs, headings and list items belong
to their enclosing node, so a sentence shared by many articles is never scored in isolation.
"""

import hashlib
import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Text block, container and line break elements.
_TEXT_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary tbody tfoot "
    "thead tr".split()
)
_CONTAINER_TAGS = frozenset(
    "article center details div dl fieldset figure hgroup main ol section table td th ul".split()
)
_BREAK_TAGS = frozenset(("body", "br", "hr"))

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adv advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "foot footer header masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply search share sharing side sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Beyond these limits, nested elements and same-label siblings share a node. Text is preserved.
_MAX_DEPTH = 64
_MAX_SIBLINGS = 16

_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])\d+|\d{3,}")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_ARTICLE_HEADER_PATTERN = re.compile(r"(?i)(article|entry|post|story)[-_]*header")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Node:
    """A layout element. ``id`` is a hash of its path, so it is stable across a site's pages.

    ``style`` lists the labels of its child elements, and ``is_furniture`` flags boilerplate.
    ``chars`` and ``link_chars`` exclude text in descendant nodes.
    """

    id: int
    parent: int
    label: str
    is_furniture: bool
    is_article: bool = False
    has_title: bool = False
    chars: int = 0
    link_chars: int = 0
    style: list[str] = field(default_factory=list)


class PageTree:
    """A parsed HTML page.

    ``nodes`` lists parents before their children. ``texts`` holds the text blocks in document
    order, and ``owners`` holds the node index of each block.

    Accepts any string. Missing or unmatched end tags are handled much as they are in browsers.
    """

    def __init__(self, html: str):
        self.nodes = [Node(0, -1, "body", is_furniture=False)]
        self.texts: list[str] = []
        self.owners: list[int] = []
        self._open: list[tuple[str, int, dict[str, int]]] = [("body", 0, {})]
        self._open_tags: Counter[str] = Counter()
        self._known: dict[tuple[int, str, int], int] = {}
        self._pending: list[str] = []
        self._link_chars = 0
        self._read(_OVERLONG_CHAR_REF_PATTERN.sub("�", html))
        self._settle_furniture()

    def _read(self, html: str) -> None:
        parts = _MARKUP_PATTERN.split(f"<br>{html}")
        in_link = False
        for closing, tag, attributes, text in zip(
            *(parts[offset::5] for offset in (2, 3, 4, 5))
        ):
            if tag:
                tag = tag.lower()
                if closing:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
                if tag == "a" or (closing and tag in _CONTAINER_TAGS):
                    in_link = not closing and "href" in attributes.lower()
            if text and (self._pending or not text.isspace()):
                self._pending.append(unescape(text))
                self._link_chars += in_link and len(text.strip())
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self._end_block()
            return
        if tag in _TEXT_TAGS or tag in _CONTAINER_TAGS or tag in _BOILERPLATE_TAGS:
            self._end_block()
            while self._open[-1][0] in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._pop()
            if tag != "svg" or not attributes.endswith("/"):
                self._push(tag, *_classify_element(tag, attributes))
        elif (
            tag in ("span", "ins") and not self._pending and not self._open_tags["pre"]
        ):
            label, is_boilerplate = _classify_element(tag, attributes)
            if is_boilerplate or self._open_tags[tag]:
                self._push(tag, label, is_boilerplate)

    def _end(self, tag: str) -> None:
        if tag == "p" or self._open_tags[tag]:
            self._end_block()
            while self._open_tags[tag] and self._pop() != tag:
                pass

    def _push(self, tag: str, label: str, is_boilerplate: bool) -> None:
        _, index, sibling_counts = self._open[-1]
        parent = self.nodes[index]
        parent.style.append(label)
        merge_into_parent = (label == tag and tag in _TEXT_TAGS) or len(
            self._open
        ) > _MAX_DEPTH
        if not merge_into_parent or (is_boilerplate and not parent.is_furniture):
            sibling_counts[label] = min(
                sibling_counts.get(label, 0) + (tag not in _TEXT_TAGS), _MAX_SIBLINGS
            )
            key = (index, label, sibling_counts[label])
            if key not in self._known:
                self._known[key] = len(self.nodes)
                path_hash = stable_hash(f"{parent.id}/{label}#{sibling_counts[label]}")
                is_article = tag in ("article", "main")
                self.nodes.append(
                    Node(path_hash, index, label, is_boilerplate, is_article)
                )
            index = self._known[key]
        self.nodes[index].has_title |= tag == "h1"
        self._open.append((tag, index, {}))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag = self._open.pop()[0]
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            node_index = self._open[-1][1]
            self.texts.append(text)
            self.owners.append(node_index)
            self.nodes[node_index].chars += len(text)
            self.nodes[node_index].link_chars += min(self._link_chars, len(text))
        self._pending, self._link_chars = [], 0

    def _settle_furniture(self) -> None:
        """Propagate boilerplate flags to descendants, except from article wrappers and headers."""
        subtree_chars = [node.chars for node in self.nodes]
        has_title = [
            node.has_title or node.label.partition(".")[0] == "main"
            for node in self.nodes
        ]
        for index in range(len(self.nodes) - 1, 0, -1):
            subtree_chars[self.nodes[index].parent] += subtree_chars[index]
            has_title[self.nodes[index].parent] |= has_title[index]
        for index, node in enumerate(self.nodes[1:], 1):
            parent = self.nodes[node.parent]
            if node.is_furniture and has_title[index]:
                is_article_header = parent.is_article or _ARTICLE_HEADER_PATTERN.search(
                    node.label
                )
                is_article_wrapper = (
                    node.is_article or 2 * subtree_chars[index] > subtree_chars[0]
                )
                node.is_furniture = not (is_article_header or is_article_wrapper)
            node.is_furniture |= parent.is_furniture


def stable_hash(text: str) -> int:
    """Return a signed 64-bit hash that is deterministic across processes."""
    return int.from_bytes(
        hashlib.blake2b(text.encode(), digest_size=8).digest(), signed=True
    )


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's label, built from its tag, class, id and role, and its boilerplate flag."""
    if not attributes:
        return tag, tag in _BOILERPLATE_TAGS
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    names = sorted(set(_SERIAL_NUMBER_PATTERN.sub("", names).split()))
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    words = (
        word.lower().rstrip("0123456789")
        for word in _NAME_WORD_PATTERN.findall(" ".join(names))
    )
    is_boilerplate = tag in _BOILERPLATE_TAGS or not _BOILERPLATE_KEYWORDS.isdisjoint(
        words
    )
    return ".".join([tag, *names, *["hidden"] * is_hidden]), is_boilerplate or is_hidden
