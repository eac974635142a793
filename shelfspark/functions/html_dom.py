"""A small, forgiving HTML tree for reading captured pages inside Spark tasks.

Only what the extractors need: build a tree with one compiled tag regex
(entities decoded, void and unclosed tags tolerated), find
elements by id, walk XPath-like child steps, match CSS compound selectors with
descendant combinators, and render text.  It never raises on broken markup.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape as html_unescape

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Tags a browser closes implicitly when the same tag opens again.
SELF_NESTING_CLOSERS = frozenset("p li option tr td th dt dd".split())
_WS = re.compile(r"\s+")


class Node:
    """An element; it stands at ``html[start:end]``, up to the end of the page where ``end`` is None.

    ``page`` lists all elements of the page in document order.  This one is at
    ``index``, and its descendants follow it, up to ``stop``.
    """

    __slots__ = ("tag", "attrs", "classes", "children", "elements", "parent", "start", "end", "page", "index", "stop")

    def __init__(self, tag: str, attrs: dict, classes: frozenset, parent: "Node | None", start: int, page: list):
        self.tag = tag
        self.attrs = attrs
        self.classes = classes
        self.children: list = []
        self.elements: list = []
        self.parent = parent
        self.start = start
        self.end = None
        self.page = page
        self.index = len(page)
        self.stop = None
        page.append(self)

    def get(self, name: str):
        return self.attrs.get(name)

    def iter(self) -> list:
        """Descendant elements in document order (self excluded)."""
        return self.page[self.index + 1:self.stop]

    def raw_text(self) -> str:
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def text(self) -> str:
        """Rendered text: white-space runs collapsed to one space, trimmed."""
        return _WS.sub(" ", self.raw_text()).strip()


_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"                       # comment (an unclosed one runs to the end)
    r"|<[!?][^>]*>"                             # doctype, processing instruction
    r"|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>",  # start or end tag
    re.S)
_ATTR = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?""")
_RAW_TEXT = frozenset(("script", "style", "textarea", "title"))


def _unescape(text: str) -> str:
    return html_unescape(text) if "&" in text else text


def _attributes(text: str) -> tuple[dict, frozenset, bool]:
    """(attributes, classes, whether the tag closes itself) of what follows a tag's name."""
    attrs: dict = {}
    for key, double, single, bare in _ATTR.findall(text):
        key = key.lower()
        if key not in attrs:
            attrs[key] = _unescape(double or single or bare)
    return attrs, frozenset(attrs.get("class", "").split()), text.rstrip().endswith("/")


# The tags of a page repeat their attributes; nobody changes what is read from them.
_known_attributes = lru_cache(maxsize=4096)(_attributes)
_SHORT = 200


class _TreeBuilder:
    """Builds the tree from a tag tokenizer (one compiled regex over the page)."""

    def __init__(self):
        self.root = Node("#document", {}, frozenset(), None, 0, [])
        self.current = self.root
        self.by_id: dict[str, list[Node]] = {}

    def feed(self, html: str) -> None:
        pos = 0
        while pos is not None:
            pos = self._feed_from(html, pos)

    def _feed_from(self, html: str, pos: int) -> int | None:
        """Read on from ``pos`` to the end, or to behind an element of raw text; gives its end."""
        for m in _TOKEN.finditer(html, pos):
            start = m.start()
            if start > pos:
                self.current.children.append(_unescape(html[pos:start]))
            pos = m.end()
            closing, name, rest = m.groups()
            if name is None:
                continue
            tag = name.lower()
            if closing:
                self._end(tag, start, pos)
                continue
            attrs, classes, self_closing = _known_attributes(rest) if len(rest) <= _SHORT else _attributes(rest)
            node = self._start(tag, attrs, classes, self_closing, start, pos)
            if node is not None and tag in _RAW_TEXT:
                close = re.compile(r"</" + tag + r"\s*>", re.I).search(html, pos)
                end = close.start() if close else len(html)
                if end > pos:
                    node.children.append(_unescape(html[pos:end]) if tag in ("title", "textarea") else html[pos:end])
                self.current = node.parent
                node.stop = node.index + 1
                node.end = close.end() if close else len(html)
                return node.end
        if pos < len(html):
            self.current.children.append(_unescape(html[pos:]))
        return None

    def _start(self, tag: str, attrs: dict, classes: frozenset, self_closing: bool, start: int, end: int):
        current = self.current
        if tag in SELF_NESTING_CLOSERS and current.tag == tag:
            self._close(current, start)
            current = self.current
        node = Node(tag, attrs, classes, current, start, current.page)
        current.children.append(node)
        current.elements.append(node)
        if "id" in attrs:
            self.by_id.setdefault(attrs["id"], []).append(node)
        if tag not in VOID_TAGS and not self_closing:
            self.current = node
            return node
        node.end = end
        node.stop = node.index + 1
        return None if tag not in _RAW_TEXT else node

    def _close(self, node: Node, end: int) -> None:
        node.end = end
        node.stop = len(node.page)
        self.current = node.parent

    def _end(self, tag: str, start: int, end: int) -> None:
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            while self.current is not node:
                self._close(self.current, start)
            self._close(node, end)


class Document:
    """A parsed page with the lookups the extractors use.

    A ``with`` block takes the tree apart at its end.  Its elements point at
    each other, and would otherwise wait in memory for Python's collector,
    which then takes a third of the time of reading pages.
    """

    def __init__(self, html: str):
        builder = _TreeBuilder()
        try:
            builder.feed(html)
        except Exception:
            pass
        self.root = builder.root
        self._by_id = builder.by_id

    def __enter__(self) -> "Document":
        return self

    def __exit__(self, *_error) -> None:
        page = self.root.page
        for node in page:
            node.parent = None
        page.clear()

    def by_id(self, ident: str) -> list[Node]:
        return self._by_id.get(ident, [])

    def first_by_id(self, ident: str) -> Node | None:
        found = self._by_id.get(ident)
        return found[0] if found else None

    def path(self, root_id: str, steps) -> list[Node]:
        """Elements reached from every element with ``root_id`` by child steps.

        A step is ``(tag, k)``: the k-th child with that tag (1-based), or
        every child with that tag when k is None.  Document order.
        """
        current = self.by_id(root_id)
        for tag, k in steps:
            nxt: list[Node] = []
            for node in current:
                kids = [c for c in node.elements if c.tag == tag]
                if k is None:
                    nxt.extend(kids)
                elif len(kids) >= k:
                    nxt.append(kids[k - 1])
            current = nxt
            if not current:
                break
        return current

    def first_path(self, root_id: str, steps) -> Node | None:
        found = self.path(root_id, steps)
        return found[0] if found else None


def _parse_compound(text: str):
    tag, ident, classes = None, None, []
    for token in re.findall(r"[#.]?[^#.]+", text):
        if token[0] == "#":
            ident = token[1:]
        elif token[0] == ".":
            classes.append(token[1:])
        else:
            tag = token
    return tag, ident, frozenset(classes)


_SELECTOR_CACHE: dict[str, tuple] = {}


def _compile(selector: str):
    compiled = _SELECTOR_CACHE.get(selector)
    if compiled is None:
        compiled = tuple(_parse_compound(part) for part in selector.split())
        _SELECTOR_CACHE[selector] = compiled
    return compiled


def _matches(node: Node, compound) -> bool:
    tag, ident, classes = compound
    if tag is not None and node.tag != tag:
        return False
    if ident is not None and node.attrs.get("id") != ident:
        return False
    return not classes or classes <= node.classes


def _matches_chain(node: Node, chain) -> bool:
    if not _matches(node, chain[-1]):
        return False
    i = len(chain) - 2
    ancestor = node.parent
    while i >= 0 and ancestor is not None:
        if _matches(ancestor, chain[i]):
            i -= 1
        ancestor = ancestor.parent
    return i < 0


def select(scope: Node, selector: str) -> list[Node]:
    """Descendants of ``scope`` matching a CSS descendant selector."""
    chain = _compile(selector)
    tag = chain[-1][0]
    return [n for n in scope.iter() if (tag is None or n.tag == tag) and _matches_chain(n, chain)]


def select_one(scope: Node, selector: str) -> Node | None:
    chain = _compile(selector)
    tag = chain[-1][0]
    for n in scope.iter():
        if (tag is None or n.tag == tag) and _matches_chain(n, chain):
            return n
    return None


@lru_cache(maxsize=64)
def _by_last_tag(first: tuple, every: tuple) -> tuple[dict, list]:
    """(selectors by the tag they end with, those that end with any tag) as (name, chain, whether all matches count)."""
    by_tag: dict = {}
    for name, sel in first:
        chain = _compile(sel)
        by_tag.setdefault(chain[-1][0], []).append((name, chain, False))
    for name, sel in every:
        chain = _compile(sel)
        by_tag.setdefault(chain[-1][0], []).append((name, chain, True))
    any_tag = by_tag.pop(None, [])
    return {tag: found + any_tag for tag, found in by_tag.items()}, any_tag


def select_fields(scope: Node, first: dict, every: dict | None = None) -> dict:
    """Several selectors in one walk over the descendants of ``scope``.

    ``first`` maps names to selectors whose first match is wanted (None when
    absent); ``every`` maps names to selectors whose matches are all wanted.
    Selectors are indexed by the tag they end with, so each element is
    tested only against the selectors that can match it.
    """
    every = every or {}
    by_tag, any_tag = _by_last_tag(tuple(first.items()), tuple(every.items()))
    found: dict = {name: None for name in first}
    found.update({name: [] for name in every})
    for node in scope.iter():
        for name, chain, many in by_tag.get(node.tag, any_tag):
            if many:
                if _matches_chain(node, chain):
                    found[name].append(node)
            elif found[name] is None and _matches_chain(node, chain):
                found[name] = node
    return found
