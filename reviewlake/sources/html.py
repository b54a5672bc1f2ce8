"""Small HTML helpers for extracting review cards inside Spark tasks.

The standard library's ``html.parser`` builds a light element tree (entities
decoded, tag and attribute names lower-cased, void elements closed, stray end
tags ignored, unclosed elements closed by their ancestors' end tags).  Selectors
support the forms the review pages need: a tag name, ``.class``, ``[attr]``,
``[attr=value]``, ``[attr*=value]`` (quoted or not), compounds of these, and the
descendant combinator.  This is a per-page helper, called from ``mapInPandas``;
everything after extraction runs as Spark expressions.
"""

from __future__ import annotations

import bisect
import re
from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT = frozenset(["script", "style"])


class Element:
    __slots__ = ("tag", "attrs", "children", "parent", "index")

    def __init__(self, tag: str, attrs: dict, parent: "Element | None", index: int):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        self.index = index

    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None, -1)
        self.stack = [self.root]
        self.elements: list[Element] = []
        self.after_comment = False

    def _open(self, tag, attrs, push):
        parent = self.stack[-1]
        el = Element(
            tag, {k: ("" if v is None else v) for k, v in attrs}, parent, len(self.elements)
        )
        parent.children.append(el)
        self.elements.append(el)
        if push and tag not in VOID:
            self.stack.append(el)

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, True)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, False)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        # The parser cuts text at a bare "<"; it is one text node all the same.
        children = self.stack[-1].children
        if children and isinstance(children[-1], str) and not self.after_comment:
            children[-1] += data
        else:
            children.append(data)
        self.after_comment = False

    def handle_comment(self, data):
        self.after_comment = True


class Document:
    """Parsed page: ``root`` plus all elements in document (start-tag) order."""

    def __init__(self, html: str):
        b = _Builder()
        b.feed(html or "")
        b.close()
        self.root = b.root
        self.elements = b.elements

    def select(self, selector: "Selector", scope: Element | None = None) -> list[Element]:
        if scope is None:
            return [e for e in self.elements if selector.matches(e)]
        return [e for e in descendants(scope) if selector.matches(e)]

    def select_first(self, selector: "Selector", scope: Element) -> Element | None:
        for e in descendants(scope):
            if selector.matches(e):
                return e
        return None

    def last_before(self, selector: "Selector", el: Element) -> Element | None:
        """Nearest element matching ``selector`` that starts before ``el``."""
        hits = [e.index for e in self.elements if selector.matches(e)]
        i = bisect.bisect_left(hits, el.index)
        return self.elements[hits[i - 1]] if i > 0 else None


def descendants(el: Element):
    stack = list(reversed([c for c in el.children if isinstance(c, Element)]))
    while stack:
        e = stack.pop()
        yield e
        stack.extend(reversed([c for c in e.children if isinstance(c, Element)]))


def text_nodes(el: Element):
    """Text nodes below ``el`` in order, skipping script and style; ``<br>`` gives a newline."""
    stack = [iter(el.children)]
    while stack:
        node = next(stack[-1], None)
        if node is None:
            stack.pop()
            continue
        if isinstance(node, str):
            yield node
        elif node.tag == "br":
            yield "\n"
        elif node.tag not in RAW_TEXT:
            stack.append(iter(node.children))


def text(el: Element) -> str:
    """Text content with whitespace runs (including line breaks) collapsed and trimmed."""
    return " ".join("".join(text_nodes(el)).split())


def raw_text(el: Element) -> str:
    return "".join(text_nodes(el))


def stripped_text(el: Element) -> str:
    """Each text node stripped, empty ones dropped, joined without a separator."""
    return "".join(s for s in (t.strip() for t in text_nodes(el)) if s)


_ATTR = re.compile(
    r"""\[\s*([\w:-]+)\s*(?:(\*?=)\s*(?:"([^"]*)"|'([^']*)'|([^\]\s]*)))?\s*\]"""
)
_CLASS = re.compile(r"\.([\w-]+)")
_TAG = re.compile(r"[a-zA-Z][\w-]*|\*")


def _split_compounds(selector: str) -> list[str]:
    parts, buf, depth, quote = [], [], 0, None
    for ch in selector.strip():
        if quote:
            buf.append(ch)
            quote = None if ch == quote else quote
        elif ch in "\"'":
            quote = ch
            buf.append(ch)
        elif ch == "[":
            depth += 1
            buf.append(ch)
        elif ch == "]":
            depth -= 1
            buf.append(ch)
        elif ch.isspace() and depth == 0:
            if buf:
                parts.append("".join(buf))
                buf = []
        else:
            buf.append(ch)
    if buf:
        parts.append("".join(buf))
    return parts


class _Compound:
    def __init__(self, src: str):
        m = _TAG.match(src)
        self.tag = m.group(0).lower() if m and m.group(0) != "*" else None
        rest = src[m.end():] if m else src
        self.attrs = []
        for a in _ATTR.finditer(rest):
            value = next((g for g in a.groups()[2:] if g is not None), None)
            self.attrs.append((a.group(1).lower(), a.group(2), value))
        self.classes = _CLASS.findall(_ATTR.sub("", rest))

    def matches(self, el: Element) -> bool:
        if self.tag and el.tag != self.tag:
            return False
        if self.classes:
            have = el.classes()
            if any(c not in have for c in self.classes):
                return False
        for name, op, value in self.attrs:
            actual = el.attrs.get(name)
            if actual is None:
                return False
            if op == "=" and actual != value:
                return False
            if op == "*=" and value not in actual:
                return False
        return True


class Selector:
    """A compiled selector: compounds joined by the descendant combinator."""

    def __init__(self, selector: str):
        self.source = selector
        self.compounds = [_Compound(p) for p in _split_compounds(selector)]

    def matches(self, el: Element) -> bool:
        if not self.compounds[-1].matches(el):
            return False
        node = el.parent
        for comp in reversed(self.compounds[:-1]):
            while node is not None and not (node.tag != "#document" and comp.matches(node)):
                node = node.parent
            if node is None:
                return False
            node = node.parent
        return True
