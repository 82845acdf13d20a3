"""Per-page HTML helpers, run inside ``mapInPandas`` tasks.

A page is parsed with the standard library's tokenizer into a light element
tree: tag names are lower-cased, character references are decoded in text
and attribute values, void elements (``<br>`` and friends) never take
children, an end tag closes the nearest open element of that name (a stray
one is ignored) and elements left open end with the document. Only the facts
the Spark plans need leave the task: the rows of the first table, and the
``bar`` entries of each section. Filtering, numbering and grouping happen in
Spark.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
})


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = attrs
        self.children = []

    def iter(self, tag=None):
        """Descendant elements in document order (pre-order), optionally by tag."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                if tag is None or node.tag == tag:
                    yield node
                stack.extend(reversed(node.children))

    def first(self, tag):
        return next(self.iter(tag), None)

    def text(self) -> str:
        """All descendant text joined, in document order."""
        parts = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                stack.extend(reversed(node.children))
            else:
                parts.append(node)
        return "".join(parts)

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element(None, {})
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.open[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.open[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def first_table_rows(html: str) -> list[list[str]]:
    """Cell texts of every ``<tr>`` of the first ``<table>`` (``<td>`` only, stripped).

    An empty list when the page has no table.
    """
    table = parse(html).first("table")
    if table is None:
        return []
    return [[td.text().strip() for td in tr.iter("td")] for tr in table.iter("tr")]


def section_entries(html: str) -> list[tuple[int, str, int | None, str | None]]:
    """``(section_index, section_id, entry_index, title)`` for every section with an id.

    Entries are the descendant ``<div>`` elements whose class list holds the
    token ``bar``; ``title`` is the decoded attribute (NULL when missing). A
    section without such divs yields one row with NULL entry fields, so its
    year still counts as present.
    """
    out = []
    for s_idx, section in enumerate(parse(html).iter("section")):
        sid = section.attrs.get("id")
        if sid is None:
            continue
        bars = [div for div in section.iter("div") if "bar" in div.classes()]
        if not bars:
            out.append((s_idx, sid, None, None))
        for e_idx, div in enumerate(bars):
            out.append((s_idx, sid, e_idx, div.attrs.get("title")))
    return out
