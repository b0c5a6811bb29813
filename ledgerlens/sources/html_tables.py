"""Locating breakdown tables in filing HTML and reading their cell grids.

This is the only step of the job that runs Python on the executors: Spark has
no HTML parser. Each document is read leniently in one pass with the standard
library's ``html.parser`` (void elements close at once, an end tag closes back to
its nearest open match, stray end tags are ignored, unclosed elements end at the
document's end, entities are decoded). No tree is built: headings, tables, rows
and cells are listed in document order, each with the range of the lists below it.
The output is only the located tables' cell texts; header detection, amounts and
everything after are Spark expressions.

Locating a table of one kind, given its keywords in priority order:

1. For each keyword, scan the h1-h6, p and div elements in document order.
   An element matches if its *sole string* contains the keyword, ignoring
   case. An element has a sole string when it has exactly one child and that
   child is text or itself has a sole string.
2. The table is the first table anywhere under the matching element's
   parent (the document root for a top-level element). If the parent holds
   no table, scanning goes on.
3. Otherwise the table is the first one whose lower-cased text contains any
   keyword, labelled with the kind's fallback label.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa

from ledgerlens import config

# The void elements of the HTML standard, and those that its serialisation rules
# treat alike: they have no content and need no end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr basefont bgsound frame keygen param".split()
)
HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6", "p", "div"])
CELL_TAGS = frozenset(["td", "th"])
HTML_SPACE = " \n\t\x0c\r"
BATCH_CHARS = 1 << 20


class _Element:
    """An element and where the document's lists stood at its start and end."""

    __slots__ = ("tag", "parent", "children", "string", "first", "last")

    def __init__(self, tag: str, parent: _Element | None):
        self.tag = tag
        self.parent = parent
        self.children = 0
        self.string: str | None = None  # of the first child, if that is or has a sole string
        self.first: tuple[int, ...] = ()
        self.last: tuple[int, ...] = ()

    @property
    def sole_string(self) -> str | None:
        return self.string if self.children == 1 else None


class Document(HTMLParser):
    """A document read once, with the lookups the locator needs."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.headings: list[_Element] = []
        self.tables: list[_Element] = []
        self.rows: list[_Element] = []
        self.cells: list[_Element] = []
        self.texts: list[str] = []
        self.open: Counter = Counter()
        self.pending: list[str] = []
        self.stack = [_Element("", None)]
        self.stack[0].first = self._sizes()
        self.feed(html)
        self.close()
        self._end_text()
        while self.stack:
            self._end_element()
        # Characters of lower-cased text before each piece, and that text.
        lower = [text.lower() for text in self.texts]
        self.offsets = list(accumulate(map(len, lower), initial=0))
        self.lower = "".join(lower)

    def _sizes(self) -> tuple[int, ...]:
        return len(self.tables), len(self.rows), len(self.cells), len(self.texts)

    def _end_text(self) -> None:
        if not self.pending:
            return
        text = "".join(self.pending)
        self.pending.clear()
        if not text.strip(HTML_SPACE) and not (self.open["pre"] or self.open["textarea"]):
            text = "\n" if "\n" in text else " "  # blank text between elements shows as one space at most
        self.texts.append(text)
        self._child(text)

    def _child(self, string: str | None) -> None:
        above = self.stack[-1]
        above.children += 1
        if above.children == 1:
            above.string = string

    def _end_element(self) -> None:
        element = self.stack.pop()
        self.open[element.tag] -= 1
        element.last = self._sizes()
        if element.parent and element.parent.children == 1:
            element.parent.string = element.sole_string

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._end_text()
        self._child(None)
        element = _Element(tag, self.stack[-1])
        self.stack.append(element)
        self.open[tag] += 1
        if tag in HEADING_TAGS:
            self.headings.append(element)
        elif tag == "table":
            self.tables.append(element)
        elif tag == "tr":
            self.rows.append(element)
        elif tag in CELL_TAGS:
            self.cells.append(element)
        element.first = self._sizes()
        if tag in VOID_ELEMENTS:
            self._end_element()

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self._end_element()

    def handle_endtag(self, tag: str) -> None:
        self._end_text()
        if self.open[tag] > 0:
            while self.stack[-1].tag != tag:
                self._end_element()
            self._end_element()

    def handle_data(self, data: str) -> None:
        self.pending.append(data)

    def handle_comment(self, data: str) -> None:
        self._end_text()
        self._child(None)

    def unknown_decl(self, data: str) -> None:
        self.handle_comment(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # of no known kind; browsers read it as a comment
            return self.parse_bogus_comment(i)

    def locate(self, keywords: list[str], fallback_label: str) -> tuple[int | None, str | None]:
        """(table position, source section) of the first matching table."""
        named = [(h.sole_string.lower(), h.parent) for h in self.headings if h.sole_string]
        for keyword in keywords:
            for string, parent in named:
                if keyword in string and parent.first[0] < parent.last[0]:
                    return parent.first[0], keyword
        places = []
        for keyword in keywords:
            found, at = [], self.lower.find(keyword)
            while at >= 0:
                found.append(at)
                at = self.lower.find(keyword, at + 1)
            places.append((len(keyword), found))
        for k, table in enumerate(self.tables):
            start, end = self.offsets[table.first[3]], self.offsets[table.last[3]]
            for size, found in places:
                i = bisect_left(found, start)
                if i < len(found) and found[i] + size <= end:
                    return k, fallback_label
        return None, None

    def grid(self, table_pos: int) -> list[list[str]]:
        """Rows (descendant tr) of cells (descendant td and th), as cell text:
        fragments stripped of white space and joined with nothing between."""
        table = self.tables[table_pos]
        rows = self.rows[table.first[1] : table.last[1]]
        return [["".join(map(str.strip, self.texts[c.first[3] : c.last[3]])) for c in self.cells[r.first[2] : r.last[2]]] for r in rows]


LOCATED_SCHEMA = (
    "filing_url string, kind string, located boolean, source_section string, "
    "table_pos int, grid array<array<string>>, parse_error string"
)

_ARROW_SCHEMA = pa.schema(
    [
        ("filing_url", pa.string()),
        ("kind", pa.string()),
        ("located", pa.bool_()),
        ("source_section", pa.string()),
        ("table_pos", pa.int32()),
        ("grid", pa.list_(pa.list_(pa.string()))),
        ("parse_error", pa.string()),
    ]
)


def locate_document(html: str) -> list[tuple]:
    """Per kind: (kind, located, source_section, table_pos, grid, error)."""
    try:
        doc = Document(html)
        out = []
        for kind, keywords, label in config.BREAKDOWN_KINDS:
            k, section = doc.locate(keywords, label)
            if k is None:
                out.append((kind, False, None, None, None, None))
            else:
                out.append((kind, True, section, k, doc.grid(k), None))
        return out
    except Exception as exc:  # one bad document must not fail the job
        msg = f"{type(exc).__name__}: {exc}"
        return [(kind, False, None, None, None, msg) for kind, _, _ in config.BREAKDOWN_KINDS]


def locate_batches(batches):
    """``mapInArrow`` body: (filing_url, html) batches to located-table rows.

    One document at a time is held as Python objects, however many a batch has, and
    rows are handed on whenever they add up to ``BATCH_CHARS`` of text.
    """
    rows, size = [], 0
    for batch in batches:
        for url, html in zip(batch.column("filing_url"), batch.column("html")):
            html = html.as_py()
            found = [(None,) * 6] if html is None else locate_document(html)
            rows += [(url.as_py(), *one) for one in found]
            size += sum(len(cell) for *_, grid, _ in found for row in grid or () for cell in row)
            if size >= BATCH_CHARS:
                yield _batch(rows)
                rows, size = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(zip(_ARROW_SCHEMA.names, map(list, zip(*rows)))), schema=_ARROW_SCHEMA)
