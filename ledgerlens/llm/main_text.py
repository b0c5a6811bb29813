"""Main text of web pages by composite text density.

Every element of the page's tree gets a density: its characters per tag, lowered
where much of the text lies in links. Elements whose children have the highest
sum of densities hold the article. The lowest density on the way from there up
to the body is the page's threshold: what lies beside the article and reaches it
belongs to the text as well. Elements that are never article text (menus,
scripts and the like) are left out first. So are forms and elements whose class
or id speaks of notices, adverts, comments and so on, unless no paragraph is left
without them: then such a mark is on a wrapper around the article. Of a header only
the headings count.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
    "br", "img", "wbr",
}
NEVER_TEXT = {
    "aside", "audio", "button", "canvas", "datalist", "dialog", "footer", "head", "iframe", "input", "math", "menu", "nav",
    "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title", "video",
}
ROLES = {"alert", "banner", "complementary", "contentinfo", "dialog", "menu", "menubar", "navigation", "search", "toolbar"}
#: Words in an element's class or id that mark it as something beside the article.
BESIDE = {
    "ad", "ads", "adsense", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "commentlist", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "pager", "pagination", "popup", "promo", "promotion", "related", "replies",
    "respond", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "subscription", "toolbar", "widget",
}
CLOSES_PARAGRAPH = {
    "address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3",
    "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul",
}
#: Start tags that end an open element of these names, up to the nearest of the containers.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPH = 40  # characters outside links that make a block a paragraph; any text does in an article element
FORM = "<form>"  # the mark of forms
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node:
    """An element with its children: elements and strings in page order."""

    __slots__ = ("name", "parent", "children", "skipped", "marks", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, name: str, parent: Node | None, skipped: bool = False, marks: frozenset[str] = frozenset()) -> None:
        self.name, self.parent, self.skipped, self.marks = name, parent, skipped, marks
        self.children: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class _Tree(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.open: dict[str, int] = {}

    def _close(self, node: Node) -> None:
        """Close ``node`` and all that is open inside it."""
        while True:
            self.open[self.at.name] -= 1
            done, self.at = self.at, self.at.parent
            if done is node:
                return

    def _find(self, names: set[str], within: set[str]) -> Node | None:
        if not any(self.open.get(name) for name in names):
            return None
        node = self.at
        while node.parent and node.name not in within:
            if node.name in names:
                return node
            node = node.parent
        return None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body"):
            return
        if tag in CLOSES_PARAGRAPH and (node := self._find({"p"}, {"table", "button"})):
            self._close(node)
        if tag in ENDS and (node := self._find(*ENDS[tag])):
            self._close(node)
        if self.open.get("head") and tag not in ("title", "meta", "link", "style", "script", "base", "noscript", "template"):
            self._close(self._find({"head"}, set()))
        node = Node(tag, self.at, tag in NEVER_TEXT or bool(attrs) and _beside(tag, attrs), _marks(tag, attrs))
        self.at.children.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] = self.open.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.open.get(tag) and (node := self._find({tag}, set())):
            self._close(node)

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # of no known kind; browsers read it as a comment
            return self.parse_bogus_comment(i)


def _beside(tag: str, attrs: list) -> bool:
    for name, value in attrs:
        if name in ("hidden", "aria-hidden") and value in (None, "", "hidden", "true"):
            return True
        if not value or tag in ("article", "main"):
            continue
        if name == "role" and value.lower() in ROLES:
            return True
        if name == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return True
    return False


def _marks(tag: str, attrs: list) -> frozenset[str]:
    """What speaks for an element beside the article: being a form, and names in its class or id."""
    marks = {FORM} if tag == "form" else set()
    for name, value in attrs:
        if not value or tag in ("article", "main"):
            continue
        if name == "role" and value.lower() == "form":
            marks.add(FORM)
        if name in ("class", "id"):
            marks.update(part for part in value.split() if not BESIDE.isdisjoint(w.lower() for w in _WORDS.findall(part)))
    return frozenset(marks)


def _skip_marked(root: Node) -> None:
    """Skip marked elements, except for marks without which no paragraph would be left."""
    nodes = _nodes(root)
    if not any(node.marks for node in nodes):
        return
    held = {node: sum(len(c.strip()) for c in node.children if isinstance(c, str)) for node in nodes}  # characters outside links
    paragraphs = dict.fromkeys(nodes, 0)
    for node in reversed(nodes):
        if node.name == "a":
            held[node] = 0
        elif node.name not in INLINE and held[node] >= (1 if node.name in ("article", "main") else PARAGRAPH):
            paragraphs[node] += 1
            held[node] = 0  # so that it does not make the elements around it paragraphs, too
        if node.parent:
            held[node.parent] += held[node]
            paragraphs[node.parent] += paragraphs[node]
    refuted: set[str] = set()
    while True:
        marked, rest, todo = [], paragraphs[root], [root]
        for node in todo:
            if node.marks and refuted.isdisjoint(node.marks):
                marked.append(node)
                rest -= paragraphs[node]
            else:
                todo += [c for c in node.children if isinstance(c, Node) and not c.skipped]
        largest = max(marked, key=paragraphs.get, default=None)
        if rest or largest is None or not paragraphs[largest]:
            break
        refuted |= largest.marks
    for node in marked:
        node.skipped = True


def _nodes(top: Node) -> list[Node]:
    """``top`` and the elements below it that can hold text, parents first."""
    found = [top]
    for node in found:
        found += [c for c in node.children if isinstance(c, Node) and not c.skipped]
    return found


def _measure(nodes: list[Node]) -> None:
    """Set counts and densities, children first."""
    for node in reversed(nodes):
        for child in node.children:
            if isinstance(child, str):
                node.chars += len(child.strip())
            elif not child.skipped:
                node.chars += child.chars
                node.tags += child.tags + 1
                node.link_chars += child.link_chars
                node.link_tags += child.link_tags + (child.name == "a")
        if node.name == "a":
            node.link_chars = node.chars
    body = nodes[0]
    share = body.link_chars / max(1, body.chars)
    for node in reversed(nodes):
        if node.chars:
            tags, links, link_tags = max(1, node.tags), max(1, node.link_chars), max(1, node.link_tags)
            base = math.log(node.chars / max(1, node.chars - node.link_chars) * links + share * node.chars + math.e)
            node.density = node.chars / tags * max(0.0, math.log(node.chars / links * tags / link_tags + 1e-9, base))
        node.total = sum(c.density for c in node.children if isinstance(c, Node)) or node.density


def _blocks(top: Node, keep) -> Iterator[str]:
    """Text of each block below ``top`` in page order, for elements that ``keep`` lets through."""
    words: list[str] = []
    todo: list[Node | str | None] = [top]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            words.append(item)
        elif item is None:
            yield "".join(words)
            words.clear()
        elif item.skipped or not keep(item):
            continue
        elif item.name == "br":
            words.append(" ")
        elif item.name == "header":
            todo += [part for n in reversed(_nodes(item)) if n.name in HEADINGS for part in (None, n, None)]
        else:
            edge = [] if item.name in INLINE else [None]
            todo += [*edge, *reversed(item.children), *edge]
    yield "".join(words)


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, one to a line, each with single spaces.

    Empty for a null or empty page and for one without text.
    """
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    _skip_marked(tree.root)
    nodes = _nodes(tree.root)
    _measure(nodes)
    best = max(nodes, key=lambda node: node.total)  # of equal ones, the first and outermost
    path = {best}
    node = best
    while node.parent:
        node = node.parent
        path.add(node)
    top = next((n for n in _upwards(best) if n.name in ("article", "main")), None)
    threshold = min(n.density for n in path)

    def keep(node: Node) -> bool:
        """On the way to the article, inside it, or beside it and as dense."""
        if node in path or node.parent is None or node.parent not in path or node.parent is best or node.name in INLINE:
            return True
        return node.name in HEADINGS or node.density >= threshold and node.name != "header"

    blocks = _blocks(top, lambda _: True) if top else _blocks(tree.root, keep)
    return "\n".join(text for block in blocks if (text := " ".join(block.split())))


def _upwards(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def extracted(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for each row of ``pages``; other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string")
