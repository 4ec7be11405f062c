"""The visible text of web pages, laid out as a reader sees it."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumen.llm.tables import in_arrow

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HIDDEN = {"head", "title", "script", "style", "template", "noscript", "iframe", "object", "svg", "datalist"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure", "hr"}
BLOCK = SPACED | {
    "address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt", "fieldset", "figcaption", "footer",
    "form", "header", "html", "legend", "li", "main", "menu", "nav", "option", "section", "summary", "tr",
}
#: A tag that starts ends an open element of these kinds, looked for no further than the boundary.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}), "body": ({"head"}, {"html"}),
}
#: Elements nested deeper than this become siblings, as in browsers.
MAX_DEPTH = 200
_UNSEEN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")


class Element:
    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.children = tag, attributes, []

    @property
    def hidden(self) -> bool:
        return self.tag in HIDDEN or "hidden" in self.attributes or bool(_UNSEEN.search(self.attributes.get("style") or ""))


class Tree(HTMLParser):
    """Builds elements, ending those whose end tag may be left out."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]
        self.feed(html)
        self.close()

    def _end(self, tags: set[str], boundary: set[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                del self.open[at:]
                return
            if self.open[at].tag in boundary:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in BLOCK:
            self._end({"p"}, {"td", "th", "li", "table", "button"})
            if self.open[-1].tag == "head":
                self.open.pop()
        if tag in IMPLIED:
            self._end(*IMPLIED[tag])
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID and len(self.open) < MAX_DEPTH:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, {"td", "th", "table"} - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else {"table"} - {tag})

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


class Layout:
    """Lines of text with pending space: blocks start a line, spaced blocks leave one free."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line, self.margin, self.indent, self.marker = "", 0, 0, ""

    def end_line(self, margin: int = 0) -> None:
        if self.line.strip():
            if self.lines and self.margin:
                self.lines.append("")
            lead = " " * max(0, self.indent - len(self.marker)) + self.marker
            self.lines.append(lead + self.line.rstrip())
            self.margin, self.marker = 0, ""
        self.line = ""
        self.margin = max(self.margin, margin)

    def text(self, data: str, kept: bool) -> None:
        if kept:
            first, *more = data.split("\n")
            self.line += first
            for line in more:
                self.end_line()
                self.line = line
        else:
            data = _SPACE.sub(" ", data)
            self.line += data.lstrip(" ") if not self.line or self.line.endswith(" ") else data


def _rows(table: Element) -> Iterator[Element]:
    for child in table.children:
        if isinstance(child, Element) and not child.hidden:
            if child.tag == "tr":
                yield child
            elif child.tag in ("thead", "tbody", "tfoot"):
                yield from _rows(child)


def _table(table: Element, out: Layout) -> None:
    """Cells side by side, padded to their column's width. What a table holds outside cells comes first."""
    grid = []
    for row in _rows(table):
        cells = [c for c in row.children if isinstance(c, Element) and c.tag in ("td", "th") and not c.hidden]
        grid.append([" ".join(render(c).split()) for c in cells])
    outside = lambda e, parts: [c for c in e.children if not (isinstance(c, Element) and c.tag in parts)]
    around = Element("div", {})
    around.children = outside(table, {"tr", "thead", "tbody", "tfoot"}) + [c for r in _rows(table) for c in outside(r, {"td", "th"})]
    _flow(around, out, False)
    out.end_line()
    widths = [max(len(row[i]) for row in grid if i < len(row)) for i in range(max(map(len, grid), default=0))]
    for row in grid:
        padded = " | ".join(cell.ljust(width) for cell, width in zip(row, widths))
        if any(row):
            out.line = padded
            out.end_line()


def _flow(element: Element, out: Layout, kept: bool) -> None:
    number = 0
    for child in element.children:
        if isinstance(child, str):
            out.text(child, kept)
            continue
        tag = child.tag
        if child.hidden:
            continue
        if tag == "br":
            out.end_line()
            continue
        if tag == "img":
            out.text(child.attributes.get("alt") or "", False)
            continue
        margin = int(tag in SPACED and not (tag in ("ul", "ol") and element.tag == "li"))
        if tag in BLOCK:
            out.end_line(margin)
        indent = out.indent
        if tag == "li":
            number += 1
            out.marker = f"{number}. " if element.tag == "ol" else "- "
            out.indent += len(out.marker)
        elif tag in ("dd", "blockquote"):
            out.indent += 2
        if tag == "table":
            _table(child, out)
        else:
            _flow(child, out, kept or tag in ("pre", "textarea"))
        if tag in BLOCK:
            out.end_line(margin)
        if tag == "li":
            out.marker = ""
        if tag in ("td", "th", "button", "label"):
            out.text(" ", False)
        out.indent = indent


def render(element: Element) -> str:
    out = Layout()
    _flow(element, out, False)
    out.end_line()
    return "\n".join(out.lines)


def visible_text(html: str | None) -> str:
    """The text of a page: blocks on lines of their own, paragraphs apart, lists marked, table cells aligned."""
    return render(Tree(html).root) if html else ""


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, text`` of every row of ``pages(page_id, html)``; a null or empty page has an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([visible_text(x.as_py()) for x in batch.column(1)], pa.string())], ["page_id", "text"])

    return in_arrow(pages.select(F.col("page_id").cast("long"), "html"), run, "page_id long, text string")
