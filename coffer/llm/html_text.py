"""The visible text of a web page, laid out as a reader would see it.

A tree is built from the page's tags, with the end tags that authors may leave out put
in. Hidden parts are left out of it. The text is then set out: blocks on lines of their
own, paragraphs with a blank line between, list items with their mark, table cells under
each other in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Generator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_HIDDEN = {"audio", "canvas", "datalist", "head", "iframe", "noframes", "noscript", "object", "rp", "script", "style", "svg", "template", "title", "video"}
_SPACED = {"blockquote", "dl", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "menu", "ol", "p", "pre", "table", "ul"}
_BLOCK = _SPACED | {
    "address", "article", "aside", "body", "caption", "center", "dd", "details", "dialog", "div", "dt", "fieldset", "figcaption",
    "footer", "form", "header", "hgroup", "html", "legend", "li", "main", "nav", "option", "search", "section", "summary", "tbody",
    "td", "tfoot", "th", "thead", "tr",
}
# A start tag ends these open elements, up to the nearest element of the second set.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "thead": ({"tbody", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "caption"}, {"table"}),
    "body": ({"head"}, {"html"}),
}
_TABLE_PARTS = {"td", "th", "tr", "tbody", "thead", "tfoot", "caption"}
_SCOPE = {"table", "td", "th", "caption", "button", "html"}
# Any other start tag ends an open head.
_IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
_SPACES = re.compile(r"[ \t\n\f\r]+")
_NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.IGNORECASE)
_VISIBILITY = re.compile(r"(?:^|;)\s*visibility\s*:\s*(visible|hidden|collapse)", re.IGNORECASE)


@dataclass
class Node:
    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    children: list[Node | str] = field(default_factory=list)

    def hidden(self) -> bool:
        if self.tag in _HIDDEN or "hidden" in self.attributes or self.tag == "dialog" and "open" not in self.attributes:
            return True
        return bool(_NOT_SHOWN.search(self.attributes.get("style") or ""))


class TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        # How many elements of each tag are open, so that most searches of a deep page end before they start.
        self.count: Counter[str] = Counter()

    def end_from(self, i: int) -> None:
        self.count.subtract(node.tag for node in self.open[i:])
        del self.open[i:]

    def end_open(self, tags: set[str], scope: set[str]) -> None:
        """Ends the outermost open element of ``tags`` inside the nearest one of ``scope``, with all in it."""
        if not any(self.count[tag] for tag in tags):
            return
        last = None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in scope:
                break
            if self.open[i].tag in tags:
                last = i
        if last is not None:
            self.end_from(last)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _TABLE_PARTS and not self.count["table"]:
            return
        if self.open[-1].tag == "head" and tag not in _IN_HEAD:
            self.end_from(-1)
        if tag in _ENDS:
            self.end_open(*_ENDS[tag])
        if tag in _BLOCK:
            self.end_open({"p"}, _SCOPE)
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        if tag not in _VOID:
            self.open.append(node)
            self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.count[tag]:
            within = set() if tag == "table" else {"table"} if tag in _TABLE_PARTS else _SCOPE - {tag}
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag == tag:
                    self.end_from(i)
                    break
                if self.open[i].tag in within:
                    break

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.end_from(-1)
        self.open[-1].children.append(data)


def drop_unseen(root: Node) -> None:
    """Takes out the text of invisible elements and what a closed ``details`` keeps folded.

    Visibility passes down to the elements within, which may set their own.
    """
    todo = [(root, True)]
    while todo:
        node, visible = todo.pop()
        if found := _VISIBILITY.findall(node.attributes.get("style") or ""):
            visible = found[-1].lower() == "visible"
        if node.tag == "details" and "open" not in node.attributes:
            node.children = [c for c in node.children if isinstance(c, Node) and c.tag == "summary"][:1]
        if not visible:
            node.children = [c for c in node.children if isinstance(c, Node)]
        todo += [(c, visible) for c in node.children if isinstance(c, Node)]


# A step of the layout yields the steps for the elements in it and gets their results, so
# that a page may be nested deeper than Python calls can be.
Step = Generator[Any, Any, Any]


def _run(step: Step) -> Any:
    steps, result = [step], None
    while steps:
        try:
            steps.append(steps[-1].send(result))
            result = None
        except StopIteration as done:
            steps.pop()
            result = done.value
    return result


class Layout:
    """Lines of text; ``line`` is the one being filled."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False

    def end_line(self, spaced: bool = False) -> None:
        text = _SPACES.sub(" ", "".join(self.line)).strip(" ")
        self.line = []
        if text:
            self.add([text])
        self.gap = self.gap or spaced

    def add(self, lines: list[str]) -> None:
        """Adds finished lines, after a blank one if the block before or this one asked for it."""
        if lines:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            self.lines += lines

    def fill(self, node: Node, preserve: bool = False) -> Step:
        number = _whole(node.attributes.get("start"), 1) if node.tag == "ol" else 0
        for child in node.children:
            if isinstance(child, str):
                if preserve:
                    first, *others = child.expandtabs().split("\n")
                    self.line.append(first)
                    for text in others:
                        self.add(["".join(self.line).rstrip()])
                        self.line = [text]
                else:
                    self.line.append(child)
            elif child.hidden():
                continue
            elif child.tag == "br":
                if "".join(self.line).strip(" \t\n\f\r"):
                    self.end_line()
                else:
                    self.gap = bool(self.lines)
            elif child.tag == "table":
                self.end_line(True)
                self.add((yield _table(child)))
                self.gap = True
            elif child.tag == "li":
                self.end_line()
                mark = f"{number}. " if number else "- "
                number += bool(number)
                inner = yield lines_of(child)
                self.add([(mark if i == 0 else " " * len(mark) if text else "") + text for i, text in enumerate(inner)])
            elif child.tag == "pre":
                self.end_line(True)
                block = Layout()
                yield block.fill(child, True)
                block.add(["".join(block.line).rstrip()])
                while block.lines and not block.lines[-1]:
                    block.lines.pop()
                self.add(block.lines[1:] if block.lines and not block.lines[0] else block.lines)
                self.gap = True
            elif child.tag in _BLOCK:
                self.end_line(child.tag in _SPACED)
                yield self.fill(child, preserve)
                self.end_line(child.tag in _SPACED)
            else:
                yield self.fill(child, preserve)


def _whole(text: str | None, otherwise: int) -> int:
    return int(text) if text and re.fullmatch(r"-?\d{1,9}", text.strip()) else otherwise


def lines_of(node: Node) -> Step:
    layout = Layout()
    yield layout.fill(node)
    layout.end_line()
    return layout.lines


def _table(table: Node) -> Step:
    """A table's caption and rows; the cells of a column start at the same place."""
    above: list[str] = []
    rows: list[list[list[str]]] = []
    # How many more rows each column is taken by a cell from above.
    taken: dict[int, int] = {}
    todo = [c for c in reversed(table.children)]
    while todo:
        child = todo.pop()
        if isinstance(child, str):
            above += [_SPACES.sub(" ", child).strip(" ")] if child.strip(" \t\n\f\r") else []
        elif child.hidden():
            continue
        elif child.tag in {"tbody", "thead", "tfoot"}:
            todo += reversed(child.children)
            taken = {}
        elif child.tag == "tr":
            cells: list[list[str]] = []
            above_row, taken = taken, {column: more - 1 for column, more in taken.items() if more > 1}
            for cell in child.children:
                if cell.strip(" \t\n\f\r") if isinstance(cell, str) else not cell.hidden():
                    while len(cells) in above_row:
                        cells.append([""])
                if isinstance(cell, str):
                    if cell.strip(" \t\n\f\r"):
                        cells.append([_SPACES.sub(" ", cell).strip(" ")])
                elif not cell.hidden():
                    first = len(cells)
                    cells.append((yield lines_of(Node("td", {}, [cell]) if cell.tag not in {"td", "th"} else cell)))
                    cells += [[] for _ in range(min(_whole(cell.attributes.get("colspan"), 1), 1000) - 1)]
                    # A span of 0 reaches to the end of the row group.
                    span = _whole(cell.attributes.get("rowspan"), 1) or 65534
                    if span > 1:
                        taken |= dict.fromkeys(range(first, len(cells)), span - 1)
            rows.append(cells)
        else:
            above += yield lines_of(Node("div", {}, [child]))
    widths: list[int] = []
    for cells in rows:
        for i, cell in enumerate(cells):
            widths += [0] * (i + 1 - len(widths))
            # A cell that spans columns doesn't widen its first one.
            if i + 1 >= len(cells) or cells[i + 1]:
                widths[i] = max([widths[i], *map(len, cell)])
    out = above
    for cells in rows:
        for k in range(max(map(len, cells), default=0)):
            texts = [(cell[k] if k < len(cell) else "").ljust(width) for cell, width in zip(cells, widths)]
            out.append("  ".join(texts).rstrip())
    return out


def render(html: str | None) -> tuple[str | None, str]:
    """The page's title, null if it has none, and its visible text."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    todo, title = [builder.root], None
    while todo and title is None:
        node = todo.pop()
        if node.tag == "title":
            title = _SPACES.sub(" ", "".join(c for c in node.children if isinstance(c, str))).strip(" ")
        elif node.tag != "svg":
            todo += [c for c in reversed(node.children) if isinstance(c, Node)]
    drop_unseen(builder.root)
    return title, "\n".join(_run(lines_of(builder.root)))


def visible_text(html: str | Column) -> Column:
    """A struct of title and text for each page. A null or empty page has no title and the empty text."""

    def run(pages: pa.Array) -> pa.Array:
        found = [dict(zip(("title", "text"), render(p.as_py()))) for p in pages]
        return pa.array(found, pa.struct([("title", pa.string()), ("text", pa.string())]))

    return F.arrow_udf(run, "struct<title:string,text:string>")(html)
