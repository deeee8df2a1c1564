"""The visible text of web pages, laid out as a reader sees it.

A small tree builder closes elements whose end tags are implied and drops what a
browser does not show. Boxes of text become blocks with blank lines around
paragraphs, list items with markers, and tables with aligned columns.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from hearth.session import configure

#: A tag with its attributes, whose quoted values may hold ``>``; one without an end takes the rest.
TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)"
                 r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*>?", re.S)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = {"script", "style", "template", "textarea", "title", "noscript", "iframe", "xmp"}
UNSEEN = set("head script style template title noscript iframe object audio video canvas "
             "datalist select textarea".split())
#: Parts of drawings and formulas that are not shown, and those that stand on lines of their own.
UNDRAWN = set("annotation annotation-xml clippath defs desc marker mask metadata pattern symbol".split())
LABELS = {"text", "foreignobject"}
#: Parts of drawings and formulas that hold page elements, and page elements that end a drawing.
EMBEDDING = {"foreignobject", "desc", "title", "annotation-xml", "mi", "mo", "mn", "ms", "mtext"}
PAGE_ONLY = set("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img "
                "li listing menu meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul "
                "var".split())
#: What can stand in a head; anything else ends it, with or without an end tag.
HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements with a blank line around them, and those that only start a new line.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure hr".split())
LINED = set("address article aside body caption center dd details dialog div dt fieldset figcaption "
            "footer form header html legend li main menu nav section summary".split())
#: An opening tag ends the open element of the second set, looked for up to one of the third.
IMPLIED = [
    (SPACED | LINED - {"li", "dd", "dt", "caption"}, {"p"}, {"td", "th", "table", "li", "button", "foreignobject"}),
    ({"li"}, {"li"}, {"ul", "ol", "menu"}), ({"dd", "dt"}, {"dd", "dt"}, {"dl"}),
    ({"td", "th"}, {"td", "th"}, {"table"}), ({"tr"}, {"tr"}, {"table"}),
    ({"tbody", "thead", "tfoot"}, {"tbody", "thead", "tfoot"}, {"table"}),
]
#: An attribute's name and its value, quoted or not.
ATTRIBUTE = re.compile(r"([^\s/>=]++)(?:\s*+=\s*+(\"[^\"]*+\"|'[^']*+'|[^\s>]*+))?+")
#: A declaration in a style attribute that hides the element.
HIDING = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
#: Elements nested deeper than this become siblings, as in browsers.
DEPTH = 512
BLANKS = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Flow:
    """Lines of a block; ``gap`` is how many line breaks the next text needs before it."""

    lines: list[str] = field(default_factory=list)
    line: list[str] = field(default_factory=list)
    gap: int = 0

    def write(self, text: str) -> None:
        self.line.append(text)

    def end_line(self, gap: int = 1, keep_empty: bool = False) -> None:
        text = BLANKS.sub(" ", "".join(self.line)).strip(" ")
        self.line = []
        if text or keep_empty:
            self.place([text])
        self.gap = max(self.gap, gap)

    def place(self, lines: list[str]) -> None:
        if self.lines and self.gap > 1:
            self.lines.append("")
        self.lines.extend(lines)
        self.gap = 0

    def finish(self) -> list[str]:
        self.end_line()
        return self.lines


@dataclass
class Element:
    """An open element; ``flow`` collects its text, ``rows`` the cells of a table.

    ``drawn`` says that its children are parts of a drawing or formula (SVG, MathML).
    """

    tag: str
    seen: bool
    flow: Flow
    rows: list[list[list[str]]] | None = None
    items: int = 0
    drawn: bool = False


def align_table(rows: list[list[list[str]]]) -> list[str]:
    """Lay cells out in columns as wide as their widest line, two blanks apart."""
    widths: dict[int, int] = {}
    for row in rows:
        for i, cell in enumerate(row):
            widths[i] = max(widths.get(i, 0), max(map(len, cell), default=0))
    lines = []
    for row in rows:
        for n in range(max(map(len, row), default=0)):
            parts = [(cell[n] if n < len(cell) else "").ljust(widths[i]) for i, cell in enumerate(row)]
            lines.append("  ".join(parts).rstrip())
    return lines


def read_attributes(attributes: str) -> tuple[bool, bool]:
    """Whether an attribute ``hidden`` or the style hides the element, and whether its tag ends in ``/>``."""
    hidden, end = False, 0
    for found in ATTRIBUTE.finditer(attributes):
        name, end = found[1].lower(), found.end()
        hidden |= name == "hidden" or name == "style" and bool(
            HIDING.search(unescape(found[2] or "").strip("\"'")))
    return hidden, attributes.endswith("/", end)


def line_breaks(tag: str, around: Element) -> int:
    """How many line breaks stand around an element: 2 leave a blank line."""
    return 2 if tag in SPACED else int(tag in LINED or around.drawn and tag in LABELS)


class Page:
    """Builds the boxes of one page while its tags are read."""

    def __init__(self) -> None:
        self.open = [Element("", True, Flow())]
        self.tags: Counter[str] = Counter()

    def text(self, text: str) -> None:
        if self.open[-1].tag == "head" and BLANKS.sub("", text):
            self.close()
        top = self.open[-1]
        if top.seen and text:
            if top.tag == "pre":
                *whole, rest = unescape(text).split("\n")
                for line in whole:
                    top.flow.place(["".join(top.flow.line) + line])
                    top.flow.line = []
                top.flow.write(rest)
            else:
                top.flow.write(unescape(text))

    def start(self, tag: str, attributes: str) -> bool:
        """Open an element; False if it cannot hold anything."""
        if self.open[-1].tag == "head" and tag not in HEAD:
            self.close()
        while self.open[-1].drawn and tag in PAGE_ONLY:
            self.close()
        for tags, ends, limits in IMPLIED:
            if tag in tags and not self.open[-1].drawn and any(self.tags[end] for end in ends):
                for element in reversed(self.open):
                    if element.tag in ends:
                        self.end(element.tag)
                        break
                    if element.tag in limits:
                        break
        top = self.open[-1]
        hidden, ended = read_attributes(attributes)
        seen = top.seen and not hidden and tag not in UNSEEN and not (top.drawn and tag in UNDRAWN)
        breaks = line_breaks(tag, top)
        if seen and tag == "br":
            top.flow.end_line(keep_empty=not top.flow.line and top.flow.gap == 0)
        elif seen and breaks:
            top.flow.end_line(breaks)
        drawn = top.drawn or tag in ("svg", "math")
        if tag in VOID or drawn and ended:
            return False
        if len(self.open) > DEPTH:
            self.close()
        element = Element(tag, seen, self.open[-1].flow, drawn=drawn and tag not in EMBEDDING)
        if seen and tag == "table":
            element.rows = []
        elif seen and tag in ("td", "th", "li", "blockquote"):
            element.flow = Flow()
        self.open.append(element)
        self.tags[tag] += 1
        return True

    def end(self, tag: str) -> None:
        """Close the innermost open ``tag`` with all it holds; without one, do nothing."""
        if self.tags[tag]:
            while self.close() != tag:
                pass

    def close(self) -> str:
        done = self.open.pop()
        self.tags[done.tag] -= 1
        if not done.seen:
            return done.tag
        flow = self.open[-1].flow
        if done.tag == "pre" and flow.line:
            flow.place(["".join(flow.line)])
            flow.line = []
        if done.tag == "table":
            flow.end_line(2)
            flow.place(align_table(done.rows or []))
        elif done.tag in ("td", "th"):
            table = next((e for e in reversed(self.open) if e.rows is not None), None)
            if table is None:
                flow.place(done.flow.finish())
            else:
                if not table.rows:
                    table.rows.append([])
                table.rows[-1].append(done.flow.finish())
        elif done.tag == "tr":
            table = next((e for e in reversed(self.open) if e.rows is not None), None)
            if table is not None and table.rows and table.rows[-1]:
                table.rows.append([])
        elif done.tag in ("li", "blockquote"):
            marker = "  "
            if done.tag == "li":
                around = next((e for e in reversed(self.open) if e.tag in ("ul", "ol", "menu")), None)
                marker = "- "
                if around is not None and around.tag == "ol":
                    around.items += 1
                    marker = f"{around.items}. "
            lines = done.flow.finish()
            if lines:
                flow.place([(" " * len(marker) if i else marker) + line if line else ""
                            for i, line in enumerate(lines)])
        if breaks := line_breaks(done.tag, self.open[-1]):
            flow.end_line(breaks)
        return done.tag


def render(html: str) -> str:
    """The visible text of one page; damaged markup gives the text that can be told from tags."""
    page, at = Page(), 0
    while found := TAG.search(html, at):
        page.text(html[at:found.start()])
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            page.end(tag)
            continue
        if page.start(tag, found[3]) and tag in RAW:
            end = re.compile(rf"</{tag}\b", re.I).search(html, at)
            at = end.start() if end else len(html)
    page.text(html[at:])
    while len(page.open) > 1:
        page.close()
    return "\n".join(page.open[0].flow.finish())


@arrow_udf(StringType())
def visible_text(pages: pa.Array) -> pa.Array:
    """The visible text of each page (null and empty pages give empty text)."""
    return pa.array([render(html) if html else "" for html in pages.to_pylist()], pa.string())


def extract_text(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, url and the visible text of every crawled page."""
    configure(spark)
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return pages.select("page_id", "url", visible_text("html").alias("text"))
