"""Visible text of web pages, laid out as a browser would show it.

The tree builder closes the elements that HTML lets authors leave open and marks
what a browser does not show. The renderer then writes all visible text: blocks
on lines of their own, paragraphs apart, list items with their marks, and table
cells in aligned columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.batches import short_batches

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title xmp noembed noframes noscript iframe".split())
UNSEEN = frozenset("head script style title template noscript iframe object audio video "
                   "canvas datalist noembed noframes".split())
# Parts of drawings and formulas that are not shown as text where they stand.
UNSEEN_DRAWN = frozenset("defs desc metadata symbol clippath mask marker pattern annotation "
                         "annotation-xml".split())
# Anything else in an open head, text included, begins the body.
HEAD_CONTENT = frozenset("base basefont bgsound link meta title noscript noframes style script "
                         "template".split())
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt "
                   "fieldset figcaption figure footer form header hgroup html legend li main menu "
                   "nav ol optgroup option section summary table text tr ul".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote table ul ol dl".split())
CLOSE_PARAGRAPH = (BLOCKS | SPACED | {"hr"}) - {"option", "optgroup", "body", "html", "text"}

# A start tag ends these open elements, looking no further out than the last set.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr", "caption"}, {"table"}),
    **{part: ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"})
       for part in ("thead", "tbody", "tfoot")},
}
# An end tag inside one of these cannot close an element outside it, except that
# those of table parts reach as far as their table.
SCOPES = frozenset(["table", "td", "th", "caption", "template"])
TABLE_PARTS = frozenset("table thead tbody tfoot tr td th caption".split())

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)"
    r"(?P<attributes>(?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')|=)*+)>|<[!?/][^>]*(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(
    r"([^\s/>][^\s/>=]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"'][^\s>]*)))?")
MAY_HIDE = re.compile(r"hidden|style", re.I)
STYLE_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility)\s*:\s*([\w-]+)\s*(!\s*important)?\s*(?=;|$)")
START = re.compile(r"\s*([-+]?\d{1,9})")
SPACE = re.compile(r"[ \t\n\r\f]+")
# Columns up to this width are always aligned, wider ones if they grow by this factor at most.
WIDE_COLUMN, MOST_PADDING = 40, 4


def attribute_values(attributes: str) -> dict[str, str]:
    """Values by lower-case name; of attributes with one name the first counts."""
    values: dict[str, str] = {}
    for name, *value in ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), unescape("".join(value)))
    return values


def own_display(attributes: str) -> tuple[bool, bool | None]:
    """Whether an element's own attributes remove it, and whether they make its text visible.

    What is removed takes all its content along. Visibility is inherited (None), and
    content can be visible inside an element that is not.
    """
    if not MAY_HIDE.search(attributes):
        return False, None
    values = attribute_values(attributes)
    if "hidden" in values:
        return True, None
    style: dict[str, tuple[str, str]] = {}
    for name, value, important in DECLARATION.findall(
            STYLE_COMMENT.sub("", values.get("style", "")).lower()):
        if important or name not in style or not style[name][1]:
            style[name] = value, important
    visibility = {"hidden": False, "collapse": False, "visible": True, "initial": True}
    return (style.get("display", ("",))[0] == "none",
            visibility.get(style.get("visibility", ("",))[0]))


class Element:
    __slots__ = ("tag", "attributes", "children", "hidden", "visible")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes = tag, attributes
        self.children: list[Element | str] = []
        removed, self.visible = own_display(attributes)
        self.hidden = tag in UNSEEN or removed


def build_tree(html: str) -> Element:
    """Tree of elements and unescaped texts; never fails, whatever the markup."""
    root = Element("html")
    open_elements = [root]
    still_open: Counter[str] = Counter()
    at = 0

    def close(tags: frozenset | set, limits: frozenset | set) -> None:
        if not any(still_open[tag] for tag in tags):
            return
        for depth in range(len(open_elements) - 1, 0, -1):
            if open_elements[depth].tag in tags:
                still_open.subtract(element.tag for element in open_elements[depth:])
                del open_elements[depth:]
                return
            if open_elements[depth].tag in limits:
                return

    def close_all(tags: set, limits: set) -> None:
        before = -1
        while before != len(open_elements):
            before = len(open_elements)
            close(tags, limits)

    while at < len(html):
        found = MARKUP.search(html, at)
        if (text := html[at:found.start() if found else len(html)]):
            text = unescape(text)
            if open_elements[-1].tag == "head" and SPACE.sub("", text):
                close({"head"}, SCOPES)
            open_elements[-1].children.append(text)
        if not found:
            break
        at = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        if found["end"]:
            if tag == "br":
                open_elements[-1].children.append(Element("br"))
            elif tag not in ("html", "body"):
                close({tag}, ({"table"} if tag in TABLE_PARTS else SCOPES) - {tag})
            continue
        if tag in CLOSE_PARAGRAPH:
            close({"p"}, SCOPES)
        if tag in IMPLIED_ENDS:
            close_all(*IMPLIED_ENDS[tag])
        if open_elements[-1].tag == "head" and tag not in HEAD_CONTENT:
            close({"head"}, SCOPES)
        element = Element(tag, found["attributes"])
        drawn = still_open["svg"] > 0 or still_open["math"] > 0
        element.hidden |= drawn and tag in UNSEEN_DRAWN
        open_elements[-1].children.append(element)
        if tag in RAW and not (drawn and found["attributes"].endswith("/")):
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(html, at)
            raw = html[at:end.start() if end else len(html)]
            element.children.append(unescape(raw) if tag == "textarea" else raw)
            at = end.end() if end else len(html)
        elif tag not in VOID and not found["attributes"].endswith("/"):
            open_elements.append(element)
            still_open[tag] += 1
    return root


class Writer:
    """Lines of text with collapsed white space and at most one blank line in a row."""

    def __init__(self):
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False
        self.mark = ""
        self.depth = 0

    def text(self, text: str, preformatted: bool) -> None:
        if preformatted:
            first, *rest = text.split("\n")
            self.line.append(first)
            for line in rest:
                self.break_line(keep_blank=True)
                self.line.append(line)
        else:
            self.line.append(SPACE.sub(" ", text))

    def put(self, line: str) -> None:
        if self.gap and self.lines and self.lines[-1]:
            self.lines.append("")
        self.gap = False
        indent = "  " * max(0, self.depth - 1)
        if self.mark:
            line, self.mark = f"{self.mark} {line}", ""
        elif self.depth:
            indent += "  "
        self.lines.append(indent + line if line else "")

    def break_line(self, keep_blank: bool = False) -> None:
        joined = "".join(self.line)
        line = joined.rstrip() if keep_blank else re.sub(" {2,}", " ", joined).strip()
        self.line = []
        if line or keep_blank:
            self.put(line)

    def result(self) -> str:
        self.break_line()
        return "\n".join(self.lines).strip("\n")


def aligned(rows: list[list[str]]) -> list[str]:
    """Table rows as lines whose cells start in the same columns.

    What follows a wide column is not aligned where that would take mostly blanks.
    """
    columns: list[list[int]] = []
    for row in rows:
        columns += [[] for _ in range(len(row) - len(columns))]
        for i, cell in enumerate(row[:-1]):
            columns[i].append(len(cell))
    widths = [max(lengths, default=0) for lengths in columns]
    widths = [0 if width > WIDE_COLUMN and width * len(lengths) > MOST_PADDING * sum(lengths) else width
              for width, lengths in zip(widths, columns)]
    return ["  ".join(cell.ljust(width) for cell, width in zip(row, widths)).rstrip()
            for row in rows]


def render(root: Element) -> str:
    """Visible text of a tree, without recursion, so that depth is no limit."""
    writers = [Writer()]
    tables: list[list[list[str]]] = []
    lists: list[int | None] = []
    preformatted = 0
    todo: list[tuple[Element | str, bool, bool]] = [(root, False, True)]
    while todo:
        node, leaving, visible = todo.pop()
        out = writers[-1]
        if isinstance(node, str):
            if visible:
                out.text(node, preformatted > 0)
            continue
        visible = visible if node.visible is None else node.visible
        tag = node.tag
        if node.hidden:
            continue
        cell = tag in ("td", "th") and tables
        if cell and leaving:
            tables[-1][-1].append(SPACE.sub(" ", writers.pop().result()))
            continue
        if tag in ("br", "hr"):
            out.break_line(keep_blank=preformatted > 0)
            continue
        if tag in BLOCKS or tag in SPACED:
            out.break_line()
            out.gap |= tag in SPACED and not (tag in ("ul", "ol") and len(lists) > leaving)
        if leaving:
            if tag in ("ul", "ol"):
                lists.pop()
                out.depth -= 1
            elif tag == "li":
                out.mark = ""
            elif tag == "pre":
                preformatted -= 1
            elif tag == "table":
                for line in aligned([row for row in tables.pop() if any(row)]):
                    out.put(line)
                out.gap = True
            continue
        if tag in ("ul", "ol"):
            start = START.match(attribute_values(node.attributes).get("start", ""))
            lists.append(None if tag == "ul" else int(start[1]) if start else 1)
            out.depth += 1
        elif tag == "li":
            number = lists[-1] if lists else None
            out.mark = "" if not visible else "-" if number is None else f"{number}."
            if number is not None:
                lists[-1] = number + 1
        elif tag == "pre":
            preformatted += 1
        elif tag == "table":
            tables.append([])
        elif tag == "tr" and tables:
            tables[-1].append([])
        elif cell:
            if not tables[-1]:
                tables[-1].append([])
            writers.append(Writer())
        todo.append((node, True, visible))
        todo.extend((child, False, visible) for child in reversed(node.children))
    return writers[0].result()


def visible_text(html: Column) -> Column:
    """Column with the visible text of a page; empty for null or empty pages."""
    @F.pandas_udf("string")
    def extract(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([render(build_tree(page)) if page else "" for page in part],
                            dtype=object)

    return extract(html)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Visible text of every crawled page and its length."""
    short_batches(spark)
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    return (pages.select("page_id", "url", visible_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
