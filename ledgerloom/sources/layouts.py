"""Telling the layouts of stored statement pages apart by where their first period header cell lies."""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import PERIOD_PATTERN, UNICODE_SPACE
from ledgerloom.sources.html import table_rows

#: Elements that have no content and no end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

#: What an element of a table ends when it starts, and parts whose end tags never reach beyond their own table.
ENDS = {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
PARTS = {"td", "th", "tr", "thead", "tbody", "tfoot", "caption"}

PERIOD = re.compile(PERIOD_PATTERN)

# The parser travels to the Python workers with the task itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PeriodCellParser(HTMLParser):
    """Finds the first td, by where it starts, whose stripped text is a period, and the path of elements to it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []  # element name, and the name with its classes
        self.tables: list[int] = []  # places of open tables in self.open
        self.cells: list[tuple[int, int, list[str]]] = []  # open tds: place in self.open, number, texts
        self.started = 0
        self.found: tuple[int, str] | None = None

    def _end_from(self, place: int) -> None:
        """End the open element at ``place`` and all inside it."""
        while self.cells and self.cells[-1][0] >= place:
            at, number, texts = self.cells.pop()
            if (self.found is None or number < self.found[0]) and PERIOD.match("".join(texts).strip(UNICODE_SPACE)):
                self.found = number, ">".join(name for _, name in self.open[: at + 1])
        while self.tables and self.tables[-1] >= place:
            self.tables.pop()
        del self.open[place:]

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            return
        inside = self.tables[-1] + 1 if self.tables else 0
        if tag in ENDS:
            ended = (k for k in range(inside, len(self.open)) if self.open[k][0] in ENDS[tag])
            self._end_from(next(ended, len(self.open)))
        classes = next((value for name, value in attrs if name == "class"), None) or ""
        self.open.append((tag, ".".join([tag, *classes.split()])))
        if tag == "table":
            self.tables.append(len(self.open) - 1)
        elif tag == "td":
            self.started += 1
            self.cells.append((len(self.open) - 1, self.started, []))

    def handle_endtag(self, tag):
        inside = self.tables[-1] + 1 if self.tables and tag in PARTS else 0
        for place in range(len(self.open) - 1, inside - 1, -1):
            if self.open[place][0] == tag:
                return self._end_from(place)

    def handle_data(self, data):
        for _, _, texts in self.cells:
            texts.append(data)

    def finish(self) -> str | None:
        if self.rawdata.startswith("<"):  # the page ends inside a tag, which is no text
            self.rawdata = ""
        self.close()
        self._end_from(0)
        return self.found and self.found[1]


def page_layout(html: str) -> str | None:
    """The path to a page's first period cell, such as ``html>body>div.box>table>tr>td``; None without one."""
    parser = PeriodCellParser()
    parser.feed(html)
    return parser.finish()


def _layouts(batches):
    def tried(read, html):
        try:
            return read(html)
        except Exception:  # damaged HTML has no layout and no rows
            return None

    for batch in batches:
        pages = batch.column("html").to_pylist()
        found = pa.array([tried(page_layout, html) for html in pages], pa.string())
        readable = pa.array([bool(tried(table_rows, html)) for html in pages])
        kept = [batch.column(c) for c in ("statement", "fetched_at")]
        yield pa.RecordBatch.from_arrays([*kept, found, readable], names=["statement", "fetched_at", "layout", "readable"])


def layout_changes(pages: DataFrame) -> DataFrame:
    """Each statement's page layouts: how many pages have one, how many of these give table rows, and from when to when.

    Pages without a period cell share the NULL layout; those without HTML don't count.
    """
    source = pages.where("html is not null").select("statement", "fetched_at", "html")
    seen = source.mapInArrow(_layouts, "statement string, fetched_at timestamp, layout string, readable boolean")
    return seen.groupBy("statement", "layout").agg(
        F.count("*").cast("int").alias("pages"),
        F.count_if("readable").cast("int").alias("readable"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
