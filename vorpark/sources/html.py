"""First-table extraction from stored HTML pages.

A page is read once from its start by a regex tokenizer, so that a table in a comment, a
script or an attribute is not taken for one. One output row per page holds the first table's
header (one list of level names per column) and its body rows. Everything after that
(exploding rows, picking columns by name, cleaning) runs as built-in Spark expressions.

This module imports only the standard library so that its functions can be shipped to
executors by value.
"""

from __future__ import annotations

import re
from html import unescape

# Markup: a comment, a declaration or processing instruction, or a tag with its name and
# attributes. Quoted values may hold '>'.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"'=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+)|[\"'])*+)>",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s/=>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_TABLE = re.compile("<table", re.I)
# Elements whose content is text whatever it looks like, and how each ends.
_RAW_TEXT = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in ("script", "style")}
_SECTIONS = ("thead", "tbody", "tfoot")


def clean_text(parts: list[str]) -> str | None:
    """Join text pieces, collapse white space runs to one space, trim; '' -> None."""
    text = " ".join("".join(parts).split())
    return text or None


def _span_of(attributes: str) -> int:
    """How many places a cell fills: its colspan, if that is a number above 1."""
    for name, *values in _ATTRIBUTE.findall(attributes):
        value = "".join(values).strip()
        if name.lower() == "colspan" and value:
            try:
                return max(int(unescape(value)), 1)
            except ValueError:
                return 1
    return 1


class _Rows:
    """Header and body rows of a table, collected tag by tag."""

    def __init__(self):
        self.head: list[list[str | None]] = []
        self.body: list[list[str | None]] = []
        self.cell: list[str] | None = None
        self._span = 1
        self._row: list[str | None] | None = None
        self._section = self._row_section = None

    def close_cell(self) -> None:
        if self.cell is not None:
            self._row.extend([clean_text(self.cell)] * self._span)
        self.cell = None

    def close_row(self) -> None:
        self.close_cell()
        if self._row is not None and self._row_section != "tfoot":
            (self.head if self._row_section == "thead" else self.body).append(self._row)
        self._row = None

    def _open_row(self) -> None:
        self._row, self._row_section = [], self._section

    def start(self, tag: str, attributes: str) -> None:
        if tag in _SECTIONS:
            self.close_row()
            self._section = tag
        elif tag == "tr":
            self.close_row()
            self._open_row()
        elif tag in ("td", "th"):
            self.close_cell()
            if self._row is None:
                self._open_row()
            self.cell, self._span = [], _span_of(attributes)

    def end(self, tag: str) -> None:
        if tag in ("td", "th"):
            self.close_cell()
        elif tag == "tr":
            self.close_row()
        elif tag in _SECTIONS:
            self.close_row()
            self._section = None


def _first_table(html: str) -> _Rows | None:
    """The rows of the first table; tables inside its cells only add their text."""
    if not _TABLE.search(html):
        return None
    table, depth, pos = _Rows(), 0, 0
    while markup := _MARKUP.search(html, pos):
        if table.cell is not None:
            table.cell.append(unescape(html[pos : markup.start()]))
        pos = markup.end()
        closing, name, attributes = markup.groups()
        if name is None:
            continue
        tag = name.lower()
        if tag in _RAW_TEXT and not closing:
            end = _RAW_TEXT[tag].search(html, pos)
            content = html[pos : end.start() if end else len(html)]
            pos += len(content)
            if table.cell is not None:
                table.cell.append(content)
        elif tag == "table" and (depth or not closing):
            depth += -1 if closing else 1
            if not depth:
                table.close_row()
                return table
        elif depth == 1:
            table.end(tag) if closing else table.start(tag, attributes)
    if table.cell is not None:
        table.cell.append(unescape(html[pos:]))
    table.close_row()
    return table if depth else None


def _shape(head, body):
    width = max([len(r) for r in head] + [len(r) for r in body] + [0])
    levels = head if head else [[]]
    header = [
        [
            (row[j] if j < len(row) and row[j] is not None else f"Unnamed: {j}_level_{i}")
            for i, row in enumerate(levels)
        ]
        for j in range(width)
    ]
    rows = [r + [None] * (width - len(r)) for r in body]
    return header, rows


def parse_first_table(html: str | None):
    """Return ``(header, rows)`` of the first table, or ``None`` without a table.

    ``header`` has one entry per column: the header-row names top to bottom,
    colspan expanded, an empty name in header row i at column j replaced by
    ``'Unnamed: j_level_i'``. Body rows are padded with ``None`` to the width.
    """
    table = _first_table(html) if html else None
    return None if table is None else _shape(table.head, table.body)
