"""The page parser written on the standard library's event parser, to compare the tokenizer with."""

from __future__ import annotations

from html.parser import HTMLParser

from vorpark.sources.html import _shape, clean_text


def _colspan(attrs) -> int:
    for name, value in attrs:
        if name == "colspan" and value is not None:
            try:
                n = int(value.strip())
            except ValueError:
                return 1
            return max(n, 1)
    return 1


class _FirstTableParser(HTMLParser):
    """Collect header rows (``thead``) and body rows of the first ``<table>``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found = False
        self.done = False
        self.depth = 0  # table nesting depth while inside the first table
        self.section = None  # 'thead', 'tbody', 'tfoot' or None
        self.head_rows: list[list[str | None]] = []
        self.body_rows: list[list[str | None]] = []
        self._row: list[str | None] | None = None
        self._row_section = None
        self._cell: list[str] | None = None
        self._span = 1

    def _close_cell(self):
        if self._cell is not None and self._row is not None:
            text = clean_text(self._cell)
            self._row.extend([text] * self._span)
        self._cell = None
        self._span = 1

    def _close_row(self):
        self._close_cell()
        if self._row is not None:
            if self._row_section == "thead":
                self.head_rows.append(self._row)
            elif self._row_section in ("tbody", None):
                self.body_rows.append(self._row)
        self._row = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if not self.found:
                self.found = True
                self.depth = 1
                return
            if self.depth:
                self.depth += 1
            return
        if not self.depth or self.depth > 1:
            return
        if tag in ("thead", "tbody", "tfoot"):
            self._close_row()
            self.section = tag
        elif tag == "tr":
            self._close_row()
            self._row = []
            self._row_section = self.section
        elif tag in ("td", "th"):
            self._close_cell()
            if self._row is None:
                self._row = []
                self._row_section = self.section
            self._cell = []
            self._span = _colspan(attrs)

    def handle_endtag(self, tag):
        if self.done or not self.depth:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.done = True
            return
        if self.depth > 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag in ("thead", "tbody", "tfoot"):
            self._close_row()
            self.section = None

    def handle_data(self, data):
        if self.depth and not self.done and self._cell is not None:
            self._cell.append(data)


def parse_first_table(html: str | None):
    """The first table of a page, as the library's function of the same name returns it."""
    if not html:
        return None
    parser = _FirstTableParser()
    parser.feed(html)
    parser.close()
    if not parser.found:
        return None
    if not parser.done:
        parser._close_row()
    return _shape(parser.head_rows, parser.body_rows)
