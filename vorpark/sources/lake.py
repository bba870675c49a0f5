"""CSV landing dataset: headered CSV files by endpoint and load date.

Files lie in ``{root}/endpoint=<e>/load_date=<yyyy-mm-dd>/layout=<l>/version=<v>/``. A layout is
one list of page columns: pages with the same header share files that have exactly their
columns, in header order, after ``page_no`` and ``row_idx``. A name that a page repeats, in
any case, or that the landing uses itself gets its own file column: the second ``PTS`` is
``PTS  (2)``.

The catalogue in ``root`` knows every layout and which version of a date counts. Landing a date
again writes a new version and switches to it at the end, so a landing that fails part-way
changes nothing. Reading opens the current files only, one scan for each layout, and binds
columns by the names in the files' header lines.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vorpark.session import materialize
from vorpark.sources.tables import Catalogue

# CSV dialect: quotes doubled inside quoted values, nothing trimmed, null as
# an unquoted empty field and the empty text as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}
READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "PERMISSIVE",
}
# The CSV library's own default, raised where a landing is wider.
CSV_COLUMNS = 20480
KEY_COLUMNS = ("page_no", "row_idx")
PARTITIONS = ("endpoint", "load_date", "layout", "version")
LANDED = "endpoint string, load_date date, page_no int, row_idx int, columns array<string>, cells array<string>"


def file_columns(columns: list[str]) -> list[str]:
    """The file column of each of a page's columns, told apart by name and occurrence."""
    taken = Counter(PARTITIONS + KEY_COLUMNS)
    labels = []
    for name in columns:
        taken[name.lower()] += 1
        n = taken[name.lower()]
        labels.append(name if n == 1 else f"{name}  ({n})")
    return labels


def layout_id(columns: list[str]) -> str:
    return "l" + hashlib.md5(json.dumps(columns).encode()).hexdigest()


def land(page_rows: DataFrame, root: str, date_col: str = "run_date", covered: DataFrame | None = None) -> None:
    """Write page rows as headered CSV and make them the landing of their endpoints and dates.

    Those of ``covered`` are replaced too: where no row is left for one, it ends empty. The rows
    are stored first, so that upstream work such as page parsing runs once for all layouts.
    There is one write for each different header, whatever the number of pages.
    """
    spark = page_rows.sparkSession
    rows = page_rows.select("endpoint", F.col(date_col).alias("load_date"), *KEY_COLUMNS, "columns", "cells")
    rows = materialize(rows.hint("rebalance", "endpoint", "load_date"))
    catalogue = Catalogue(spark, root)
    layouts, dates = (catalogue.entries.setdefault(name, {}) for name in ("layouts", "dates"))
    version = uuid.uuid4().hex
    found = rows.select("endpoint", "load_date", "columns").distinct()
    if covered is not None:
        found = found.unionByName(covered.select("endpoint", F.col(date_col).alias("load_date"),
                                                 F.lit(None).cast("array<string>").alias("columns")).distinct())
    changed: dict[tuple[str, str], list[str]] = {}
    for endpoint, load_date, columns in found.collect():
        own = changed.setdefault((endpoint, load_date.isoformat()), [])
        if columns is not None:
            own.append(layout_id(columns))
            layouts[own[-1]] = columns
    for layout in sorted(set().union(*changed.values())):
        _write_layout(rows, root, layout, layouts[layout], version)
    for (endpoint, load_date), own in changed.items():
        dates.setdefault(endpoint, {})[load_date] = {"version": version, "layouts": sorted(own)}
    catalogue.publish()


def _write_layout(rows: DataFrame, root: str, layout: str, columns: list[str], version: str) -> None:
    same = F.col("columns") == F.array(*map(F.lit, columns)).cast("array<string>")
    files = rows.where(same).select(
        "endpoint", "load_date", F.lit(layout).alias("layout"), F.lit(version).alias("version"),
        *[F.col(c).cast("string").alias(c) for c in KEY_COLUMNS],
        *[F.get("cells", F.lit(i)).alias(label) for i, label in enumerate(file_columns(columns))],
    )
    writer = files.write.mode("append").options(**CSV_OPTIONS)
    writer.option("maxColumns", max(CSV_COLUMNS, len(columns) + 2)).partitionBy(*PARTITIONS).csv(root)


def read_landing(spark: SparkSession, root: str, load_date=None, endpoints=None) -> DataFrame:
    """Landed rows: ``endpoint, load_date, page_no, row_idx, columns, cells``.

    Only files of the wanted ``load_date`` and ``endpoints`` are opened.
    """
    catalogue = Catalogue(spark, root)
    folders: dict[str, list[str]] = {}
    for endpoint, dates in catalogue.entries.get("dates", {}).items():
        for day, entry in dates.items():
            if (load_date is None or day == str(load_date)) and (endpoints is None or endpoint in endpoints):
                for layout in entry["layouts"]:
                    own = zip(PARTITIONS, (endpoint, day, layout, entry["version"]), strict=True)
                    folders.setdefault(layout, []).append("/".join([catalogue.root, *map("=".join, own)]))
    read = [_read_layout(spark, root, catalogue.entries["layouts"][layout], own) for layout, own in folders.items()]
    return reduce(DataFrame.unionByName, read) if read else spark.createDataFrame([], LANDED)


def _read_layout(spark: SparkSession, root: str, columns: list[str], folders: list[str]) -> DataFrame:
    reader = spark.read.options(**READ_OPTIONS).option("maxColumns", max(CSV_COLUMNS, len(columns) + 2))
    rows = reader.option("basePath", root).csv(folders)
    # Backquotes, since page columns may hold dots.
    cells = [F.col("`" + label.replace("`", "``") + "`") for label in file_columns(columns)]
    return rows.select(
        F.col("endpoint").cast("string").alias("endpoint"), F.col("load_date").cast("date").alias("load_date"),
        *[F.col(c).cast("int").alias(c) for c in KEY_COLUMNS],
        F.array(*map(F.lit, columns)).cast("array<string>").alias("columns"),
        F.array(*cells).cast("array<string>").alias("cells"),
    )
