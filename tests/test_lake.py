"""CSV landing: exact round trip, binding by name, and date-scoped replacement."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from vorpark.sources import lake

SCHEMA = "endpoint string, run_date date, page_no int, row_idx int, columns array<string>, cells array<string>"
D1, D2 = dt.date(2026, 11, 30), dt.date(2026, 12, 1)


def test_round_trip_keeps_awkward_values(spark, scratch):
    # Cell texts invented for the test: separators, quotes, line breaks, 'NA', zeros, accents.
    rows = [
        ("pg", D1, 1, 0, ["Player", "PTS", "note"], ["Ana, Jr.", "007", 'said "hi"\nthen left']),
        ("pg", D1, 1, 1, ["Player", "PTS", "note"], ["NA", None, " Zoë "]),
        ("qb", D1, 1, 0, ["Unnamed: 0_level_0_Player", "PASSING_YDS"], ["Sam Vale KC", "1,234.5"]),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    lake.land(df, f"{scratch}/landing")
    back = lake.read_landing(spark, f"{scratch}/landing")
    got = sorted((r["endpoint"], r["load_date"], r["page_no"], r["row_idx"], tuple(r["columns"]),
                  tuple(r["cells"])) for r in back.collect())
    want = sorted((e, d, p, i, tuple(c), tuple(v)) for e, d, p, i, c, v in rows)
    assert got == want


def test_files_with_different_headers_bind_by_name(spark, scratch):
    root = f"{scratch}/landing"
    first = spark.createDataFrame([("pg", D1, 1, 0, ["A", "B"], ["a1", "b1"])], SCHEMA)
    lake.land(first, root)
    second = spark.createDataFrame([("pg", D2, 1, 0, ["C", "B", "A"], ["c2", "b2", "a2"])], SCHEMA)
    lake.land(second, root)
    got = {r["load_date"]: (r["columns"], r["cells"]) for r in lake.read_landing(spark, root).collect()}
    assert got == {D1: (["A", "B"], ["a1", "b1"]), D2: (["C", "B", "A"], ["c2", "b2", "a2"])}


def test_landing_a_date_again_replaces_only_that_date(spark, scratch):
    root = f"{scratch}/landing"
    both = spark.createDataFrame(
        [("pg", D1, 1, 0, ["A"], ["old1"]), ("pg", D2, 1, 0, ["A"], ["old2"]),
         ("pg", D2, 1, 1, ["A"], ["gone"])], SCHEMA)
    lake.land(both, root)
    lake.land(spark.createDataFrame([("pg", D2, 1, 0, ["A"], ["new2"])], SCHEMA), root)
    got = sorted((r["load_date"], r["row_idx"], r["cells"][0]) for r in lake.read_landing(spark, root).collect())
    assert got == [(D1, 0, "old1"), (D2, 0, "new2")]
    only = lake.read_landing(spark, root, load_date=D1).collect()
    assert [r["cells"][0] for r in only] == ["old1"]


def test_repeated_and_reserved_names_keep_their_own_cells(spark, scratch):
    names = ["Player", "PTS", "pts", "PTS", "endpoint", "version"]
    cells = ["Ana", "1", "2", "3", "x", "y"]
    lake.land(spark.createDataFrame([("pg", D1, 1, 0, names, cells)], SCHEMA), f"{scratch}/landing")
    row = lake.read_landing(spark, f"{scratch}/landing").first()
    assert (row["columns"], row["cells"]) == (names, cells)


def test_a_page_of_300_columns_comes_back_whole(spark, scratch):
    names, cells = [f"c{i}" for i in range(300)], [str(i) for i in range(300)]
    lake.land(spark.createDataFrame([("pg", D1, 1, 0, names, cells)], SCHEMA), f"{scratch}/landing")
    row = lake.read_landing(spark, f"{scratch}/landing").first()
    assert (row["columns"], row["cells"]) == (names, cells)


def test_a_covered_date_without_rows_ends_empty(spark, scratch):
    root = f"{scratch}/landing"
    rows = spark.createDataFrame([("pg", d, 1, 0, ["A"], ["old"]) for d in (D1, D2)], SCHEMA)
    lake.land(rows, root)
    lake.land(rows.limit(0), root, covered=rows.where(rows.run_date == D2))
    assert [r["load_date"] for r in lake.read_landing(spark, root).collect()] == [D1]


def test_files_have_the_columns_of_their_own_pages(spark, scratch):
    rows = [("pg", D1, 1, 0, ["Player", "PTS"], ["Ana", "1"]), ("qb", D1, 1, 0, ["Player", "YDS"], ["Bo", "2"])]
    lake.land(spark.createDataFrame(rows, SCHEMA), scratch)
    for endpoint, header in (("pg", "page_no,row_idx,Player,PTS"), ("qb", "page_no,row_idx,Player,YDS")):
        (file,) = Path(scratch).glob(f"endpoint={endpoint}/load_date={D1}/**/*.csv")
        assert file.read_text().splitlines()[0] == header


def test_a_landing_that_fails_part_way_changes_nothing(spark, scratch, monkeypatch):
    lake.land(spark.createDataFrame([("pg", D1, 1, 0, ["A"], ["old"])], SCHEMA), scratch)
    write = lake._write_layout
    written = []

    def write_once(*args):
        if written:
            raise OSError("no space")
        written.append(write(*args))

    monkeypatch.setattr(lake, "_write_layout", write_once)
    new = [("pg", D1, 1, 0, ["A"], ["new"]), ("pg", D1, 2, 0, ["B"], ["new"])]
    with pytest.raises(OSError, match="no space"):
        lake.land(spark.createDataFrame(new, SCHEMA), scratch)
    assert [r["cells"] for r in lake.read_landing(spark, scratch).collect()] == [["old"]]


def test_reading_one_date_is_one_scan_without_a_join(spark, scratch):
    rows = [("pg", d, 1, 0, ["A", "B"], ["a", "b"]) for d in (D1, D2)]
    lake.land(spark.createDataFrame(rows, SCHEMA), scratch)
    back = lake.read_landing(spark, scratch, load_date=D2)
    assert all(str(D2) in file for file in back.inputFiles())
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan csv") == 1 and "Join" not in plan and "Exchange" not in plan
