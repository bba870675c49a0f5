"""Published tables: all of a change or nothing, and rows by name and date."""

from __future__ import annotations

import datetime as dt

import pytest

from vorpark.sources.tables import Tables

D1, D2 = dt.date(2026, 11, 30), dt.date(2026, 12, 1)


def rows(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n int")


def test_changes_show_together_once_published(spark, scratch):
    tables = Tables(spark, scratch)
    tables.write("a", rows(spark, 1))
    tables.write("b", rows(spark, 2))
    tables.publish()
    change = Tables(spark, scratch)
    assert change.write("a", change.read("a").selectExpr("n + 10 as n")).first()["n"] == 11
    assert Tables(spark, scratch).read("a").first()["n"] == 1
    change.remove("b")
    change.publish()
    after = Tables(spark, scratch)
    assert after.read("a").first()["n"] == 11 and "b" not in after


def test_a_write_that_fails_half_way_leaves_the_old_rows(spark, scratch):
    tables = Tables(spark, scratch)
    tables.write("a", rows(spark, 1))
    tables.publish()
    change = Tables(spark, scratch)
    with pytest.raises(Exception, match="half-way"):
        bad = spark.range(0, 1000, 1, 8).selectExpr("if(id < 900, cast(id as int), raise_error('half-way')) as n")
        change.write("a", bad)
    assert [r["n"] for r in Tables(spark, scratch).read("a").collect()] == [1]


def test_the_second_of_two_changes_at_once_fails(spark, scratch):
    first, second = Tables(spark, scratch), Tables(spark, scratch)
    first.write("a", rows(spark, 1))
    second.write("a", rows(spark, 2))
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()
    assert Tables(spark, scratch).read("a").first()["n"] == 1


def test_snapshots_by_date(spark, scratch):
    tables = Tables(spark, scratch)
    both = spark.createDataFrame([(1, D1), (2, D2), (3, D2)], "n int, projection_date date")
    tables.write_snapshots("h", both, {D1: "x", D2: "y"})
    tables.write_snapshots("h", both.where("n = 3"), {D2: "z"})
    tables.publish()
    tables = Tables(spark, scratch)
    assert tables.snapshot_dates("h") == {D1: "x", D2: "z"}
    assert sorted(map(tuple, tables.snapshots("h").collect())) == [(1, D1), (3, D2)]
    assert [r["n"] for r in tables.snapshots("h", up_to=D1).collect()] == [1]
    assert all("2026-12-01" in file for file in tables.snapshots("h", dates=[D2]).inputFiles())
    tables.write_snapshots("h", both.limit(0), {D2: ""})
    assert [r["n"] for r in tables.snapshots("h").collect()] == [1]
    assert tables.snapshots("h", dates=[]).columns == ["n", "projection_date"]
