"""Snapshot upsert and the guarded delta rule."""

from __future__ import annotations

import datetime as dt

from vorpark.operators import history
from vorpark.sources.tables import Tables

D = dt.date(2024, 1, 30)
NAMES = {("m", 1): "d1", ("m", 5): "d5", ("m", 10): "d10"}


def hist(spark, rows):
    return spark.createDataFrame(
        [(p, dt.date(2024, 1, day), v) for p, day, v in rows],
        "player string, projection_date date, m double")


# Nobody has a row on 01-20, so every ten-day delta is 0.
ROWS = [("A", 30, 12.0), ("A", 29, 10.0), ("A", 25, 15.0), ("B", 30, 7.0), ("C", 29, 4.0),
        ("D", 30, None), ("E", 30, None), ("E", 28, 9.0)]
EXPECTED = {"A": (2.0, -3.0, 0.0), "B": (7.0, 7.0, 0.0), "C": (-4.0, 0.0, 0.0),
            "D": (None, None, 0.0), "E": (0.0, 0.0, 0.0)}


def deltas_as_of(h, d, everyone=True):
    dates = history.compared_dates(d, (1, 5, 10))
    on_others = h.where(~h.projection_date.isin(*dates) & (h.projection_date <= d)).select("player")
    out = history.deltas_as_of(h, lambda: on_others, "player", ["m"], (1, 5, 10), d, NAMES, everyone=everyone)
    return {r["player"]: (r["d1"], r["d5"], r["d10"]) for r in out.collect()}


def test_guarded_deltas_as_of(spark):
    assert deltas_as_of(hist(spark, ROWS), D) == EXPECTED
    assert deltas_as_of(hist(spark, ROWS), D, everyone=False) == EXPECTED
    only_elsewhere = hist(spark, [*ROWS, ("F", 28, 1.0)])
    assert deltas_as_of(only_elsewhere, D) == EXPECTED | {"F": (0.0, 0.0, 0.0)}
    assert deltas_as_of(only_elsewhere, D, everyone=False) == EXPECTED


def test_other_dates_are_not_read_without_a_null_sum(spark):
    def unread():
        raise AssertionError("read")

    rows = hist(spark, [r for r in ROWS if r[2] is not None])
    out = history.deltas_as_of(rows, unread, "player", ["m"], (1, 5, 10), D, NAMES)
    assert out.count() == 3


def test_deltas_by_date_agree_with_as_of(spark):
    h = hist(spark, ROWS)
    by_date = history.deltas_by_date(h, "player", ["m"], (1, 5, 10), NAMES)
    got = {(r["player"]): (r["d1"], r["d5"], r["d10"])
           for r in by_date.where(by_date.valuation_date == D).collect()}
    present = {p: v for p, v in EXPECTED.items() if p != "C"}
    assert got == present
    for day in (25, 28, 29):
        d = dt.date(2024, 1, day)
        on_day = {p for p, dd, _ in ROWS if dd == day}
        want = {p: v for p, v in deltas_as_of(h, d).items() if p in on_day}
        have = {r["player"]: (r["d1"], r["d5"], r["d10"])
                for r in by_date.where(by_date.valuation_date == d).collect()}
        assert have == want


def stored(spark, root):
    """Published snapshot rows as ``(player, m, day)``."""
    return sorted((r["player"], r["m"], r["projection_date"].day) for r in Tables(spark, root).snapshots("h").collect())


def test_upsert_replaces_keys_of_the_day_only(spark, scratch):
    tables = Tables(spark, scratch)
    runs = [([("A", 5.0)], 29), ([("A", 1.0), ("B", 2.0)], 30), ([("A", 3.0)], 30), ([("A", 3.0)], 30)]
    for rows, day in runs:
        new = spark.createDataFrame(rows, "player string, m double")
        history.upsert_snapshot(tables, "h", new, ["player"], dt.date(2024, 1, day))
        tables.publish()
    assert stored(spark, scratch) == [("A", 3.0, 30), ("A", 5.0, 29), ("B", 2.0, 30)]


def test_a_rerun_replaces_the_whole_snapshot_even_without_players(spark, scratch):
    tables = Tables(spark, scratch)
    players = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "player string, m double")
    for day in (29, 30):
        history.replace_snapshot(tables, "h", players, dt.date(2024, 1, day))
    history.replace_snapshot(tables, "h", players.where("player = 'B'"), D)
    tables.publish()
    assert stored(spark, scratch) == [("A", 1.0, 29), ("B", 2.0, 29), ("B", 2.0, 30)]
    history.replace_snapshot(tables, "h", players.limit(0), D)
    tables.publish()
    assert stored(spark, scratch) == [("A", 1.0, 29), ("B", 2.0, 29)]
