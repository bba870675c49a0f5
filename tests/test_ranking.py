"""Replacement levels and dense ranks: high to low, null first, equal values share a place."""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from vorpark.operators import ranking


def scores(spark, values, pool="P"):
    return spark.createDataFrame([(pool, v) for v in values], "pool string, v double")


def levels(spark, values, n):
    out = ranking.replacement_levels(scores(spark, values), [], "pool", "v", {"P": n})
    return [r["benchmark"] for r in out.collect()]


def test_nth_distinct_value(spark):
    vals = [50.0, 40.0, 40.0, 30.0, 20.0]
    assert levels(spark, vals, 2) == [40.0]
    assert levels(spark, vals, 3) == [30.0]
    assert levels(spark, vals, 5) == []


def test_null_takes_first_place(spark):
    assert levels(spark, [50.0, 40.0, 40.0, 30.0, 20.0, None], 3) == [40.0]
    assert levels(spark, [None, 3.0], 1) == [None]


def test_rank_limit_is_planned_before_the_shuffle(spark):
    df = scores(spark, [float(i) for i in range(100)])
    plan = ranking.replacement_levels(df, [], "pool", "v", {"P": 11})._jdf.queryExecution()
    assert "WindowGroupLimit" in plan.executedPlan().toString()


def test_dense_rank_rows_null_first_and_shared(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", None), ("c", 3.0), ("d", 1.0), ("e", None)],
                               "k string, v double")
    got = {r["k"]: r["rank"] for r in ranking.dense_rank_rows(df, [], "v").collect()}
    assert got == {"b": 1, "e": 1, "a": 2, "c": 2, "d": 3}


def test_overlapping_pools(spark):
    df = spark.createDataFrame([("x", 1, 0, 5.0), ("y", 1, 1, 4.0), ("z", 0, 1, 3.0)],
                               "name string, f1 int, f2 int, v double")
    pooled = ranking.explode_pools(df, {"A": "f1", "B": "f2"}, always="ALL")
    got = sorted((r["pool"], r["name"]) for r in pooled.collect())
    assert got == [("A", "x"), ("A", "y"), ("ALL", "x"), ("ALL", "y"), ("ALL", "z"),
                   ("B", "y"), ("B", "z")]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-20, 20).map(float)), min_size=0, max_size=30),
       st.integers(1, 12))
def test_place_equals_sorted_distinct(spark, values, n):
    distinct = sorted({v for v in values if v is not None}, reverse=True)
    if any(v is None for v in values):
        distinct = [None] + distinct
    expected = [distinct[n - 1]] if len(distinct) >= n else []
    assert levels(spark, values, n) == expected


def test_sweep_lists_every_place(spark):
    out = ranking.place_sweep(scores(spark, [3.0, 1.0, None, 3.0]), ["pool"], "v", 60)
    got = sorted((r["n"], r["benchmark"]) for r in out.collect())
    assert got == [(1, None), (2, 3.0), (3, 1.0)]


def test_results_do_not_depend_on_partitioning(spark):
    vals = [float(i % 37) for i in range(400)]
    a = ranking.replacement_levels(scores(spark, vals).repartition(7), [], "pool", "v", {"P": 11})
    b = ranking.replacement_levels(scores(spark, vals).coalesce(1), [], "pool", "v", {"P": 11})
    assert [r["benchmark"] for r in a.collect()] == [r["benchmark"] for r in b.collect()] == [26.0]


def test_all_places_match_brute_force(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several ranges for few rows
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 else rnd.choice(["a", "b", None])  # one group holds two thirds
        v = None if rnd.random() < 0.02 else float(rnd.randint(-300, 300)) / 4
        rows.append((g, v))
    rows += [("single", 1.0), ("nulls", None), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["v"]): r["place"]
           for r in ranking.all_places(df, ["g"], "v").collect()}
    want = {}
    for g in {g for g, _ in rows}:
        vals = {v for gg, v in rows if gg == g}
        order = ([None] if None in vals else []) + sorted((v for v in vals if v is not None), reverse=True)
        want.update({(g, v): i + 1 for i, v in enumerate(order)})
    assert got == want
    no_group = {r["v"]: r["place"] for r in ranking.all_places(df, [], "v").collect()}
    vals = {v for _, v in rows}
    order = [None] + sorted((v for v in vals if v is not None), reverse=True)
    assert no_group == {v: i + 1 for i, v in enumerate(order)}
    plan = ranking.all_places(df, ["g"], "v")._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    # only the counts of the ranges meet by group
    assert len(re.findall(r"Exchange hashpartitioning\(g#\d+, \d+\)", plan)) == 1
