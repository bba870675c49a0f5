"""Model semantics on small invented players."""

from __future__ import annotations

import datetime as dt

from vorpark.operators import matching
from vorpark.plans import basketball

D = dt.date(2026, 12, 1)


def test_two_token_join_ignores_suffixes_but_not_case(spark):
    left = spark.createDataFrame([("Sam Vale Jr.",)], "player string")
    right = spark.createDataFrame([("Sam Vale",), ("Sam Vale II",), ("sam vale",)], "stat_player string")
    got = sorted(r["stat_player"] for r in
                 matching.name_token_join(left, right, "player", "stat_player").collect())
    assert got == ["Sam Vale", "Sam Vale II"]


def test_membership_flags_count_a_repeated_name_once(spark):
    lists = spark.createDataFrame(
        [("pg", "Ana"), ("pg", "Ana"), ("c", "Ana"), ("sg", "Bo"), ("pg", None)],
        "endpoint string, player string")
    flags = matching.membership_flags(lists, "player", "endpoint", {"pg": "pos_pg", "c": "pos_c"})
    got = {r["player"]: (r["pos_pg"], r["pos_c"]) for r in flags.collect()}
    assert got == {"Ana": (1, 1)}


PROJ = ("endpoint string, run_date date, page_no int, row_idx int, player string, team string, "
        "pts double, reb double, ast double, blk double, stl double, fg_pct double, ft_pct double, "
        "three_pm double, gp double, mins double, tov double")


def test_players_score_and_flags(spark):
    proj = spark.createDataFrame([
        ("overall", D, 1, 0, "Sam Vale Jr.", "KC", 25.0, 10.0, 5.0, 0.5, 1.0, 0.5, 0.75, 2.0, 60.0, 30.0, 3.0),
        ("pg", D, 1, 0, "Sam Vale Jr.", "KC", 25.0, 10.0, 5.0, 0.5, 1.0, 0.5, 0.75, 2.0, 60.0, 30.0, 3.0),
        ("pg", D, 1, 1, "Sam Vale Jr.", "KC", 25.0, 10.0, 5.0, 0.5, 1.0, 0.5, 0.75, 2.0, 60.0, 30.0, 3.0),
    ], PROJ)
    stats = spark.createDataFrame([(D, "Sam Vale", 20.0, 8.0), (D, "Sam Vale II", 20.0, 8.0)],
                                  "run_date date, player string, fga double, fta double")
    players = basketball.build_players(proj, proj, stats).collect()
    assert len(players) == 2
    p = players[0]
    assert (p["proj_fgm"], p["proj_ftm"], p["proj_fantasy_pts"]) == (10.0, 6.0, 45.0)
    assert (p["pos_pg"], p["pos_sg"]) == (1, 0)


def test_benchmarks_need_enough_distinct_scores(spark):
    rows = [(D, f"p{i}", float(i), 1) for i in range(60)]
    players = spark.createDataFrame(rows, "run_date date, player string, proj_fantasy_pts double, pos_pg int")
    for f in basketball.FLAG_COLS[1:]:
        players = players.withColumn(f, players.pos_pg * 0)
    got = {r["pos"]: r["proj_benchmark_pts"] for r in basketball.build_benchmarks(players).collect()}
    assert got == {"PG": 49.0, "ALL": 9.0}
