"""Feed cleaners and the models on them, from small invented pages to expected rows."""

from __future__ import annotations

import datetime as dt

import pytest

from vorpark.plans import basketball, football, ingest, pages, publish
from vorpark.sources.tables import Tables

D, T = dt.date(2026, 12, 1), dt.datetime(2026, 12, 1, 21)
FEED = "page_id long, endpoint string, run_date date, page_no int, attempt int, fetched_at timestamp, status int, html string"
LIST = ["Player", "PTS", "REB", "AST", "BLK", "STL", "FG%", "FT%", "3PM", "GP", "MIN", "TO"]
SEASON = [h for h, _, _ in ingest.SEASON_COLUMNS]


def page(head, rows):
    """A page whose table has the given header rows and body rows; a number before '*' is a colspan."""
    def cells(tag, row):
        parts = (text.split("*", 1) if "*" in text else ("1", text) for text in row)
        return "".join(f"<{tag} colspan={n}>{text}</{tag}>" for n, text in parts)

    table = "".join(f"<tr>{cells('th', row)}</tr>" for row in head)
    return f"<table><thead>{table}</thead><tbody>{''.join(f'<tr>{cells('td', row)}</tr>' for row in rows)}</tbody></table>"


def season_row(**values):
    return [values.get(h, values.get("rest", "1")) for h in SEASON]


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    lists = page([LIST], [
        ["Ana Petrov (DEN - PF,C) DTD", "10", "5", "3", "1", "1", ".5", ".8", "2", "70", "30", "2"],
        ["Lee Roe Jr. (FA)", "1,010.5", "5", "", "1", "1", ".5", ".8", "2", "70", "30", "2"]])
    season = page([SEASON], [
        season_row(Rk="1", Player="Ana Petróv", Tm="TOT", G="20", FGA="8", FTA="4"), SEASON,
        season_row(Rk="1", Player="Ana Petróv", Tm="DEN", G="9", FGA="2", FTA="1"),
        season_row(Rk="2", Player="Lee Roe", G="", rest="")])
    football_page = page([["", "3*PASSING", "2*MISC"], ["Player", "YDS", "TDS", "INTS", "FL", "FPTS"]], [
        ["Sam Vale Jr. KC", "4,100", "30", "", "2", "999"], ["Solo", "100", "0", "1", "0", "999"]])
    feeds = [("overall", lists), ("c", lists), ("season_stats", season), ("qb", football_page)]
    rows = [(i, endpoint, D, 1, 1, T, 200, html) for i, (endpoint, html) in enumerate(feeds)]
    rows += [(10, "c", D, 2, 1, T + dt.timedelta(days=1), 200, "<p>maintenance</p>"), (11, "qb", D, 2, 1, T, 503, None)]
    folder = str(tmp_path_factory.mktemp("feeds"))
    spark.createDataFrame(rows + rows[:1], FEED).write.parquet(f"{folder}/feed_pages.parquet")
    return folder


def test_basketball_projections(spark, tables_dir):
    got = {r.player: r for r in basketball.basketball_projection_ingest(spark, tables_dir).where("endpoint = 'overall'").collect()}
    assert (got["Ana Petrov"].team, got["Ana Petrov"].fg_pct, got["Ana Petrov"].tov) == ("DEN", 0.5, 2.0)
    assert (got["Lee Roe Jr."].team, got["Lee Roe Jr."].pts, got["Lee Roe Jr."].ast) == ("FA)", 1010.5, None)


def test_season_stats_keep_the_first_row_of_a_traded_player(spark, tables_dir):
    got = sorted((r.player, r.tm, r.g, r.fga, r.row_idx) for r in basketball.season_stats_ingest(spark, tables_dir).collect())
    assert got == [("Ana Petrov", "TOT", 20, 8.0, 0), ("Lee Roe", "0.0", 0, 0.0, 3)]


def test_football_stat_lines(spark, tables_dir):
    lines = pages.football_projection_ingest(spark, tables_dir)
    assert not {"misc_fpts", "unnamed: 0_level_0_player"} & set(lines.columns)
    got = [(r.player_name, r.player_team_id, r.passing_yds, r.passing_ints, r.misc_fl) for r in lines.orderBy("row_idx").collect()]
    assert got == [("Sam Vale Jr.", "KC", 4100.0, None, 2.0), ("Solo", None, 100.0, 1.0, 0.0)]
    names = {r.name for r in pages.flatten_header(spark, tables_dir).where("page_id = 3").collect()}
    assert names == {"unnamed: 0_level_0_player", "passing_yds", "passing_tds", "passing_ints", "misc_fl", "misc_fpts"}


def test_coverage(spark, tables_dir):
    got = {r.endpoint: tuple(r)[2:] for r in pages.feed_coverage(spark, tables_dir).collect()}
    assert len(got) == 13
    assert got["c"] == (2, 0, 2, 1, 1, 2)  # fetches, failed, current, without a table, late, rows
    assert got["qb"] == (2, 1, 1, 0, 0, 2)
    assert got["overall"] == (1, 0, 1, 0, 0, 2)
    assert got["te"] == (0, 0, 0, 0, 0, 0)


def test_season_form_gap(spark, tables_dir):
    got = {r.player: tuple(r)[2:] for r in basketball.season_form_gap(spark, tables_dir).collect()}
    # projected: 10+2+5+2*3+4+4-2*2 + 2*8*.5-8 + 4*.8-4; season: every statistic 1 but FGA 8 and FTA 4
    assert got["Ana Petrov"] == ("Ana Petrov", 20, pytest.approx(26.2), 2.0, pytest.approx(24.2))
    assert got["Lee Roe Jr."] == ("Lee Roe", 0, None, 0.0, None)


def test_names_matching_no_or_several_statistics_rows(spark, tables_dir):
    assert basketball.name_match_audit(spark, tables_dir).count() == 0


def test_benchmarks_apply_to_flagged_positions_only(spark):
    flags = {name: "int" for name in basketball.FLAG_COLS}
    schema = ", ".join(["run_date date", "player string", *[f"{f} {t}" for f, t in flags.items()], "proj_fantasy_pts double"])
    players = spark.createDataFrame([(D, "a", 1, 0, 0, 0, 0, 1, 0, 50.0), (D, "b", 0, 0, 0, 0, 0, 0, 0, 10.0)], schema)
    bars = spark.createDataFrame([(D, "PG", 30.0), (D, "SG", 20.0), (D, "ALL", 40.0)], "run_date date, pos string, proj_benchmark_pts double")
    got = {r.player: r for r in basketball.valuation_columns(players, bars).collect()}
    a, b = got["a"], got["b"]
    assert (a.pg_benchmark_pts, a.value_over_pg, a.sg_benchmark_pts, a.value_over_g, a.value_over_all_pos) == (30.0, 20.0, None, None, 10.0)
    assert (b.pg_benchmark_pts, b.value_over_pg, b.value_over_all_pos) == (None, None, -30.0)
    assert basketball.valuation_columns(players, bars.where("pos <> 'ALL'")).count() == 0


def test_league_scoring(spark):
    stats = ", ".join(f"{c} double" for c in football.LEAGUE_SCORING)
    rows = [("qb" if i % 2 else "te", 1, i, f"p{i}", "KC", float(i // 2 * 100), *[0.0] * 7, None) for i in range(24)]
    lines = spark.createDataFrame(rows, f"endpoint string, page_no int, row_idx int, player_name string, player_team_id string, {stats}")
    got = {r.row_idx: r for r in football.value_stat_lines(lines, football.LEAGUE_SCORING).collect()}
    assert (got[23].pos, got[23].points, got[23].value_over_pos, got[23].value_over_flex) == ("QB", 44.0, 40.0, None)
    twice = football.value_stat_lines(lines, {k: 2 * v for k, v in football.LEAGUE_SCORING.items()}).collect()
    assert {r.row_idx: r.value_over_pos for r in twice} == {i: 2 * r.value_over_pos for i, r in got.items()}


def test_valuation_movers(spark, tmp_path):
    schema = ("endpoint string, run_date date, fetched_at timestamp, player_id long, player_name string, player_team_id string, "
              "player_position_id string, player_bye_week int, player_owned_avg double, player_owned_espn double, "
              "player_owned_yahoo double, player_ecr_delta double, rank_ecr int, rank_min int, rank_max int, rank_ave string, "
              "rank_std double, pos_rank string, ppr_projs double, half_ppr_projs double")

    def player(day, i, points):
        return ("wr", D - dt.timedelta(days=day), T, i, f"p{i}", "KC", "WR", 1, 9.0, 9.0, 9.0, 0.0, 1, 1, 1, "1", 0.0, "WR1", points, points)

    # 60 receivers in steps of 10 points; later one rises by 25, one is new and one is gone
    rows = [player(1, i, 10.0 * i) for i in range(60)] + [player(9, 1, 7.0)]
    rows += [player(0, i, 10.0 * i + 25.0 * (i == 50)) for i in range(1, 60)] + [player(0, 99, 1000.0)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/ranking_feed.parquet")
    got = {(r.pool, r.scoring, r.player_id): tuple(r)[4:] for r in football.valuation_movers(spark, str(tmp_path)).collect()}
    assert len(got) == 59 * 4 and {k[0] for k in got} == {"WR", "FLEX"}
    # 21st best: 390 before, then 400, as the new player comes in first
    assert got[("WR", "ppr", 50)] == (110.0, 125.0, 15.0, 10, 9, 1)
    assert got[("WR", "ppr", 59)] == (200.0, 190.0, -10.0, 1, 2, 2)


def test_models_as_named_tables(spark, sf0001, scratch):
    first = {(r.schema_name, r.table_name): r.row_count for r in publish.table_materialize(spark, sf0001, root=scratch).collect()}
    assert len(first) == 9 and {schema for schema, _ in first} == {"basketball", "football"}
    players = basketball.basketball_players(spark, sf0001)
    named = spark.table("basketball.dim_basketball_players")
    assert named.dtypes == players.dtypes and named.exceptAll(players).isEmpty()
    earlier = publish.table_materialize(spark, sf0001, as_of="2026-11-19", root=scratch).collect()
    assert {(r.schema_name, r.table_name) for r in earlier} == set(first)
    assert spark.table("football.dim_players_history").agg({"projection_date": "max"}).first()[0] == dt.date(2026, 11, 19)


def test_named_tables_keep_their_rows_when_a_later_write_fails(spark, scratch):
    def models(n, other):
        return {"default": {"numbers": spark.createDataFrame([(n,)], "n int"), "others": other}}

    publish.publish_models(spark, scratch, models(1, spark.range(3)))
    with pytest.raises(Exception, match="half-way"):
        publish.publish_models(spark, scratch, models(2, spark.range(9).selectExpr("raise_error('half-way') as id")))
    assert spark.sql("select n from numbers").first()["n"] == 1
    publish.publish_models(spark, scratch, models(3, spark.createDataFrame([("x",)], "id string")))
    assert spark.sql("select n, id from numbers, others").collect() == [(3, "x")]
    assert sorted(Tables(spark, scratch).entries) == ["default/numbers", "default/others"]
