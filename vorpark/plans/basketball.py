"""Basketball models: players, benchmarks, history and valuations.

Every model is written over many run dates at once (``run_date`` is a
grouping key throughout), so one date, all dates up to a day, or the whole
season are the same plan with a different date filter on the page scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vorpark.functions.keys import BASKETBALL_LISTS, POSITION_LISTS
from vorpark.functions.scoring import BASKETBALL_SCORE_TERMS, SEASON_SCORE_TERMS, value_over, weighted_score
from vorpark.operators import history as hist_ops
from vorpark.operators import matching, ranking, valuation
from vorpark.plans import ingest
from vorpark.session import materialize, read_table, resolve_as_of
from vorpark.sources import feeds

FLAG_COLS = tuple(f"pos_{p}" for p in POSITION_LISTS)
POOL_FLAGS = {p.upper(): f"pos_{p}" for p in POSITION_LISTS}
ALL_POOL = "ALL"
# Replacement place of each pool: the 11th distinct score of a position, the
# 51st of all players.
BENCHMARK_PLACES = {**{p.upper(): 11 for p in POSITION_LISTS}, ALL_POOL: 51}
DELTA_LAGS = (1, 5, 10)
DELTA_NAMES = {("proj_fantasy_pts", 1): "one_day_projection_delta",
               ("proj_fantasy_pts", 5): "five_day_projection_delta",
               ("proj_fantasy_pts", 10): "ten_day_projection_delta"}

PLAYER_COLUMNS = (
    "player", "team", "proj_pts", "proj_reb", "proj_ast", "proj_blk", "proj_stl", "proj_fga",
    "proj_fgm", "proj_fg_pct", "proj_fta", "proj_ftm", "proj_ft_pct", "proj_3pm", "proj_tov",
    "proj_gp", "proj_mins", *FLAG_COLS, "proj_fantasy_pts",
)
BENCH_POOLS = (*[p.upper() for p in POSITION_LISTS], ALL_POOL)
VALUATION_COLUMNS = (
    "player", "team", *FLAG_COLS, "proj_fantasy_pts",
    *[f"{p}_benchmark_pts" for p in POSITION_LISTS], "all_pos_benchmark_pts",
    *[f"value_over_{p}" for p in POSITION_LISTS], "value_over_all_pos",
    *DELTA_NAMES.values(),
)


# ---------------------------------------------------------------- models

def scored_players(overall: DataFrame, stats: DataFrame, season_columns: Sequence[str] = ()) -> DataFrame:
    """Projections paired with season statistics on the first two name tokens, with the fantasy score.

    All of the player dimension but the position flags: ``run_date`` and the projection columns;
    and, if asked for, ``season_columns`` of the statistics, whose name is ``stat_player``.
    """
    stats = stats.withColumn("stat_player", F.col("player"))
    season = stats.select("run_date", *{"stat_player", "fga", "fta", *season_columns})
    pairs = matching.name_token_join(overall, season, "player", "stat_player", keys=["run_date"])
    pairs = pairs.select(
        "run_date", "player", "team",
        F.col("pts").alias("proj_pts"), F.col("reb").alias("proj_reb"),
        F.col("ast").alias("proj_ast"), F.col("blk").alias("proj_blk"),
        F.col("stl").alias("proj_stl"), F.col("fga").alias("proj_fga"),
        (F.col("fga") * F.col("fg_pct")).alias("proj_fgm"),
        F.col("fg_pct").alias("proj_fg_pct"), F.col("fta").alias("proj_fta"),
        (F.col("fta") * F.col("ft_pct")).alias("proj_ftm"),
        F.col("ft_pct").alias("proj_ft_pct"), F.col("three_pm").alias("proj_3pm"),
        F.col("tov").alias("proj_tov"), F.col("gp").alias("proj_gp"),
        F.col("mins").alias("proj_mins"), *season_columns,
    )
    return pairs.withColumn("proj_fantasy_pts", weighted_score(BASKETBALL_SCORE_TERMS))


def build_players(overall: DataFrame, lists: DataFrame, stats: DataFrame) -> DataFrame:
    """Player dimension per run date (``run_date`` plus the model's 25 columns).

    The seven position flags come from one grouped aggregate over the position lists.
    ``overall`` and ``lists`` are projection rows (endpoint overall, and the seven lists).
    """
    scored = scored_players(overall.where(F.col("endpoint") == "overall"), stats)
    flags = matching.membership_flags(
        lists, "player", "endpoint", {p: f"pos_{p}" for p in POSITION_LISTS}, keys=["run_date"]
    )
    out = matching.attach_flags(scored, flags, "player", FLAG_COLS, keys=["run_date"])
    return out.select("run_date", *PLAYER_COLUMNS)


# Endpoint families parsed separately, so each page is parsed once.
FAMILIES = {"overall": ("overall",), "lists": POSITION_LISTS, "season": ("season_stats",)}


def inputs_from_pages(feed_pages: DataFrame, run_date=None, up_to=None):
    """(overall projections, position-list projections, season statistics)."""
    rows = feeds.family_rows(feed_pages, FAMILIES, run_date=run_date, up_to=up_to)
    return (ingest.basketball_projections(rows["overall"]),
            ingest.basketball_projections(rows["lists"]), ingest.season_stats(rows["season"]))


def players_from_pages(feed_pages: DataFrame, run_date=None, up_to=None) -> DataFrame:
    return build_players(*inputs_from_pages(feed_pages, run_date=run_date, up_to=up_to))


def players_once(feed_pages: DataFrame, up_to=None) -> DataFrame:
    """Players of every date (up to a day), computed once and written to the checkpoint folder.

    The page parser is opaque to the optimizer, so a plan that reads the
    players twice (one date and the history) would parse twice; reading
    a written copy parses once.
    """
    return materialize(players_from_pages(feed_pages, up_to=up_to))


def build_benchmarks(players: DataFrame) -> DataFrame:
    """Replacement score of each pool per run date: ``run_date, pos, proj_benchmark_pts``."""
    pooled = ranking.explode_pools(players, POOL_FLAGS, always=ALL_POOL, pool_col="pos")
    return ranking.replacement_levels(
        pooled, ["run_date"], "pos", "proj_fantasy_pts", BENCHMARK_PLACES,
        out_col="proj_benchmark_pts",
    )


def history_rows(players: DataFrame) -> DataFrame:
    """Snapshot rows: each date's players stamped with ``projection_date``, duplicates once."""
    return players.withColumnRenamed("run_date", "projection_date").select(
        *PLAYER_COLUMNS, "projection_date"
    ).distinct()


def valuation_columns(players: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Players with each pool's benchmark (per flag) and value over it, per run date."""
    pivot = valuation.pivot_benchmarks(
        benchmarks, ["run_date"], "pos", {"proj_benchmark_pts": "{pool}_bench"},
        BENCH_POOLS, required=ALL_POOL,
    )
    out = valuation.attach_benchmarks(players, pivot, ["run_date"])
    cols = {}
    for p in POSITION_LISTS:
        cols[f"{p}_benchmark_pts"] = F.when(F.col(f"pos_{p}") == 1, F.col(f"{p}_bench"))
    cols["all_pos_benchmark_pts"] = F.col("all_bench")
    for p in POSITION_LISTS:
        cols[f"value_over_{p}"] = value_over("proj_fantasy_pts", cols[f"{p}_benchmark_pts"])
    cols["value_over_all_pos"] = value_over("proj_fantasy_pts", "all_bench")
    return out.withColumns(cols)


def projection_movement(compared: DataFrame, elsewhere: Callable[[], DataFrame], as_of: dt.date) -> DataFrame:
    """Guarded deltas of the fantasy score, from the history's rows of the compared dates."""
    return hist_ops.deltas_as_of(compared, elsewhere, "player", ["proj_fantasy_pts"], DELTA_LAGS, as_of, DELTA_NAMES)


def build_valuations(players: DataFrame, benchmarks: DataFrame, deltas: DataFrame) -> DataFrame:
    """Valuations of one date: benchmarks, values over them and each player's movement."""
    valued = valuation_columns(players, benchmarks)
    return valued.join(deltas, "player", "left").select(*VALUATION_COLUMNS)


def build_valuations_by_date(players: DataFrame, benchmarks: DataFrame,
                             history: DataFrame) -> DataFrame:
    """Valuations of every run date, each with the history up to that date."""
    valued = valuation_columns(players, benchmarks)
    deltas = hist_ops.deltas_by_date(history, "player", ["proj_fantasy_pts"], DELTA_LAGS,
                                     DELTA_NAMES, out_date="run_date")
    out = valued.join(deltas, ["player", "run_date"], "left")
    return out.select(F.col("run_date").alias("valuation_date"), *VALUATION_COLUMNS)


# ---------------------------------------------------------------- jobs over the input tables

def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_pages")


def basketball_projection_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projection list rows of every current page, all dates."""
    fp = feeds.page_filter(_pages(spark, tables_dir), BASKETBALL_LISTS)
    return ingest.basketball_projections(feeds.current_page_rows(fp))


def season_stats_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned season statistics of every run date."""
    fp = feeds.page_filter(_pages(spark, tables_dir), ["season_stats"])
    return ingest.season_stats(feeds.current_page_rows(fp))


def basketball_players(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    fp = _pages(spark, tables_dir)
    d = resolve_as_of(fp, as_of)
    return players_from_pages(fp, run_date=d).drop("run_date")


def basketball_benchmarks(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    fp = _pages(spark, tables_dir)
    d = resolve_as_of(fp, as_of)
    return build_benchmarks(players_from_pages(fp, run_date=d)).drop("run_date")


def basketball_history(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    fp = _pages(spark, tables_dir)
    d = resolve_as_of(fp, as_of)
    return history_rows(players_from_pages(fp, up_to=d))


def _earlier_scores(feed_pages: DataFrame) -> DataFrame:
    """Snapshot rows with the fantasy score of the given pages' dates; no position list is read.

    Like snapshots, equal rows count once. The flags don't tell rows apart: they follow from the name.
    """
    rows = feeds.family_rows(feed_pages, {name: FAMILIES[name] for name in ("overall", "season")})
    scored = scored_players(ingest.basketball_projections(rows["overall"]), ingest.season_stats(rows["season"]))
    return scored.distinct().select("player", "proj_fantasy_pts", F.col("run_date").alias("projection_date"))


def basketball_valuations(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Valuations of one date; of earlier dates only the scores on the compared ones are computed."""
    fp = _pages(spark, tables_dir)
    d = resolve_as_of(fp, as_of)
    players = materialize(players_from_pages(fp, run_date=d))
    dates = hist_ops.compared_dates(d, DELTA_LAGS)
    compared = _earlier_scores(fp.where(F.col("run_date").isin(*dates[1:])))
    compared = compared.unionByName(history_rows(players).select(*compared.columns))

    def elsewhere():
        return _earlier_scores(feeds.page_filter(fp, up_to=d).where(~F.col("run_date").isin(*dates)))

    return build_valuations(players, build_benchmarks(players), projection_movement(compared, elsewhere, d))


def basketball_valuations_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    players = players_once(_pages(spark, tables_dir))
    return build_valuations_by_date(players, build_benchmarks(players), history_rows(players))


def season_form_gap(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Projected fantasy score less the season's score so far: positive for players expected to improve."""
    fp = _pages(spark, tables_dir)
    rows = feeds.family_rows(fp, {name: FAMILIES[name] for name in ("overall", "season")},
                             run_date=resolve_as_of(fp, as_of))
    stats = ingest.season_stats(rows["season"]).withColumns({
        "games": F.col("g"), "season_fantasy_pts": F.round(weighted_score(SEASON_SCORE_TERMS), 6)})
    pairs = scored_players(ingest.basketball_projections(rows["overall"]), stats,
                           ["stat_player", "games", "season_fantasy_pts"])
    return pairs.select("player", "team", "stat_player", "games", "proj_fantasy_pts", "season_fantasy_pts",
                        F.round(F.col("proj_fantasy_pts") - F.col("season_fantasy_pts"), 6).alias("gap"))


def dense_rank_global(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """All players of a date ranked by fantasy score (one window over distinct scores)."""
    fp = _pages(spark, tables_dir)
    d = resolve_as_of(fp, as_of)
    players = materialize(players_from_pages(fp, run_date=d))
    ranked = ranking.dense_rank_rows(players, ["run_date"], "proj_fantasy_pts")
    return ranked.select("player", "team", "proj_fantasy_pts", F.col("rank").cast("int"))


def dense_rank_pools(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Players ranked within each position pool they belong to and within ALL."""
    fp = _pages(spark, tables_dir)
    d = resolve_as_of(fp, as_of)
    players = materialize(players_from_pages(fp, run_date=d))
    pooled = ranking.explode_pools(players, POOL_FLAGS, always=ALL_POOL, pool_col="pool")
    ranked = ranking.dense_rank_rows(pooled, ["run_date", "pool"], "proj_fantasy_pts")
    return ranked.select("pool", "player", "proj_fantasy_pts", F.col("rank").cast("int"))


def _date_inputs(spark, tables_dir, as_of):
    fp = _pages(spark, tables_dir)
    return inputs_from_pages(fp, run_date=resolve_as_of(fp, as_of))


def name_token_join(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Overall projection rows paired with season rows on the first two name tokens."""
    overall, _, stats = _date_inputs(spark, tables_dir, as_of)
    overall = overall.select("run_date", "player")
    season = stats.select("run_date", F.col("player").alias("stat_player"))
    pairs = matching.name_token_join(overall, season, "player", "stat_player", keys=["run_date"])
    return pairs.select("player", "stat_player", "token1", "token2")


def name_match_audit(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Projected names matching no season row, or several, under the two-token match."""
    overall, _, stats = _date_inputs(spark, tables_dir, as_of)
    names = overall.where(F.col("player").isNotNull()).select("player").distinct()
    names = matching.with_name_tokens(names, "player")
    counts = (matching.with_name_tokens(stats, "player")
              .groupBy("token1", "token2").agg(F.count(F.lit(1)).alias("match_count")))
    out = names.join(counts, ["token1", "token2"], "left")
    out = out.withColumn("match_count", F.coalesce(F.col("match_count"), F.lit(0)).cast("bigint"))
    return out.where(F.col("match_count") != 1).select("player", "match_count")


def membership_flags(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each distinct overall name with a 0/1 flag per position list."""
    overall, lists, _ = _date_inputs(spark, tables_dir, as_of)
    names = overall.where(F.col("player").isNotNull()).select("player").distinct()
    flags = matching.membership_flags(lists, "player", "endpoint",
                                      {p: f"pos_{p}" for p in POSITION_LISTS})
    return matching.attach_flags(names, flags, "player", FLAG_COLS).select("player", *FLAG_COLS)
