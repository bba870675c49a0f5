"""Football models: players, benchmarks, history and valuations from the rankings feed.

As for basketball, ``run_date`` is a grouping key throughout, so single-date,
up-to-date and whole-season results share one plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vorpark.functions.keys import FOOTBALL_POSITIONS
from vorpark.functions.numbers import parse_trimmed_number
from vorpark.functions.scoring import value_over
from vorpark.operators import history as hist_ops
from vorpark.operators import ranking, valuation
from vorpark.plans import ingest
from vorpark.session import materialize, read_table, resolve_as_of
from vorpark.sources import feeds

POSITIONS = tuple(p.upper() for p in FOOTBALL_POSITIONS)
FLEX_POOL = "FLEX"
FLEX_POSITIONS = ("RB", "WR", "TE")


def pool_flags() -> dict[str, F.Column]:
    """Pool membership: a position pool holds its position, FLEX holds RB, WR and TE."""
    return {**{p: F.col("pos") == p for p in POSITIONS},
            FLEX_POOL: F.col("pos").isin(*FLEX_POSITIONS)}


# Replacement place of each pool under each scoring.
PPR_PLACES = {"QB": 11, "RB": 21, "WR": 21, "TE": 11, "FLEX": 51}
HALF_PPR_PLACES = {"QB": 13, "RB": 25, "WR": 13, "TE": 13, "FLEX": 41}
METRICS = {"ppr": "ppr_projs_ros", "half_ppr": "half_ppr_projs_ros"}
DELTA_LAGS = (1, 3, 5, 10)
LAG_WORDS = {1: "one", 3: "three", 5: "five", 10: "ten"}
DELTA_NAMES = {(col, k): f"{m}_{LAG_WORDS[k]}_day_projection_delta"
               for m, col in METRICS.items() for k in DELTA_LAGS}
OWNERSHIP_FLOOR = 5.0

PLAYER_COLUMNS = (
    "player_id", "player_name", "team", "pos", "player_bye_week", "player_owned_avg",
    "player_owned_espn", "player_owned_yahoo", "player_ecr_delta", "rank_ecr", "rank_min",
    "rank_max", "rank_ave", "rank_std", "pos_rank", "ppr_projs_ros", "half_ppr_projs_ros",
)
VALUATION_COLUMNS = (
    "player_id", "player_name", "team", "pos", "ppr_projs_ros", "ppr_vor", "ppr_voflex",
    "half_ppr_projs_ros", "half_ppr_vor", "half_ppr_voflex", "player_owned_avg", "pos_rank",
    "player_ecr_delta", "rank_ecr", "rank_min", "rank_max", "rank_ave", "rank_std",
    *[DELTA_NAMES[(METRICS["ppr"], k)] for k in DELTA_LAGS],
    *[DELTA_NAMES[(METRICS["half_ppr"], k)] for k in DELTA_LAGS],
)


# ---------------------------------------------------------------- models

def feed_rows(ranking_feed: DataFrame, run_date=None, up_to=None) -> DataFrame:
    """Current-batch rows of the four position endpoints."""
    rf = ranking_feed.where(F.col("endpoint").isin(*FOOTBALL_POSITIONS))
    if run_date is not None:
        rf = rf.where(F.col("run_date") == F.lit(run_date))
    if up_to is not None:
        rf = rf.where(F.col("run_date") <= F.lit(up_to))
    return feeds.current_batches(rf)


def owned_rows(rows: DataFrame) -> DataFrame:
    """Players owned in more than five percent of leagues; an unknown share is not."""
    return rows.where(F.col("player_owned_avg") > OWNERSHIP_FLOOR)


def build_players(batch_rows: DataFrame) -> DataFrame:
    """Player dimension per run date: mapped, duplicates once, owned in over 5% of leagues."""
    mapped = batch_rows.select(
        "run_date", "player_id", "player_name", F.col("player_team_id").alias("team"),
        F.col("player_position_id").alias("pos"), "player_bye_week", "player_owned_avg",
        "player_owned_espn", "player_owned_yahoo",
        F.coalesce(F.col("player_ecr_delta"), F.lit(0.0)).alias("player_ecr_delta"),
        "rank_ecr", "rank_min", "rank_max",
        parse_trimmed_number("rank_ave").alias("rank_ave"), "rank_std", "pos_rank",
        F.col("ppr_projs").alias("ppr_projs_ros"), F.col("half_ppr_projs").alias("half_ppr_projs_ros"),
    )
    return owned_rows(mapped).distinct()


def players_from_feed(ranking_feed: DataFrame, run_date=None, up_to=None) -> DataFrame:
    return build_players(feed_rows(ranking_feed, run_date=run_date, up_to=up_to))


def build_benchmarks(players: DataFrame) -> DataFrame:
    """``run_date, pos, ppr_benchmark_ros, half_ppr_benchmark_ros`` for pools reaching both places."""
    pooled = ranking.explode_pools(players, pool_flags(), pool_col="pool")
    ppr = ranking.replacement_levels(pooled, ["run_date"], "pool", "ppr_projs_ros", PPR_PLACES,
                                     out_col="ppr_benchmark_ros")
    half = ranking.replacement_levels(pooled, ["run_date"], "pool", "half_ppr_projs_ros",
                                      HALF_PPR_PLACES, out_col="half_ppr_benchmark_ros")
    both = ppr.join(half, ["run_date", "pool"], "inner")
    return both.select("run_date", F.col("pool").alias("pos"), "ppr_benchmark_ros",
                       "half_ppr_benchmark_ros")


def history_rows(players: DataFrame) -> DataFrame:
    """Snapshot rows: each date's players stamped with ``projection_date``."""
    return players.withColumnRenamed("run_date", "projection_date").select(
        *PLAYER_COLUMNS, "projection_date"
    ).distinct()


def valuation_columns(players: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Players with value over their position's and the FLEX benchmark, both scorings."""
    pivot = valuation.pivot_benchmarks(
        benchmarks, ["run_date"], "pos",
        {"ppr_benchmark_ros": "ppr_{pool}", "half_ppr_benchmark_ros": "half_{pool}"},
        (*POSITIONS, FLEX_POOL), required=FLEX_POOL,
    )
    out = valuation.attach_benchmarks(players, pivot, ["run_date"])

    def by_pos(prefix):
        expr = None
        for p in POSITIONS:
            cond = F.col("pos") == p
            expr = F.when(cond, F.col(f"{prefix}_{p.lower()}")) if expr is None else expr.when(
                cond, F.col(f"{prefix}_{p.lower()}"))
        return expr

    return out.withColumns({
        "ppr_vor": value_over("ppr_projs_ros", by_pos("ppr")),
        "ppr_voflex": value_over("ppr_projs_ros", "ppr_flex"),
        "half_ppr_vor": value_over("half_ppr_projs_ros", by_pos("half")),
        "half_ppr_voflex": value_over("half_ppr_projs_ros", "half_flex"),
    })


def projection_movement(compared: DataFrame, elsewhere: Callable[[], DataFrame], as_of: dt.date,
                        everyone: bool = False) -> DataFrame:
    """Guarded deltas of both scorings, from the history's rows of the compared dates."""
    return hist_ops.deltas_as_of(compared, elsewhere, "player_id", list(METRICS.values()), DELTA_LAGS, as_of,
                                 DELTA_NAMES, everyone=everyone)


def build_valuations(players: DataFrame, benchmarks: DataFrame, deltas: DataFrame) -> DataFrame:
    """Values over the benchmarks with each player's movement."""
    valued = valuation_columns(players, benchmarks)
    return valued.join(deltas, "player_id", "left").select(*VALUATION_COLUMNS)


def build_valuations_by_date(players: DataFrame, benchmarks: DataFrame,
                             history: DataFrame) -> DataFrame:
    valued = valuation_columns(players, benchmarks)
    deltas = hist_ops.deltas_by_date(history, "player_id", list(METRICS.values()), DELTA_LAGS,
                                     DELTA_NAMES, out_date="run_date")
    out = valued.join(deltas, ["player_id", "run_date"], "left")
    return out.select(F.col("run_date").alias("valuation_date"), *VALUATION_COLUMNS)


# ---------------------------------------------------------------- jobs over the input tables

def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ranking_feed")


def football_players(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    rf = _feed(spark, tables_dir)
    d = resolve_as_of(rf, as_of)
    return players_from_feed(rf, run_date=d).select(*PLAYER_COLUMNS)


def football_benchmarks(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    rf = _feed(spark, tables_dir)
    d = resolve_as_of(rf, as_of)
    return build_benchmarks(players_from_feed(rf, run_date=d)).drop("run_date")


def football_history(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    rf = _feed(spark, tables_dir)
    d = resolve_as_of(rf, as_of)
    return history_rows(players_from_feed(rf, up_to=d))


def _movement(ranking_feed: DataFrame, as_of: dt.date, compared: DataFrame, everyone: bool = False) -> DataFrame:
    """Movement up to ``as_of``; of the dates that aren't compared, only the players' ids are read."""
    dates = hist_ops.compared_dates(as_of, DELTA_LAGS)

    def elsewhere():
        others = ranking_feed.where(~F.col("run_date").isin(*dates))
        return owned_rows(feed_rows(others, up_to=as_of)).select("player_id")

    return projection_movement(history_rows(compared), elsewhere, as_of, everyone)


def _compared_players(ranking_feed: DataFrame, as_of: dt.date) -> DataFrame:
    dates = hist_ops.compared_dates(as_of, DELTA_LAGS)
    return players_from_feed(ranking_feed.where(F.col("run_date").isin(*dates)))


def football_valuations(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    rf = _feed(spark, tables_dir)
    d = resolve_as_of(rf, as_of)
    # Players, benchmarks and movement come from one written copy of the compared dates' players.
    compared = materialize(_compared_players(rf, d))
    players = compared.where(F.col("run_date") == F.lit(d))
    return build_valuations(players, build_benchmarks(players), _movement(rf, d, compared))


def football_valuations_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    players = materialize(players_from_feed(_feed(spark, tables_dir)))
    return build_valuations_by_date(players, build_benchmarks(players), history_rows(players))


def replacement_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmarks of every run date, for tracking how the bar moves."""
    return build_benchmarks(players_from_feed(_feed(spark, tables_dir)))


def projection_deltas(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    rf = _feed(spark, tables_dir)
    d = resolve_as_of(rf, as_of)
    return _movement(rf, d, _compared_players(rf, d), everyone=True).select("player_id", *VALUATION_COLUMNS[-8:])


def filter_threshold(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Current-batch rows of a date owned in more than five percent of leagues."""
    rf = _feed(spark, tables_dir)
    d = resolve_as_of(rf, as_of)
    rows = feed_rows(rf, run_date=d)
    return owned_rows(rows).select("endpoint", "player_id", "player_owned_avg")


def dense_rank_partitioned(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Players ranked within their position by each scoring.

    Both scorings' places come from the same players (read once from a
    written copy) and are joined back together, so the second rank does not
    re-plan the first.
    """
    rf = _feed(spark, tables_dir)
    d = resolve_as_of(rf, as_of)
    players = materialize(players_from_feed(rf, run_date=d).select(
        "run_date", "player_id", "pos", "ppr_projs_ros", "half_ppr_projs_ros"))
    group = ["run_date", "pos"]
    out = players
    for metric, rank_col in (("ppr_projs_ros", "ppr_rank"), ("half_ppr_projs_ros", "half_ppr_rank")):
        places = ranking.all_places(players, group, metric, place_col=rank_col)
        places = places.select(*[F.col(c).alias(f"_k_{c}") for c in (*group, metric)], rank_col)
        cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in (*group, metric)]
        out = out.join(places, cond, "inner").drop(*[f"_k_{c}" for c in (*group, metric)])
    return out.select("player_id", "pos", "ppr_projs_ros", "half_ppr_projs_ros",
                      F.col("ppr_rank").cast("int"), F.col("half_ppr_rank").cast("int"))


def pool_values(players: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """``run_date, pool, scoring, player_id, player_name, value`` over each pool's benchmark; no nulls.

    A player with several rows keeps the highest value, and the smallest name.
    """
    pooled = ranking.explode_pools(players, pool_flags(), pool_col="pool")
    bars = F.broadcast(benchmarks.withColumnRenamed("pos", "pool"))  # at most a row for each pool and date
    scorings = F.array(*[
        F.struct(F.lit(m).alias("scoring"), value_over(c, f"{m}_benchmark_ros").alias("value")) for m, c in METRICS.items()])
    values = pooled.join(bars, ["run_date", "pool"]).select(
        "run_date", "pool", "player_id", "player_name", F.inline(scorings))
    return values.where("value is not null").groupBy("run_date", "pool", "scoring", "player_id").agg(
        F.min("player_name").alias("player_name"), F.max("value").alias("value"))


def valuation_movers(spark: SparkSession, tables_dir: str, as_of=None, since=None) -> DataFrame:
    """How far each player's value over replacement moved between two run dates, ranked per pool."""
    rf = _feed(spark, tables_dir)
    to = resolve_as_of(rf, as_of)
    earlier = rf.where(F.col("run_date") < F.lit(to))
    start = resolve_as_of(earlier, since)
    players = materialize(players_from_feed(rf.where(F.col("run_date").isin(start, to))))
    values = materialize(pool_values(players, build_benchmarks(players)))
    values = ranking.dense_rank_rows(values, ["run_date", "pool", "scoring"], "value")
    key = ["pool", "scoring", "player_id"]
    after = values.where(F.col("run_date") == F.lit(to)).select(
        *key, "player_name", F.col("value").alias("to_value"), F.col("rank").alias("to_rank"))
    before = values.where(F.col("run_date") == F.lit(start)).select(
        *key, F.col("value").alias("from_value"), F.col("rank").alias("from_rank"))
    moved = after.join(before, key).withColumn("change", F.round(F.col("to_value") - F.col("from_value"), 6))
    moved = materialize(moved.withColumn("_size", F.abs("change")))
    ranked = ranking.dense_rank_rows(moved, ["pool", "scoring"], "_size", rank_col="move_rank")
    return ranked.select(*key, "player_name", "from_value", "to_value", "change",
                         *[F.col(c).cast("int") for c in ("from_rank", "to_rank", "move_rank")])


# Points per unit of each stat in a standard league; other stats don't count.
LEAGUE_SCORING = {
    "passing_yds": 0.04, "passing_tds": 4, "passing_ints": -2, "rushing_yds": 0.1, "rushing_tds": 6,
    "receiving_rec": 1, "receiving_yds": 0.1, "receiving_tds": 6, "misc_fl": -2,
}


def value_stat_lines(lines: DataFrame, scoring: Mapping[str, float]) -> DataFrame:
    """Football stat lines of one run date valued under a league's own points per unit.

    Each line is compared with the PPR places of its position and of FLEX; a pool with fewer
    different points gives null.
    """
    terms = [F.coalesce(F.col(stat), F.lit(0.0)) * F.lit(float(weight)) for stat, weight in scoring.items()]
    lines = materialize(lines.select(
        F.upper("endpoint").alias("pos"), "page_no", "row_idx", "player_name", "player_team_id",
        F.round(sum(terms, F.lit(0.0)), 4).alias("points")))
    pooled = ranking.explode_pools(lines, pool_flags(), pool_col="pool")
    levels = ranking.replacement_levels(pooled, [], "pool", "points", PPR_PLACES).collect()  # one for each pool
    bars = {r["pool"]: r["benchmark"] for r in levels}

    def bar(pool):
        return F.lit(bars.get(pool)).cast("double")

    own = reduce(lambda found, p: found.when(F.col("pos") == p, bar(p)), POSITIONS, F.when(F.lit(False), bar(None)))
    return lines.select("*", value_over("points", own).alias("value_over_pos"),
                        value_over("points", bar(FLEX_POOL)).alias("value_over_flex"))


def league_scoring_valuations(spark: SparkSession, tables_dir: str, as_of=None,
                              scoring: Mapping[str, float] = LEAGUE_SCORING) -> DataFrame:
    """Players valued from the scraped stat lines, for leagues that score by rules of their own."""
    pages = feeds.page_filter(read_table(spark, tables_dir, "feed_pages"), FOOTBALL_POSITIONS)
    pages = feeds.page_filter(pages, run_date=resolve_as_of(read_table(spark, tables_dir, "feed_pages"), as_of))
    return value_stat_lines(ingest.football_stat_lines(feeds.current_page_rows(pages)), scoring)


SWEEP_PLACES = 60


def replacement_rank_sweep(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The value at every place 1..60 of each pool and scoring."""
    rf = _feed(spark, tables_dir)
    d = resolve_as_of(rf, as_of)
    players = players_from_feed(rf, run_date=d)
    pooled = ranking.explode_pools(players, pool_flags(), pool_col="pool")
    long = pooled.select(
        "pool",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(c).alias("value")) for m, c in METRICS.items()
        ])).alias("mv"),
    ).select("pool", "mv.metric", "mv.value")
    swept = ranking.place_sweep(long, ["pool", "metric"], "value", SWEEP_PLACES)
    return swept.select("pool", "metric", F.col("n").cast("int"), "benchmark")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The same models written as plain SQL over the input tables, used to test the
# jobs above. ``D`` is the latest run date of the rankings feed.

_NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_RANK_AVE = (
    f"CASE WHEN regexp_matches(regexp_replace(rank_ave, '^\\s+|\\s+$', '', 'g'), '{_NUMBER_RE}') "
    "THEN CAST(regexp_replace(rank_ave, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
)
_PLAYERS_CTE = f"""
d AS (SELECT max(run_date) AS d FROM ranking_feed),
cur AS (
  SELECT endpoint, run_date, max(fetched_at) AS fetched_at FROM ranking_feed
  WHERE endpoint IN ('qb', 'rb', 'wr', 'te') GROUP BY endpoint, run_date),
players_all AS (
  SELECT DISTINCT r.run_date, player_id, player_name, player_team_id AS team,
    player_position_id AS pos, player_bye_week, player_owned_avg, player_owned_espn,
    player_owned_yahoo, coalesce(player_ecr_delta, 0.0) AS player_ecr_delta, rank_ecr,
    rank_min, rank_max, {_RANK_AVE} AS rank_ave, rank_std, pos_rank,
    ppr_projs AS ppr_projs_ros, half_ppr_projs AS half_ppr_projs_ros
  FROM ranking_feed r JOIN cur USING (endpoint, run_date, fetched_at)
  WHERE player_owned_avg > 5),
players AS (SELECT * FROM players_all WHERE run_date = (SELECT d FROM d)),
hist AS (SELECT * EXCLUDE (run_date), run_date AS projection_date FROM players_all
         WHERE run_date <= (SELECT d FROM d))"""

_PLAYER_LIST = ", ".join(PLAYER_COLUMNS)


def _places_case(places: dict[str, int]) -> str:
    return "CASE pool " + " ".join(f"WHEN '{p}' THEN {n}" for p, n in places.items()) + " END"


def _bench_cte(source: str, group: str) -> str:
    """Benchmarks of ``source`` players per ``group`` (a column list, possibly empty)."""
    g = f"{group}, " if group else ""
    part = f"PARTITION BY {group}, pool" if group else "PARTITION BY pool"
    return f"""
pooled AS (
  SELECT {g}pos AS pool, ppr_projs_ros, half_ppr_projs_ros FROM {source}
  WHERE pos IN ('QB', 'RB', 'WR', 'TE')
  UNION ALL
  SELECT {g}'FLEX' AS pool, ppr_projs_ros, half_ppr_projs_ros FROM {source}
  WHERE pos IN ('RB', 'WR', 'TE')),
ppr AS (
  SELECT {g}pool, v, dense_rank() OVER ({part} ORDER BY v DESC NULLS FIRST) AS place
  FROM (SELECT DISTINCT {g}pool, ppr_projs_ros AS v FROM pooled)),
half AS (
  SELECT {g}pool, v, dense_rank() OVER ({part} ORDER BY v DESC NULLS FIRST) AS place
  FROM (SELECT DISTINCT {g}pool, half_ppr_projs_ros AS v FROM pooled)),
bench AS (
  SELECT {g}p.pool AS pos, p.v AS ppr_benchmark_ros, h.v AS half_ppr_benchmark_ros
  FROM (SELECT * FROM ppr WHERE place = {_places_case(PPR_PLACES)}) p
  JOIN (SELECT * FROM half WHERE place = {_places_case(HALF_PPR_PLACES)}) h
  USING ({g}pool))"""


def _deltas_sql(hist: str) -> str:
    """Guarded deltas per player_id over ``hist`` dated up to D."""
    dates = {0: "(SELECT d FROM d)", **{k: f"((SELECT d FROM d) - {k})" for k in DELTA_LAGS}}
    aggs = ["count(*) AS n"]
    for i, dd in dates.items():
        aggs.append(f"count(*) FILTER (WHERE projection_date = {dd}) AS n{i}")
        for m, col in METRICS.items():
            aggs.append(f"sum({col}) FILTER (WHERE projection_date = {dd}) AS {m}{i}")

    def s(m, i):
        return f"(CASE WHEN n = n{i} AND {m}{i} IS NULL THEN NULL ELSE coalesce({m}{i}, 0.0) END)"

    outs = []
    for m in METRICS:
        for k in DELTA_LAGS:
            guard = f"EXISTS (SELECT 1 FROM {hist} WHERE projection_date = {dates[k]})"
            outs.append(f"CASE WHEN {guard} THEN {s(m, 0)} - {s(m, k)} ELSE 0.0 END "
                        f"AS {DELTA_NAMES[(METRICS[m], k)]}")
    return (f"SELECT player_id, {', '.join(outs)} FROM (SELECT player_id, {', '.join(aggs)} "
            f"FROM {hist} GROUP BY player_id)")


_VALUATIONS_BODY = f"""
SELECT p.player_id, p.player_name, p.team, p.pos, p.ppr_projs_ros,
  p.ppr_projs_ros - b.ppr_benchmark_ros AS ppr_vor,
  p.ppr_projs_ros - f.ppr_benchmark_ros AS ppr_voflex,
  p.half_ppr_projs_ros,
  p.half_ppr_projs_ros - b.half_ppr_benchmark_ros AS half_ppr_vor,
  p.half_ppr_projs_ros - f.half_ppr_benchmark_ros AS half_ppr_voflex,
  p.player_owned_avg, p.pos_rank, p.player_ecr_delta, p.rank_ecr, p.rank_min, p.rank_max,
  p.rank_ave, p.rank_std, {", ".join("dl." + c for c in VALUATION_COLUMNS[-8:])}
FROM players p
JOIN (SELECT * FROM bench WHERE pos = 'FLEX') f ON TRUE
LEFT JOIN (SELECT * FROM bench WHERE pos IN ('QB', 'RB', 'WR', 'TE')) b ON b.pos = p.pos
LEFT JOIN deltas dl ON dl.player_id = p.player_id"""

FOOTBALL_PLAYERS_SQL = f"WITH {_PLAYERS_CTE}\nSELECT {_PLAYER_LIST} FROM players"
FOOTBALL_HISTORY_SQL = f"WITH {_PLAYERS_CTE}\nSELECT {_PLAYER_LIST}, projection_date FROM hist"
FOOTBALL_BENCHMARKS_SQL = (
    f"WITH {_PLAYERS_CTE},{_bench_cte('players', '')}\n"
    "SELECT pos, ppr_benchmark_ros, half_ppr_benchmark_ros FROM bench")
REPLACEMENT_LEVEL_SQL = (
    f"WITH {_PLAYERS_CTE},{_bench_cte('players_all', 'run_date')}\n"
    "SELECT run_date, pos, ppr_benchmark_ros, half_ppr_benchmark_ros FROM bench")
PROJECTION_DELTAS_SQL = f"WITH {_PLAYERS_CTE}\n{_deltas_sql('hist')}"
FOOTBALL_VALUATIONS_SQL = (
    f"WITH {_PLAYERS_CTE},{_bench_cte('players', '')},\ndeltas AS ({_deltas_sql('hist')})"
    f"{_VALUATIONS_BODY}")
FILTER_THRESHOLD_SQL = f"""WITH {_PLAYERS_CTE}
SELECT r.endpoint, r.player_id, r.player_owned_avg
FROM ranking_feed r JOIN cur USING (endpoint, run_date, fetched_at)
WHERE r.run_date = (SELECT d FROM d) AND r.player_owned_avg > 5"""
DENSE_RANK_PARTITIONED_SQL = f"""WITH {_PLAYERS_CTE}
SELECT player_id, pos, ppr_projs_ros, half_ppr_projs_ros,
  CAST(dense_rank() OVER (PARTITION BY pos ORDER BY ppr_projs_ros DESC NULLS FIRST) AS INTEGER) AS ppr_rank,
  CAST(dense_rank() OVER (PARTITION BY pos ORDER BY half_ppr_projs_ros DESC NULLS FIRST) AS INTEGER)
    AS half_ppr_rank
FROM players"""
REPLACEMENT_RANK_SWEEP_SQL = f"""WITH {_PLAYERS_CTE},
pooled AS (
  SELECT pos AS pool, ppr_projs_ros, half_ppr_projs_ros FROM players WHERE pos IN ('QB', 'RB', 'WR', 'TE')
  UNION ALL
  SELECT 'FLEX', ppr_projs_ros, half_ppr_projs_ros FROM players WHERE pos IN ('RB', 'WR', 'TE')),
long AS (
  SELECT DISTINCT pool, 'ppr' AS metric, ppr_projs_ros AS v FROM pooled
  UNION ALL
  SELECT DISTINCT pool, 'half_ppr' AS metric, half_ppr_projs_ros AS v FROM pooled),
ranked AS (
  SELECT pool, metric, v,
    CAST(dense_rank() OVER (PARTITION BY pool, metric ORDER BY v DESC NULLS FIRST) AS INTEGER) AS n
  FROM long)
SELECT pool, metric, n, v AS benchmark FROM ranked WHERE n <= {SWEEP_PLACES}"""
