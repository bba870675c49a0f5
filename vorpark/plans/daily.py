"""Daily runs and history catch-up, writing their tables under one workspace root.

Tables under ``root`` (read them with ``vorpark.sources.tables.Tables``)::

    staging/<endpoint>            typed staging table per endpoint (replaced when valid)
    staging/rankings, staging/roster
    quarantine/<endpoint>/<date>  failing typed rows
    checks/source_checks          feed check report per run_date
    models/<model>                model tables of the latest run
    history/<sport>               player snapshots per projection_date

and ``landing/``, the CSV landing. A day's tables are published together once all of them are
written and validated: whatever fails, everyone goes on reading the previous day's set.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vorpark.functions.keys import BASKETBALL_ENDPOINTS, FOOTBALL_POSITIONS
from vorpark.operators import history as hist_ops
from vorpark.plans import basketball as bb
from vorpark.plans import football as fb
from vorpark.plans import ingest, leagues, reports
from vorpark.session import new_run_dir, read_table, resolve_as_of
from vorpark.sources import feeds, lake, staging
from vorpark.sources.tables import Tables

BASKETBALL_HISTORY = "history/basketball"
FOOTBALL_HISTORY = "history/football"


def _landed(tables: Tables, rows: DataFrame, covered: DataFrame, as_of: dt.date, endpoints) -> DataFrame:
    """Land one day's rows of some endpoints and read them back by column name."""
    root = f"{tables.root}/landing"
    lake.land(rows.where(F.col("endpoint").isin(*endpoints)), root, covered=feeds.page_filter(covered, endpoints))
    landed = lake.read_landing(tables.spark, root, load_date=as_of, endpoints=endpoints)
    return landed.withColumnRenamed("load_date", "run_date")


def _elsewhere(tables: Tables, name: str, key: str, as_of: dt.date, compared: list[dt.date]) -> Callable[[], DataFrame]:
    """The keys that a history has on dates up to ``as_of`` that aren't compared."""
    others = [d for d in tables.snapshot_dates(name) if d <= as_of and d not in compared]
    return lambda: tables.snapshots(name, dates=others).select(key)


# ---------------------------------------------------------------- basketball

def basketball_daily_run(spark: SparkSession, feed_pages: DataFrame, registry: DataFrame,
                         root: str, as_of: dt.date) -> DataFrame:
    """One basketball day: land, stage, check, build models, store the snapshot, value players."""
    tables = Tables(spark, root)
    pages = feeds.page_filter(feed_pages, run_date=as_of)
    parsed = reports.parsed_once(pages)
    landed = _landed(tables, feeds.page_rows(parsed), pages, as_of, BASKETBALL_ENDPOINTS)
    report = staging.stage(staging.source_rows(landed, landed, landed), registry, tables, as_of, BASKETBALL_ENDPOINTS)
    if not any(r["rows_in"] for r in report.collect()):
        raise ValueError(f"no basketball rows for {as_of}: all tables kept as they were")
    reports.write_report(tables, reports.source_report(parsed, registry), "checks/source_checks", as_of)
    projections = ingest.basketball_projections(landed)
    players = bb.build_players(projections, projections, ingest.season_stats(landed))
    players = tables.write("models/basketball_players", players)
    benchmarks = tables.write("models/basketball_benchmarks", bb.build_benchmarks(players))
    made_from = page_signatures(pages).get(as_of, "")
    hist_ops.replace_snapshot(tables, BASKETBALL_HISTORY, players.select(*bb.PLAYER_COLUMNS), as_of, made_from)
    compared = hist_ops.compared_dates(as_of, bb.DELTA_LAGS)
    deltas = bb.projection_movement(tables.snapshots(BASKETBALL_HISTORY, dates=compared),
                                    _elsewhere(tables, BASKETBALL_HISTORY, "player", as_of, compared), as_of)
    valuations = tables.write("models/basketball_valuations", bb.build_valuations(players, benchmarks, deltas))
    tables.publish()
    return valuations


# ---------------------------------------------------------------- football

RANKING_REQUIRED = ("endpoint", "run_date", "player_id", "player_name", "fetched_at")


def _require(rows: DataFrame, columns, what: str) -> DataFrame:
    """``rows``, if there are any and none lacks one of ``columns``."""
    found = rows.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    if not found["n"] or any(found[c] for c in columns):
        raise ValueError(f"{what} failed validation: all tables kept as they were")
    return rows


def stage_rosters(tables: Tables, league_docs: DataFrame) -> DataFrame:
    """Replace the roster and teams tables; rosters that all vanished at once are taken for a failed feed."""
    known = "staging/roster" in tables and not tables.read("staging/roster").isEmpty()
    rosters = tables.write("staging/roster", leagues.flatten_rosters(feeds.current_documents(league_docs)))
    if known:
        _require(rosters, ["league_id"], "league rosters")
    tables.write("models/football_teams", leagues.build_teams(rosters))
    return rosters


def football_daily_run(spark: SparkSession, ranking_feed: DataFrame, feed_pages: DataFrame,
                       league_docs: DataFrame, registry: DataFrame, root: str,
                       as_of: dt.date) -> DataFrame:
    """One football day: stage rankings, stat lines and rosters; models; snapshot; valuations."""
    tables = Tables(spark, root)
    rankings = tables.write("staging/rankings", fb.feed_rows(ranking_feed, run_date=as_of))
    _require(rankings, RANKING_REQUIRED, f"rankings for {as_of}")
    pages = feeds.page_filter(feed_pages, FOOTBALL_POSITIONS, run_date=as_of)
    landed = _landed(tables, feeds.current_page_rows(pages), pages, as_of, FOOTBALL_POSITIONS)
    staging.stage(staging.source_rows(landed, landed, landed), registry, tables, as_of, FOOTBALL_POSITIONS)
    stage_rosters(tables, league_docs)
    players = tables.write("models/football_players", fb.build_players(rankings))
    benchmarks = tables.write("models/football_benchmarks", fb.build_benchmarks(players))
    made_from = batch_signatures(ranking_feed.where(F.col("run_date") == F.lit(as_of))).get(as_of, "")
    hist_ops.replace_snapshot(tables, FOOTBALL_HISTORY, players.select(*fb.PLAYER_COLUMNS), as_of, made_from)
    compared = hist_ops.compared_dates(as_of, fb.DELTA_LAGS)
    deltas = fb.projection_movement(tables.snapshots(FOOTBALL_HISTORY, dates=compared),
                                    _elsewhere(tables, FOOTBALL_HISTORY, "player_id", as_of, compared), as_of)
    valuations = tables.write("models/football_valuations", fb.build_valuations(players, benchmarks, deltas))
    tables.publish()
    return valuations


# ---------------------------------------------------------------- history catch-up

def run_dates(df: DataFrame, as_of: dt.date | None = None) -> list[dt.date]:
    """Distinct run dates (one value per day) up to ``as_of``."""
    if as_of is not None:
        df = df.where(F.col("run_date") <= F.lit(as_of))
    return sorted(r[0] for r in df.select("run_date").distinct().collect())


def _signatures(current: DataFrame) -> dict[dt.date, str]:
    """A fingerprint of each run date's rows, whatever their order."""
    rest = [c for c in current.columns if c != "run_date"]
    dates = current.groupBy("run_date").agg(F.bit_xor(F.xxhash64(*rest)).cast("string").alias("made_from"))
    return {r["run_date"]: r["made_from"] for r in dates.collect()}


def page_signatures(feed_pages: DataFrame) -> dict[dt.date, str]:
    """Which basketball pages count on each date: it changes with every late retry that does."""
    return _signatures(feeds.current_pages(feeds.page_filter(feed_pages, BASKETBALL_ENDPOINTS)))


def batch_signatures(ranking_feed: DataFrame) -> dict[dt.date, str]:
    """Which batches count on each date, and how many different players they have."""
    positions = ranking_feed.where(F.col("endpoint").isin(*FOOTBALL_POSITIONS))
    batches = positions.groupBy("run_date", "endpoint", "fetched_at").agg(F.count_distinct("player_id").alias("n"))
    return _signatures(batches.groupBy("run_date", "endpoint").agg(F.max(F.struct("fetched_at", "n")).alias("batch")))


def backfill(tables: Tables, name: str, dates: list[dt.date], snapshot_for: Callable[[dt.date], DataFrame],
             made_from: Mapping[dt.date, str], as_of: dt.date, last_stored: dt.date | None = None,
             stop_after: int | None = None) -> DataFrame:
    """Bring the snapshots of ``name`` up to ``as_of``, one published date after the other.

    Every date after ``last_stored`` (the last one in the history, if not given) is built, and
    every earlier date that is missing or whose input has changed since, such as by a late retry.
    A restart goes on after the last published date. ``stop_after`` ends the run after so many
    dates, as an interruption would.
    """
    stored = tables.snapshot_dates(name)
    last = last_stored or max(stored, default=None)
    todo = [d for d in dates if d <= as_of and (last is None or d > last or stored.get(d) != made_from.get(d, ""))]
    for d in todo[:stop_after]:
        hist_ops.replace_snapshot(tables, name, snapshot_for(d), d, made_from.get(d, ""))
        tables.publish()
    if name not in tables:
        tables.write_snapshots(name, hist_ops.stamp(snapshot_for(as_of), as_of), {})
    return tables.snapshots(name, up_to=as_of)


def basketball_backfill(spark: SparkSession, feed_pages: DataFrame, root: str, as_of: dt.date,
                        last_stored: dt.date | None = None, stop_after: int | None = None) -> DataFrame:
    def snapshot(d):
        return bb.players_from_pages(feed_pages, run_date=d).select(*bb.PLAYER_COLUMNS)

    return backfill(Tables(spark, root), BASKETBALL_HISTORY, run_dates(feed_pages, as_of), snapshot,
                    page_signatures(feeds.page_filter(feed_pages, up_to=as_of)), as_of, last_stored, stop_after)


def football_backfill(spark: SparkSession, ranking_feed: DataFrame, root: str, as_of: dt.date,
                      last_stored: dt.date | None = None, stop_after: int | None = None) -> DataFrame:
    rf = ranking_feed.where(F.col("endpoint").isin(*FOOTBALL_POSITIONS))

    def snapshot(d):
        return fb.players_from_feed(rf, run_date=d).select(*fb.PLAYER_COLUMNS)

    return backfill(Tables(spark, root), FOOTBALL_HISTORY, run_dates(rf, as_of), snapshot,
                    batch_signatures(rf.where(F.col("run_date") <= F.lit(as_of))), as_of, last_stored, stop_after)


def merge_reruns(spark: SparkSession, ranking_feed: DataFrame, root: str, as_of: dt.date) -> DataFrame:
    """Merge each run of a day into the football history, in the order of their batches.

    Run r takes every endpoint's r-th batch of the day, or its last one when it has fewer. A
    player of an earlier run whom a later one lacks keeps the earlier run's row.
    """
    today = ranking_feed.where(F.col("endpoint").isin(*FOOTBALL_POSITIONS) & (F.col("run_date") == F.lit(as_of)))
    order = Window.partitionBy("endpoint").orderBy("fetched_at")
    batches = today.select("endpoint", "fetched_at").distinct().withColumn("run", F.row_number().over(order)).collect()
    last = {endpoint: max(b["run"] for b in batches if b["endpoint"] == endpoint) for endpoint, *_ in batches}
    tables = Tables(spark, root)
    for run in range(1, max(last.values(), default=0) + 1):
        chosen = [(b["endpoint"], b["fetched_at"]) for b in batches if b["run"] == min(run, last[b["endpoint"]])]
        chosen = spark.createDataFrame(chosen, "endpoint string, fetched_at timestamp")
        rows = today.join(F.broadcast(chosen), ["endpoint", "fetched_at"], "left_semi")
        players = fb.build_players(rows).select(*fb.PLAYER_COLUMNS)
        hist_ops.upsert_snapshot(tables, FOOTBALL_HISTORY, players, ["player_id"], as_of)
        tables.publish()
    return tables.snapshots(FOOTBALL_HISTORY, up_to=as_of)


# ---------------------------------------------------------------- jobs over the input tables

def _day_before(dates: list[dt.date], d: dt.date) -> dt.date | None:
    return max((other for other in dates if other < d), default=None)


def basketball_daily(spark: SparkSession, tables_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """The daily run of one date, after the history has caught up with the run date before it."""
    fp = read_table(spark, tables_dir, "feed_pages")
    d = resolve_as_of(fp, as_of)
    root = root or new_run_dir(spark, "daily")
    before = _day_before(run_dates(fp, d), d)
    if before is not None:
        basketball_backfill(spark, fp, root, before)
    return basketball_daily_run(spark, fp, read_table(spark, tables_dir, "field_registry"), root, d)


def football_daily(spark: SparkSession, tables_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """The daily run of one date, after the history has caught up with the run date before it."""
    rf, fp, docs, registry = (
        read_table(spark, tables_dir, name) for name in ("ranking_feed", "feed_pages", "league_docs", "field_registry"))
    d = resolve_as_of(rf, as_of)
    root = root or new_run_dir(spark, "daily")
    before = _day_before(run_dates(rf, d), d)
    if before is not None:
        football_backfill(spark, rf, root, before)
    return football_daily_run(spark, rf, fp, docs, registry, root, d)


def snapshot_upsert(spark: SparkSession, tables_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """The football history after every run of one date was merged into it, one after the other."""
    rf = read_table(spark, tables_dir, "ranking_feed")
    d = resolve_as_of(rf, as_of)
    root = root or new_run_dir(spark, "upsert")
    before = _day_before(run_dates(rf, d), d)
    if before is not None:
        football_backfill(spark, rf, root, before)
    return merge_reruns(spark, rf, root, d)


def basketball_history_backfill(spark: SparkSession, tables_dir: str, as_of=None,
                                root: str | None = None) -> DataFrame:
    """Build the basketball history up to ``as_of``, one published date at a time."""
    fp = read_table(spark, tables_dir, "feed_pages")
    return basketball_backfill(spark, fp, root or new_run_dir(spark, "daily"), resolve_as_of(fp, as_of))


def football_history_backfill(spark: SparkSession, tables_dir: str, as_of=None,
                              root: str | None = None) -> DataFrame:
    """Build the football history up to ``as_of``, rebuilding dates with late batches."""
    rf = read_table(spark, tables_dir, "ranking_feed")
    return football_backfill(spark, rf, root or new_run_dir(spark, "daily"), resolve_as_of(rf, as_of))


def league_roster_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Replace the roster staging table and the teams table from the current documents."""
    tables = Tables(spark, root or new_run_dir(spark, "daily"))
    rosters = stage_rosters(tables, read_table(spark, tables_dir, "league_docs"))
    tables.publish()
    return rosters
