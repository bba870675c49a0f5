"""Typed staging jobs and check reports over feeds and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vorpark.functions.keys import ALL_ENDPOINTS, BASKETBALL_LISTS, FOOTBALL_POSITIONS, SEASON_STATS
from vorpark.operators import checks
from vorpark.plans import basketball as bb
from vorpark.plans import football as fb
from vorpark.plans import ingest
from vorpark.session import materialize, new_run_dir, read_table, resolve_as_of
from vorpark.sources import feeds, lake, staging
from vorpark.sources.tables import Tables


def _inputs(spark, tables_dir, as_of):
    fp = read_table(spark, tables_dir, "feed_pages")
    return fp, resolve_as_of(fp, as_of)


def parsed_once(feed_pages: DataFrame) -> DataFrame:
    """The current pages, parsed and stored: cleaners and checks read them again and again."""
    return materialize(feeds.current_parsed_pages(feed_pages))


def _parsed(spark, tables_dir, as_of) -> DataFrame:
    fp, d = _inputs(spark, tables_dir, as_of)
    return parsed_once(feeds.page_filter(fp, run_date=d))


def _sources(page_rows: DataFrame) -> DataFrame:
    return staging.source_rows(page_rows, page_rows, page_rows)


# ---------------------------------------------------------------- typed staging

def typed_staging_cast(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    registry = read_table(spark, tables_dir, "field_registry")
    return staging.typed_cast(_sources(feeds.page_rows(_parsed(spark, tables_dir, as_of))), registry)


def staging_replace(spark: SparkSession, tables_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Stage one run date: replace valid endpoints' tables, quarantine the rest."""
    fp, d = _inputs(spark, tables_dir, as_of)
    registry = read_table(spark, tables_dir, "field_registry")
    tables = Tables(spark, root or new_run_dir(spark, "staging"))
    rows = feeds.page_rows(parsed_once(feeds.page_filter(fp, run_date=d)))
    report = staging.stage(_sources(rows), registry, tables, d)
    tables.publish()
    return report


def staging_load(spark: SparkSession, tables_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Land one run date, read only that date back by column name, then stage it."""
    fp, d = _inputs(spark, tables_dir, as_of)
    registry = read_table(spark, tables_dir, "field_registry")
    tables = Tables(spark, root or new_run_dir(spark, "staging-load"))
    pages = feeds.page_filter(fp, run_date=d)
    lake.land(feeds.current_page_rows(pages), f"{tables.root}/landing", covered=pages)
    landed = lake.read_landing(spark, f"{tables.root}/landing", load_date=d).withColumnRenamed("load_date", "run_date")
    report = staging.stage(_sources(landed), registry, tables, d)
    tables.publish()
    return report


# ---------------------------------------------------------------- source checks

def endpoint_row_counts(page_rows: DataFrame) -> DataFrame:
    """Rows each endpoint's cleaner yields: ``endpoint, rows``."""
    lists = ingest.basketball_projections(page_rows).groupBy("endpoint").count()
    season = ingest.season_stats(page_rows).agg(F.count(F.lit(1)).alias("count")).select(
        F.lit(SEASON_STATS).alias("endpoint"), "count")
    foot = ingest.football_stat_lines(page_rows).groupBy("endpoint").count()
    return lists.unionByName(season).unionByName(foot).withColumnRenamed("count", "rows")


def found_columns(parsed: DataFrame) -> DataFrame:
    """Columns each current page's cleaner outputs before typing: ``endpoint, page_id, columns``."""
    pages = feeds.with_column_names(parsed.where(F.col("has_table")))
    lists = F.array_union(F.col("columns"), F.array(F.lit("Player"), F.lit("Team")))
    foot = F.concat(
        F.filter(ingest.football_columns(F.col("columns")), lambda c: ~c.isin(*ingest.FOOTBALL_DROPPED)),
        F.array(F.lit("player_name"), F.lit("player_team_id")),
    )
    cols = (F.when(F.col("endpoint").isin(*BASKETBALL_LISTS), lists)
            .when(F.col("endpoint").isin(*FOOTBALL_POSITIONS), foot)
            .otherwise(F.col("columns")))
    return pages.select("endpoint", "page_id", cols.alias("columns"))


def non_empty_report(parsed: DataFrame) -> DataFrame:
    return checks.non_empty(endpoint_row_counts(feeds.page_rows(parsed)), ALL_ENDPOINTS)


def schema_drift_report(parsed: DataFrame, registry: DataFrame) -> DataFrame:
    return checks.schema_drift(found_columns(parsed), registry)


def value_length_report(parsed: DataFrame, registry: DataFrame) -> DataFrame:
    texts = staging.typed_cast(_sources(feeds.page_rows(parsed)), registry)
    return checks.value_lengths(texts, registry, staging.NUMBER_TEXT_LIMIT)


def check_non_empty(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return non_empty_report(_parsed(spark, tables_dir, as_of))


def check_schema_drift(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return schema_drift_report(_parsed(spark, tables_dir, as_of), read_table(spark, tables_dir, "field_registry"))


def check_value_length(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return value_length_report(_parsed(spark, tables_dir, as_of), read_table(spark, tables_dir, "field_registry"))


def source_report(parsed: DataFrame, registry: DataFrame) -> DataFrame:
    """All feed checks of one date's parsed pages as ``check, endpoint, field, value, passed``."""
    ne = non_empty_report(parsed).select(
        F.lit("non_empty").alias("check"), "endpoint", F.lit(None).cast("string").alias("field"),
        F.col("rows").alias("value"), "passed")
    sd = schema_drift_report(parsed, registry).select(
        F.lit("schema_drift").alias("check"), "endpoint", F.col("column").alias("field"),
        F.when(F.col("side") == "found_only", F.lit(1)).otherwise(F.lit(-1)).cast("bigint").alias("value"),
        F.lit(False).alias("passed"))
    vl = value_length_report(parsed, registry).select(
        F.lit("value_length").alias("check"), "endpoint", "field",
        F.col("longest").cast("bigint").alias("value"), "passed")
    return ne.unionByName(sd).unionByName(vl)


def write_report(tables: Tables, report: DataFrame, name: str, d) -> DataFrame:
    """Store a report as the one of its run date and read it back; the caller publishes it."""
    tables.write_snapshots(name, report.withColumn("run_date", F.lit(d).cast("date")), {d: ""}, "run_date")
    return tables.snapshots(name, dates=[d]).select(*report.columns)


def source_checks(spark: SparkSession, tables_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    fp, d = _inputs(spark, tables_dir, as_of)
    registry = read_table(spark, tables_dir, "field_registry")
    tables = Tables(spark, root or new_run_dir(spark, "checks"))
    report = source_report(parsed_once(feeds.page_filter(fp, run_date=d)), registry)
    report = write_report(tables, report, "checks/source_checks", d)
    tables.publish()
    return report


# ---------------------------------------------------------------- model checks

def model_keys(spark: SparkSession, tables_dir: str, d_bb, d_fb) -> dict[str, DataFrame]:
    """The checked models of one date of each sport, with the columns that their rows are known by.

    Valuations have the rows of the players they value: no movement is computed, no history read.
    """
    out: dict[str, DataFrame] = {}
    if d_bb is not None:
        players = materialize(bb.players_from_pages(read_table(spark, tables_dir, "feed_pages"), run_date=d_bb))
        bench = materialize(bb.build_benchmarks(players))
        out |= {"basketball_players": players, "basketball_benchmarks": bench,
                "basketball_valuations": bb.valuation_columns(players, bench)}
    if d_fb is not None:
        players = materialize(fb.players_from_feed(read_table(spark, tables_dir, "ranking_feed"), run_date=d_fb))
        bench = materialize(fb.build_benchmarks(players))
        out |= {"football_players": players, "football_benchmarks": bench,
                "football_valuations": fb.valuation_columns(players, bench)}
    return out


def history_keys(spark: SparkSession, tables_dir: str, d_bb, d_fb) -> dict[str, DataFrame]:
    """Every snapshot row of both histories up to a date."""
    out: dict[str, DataFrame] = {}
    if d_bb is not None:
        out["basketball_history"] = bb.basketball_history(spark, tables_dir, d_bb)
    if d_fb is not None:
        out["football_history"] = fb.football_history(spark, tables_dir, d_fb)
    return out


# Declared checks: (model, column) pairs.
UNIQUE_CHECKS = (
    ("basketball_players", "player"), ("basketball_benchmarks", "pos"),
    ("basketball_valuations", "player"), ("football_players", "player_id"),
    ("football_benchmarks", "pos"), ("football_valuations", "player_id"),
)
NOT_NULL_CHECKS = (
    ("basketball_players", ("player",)), ("basketball_benchmarks", ("pos", "proj_benchmark_pts")),
    ("basketball_history", ("player",)), ("basketball_valuations", ("player",)),
    ("football_players", ("player_id",)),
    ("football_benchmarks", ("pos", "ppr_benchmark_ros", "half_ppr_benchmark_ros")),
    ("football_history", ("player_id",)), ("football_valuations", ("player_id",)),
)


def _dates(spark, tables_dir, as_of):
    fp = read_table(spark, tables_dir, "feed_pages")
    rf = read_table(spark, tables_dir, "ranking_feed")
    return resolve_as_of(fp, as_of), resolve_as_of(rf, as_of)


def unique_report(models: dict[str, DataFrame]) -> DataFrame:
    parts = [checks.unique_violations(models[m], m, c) for m, c in UNIQUE_CHECKS if m in models]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null_report(models: dict[str, DataFrame]) -> DataFrame:
    parts = [checks.null_counts(models[m], m, cols) for m, cols in NOT_NULL_CHECKS if m in models]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    d_bb, d_fb = _dates(spark, tables_dir, as_of)
    return unique_report(model_keys(spark, tables_dir, d_bb, d_fb))


def check_not_null(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    d_bb, d_fb = _dates(spark, tables_dir, as_of)
    models = model_keys(spark, tables_dir, d_bb, d_fb) | history_keys(spark, tables_dir, d_bb, d_fb)
    return not_null_report(models)


def model_report(models: dict[str, DataFrame]) -> DataFrame:
    """Unique and not-null results as ``check, model, column, value, count``."""
    u = unique_report(models).select(F.lit("unique").alias("check"), "model", "column", "value",
                                     "count")
    n = not_null_report(models).select(F.lit("not_null").alias("check"), "model", "column",
                                       F.lit(None).cast("string").alias("value"),
                                       F.col("null_count").alias("count"))
    return u.unionByName(n)


def model_checks(spark: SparkSession, tables_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    d_bb, d_fb = _dates(spark, tables_dir, as_of)
    models = model_keys(spark, tables_dir, d_bb, d_fb) | history_keys(spark, tables_dir, d_bb, d_fb)
    tables = Tables(spark, root or new_run_dir(spark, "checks"))
    report = write_report(tables, model_report(models), "checks/model_checks", d_bb or d_fb)
    tables.publish()
    return report
