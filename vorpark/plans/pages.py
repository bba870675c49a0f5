"""Page-level jobs: table extraction, header and cell cleaning steps, feed coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vorpark.functions.keys import (
    ALL_ENDPOINTS,
    BASKETBALL_LISTS,
    FOOTBALL_POSITIONS,
    SEASON_STATS,
    landing_object_key,
    utc_date,
)
from vorpark.functions.text import (
    ascii_fold as ascii_fold_col,
    cell,
    name_before_paren,
    split_last_space,
    team_in_paren,
)
from vorpark.plans import ingest
from vorpark.session import read_table
from vorpark.sources import feeds


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_pages")


def extract_tables(feed_pages: DataFrame) -> DataFrame:
    """``page_id, row_idx, header, cells`` for every body row of every stored table page."""
    rows = feeds.explode_rows(feeds.all_table_pages(feed_pages))
    return rows.select("page_id", F.col("row_idx").cast("int"), "header", "cells")


def html_table_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_tables(_pages(spark, tables_dir))


def flatten_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One lower-case name per column of every table page: levels joined with '_'."""
    parsed = feeds.all_table_pages(_pages(spark, tables_dir)).where(F.col("has_table"))
    cols = parsed.select("page_id", F.posexplode("header").alias("col_idx", "levels"))
    return cols.select("page_id", F.col("col_idx").cast("int"),
                       F.lower(F.array_join("levels", "_")).alias("name"))


def _current_rows(spark, tables_dir, endpoints) -> DataFrame:
    fp = feeds.page_filter(_pages(spark, tables_dir), endpoints)
    return feeds.current_page_rows(fp)


def drop_repeated_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season statistics body rows without the header rows repeated inside the body."""
    rows = _current_rows(spark, tables_dir, [SEASON_STATS])
    kept = rows.where(~ingest.is_repeated_header(cell("Rk")))
    return kept.select("page_id", F.col("row_idx").cast("int"), "cells")


def fill_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of ``drop_repeated_headers`` with every null cell set to '0.0'."""
    kept = drop_repeated_headers(spark, tables_dir)
    return kept.withColumn("cells", ingest.fill_cells(F.col("cells")))


def split_name_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct football player cells split at the last space."""
    rows = _current_rows(spark, tables_dir, FOOTBALL_POSITIONS)
    cells = rows.select(F.get(F.col("cells"), 0).alias("cell")).where(F.col("cell").isNotNull()).distinct()
    name, team = split_last_space("cell")
    return cells.select("cell", name.alias("player_name"), team.alias("player_team_id"))


def extract_name_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct basketball player cells split into name and team code."""
    rows = _current_rows(spark, tables_dir, BASKETBALL_LISTS)
    cells = rows.select(cell("Player").alias("cell")).where(F.col("cell").isNotNull()).distinct()
    return cells.select("cell", name_before_paren("cell").alias("player"),
                        team_in_paren("cell").alias("team"))


def ascii_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct season statistics player names with their ASCII folding."""
    rows = _current_rows(spark, tables_dir, [SEASON_STATS])
    names = rows.select(cell("Player").alias("player")).where(F.col("player").isNotNull()).distinct()
    return names.select("player", ascii_fold_col("player").alias("folded"))


def football_projection_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _current_rows(spark, tables_dir, FOOTBALL_POSITIONS)
    return ingest.football_stat_lines(rows)


def landing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object key of the landing file of each (endpoint, run_date) with a current page."""
    cur = feeds.current_pages(_pages(spark, tables_dir)).select("endpoint", "run_date").distinct()
    return cur.select("endpoint", "run_date",
                      landing_object_key("endpoint", "run_date").alias("object_key"))


def endpoint_date_grid(feed_pages: DataFrame, endpoints=ALL_ENDPOINTS) -> DataFrame:
    """Every endpoint × every calendar date from the first to the last run date.

    Built by two ``explode`` steps on one aggregate row, so it needs no join.
    """
    span = feed_pages.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("run_date"))
    return days.select(F.explode(F.array(*[F.lit(e) for e in endpoints])).alias("endpoint"),
                       "run_date")


def coverage(feed_pages: DataFrame) -> DataFrame:
    """Per endpoint and calendar day: fetches, failures, current, tableless and late pages, rows."""
    meta = feed_pages.select("page_id", "endpoint", "run_date", "status").dropDuplicates(["page_id"])
    fetched = meta.groupBy("endpoint", "run_date").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("status") != 200, F.lit(1))).alias("failed"),
    )
    cur = feeds.current_pages(feed_pages)
    parsed = feeds.current_parsed_pages(feed_pages).select(
        "page_id", "has_table", F.size("rows").alias("_rows"))
    cur = cur.join(parsed, "page_id", "left")
    current = cur.groupBy("endpoint", "run_date").agg(
        F.count(F.lit(1)).alias("current_pages"),
        F.count(F.when(~F.coalesce(F.col("has_table"), F.lit(False)), F.lit(1))).alias("tableless"),
        F.count(F.when(utc_date("fetched_at") > F.col("run_date"), F.lit(1))).alias("late"),
        F.sum(F.when(F.col("has_table"), F.col("_rows")).otherwise(F.lit(0))).alias("body_rows"),
    )
    grid = endpoint_date_grid(feed_pages)
    out = grid.join(fetched, ["endpoint", "run_date"], "left").join(
        current, ["endpoint", "run_date"], "left")
    counts = ["fetches", "failed", "current_pages", "tableless", "late", "body_rows"]
    return out.select("endpoint", "run_date",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def feed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage(_pages(spark, tables_dir))


# Reference SQL (DuckDB): landing keys need only the page metadata.
LANDING_KEYS_SQL = """
WITH cur AS (SELECT DISTINCT endpoint, run_date FROM feed_pages WHERE status = 200)
SELECT endpoint, run_date,
  (CASE WHEN endpoint IN ('qb', 'rb', 'wr', 'te') THEN 'football' ELSE 'basketball' END)
  || '/ros/' || endpoint || '/' || endpoint || '_' || strftime(run_date, '%m-%d-%Y') || '.csv'
  AS object_key
FROM cur"""
