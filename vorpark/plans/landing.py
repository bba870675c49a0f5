"""Landing jobs: current pages extracted once and stored as the dated CSV landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vorpark.session import new_run_dir, read_table, resolve_as_of
from vorpark.sources import feeds, lake

LANDED_COLUMNS = ("endpoint", "load_date", "page_no", "row_idx", "columns", "cells")


def land_pages(feed_pages: DataFrame, root: str, run_date=None) -> None:
    """Land every (endpoint, run date) — or one run date — from its current pages."""
    pages = feeds.page_filter(feed_pages, run_date=run_date)
    lake.land(feeds.current_page_rows(pages), root, covered=pages)


def csv_lake_roundtrip(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rows of every current page written as headered CSV and read back by name."""
    root = root or new_run_dir(spark, "lake")
    land_pages(read_table(spark, tables_dir, "feed_pages"), root)
    back = lake.read_landing(spark, root)
    return back.select("endpoint", F.col("load_date").alias("run_date"), "page_no", "row_idx", "cells")


def dated_landing(spark: SparkSession, tables_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Land all dates, land one date again (replacing only its partitions), read it back."""
    fp = read_table(spark, tables_dir, "feed_pages")
    d = resolve_as_of(fp, as_of)
    root = root or new_run_dir(spark, "landing")
    land_pages(fp, root)
    land_pages(fp, root, run_date=d)
    return lake.read_landing(spark, root, load_date=d).select(*LANDED_COLUMNS)


def page_landing(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land every endpoint and run date; rerunning rewrites the same partitions."""
    root = root or new_run_dir(spark, "landing")
    land_pages(read_table(spark, tables_dir, "feed_pages"), root)
    return lake.read_landing(spark, root).select(*LANDED_COLUMNS)
