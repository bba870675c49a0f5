"""Raw feeds: which fetch counts for each page, batch and league, and page rows.

The *current page* of an (endpoint, run_date, page_no) is its status-200 fetch
with the latest ``fetched_at`` (ties: larger ``page_id``). The *current batch*
of an (endpoint, run_date) in the rankings feed is the one with the latest
``fetched_at``. The *current document* of a league is its latest fetch (ties:
larger ``doc_id``). Each is one partial aggregate, so re-deliveries and hot
keys are combined map-side before the shuffle.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vorpark.sources import html as html_parser

PAGE_KEYS = ("endpoint", "run_date", "page_no")
PAGE_META = ("page_id", "endpoint", "run_date", "page_no", "fetched_at")
#: Pages parsed at a time: parsed cells take many times a page's own size until Spark has them.
PAGES_AT_ONCE = 16


def _ship_parser() -> None:
    """Send the parser module to executors by value, so they need no install."""
    cloudpickle.register_pickle_by_value(sys.modules[html_parser.__name__])


def current_pages(feed_pages: DataFrame) -> DataFrame:
    """One row per (endpoint, run_date, page_no) with its current page's id and fetch time."""
    ok = feed_pages.where(F.col("status") == 200).select(*PAGE_META)
    return ok.groupBy(*PAGE_KEYS).agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"),
        F.max("fetched_at").alias("fetched_at"),
    )


def parse_pages(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The first table of each row's page: ``(page_id, *keep, has_table, header, rows)``.

    ``pages`` needs ``page_id`` and ``html``. Pages are parsed where they are read, and ``keep``
    columns go through the parser, so that no HTML is shuffled. Copies of a page are
    parsed like any other; callers drop them from the much smaller parsed rows.
    """
    _ship_parser()
    keys = ["page_id", *[k for k in keep if k != "page_id"]]
    src = pages.select(*keys, "html")
    fields = {f.name: f.dataType.simpleString() for f in src.schema.fields}
    schema = ", ".join(f"{k} {fields[k]}" for k in keys) + (
        ", has_table boolean, header array<array<string>>, rows array<array<string>>"
    )
    parse_table = html_parser.parse_first_table

    def parse(batches):
        for batch in batches:
            for first in range(0, len(batch), PAGES_AT_ONCE):
                pdf = batch.iloc[first : first + PAGES_AT_ONCE]
                out = pdf[keys].copy()
                parsed = [parse_table(h if isinstance(h, str) else None) for h in pdf["html"]]
                out["has_table"] = [p is not None for p in parsed]
                out["header"] = [p[0] if p is not None else None for p in parsed]
                out["rows"] = [p[1] if p is not None else None for p in parsed]
                yield out

    return src.mapInPandas(parse, schema)


def explode_rows(parsed: DataFrame) -> DataFrame:
    """One row per body row: parsed columns minus ``rows``, plus ``row_idx`` and ``cells``."""
    others = [c for c in parsed.columns if c not in ("rows", "has_table")]
    return parsed.where(F.col("has_table")).select(
        *others, F.posexplode("rows").alias("row_idx", "cells")
    )


def with_column_names(df: DataFrame, header: str = "header") -> DataFrame:
    """Add ``columns``: each column's header levels joined with '_'."""
    return df.withColumn("columns", F.transform(F.col(header), lambda h: F.array_join(h, "_")))


def all_table_pages(feed_pages: DataFrame) -> DataFrame:
    """Every distinct status-200 page parsed, with its endpoint and run date."""
    src = feed_pages.where((F.col("status") == 200) & F.col("html").isNotNull())
    return parse_pages(src, keep=PAGE_META).where("has_table").dropDuplicates(["page_id"])


def current_of_parsed(parsed: DataFrame) -> DataFrame:
    """Of parsed status-200 pages, the current one of each (endpoint, run_date, page_no).

    One aggregate drops superseded fetches and copies alike, in part before the shuffle.
    """
    rest = [c for c in parsed.columns if c not in PAGE_KEYS]
    current = parsed.groupBy(*PAGE_KEYS).agg(F.max_by(F.struct(*rest), F.struct("fetched_at", "page_id")).alias("p"))
    return current.select(*PAGE_KEYS, "p.*")


def current_parsed_pages(feed_pages: DataFrame) -> DataFrame:
    """Current pages with their parsed table, page keys and fetch time."""
    return current_of_parsed(parse_pages(feed_pages.where(F.col("status") == 200), keep=PAGE_META))


def page_rows(parsed: DataFrame) -> DataFrame:
    """Body rows of parsed pages.

    Columns: those of ``parsed`` without the table, columns (levels joined with '_'), row_idx, cells.
    """
    return with_column_names(explode_rows(parsed))


def current_page_rows(feed_pages: DataFrame) -> DataFrame:
    """Body rows of the current pages."""
    return page_rows(current_parsed_pages(feed_pages))


def page_filter(feed_pages: DataFrame, endpoints=None, run_date=None, up_to=None) -> DataFrame:
    """Restrict pages by endpoint and run date before any work (pushed to the scan)."""
    out = feed_pages
    if endpoints is not None:
        out = out.where(F.col("endpoint").isin(*endpoints))
    if run_date is not None:
        out = out.where(F.col("run_date") == F.lit(run_date))
    if up_to is not None:
        out = out.where(F.col("run_date") <= F.lit(up_to))
    return out


def current_batches(ranking_feed: DataFrame) -> DataFrame:
    """Rows of each (endpoint, run_date)'s current batch: the latest ``fetched_at``."""
    latest = ranking_feed.groupBy("endpoint", "run_date").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    return ranking_feed.join(latest, ["endpoint", "run_date", "fetched_at"], "left_semi")


def current_documents(league_docs: DataFrame) -> DataFrame:
    """The current document of each league (copies of a doc_id count once)."""
    cols = league_docs.columns
    pick = league_docs.groupBy("league_id").agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "doc_id")).alias("doc")
    )
    return pick.select("doc.*")


def family_rows(feed_pages: DataFrame, families: dict, run_date=None, up_to=None) -> dict:
    """Current page rows per endpoint family, each parsed from its own page subset.

    The parser is opaque to the optimizer, so an endpoint filter applied after
    it cannot reach the scan; filtering each family before parsing keeps a page
    from being parsed again for each cleaner.
    """
    return {
        name: current_page_rows(page_filter(feed_pages, endpoints, run_date=run_date, up_to=up_to))
        for name, endpoints in families.items()
    }
