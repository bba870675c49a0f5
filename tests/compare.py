"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def duck(tables_dir: str, sql: str, tables=("ranking_feed", "league_docs", "customer", "feed_pages")):
    con = duckdb.connect()
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(df, tables_dir: str, sql: str):
    cols, expected = duck(tables_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    got = bag(tuple(r) for r in df.collect())
    want = bag(expected)
    assert got == want, (sum((got - want).values()), sum((want - got).values()),
                         list((got - want).items())[:3], list((want - got).items())[:3])
