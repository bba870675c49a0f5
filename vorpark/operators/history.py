"""Daily snapshots: upsert of a day into a date-partitioned history, and guarded deltas.

Delta rule (``S`` is a player's sum of a metric over their history rows of
one date, nulls skipped, 0.0 when they have no such row)::

    delta_k(D) = 0.0                     if the history has no row dated D-k at all
               = S(D) - S(D-k)           otherwise

``S(x)`` is null only when every history row of the player is dated ``x``
and has a null metric. Absence counts as zero, so a newcomer's delta is
today's whole value.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vorpark.session import materialize
from vorpark.sources.tables import Tables


def stamp(df: DataFrame, as_of: dt.date, date_col: str = "projection_date") -> DataFrame:
    """Add the snapshot date as a literal column."""
    return df.withColumn(date_col, F.lit(as_of).cast("date"))


def upsert_snapshot(tables: Tables, name: str, new_rows: DataFrame, keys: Sequence[str], as_of: dt.date,
                    made_from: str = "", date_col: str = "projection_date") -> None:
    """Merge one run of a day into the snapshot table ``name``; the caller publishes it.

    Stored rows dated ``as_of`` whose keys occur in ``new_rows`` are replaced by the new rows;
    every other row is kept; exact duplicates appear once. Only that date is written.
    """
    merged = stamp(new_rows, as_of, date_col)
    if name in tables:
        today = tables.snapshots(name, dates=[as_of])
        merged = today.join(merged.select(*keys).distinct(), list(keys), "left_anti").unionByName(merged)
    tables.write_snapshots(name, merged.distinct(), {as_of: made_from}, date_col)


def replace_snapshot(tables: Tables, name: str, new_rows: DataFrame, as_of: dt.date, made_from: str = "",
                     date_col: str = "projection_date") -> None:
    """Make ``new_rows`` the whole snapshot of ``as_of``: rows of an earlier run of that day go.

    Other dates stay. Without any rows the date ends with an empty snapshot.
    """
    tables.write_snapshots(name, stamp(new_rows.distinct(), as_of, date_col), {as_of: made_from}, date_col)


def lag_dates(as_of: dt.date, lags: Sequence[int]) -> dict[int, dt.date]:
    return {k: as_of - dt.timedelta(days=k) for k in lags}


def compared_dates(as_of: dt.date, lags: Sequence[int]) -> list[dt.date]:
    """The dates whose rows ``deltas_as_of`` needs in full."""
    return [as_of, *lag_dates(as_of, lags).values()]


def deltas_as_of(compared: DataFrame, elsewhere: Callable[[], DataFrame], key: str, metrics: Sequence[str],
                 lags: Sequence[int], as_of: dt.date, names: dict[tuple[str, int], str], everyone: bool = False,
                 date_col: str = "projection_date") -> DataFrame:
    """Delta of every metric and lag for each key that has rows on the compared dates.

    ``compared`` holds the history's rows of ``compared_dates``. Whether a key has rows on any
    other date up to ``as_of`` matters only where a date's sum is null; ``elsewhere`` gives
    those keys and isn't called unless there is such a sum. With ``everyone``, keys that only
    have rows elsewhere are returned too. ``names[(metric, k)]`` names each output column.
    """
    days = {0: as_of, **lag_dates(as_of, lags)}
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, d in days.items():
        on = F.col(date_col) == F.lit(d)
        aggs.append(F.count(F.when(on, F.lit(1))).alias(f"_n{i}"))
        aggs += [F.sum(F.when(on, F.col(m))).alias(f"_s{i}_{m}") for m in metrics]
    compared = compared.where(F.col(date_col).isin(*days.values()))
    per_key = materialize(compared.groupBy(key).agg(*aggs))
    held = per_key.agg(*[F.max(f"_n{i}").alias(f"_n{i}") for i in days]).first()
    present = {i for i in days if held[f"_n{i}"]}

    def only_here_and_null(i, m):
        return (F.col("_n") == F.col(f"_n{i}")) & F.col(f"_s{i}_{m}").isNull()

    doubtful = reduce(or_, [only_here_and_null(i, m) for i in days for m in metrics])
    if everyone or not per_key.where(doubtful).isEmpty():
        others = elsewhere().select(key).distinct().withColumn("_other", F.lit(True))
        per_key = per_key.join(others, key, "full" if everyone else "left")
        per_key = per_key.na.fill(0, [f"_n{i}" for i in days])
    else:
        per_key = per_key.withColumn("_other", F.lit(None).cast("boolean"))

    def s(i, m):
        missing = only_here_and_null(i, m) & F.col("_other").isNull()
        return F.when(~F.coalesce(missing, F.lit(False)), F.coalesce(F.col(f"_s{i}_{m}"), F.lit(0.0)))

    cols = [F.col(key)]
    for m in metrics:
        for k in lags:
            delta = (s(0, m) - s(k, m)) if k in present else F.lit(0.0)
            cols.append(delta.cast("double").alias(names[(m, k)]))
    return per_key.select(*cols)


def deltas_by_date(history: DataFrame, key: str, metrics: Sequence[str], lags: Sequence[int],
                   names: dict[tuple[str, int], str], date_col: str = "projection_date",
                   out_date: str = "valuation_date") -> DataFrame:
    """Deltas of each (key, date) the key has history rows on, with history up to that date.

    Each daily sum is sent to the date it is compared on (its own date and
    date + k for each lag) and combined in one aggregate, so every valuation
    date's deltas come from one shuffle. A key's first history date decides
    the null case of ``S(date)``; the guard reads a broadcast table of the
    history's dates (one row per calendar day).
    """
    daily = history.groupBy(key, date_col).agg(
        *[F.sum(F.col(m)).alias(f"_s_{m}") for m in metrics],
    )
    first = history.groupBy(key).agg(F.min(date_col).alias("_first"))
    roles = [F.struct(F.col(date_col).alias("_d"), F.lit(0).alias("_k"))]
    roles += [F.struct(F.date_add(F.col(date_col), k).alias("_d"), F.lit(k).alias("_k"))
              for k in lags]
    sent = daily.select(key, *[f"_s_{m}" for m in metrics], F.explode(F.array(*roles)).alias("r"))
    sent = sent.select(key, "r._d", "r._k", *[f"_s_{m}" for m in metrics])
    aggs = [F.max(F.when(F.col("_k") == 0, F.lit(1))).alias("_here")]
    for k in [0, *lags]:
        for m in metrics:
            aggs.append(F.max(F.when(F.col("_k") == k, F.col(f"_s_{m}"))).alias(f"_s{k}_{m}"))
    per = sent.groupBy(key, "_d").agg(*aggs).where(F.col("_here") == 1)
    per = per.join(first, key, "left")
    dates = history.select(F.col(date_col).alias("_gd")).distinct()
    out = per
    for k in lags:
        g = F.broadcast(dates.withColumn(f"_g{k}", F.lit(True)).withColumnRenamed("_gd", f"_gd{k}"))
        out = out.join(g, F.date_sub(out["_d"], k) == g[f"_gd{k}"], "left")
    cols = [F.col(key), F.col("_d").alias(out_date)]
    for m in metrics:
        today = F.when(
            F.col(f"_s0_{m}").isNotNull() | (F.col("_first") < F.col("_d")),
            F.coalesce(F.col(f"_s0_{m}"), F.lit(0.0)),
        )
        for k in lags:
            past = F.coalesce(F.col(f"_s{k}_{m}"), F.lit(0.0))
            delta = F.when(F.col(f"_g{k}").isNull(), F.lit(0.0)).otherwise(today - past)
            cols.append(delta.cast("double").alias(names[(m, k)]))
    return out.select(*cols)
