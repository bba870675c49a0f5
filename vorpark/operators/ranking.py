"""Dense ranks and replacement levels (the N-th highest distinct value of a pool).

Ordering is always high to low with null first: a null value takes place 1
ahead of the best real value, and equal values share a place.

Scale notes: ranks are computed over *distinct* values of each pool, never
over rows, so a pool with many equal scores stays small. Replacement levels
filter ``place <= max place`` so Spark plans a ``WindowGroupLimit`` that keeps
only the top places of each pool in every map task before the shuffle; a pool
holding most rows (such as ALL or FLEX) then costs a few rows per task.
Full rank reports deal each pool's distinct values into ranges and rank the
ranges separately, so no pool is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vorpark.session import materialize


def explode_pools(df: DataFrame, flags: Mapping[str, str | F.Column], always: str | None = None,
                  pool_col: str = "pool") -> DataFrame:
    """One row per (row, pool it belongs to).

    ``flags`` maps a pool label to a 0/1 flag column name or a boolean Column;
    ``always`` names a pool that holds every row.
    """
    members = []
    for label, flag in flags.items():
        cond = (F.col(flag) == 1) if isinstance(flag, str) else flag
        members.append(F.when(cond, F.lit(label)))
    if always is not None:
        members.append(F.lit(always))
    return df.withColumn(pool_col, F.explode(F.array_compact(F.array(*members))))


def distinct_places(df: DataFrame, group: Sequence[str], value: str, max_place: int | None = None,
                    place_col: str = "place") -> DataFrame:
    """Distinct values of each group with their place (1 = highest, null first)."""
    vals = df.select(*group, value).distinct()
    w = Window.partitionBy(*group).orderBy(F.col(value).desc_nulls_first())
    ranked = vals.withColumn(place_col, F.dense_rank().over(w))
    if max_place is not None:
        ranked = ranked.where(F.col(place_col) <= max_place)
    return ranked


def all_places(df: DataFrame, group: Sequence[str], value: str, place_col: str = "place") -> DataFrame:
    """Every distinct value of each group with its exact dense place (1 = highest, null first).

    A window over a whole group would sort all of its distinct values in one task. Instead they
    are dealt into ranges of about equal size, high values first, and stored. Each range is
    numbered on its own, behind the counts of the group's ranges before it. Only those counts, a
    row for each group and range, are brought together by group.
    """
    group = list(group)
    order = F.col(value).desc_nulls_first()
    ranges = df.select(*group, value).distinct().repartitionByRange(*group, order)
    ranges = materialize(ranges.withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranges.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.select(*[F.col(c).alias(f"_o_{c}") for c in [*group, "_range"]],
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = ranges.withColumn("_own", F.row_number().over(Window.partitionBy(*group, "_range").orderBy(order)))
    cond = [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in [*group, "_range"]]
    return numbered.join(counts, cond).select(*group, value, (F.col("_offset") + F.col("_own")).alias(place_col))


def dense_rank_rows(df: DataFrame, group: Sequence[str], value: str,
                    rank_col: str = "rank") -> DataFrame:
    """Every row with the dense rank of its value in its group.

    Places are computed on the distinct values (``all_places``) and
    joined back on (group, value) with null-safe equality, so a null value
    gets place 1 and a null group is ranked as a group of its own.
    """
    keys = [*group, value]
    places = all_places(df, group, value, place_col="_place")
    places = places.select(*[F.col(k).alias(f"_p_{k}") for k in keys], "_place")
    cond = [F.col(k).eqNullSafe(F.col(f"_p_{k}")) for k in keys]
    joined = df.join(places, cond, "inner")
    return joined.select(*df.columns, F.col("_place").alias(rank_col))


def replacement_levels(df: DataFrame, group: Sequence[str], pool_col: str, value: str,
                       places: Mapping[str, int], out_col: str = "benchmark") -> DataFrame:
    """The value in place ``places[pool]`` of each pool; no row for a shorter pool.

    ``group`` are extra grouping columns (such as run_date) besides the pool.
    Pools absent from ``places`` are dropped.
    """
    top = max(places.values())
    scoped = df.where(F.col(pool_col).isin(*places.keys()))
    ranked = distinct_places(scoped, [*group, pool_col], value, max_place=top)
    wanted = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in places.items()))
    picked = ranked.where(F.col("place") == F.element_at(wanted, F.col(pool_col)))
    return picked.select(*group, pool_col, F.col(value).alias(out_col))


def place_sweep(df: DataFrame, group: Sequence[str], value: str, max_place: int,
                out_col: str = "benchmark") -> DataFrame:
    """The value at every place 1..max_place of each group (places that exist)."""
    ranked = distinct_places(df, group, value, max_place=max_place, place_col="n")
    return ranked.select(*group, "n", F.col(value).alias(out_col))
