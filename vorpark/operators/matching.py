"""Matching players across feeds: two-token name join and list membership flags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vorpark.functions.text import name_token


def with_name_tokens(df: DataFrame, name_col: str, prefix: str = "") -> DataFrame:
    """Add ``{prefix}token1`` and ``{prefix}token2``: first two parts split at single spaces."""
    return df.withColumns({
        f"{prefix}token1": name_token(name_col, 1),
        f"{prefix}token2": name_token(name_col, 2),
    })


def name_token_join(left: DataFrame, right: DataFrame, left_name: str, right_name: str,
                    keys: Sequence[str] = ()) -> DataFrame:
    """Inner join on equal first and second name tokens (exact, case-sensitive).

    ``keys`` are extra equality columns present on both sides (such as
    run_date). Every matching pair gives a row; unmatched rows vanish. The
    right side's columns are prefixed ``r_`` where they clash.
    """
    lt = with_name_tokens(left, left_name, "_l_")
    rt = with_name_tokens(right, right_name, "_r_")
    clash = set(lt.columns) & set(rt.columns)
    for c in clash:
        rt = rt.withColumnRenamed(c, f"r_{c}")
    cond = [lt["_l_token1"] == rt["_r_token1"], lt["_l_token2"] == rt["_r_token2"]]
    cond += [lt[k] == rt[f"r_{k}"] for k in keys]
    joined = lt.join(rt, cond, "inner")
    return joined.drop("_r_token1", "_r_token2").withColumnsRenamed(
        {"_l_token1": "token1", "_l_token2": "token2"}
    )


def membership_flags(lists: DataFrame, name_col: str, list_col: str,
                     flag_names: Mapping[str, str], keys: Sequence[str] = ()) -> DataFrame:
    """One row per (keys, name) in any list, with a 0/1 flag per list.

    ``flag_names`` maps a list label to its output flag column. One grouped
    aggregate replaces a left join per list; a name repeated in a list still
    gives 1 and never multiplies rows.
    """
    src = lists.where(F.col(list_col).isin(*flag_names.keys()) & F.col(name_col).isNotNull())
    aggs = [
        F.max(F.when(F.col(list_col) == label, F.lit(1)).otherwise(F.lit(0))).alias(flag)
        for label, flag in flag_names.items()
    ]
    return src.groupBy(*keys, name_col).agg(*aggs)


def attach_flags(df: DataFrame, flags: DataFrame, name_col: str, flag_cols: Sequence[str],
                 keys: Sequence[str] = ()) -> DataFrame:
    """Left-join flags by (keys, exact name); a name in no list gets 0 everywhere."""
    out = df.join(flags, [*keys, name_col], "left")
    return out.withColumns({f: F.coalesce(F.col(f), F.lit(0)) for f in flag_cols})
