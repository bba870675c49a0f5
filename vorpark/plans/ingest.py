"""Feed cleaners: page rows of the three page kinds into typed rows.

Each cleaner takes *page rows* — ``endpoint, run_date, page_no, row_idx,
columns, cells`` where ``columns`` are the header levels joined with '_' — as
produced either straight from the current pages or read back from the CSV
landing, so both paths give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vorpark.functions.keys import BASKETBALL_LISTS, FOOTBALL_POSITIONS, SEASON_STATS
from vorpark.functions.numbers import parse_decimal, parse_integer
from vorpark.functions.text import (
    ascii_fold,
    cell,
    name_before_paren,
    split_last_space,
    team_in_paren,
)

ROW_KEYS = ("endpoint", "run_date", "page_no", "row_idx")

# Basketball projection stat columns: (header name, output column).
BASKETBALL_STATS = (
    ("PTS", "pts"), ("REB", "reb"), ("AST", "ast"), ("BLK", "blk"), ("STL", "stl"),
    ("FG%", "fg_pct"), ("FT%", "ft_pct"), ("3PM", "three_pm"), ("GP", "gp"),
    ("MIN", "mins"), ("TO", "tov"),
)

# Season statistics columns: (header name, output column, kind).
SEASON_COLUMNS = (
    ("Rk", "rk", "text"), ("Player", "player", "text"), ("Pos", "pos", "text"),
    ("Age", "age", "text"), ("Tm", "tm", "text"), ("G", "g", "int"), ("GS", "gs", "int"),
    ("MP", "mp", "num"), ("FG", "fg", "num"), ("FGA", "fga", "num"), ("FG%", "fg_pct", "num"),
    ("3P", "three_p", "num"), ("3PA", "three_pa", "num"), ("3P%", "three_p_pct", "num"),
    ("2P", "two_p", "num"), ("2PA", "two_pa", "num"), ("2P%", "two_p_pct", "num"),
    ("eFG%", "efg_pct", "num"), ("FT", "ft", "num"), ("FTA", "fta", "num"),
    ("FT%", "ft_pct", "num"), ("ORB", "orb", "num"), ("DRB", "drb", "num"),
    ("TRB", "trb", "num"), ("AST", "ast", "num"), ("STL", "stl", "num"),
    ("BLK", "blk", "num"), ("TOV", "tov", "num"), ("PF", "pf", "num"), ("PTS", "pts", "num"),
)

# Football stat-line columns after header flattening (lower case).
FOOTBALL_STATS = (
    "misc_fl", "passing_att", "passing_cmp", "passing_yds", "passing_tds", "passing_ints",
    "rushing_att", "rushing_yds", "rushing_tds", "receiving_rec", "receiving_yds",
    "receiving_tds",
)
FOOTBALL_PLAYER_COLUMN = "unnamed: 0_level_0_player"
FOOTBALL_DROPPED = (FOOTBALL_PLAYER_COLUMN, "misc_fpts")

FILL_TEXT = "0.0"


def basketball_projections(page_rows: DataFrame) -> DataFrame:
    """Projection list rows with player and team split out of the player cell."""
    rows = page_rows.where(F.col("endpoint").isin(*BASKETBALL_LISTS))
    player_cell = cell("Player")
    return rows.select(
        *ROW_KEYS,
        name_before_paren(player_cell).alias("player"),
        team_in_paren(player_cell).alias("team"),
        *[parse_decimal(cell(h)).alias(out) for h, out in BASKETBALL_STATS],
    )


def is_repeated_header(rk_cell) -> F.Column:
    """A body row that repeats the header: its Rk cell is exactly 'Rk' (null is not)."""
    return rk_cell.eqNullSafe(F.lit("Rk"))


def fill_cells(cells) -> F.Column:
    """Every null cell replaced by the text '0.0'."""
    return F.transform(cells, lambda c: F.coalesce(c, F.lit(FILL_TEXT)))


def season_stats_rows(page_rows: DataFrame) -> DataFrame:
    """Season rows after the reference cleaning order, still as cells.

    Repeated headers dropped, null cells filled, then only the first row (by
    page_no, row_idx) of each exact Player text per run date kept — as one
    partial aggregate, so a hot name is combined map-side. Folding is left to
    the caller, after this choice.
    """
    rows = page_rows.where(F.col("endpoint") == SEASON_STATS)
    rows = rows.where(~is_repeated_header(cell("Rk")))
    rows = rows.withColumn("cells", fill_cells(F.col("cells")))
    rows = rows.withColumn("_player", cell("Player"))
    keep = [c for c in rows.columns if c not in ("run_date", "_player")]
    first = rows.groupBy("run_date", "_player").agg(
        F.min_by(F.struct(*keep), F.struct("page_no", "row_idx")).alias("r")
    )
    return first.select("run_date", "r.*")


def season_stats(page_rows: DataFrame) -> DataFrame:
    """Typed season statistics: cleaned, first row per player, names folded to ASCII."""
    rows = season_stats_rows(page_rows)
    cols = []
    for header, out, kind in SEASON_COLUMNS:
        raw = cell(header)
        if out == "player":
            raw = ascii_fold(raw)
        elif kind == "int":
            raw = parse_integer(raw)
        elif kind == "num":
            raw = parse_decimal(raw)
        cols.append(raw.alias(out))
    return rows.select("run_date", "page_no", "row_idx", *cols)


def football_columns(columns) -> F.Column:
    """Flattened football names: header levels joined with '_', lower-cased."""
    return F.transform(columns, lambda c: F.lower(c))


def football_stat_lines(page_rows: DataFrame) -> DataFrame:
    """Football stat lines with player name and team split at the last space."""
    rows = page_rows.where(F.col("endpoint").isin(*FOOTBALL_POSITIONS))
    rows = rows.withColumn("_names", football_columns(F.col("columns")))
    name, team = split_last_space(F.get(F.col("cells"), 0))
    return rows.select(
        *ROW_KEYS,
        name.alias("player_name"),
        team.alias("player_team_id"),
        *[parse_decimal(cell(c, columns="_names")).alias(c) for c in FOOTBALL_STATS],
    )
