"""Landing object keys and sport of each feed endpoint."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed endpoints: eight basketball projection lists, basketball season
# statistics, and the four football positions.
BASKETBALL_LISTS = ("overall", "pg", "sg", "sf", "pf", "c", "g", "f")
POSITION_LISTS = ("pg", "sg", "sf", "pf", "c", "g", "f")
SEASON_STATS = "season_stats"
FOOTBALL_POSITIONS = ("qb", "rb", "wr", "te")
BASKETBALL_ENDPOINTS = BASKETBALL_LISTS + (SEASON_STATS,)
ALL_ENDPOINTS = BASKETBALL_ENDPOINTS + FOOTBALL_POSITIONS


def sport_of(endpoint) -> Column:
    """'football' for the four football positions, 'basketball' otherwise."""
    e = F.col(endpoint) if isinstance(endpoint, str) else endpoint
    return F.when(e.isin(*FOOTBALL_POSITIONS), F.lit("football")).otherwise(F.lit("basketball"))


def landing_object_key(endpoint, run_date) -> Column:
    """``{sport}/ros/{endpoint}/{endpoint}_{MM-dd-yyyy}.csv``."""
    e = F.col(endpoint) if isinstance(endpoint, str) else endpoint
    d = F.col(run_date) if isinstance(run_date, str) else run_date
    return F.concat(
        sport_of(e), F.lit("/ros/"), e, F.lit("/"), e, F.lit("_"),
        F.date_format(d, "MM-dd-yyyy"), F.lit(".csv"),
    )


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / F.lit(86400)).cast("int"))
