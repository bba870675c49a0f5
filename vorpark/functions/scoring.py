"""Linear fantasy scores and value over a benchmark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Basketball fantasy score: (projection column, weight), added left to right.
BASKETBALL_SCORE_TERMS = (
    ("proj_pts", 1), ("proj_3pm", 1), ("proj_reb", 1), ("proj_ast", 2), ("proj_stl", 4),
    ("proj_blk", 4), ("proj_tov", -2), ("proj_fgm", 2), ("proj_fga", -1), ("proj_ftm", 1),
    ("proj_fta", -1),
)

# The same score from the season's per-game statistics.
SEASON_SCORE_TERMS = (
    ("pts", 1), ("three_p", 1), ("trb", 1), ("ast", 2), ("stl", 4), ("blk", 4), ("tov", -2), ("fg", 2), ("fga", -1),
    ("ft", 1), ("fta", -1),
)


def weighted_score(terms: Sequence[tuple[str, float]]) -> Column:
    """Left-to-right sum of weighted columns; null if any term is null.

    The order of ``terms`` is kept exactly, since double sums depend on it and
    ties between scores decide ranks.
    """
    out = None
    for name, weight in terms:
        mag = abs(weight)
        term = F.col(name) if mag == 1 else F.lit(mag) * F.col(name)
        if out is None:
            out = term if weight > 0 else -term
        elif weight > 0:
            out = out + term
        else:
            out = out - term
    return out


def value_over(score, benchmark) -> Column:
    """Score minus benchmark; negative below the bar, null without a benchmark."""
    s = F.col(score) if isinstance(score, str) else score
    b = F.col(benchmark) if isinstance(benchmark, str) else benchmark
    return s - b
