"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vorpark.llm.frames import store


def _all_stars(links: DataFrame) -> bool:
    """Whether every id has one link up to a smaller id, or only links down from larger ones."""
    up = links.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    down = links.select(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    ends = up.union(down).groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up + down > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every end of a link ``(a, b)``; a component is its smallest id.

    Alternating large-star and small-star steps: each replaces links by links to the
    smallest neighbour, so that every component ends as a star around its smallest id after
    a logarithmic number of steps; links that are stars already take none. A node with very
    many links is only ever a join key and an aggregate, never a collected list.
    """
    links = store(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while not _all_stars(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        links = store(
            links.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(least.select("a", F.col("low").alias("b")))
            .where("a <> b").distinct()
        )
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())
