"""Mixing sources to target weights by budgets that flow down a domain-language-source tree."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vorpark.llm.frames import store

LEVELS = ("domain", "lang", "source")
RUN_ROWS = 10_000


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Give each node's budget to its children by weight, none above its own capacity.

    What a full child can't take goes to its siblings by their weights. In the order of
    capacity per weight the full children come first. The level at which the others stand
    rises while the children before are full and falls behind them, so it is the largest of
    the running ones. Only a subtree that is full as a whole leaves anything over, and its
    capacity has told the level above already.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), *LEVELS[: len(parent) + 1])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*parent)
    full = F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    weights = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        nodes.withColumn("level", (F.col("above") - full) / weights)
        .withColumn("level", F.max("level").over(whole))
        .withColumn("budget", F.least("capacity", F.col("level") * F.col("weight")))
        .drop("level", "above")
    )


def leaf_budgets(leaves: DataFrame, weights: dict[tuple[str, ...], float], total: float, epochs: int) -> DataFrame:
    """Token budget of each leaf from ``domain, lang, source, tokens``.

    ``weights`` has relative weights by path, such as ``("web",)`` or ``("web", "en")``; a
    node without one weighs 1 among its siblings, and one of weight 0 is left out with all below
    it. A leaf can give its tokens ``epochs`` times, so the result adds up to ``total`` or to
    all there is.
    """
    spark = leaves.sparkSession
    for path in (path for path, weight in weights.items() if weight == 0):
        leaves = leaves.where(~reduce(and_, [F.col(c) == value for c, value in zip(LEVELS, path, strict=False)]))
    budgets = None
    for depth in range(1, len(LEVELS) + 1):
        path, parent = list(LEVELS[:depth]), list(LEVELS[: depth - 1])
        named = [(*p, float(w)) for p, w in weights.items() if len(p) == depth]
        named = spark.createDataFrame(named, ", ".join(f"{c} string" for c in path) + ", weight double")
        nodes = leaves.groupBy(*path).agg((F.sum("tokens") * float(epochs)).alias("capacity"))
        nodes = nodes.where("capacity > 0").join(named, path, "left").na.fill(1.0, ["weight"])
        if budgets is None:
            nodes = nodes.withColumn("above", F.least(F.lit(float(total)), F.sum("capacity").over(Window.partitionBy())))
        else:
            nodes = nodes.join(budgets.select(*parent, F.col("budget").alias("above")), parent)
        budgets = _share_out(nodes, parent)
    return budgets.select(*LEVELS, F.round("budget").cast("long").alias("budget"))


def mix_sources(
    docs: DataFrame,
    domain: Column,
    weights: dict[tuple[str, ...], float],
    share: float = 1.0,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """The documents of the mixture: ``doc_id, epoch, domain, lang, source, tokens, budget``.

    The mixture has ``share`` of all tokens (words here). Each leaf is read in a seeded order
    that differs by epoch, and gives the prefix that fills its budget: the last document may
    exceed it. A document comes once per epoch in which it was taken. Null domains,
    languages and sources form leaves named ``""``; texts without words are never taken.

    The prefix of a leaf is found over runs of about ``RUN_ROWS`` documents: first the sums of
    the runs, then places within each, so no task sorts a whole leaf.
    """
    def blank(column: Column) -> Column:
        return F.coalesce(column.cast("string"), F.lit(""))

    rows = store(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            blank(domain).alias("domain"),
            blank(F.col("lang")).alias("lang"),
            blank(F.col("source")).alias("source"),
            word_count(F.col("text").cast("string")).alias("tokens"),
        ).where("tokens > 0")
    )
    leaves = rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
    total = share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    budgets = store(leaves.join(leaf_budgets(leaves, weights, total, epochs), list(LEVELS)).withColumnRenamed("tokens", "supply"))

    place = F.xxhash64(F.lit(seed), "epoch", "doc_id")
    run = F.pmod(F.shiftright(place, 20), F.ceil(F.col("rows") / RUN_ROWS))
    dealt = (
        rows.join(budgets, list(LEVELS))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil(F.col("budget") / F.col("supply")).cast("int") - 1)))
        .where("budget > 0").withColumn("place", place).withColumn("run", run)
    )
    path = [*LEVELS, "epoch"]
    earlier = Window.partitionBy(*path).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = dealt.groupBy(*path, "run").agg(F.sum("tokens").alias("sum"))
    runs = runs.select(*path, "run", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(*path, "run").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("epoch") * F.col("supply") + F.col("before") + F.coalesce(F.sum("tokens").over(within), F.lit(0))
    return (
        dealt.join(runs, [*path, "run"]).withColumn("start", start).where("start < budget")
        .select("doc_id", "epoch", *LEVELS, "tokens", "budget")
    )
