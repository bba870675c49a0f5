"""Value over replacement on a generic table: the smallest end-to-end valuation.

Customers stand in for players: market segment is the position and account
balance the score. Each segment's bar is its 11th distinct balance; the flex
bar is the 51st over BUILDING, FURNITURE and HOUSEHOLD together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vorpark.functions.scoring import value_over
from vorpark.operators import ranking
from vorpark.session import materialize, read_table

SEGMENT_PLACE = 11
FLEX_PLACE = 51
FLEX_SEGMENTS = ("BUILDING", "FURNITURE", "HOUSEHOLD")
FLEX_POOL = "\u0000flex"  # a label no segment text can equal


def value_over_replacement(customers: DataFrame) -> DataFrame:
    """Per customer: segment and flex benchmarks and the balance's value over each."""
    base = customers.select("c_custkey", "c_mktsegment", "c_acctbal")
    seg = base.select(F.col("c_mktsegment").alias("pool"), "c_acctbal").where(F.col("pool").isNotNull())
    flex = base.where(F.col("c_mktsegment").isin(*FLEX_SEGMENTS)).select(
        F.lit(FLEX_POOL).alias("pool"), "c_acctbal")
    pooled = seg.unionByName(flex)
    seg_places = ranking.distinct_places(pooled, ["pool"], "c_acctbal", max_place=FLEX_PLACE)
    wanted = F.when(F.col("pool") == FLEX_POOL, F.lit(FLEX_PLACE)).otherwise(F.lit(SEGMENT_PLACE))
    levels = seg_places.where(F.col("place") == wanted).select("pool", F.col("c_acctbal").alias("bench"))
    levels = materialize(levels)  # a row for each segment: its known size decides how it is joined
    # The flex bar is one value: a scalar subquery, evaluated once, instead of a
    # join. Without a 51st flex balance there is no flex bar and no valuations.
    flex_bar = levels.where(F.col("pool") == FLEX_POOL).select("bench").scalar()
    seg_levels = levels.where(F.col("pool") != FLEX_POOL).select(
        F.col("pool").alias("c_mktsegment"), F.col("bench").alias("pos_benchmark"))
    out = base.withColumn("flex_benchmark", flex_bar).where(F.col("flex_benchmark").isNotNull())
    out = out.join(seg_levels, "c_mktsegment", "left")
    return out.select(
        "c_custkey", "c_mktsegment", "c_acctbal", "pos_benchmark", "flex_benchmark",
        value_over("c_acctbal", "pos_benchmark").alias("value_over_pos"),
        value_over("c_acctbal", "flex_benchmark").alias("value_over_flex"),
    )


def customer_value_over_replacement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_over_replacement(read_table(spark, tables_dir, "customer"))


# Reference SQL (DuckDB) for the same result over the customer table.
CUSTOMER_VALUE_OVER_REPLACEMENT_SQL = f"""
WITH pooled AS (
  SELECT c_mktsegment AS pool, c_acctbal FROM customer WHERE c_mktsegment IS NOT NULL
  UNION ALL
  SELECT '__flex__' AS pool, c_acctbal FROM customer
  WHERE c_mktsegment IN ({", ".join(f"'{s}'" for s in FLEX_SEGMENTS)})),
ranked AS (
  SELECT pool, v, dense_rank() OVER (PARTITION BY pool ORDER BY v DESC NULLS FIRST) AS place
  FROM (SELECT DISTINCT pool, c_acctbal AS v FROM pooled)),
seg AS (SELECT pool, v FROM ranked WHERE pool <> '__flex__' AND place = {SEGMENT_PLACE}),
flex AS (SELECT v FROM ranked WHERE pool = '__flex__' AND place = {FLEX_PLACE})
SELECT c.c_custkey, c.c_mktsegment, c.c_acctbal, s.v AS pos_benchmark, f.v AS flex_benchmark,
  c.c_acctbal - s.v AS value_over_pos, c.c_acctbal - f.v AS value_over_flex
FROM customer c JOIN flex f ON TRUE LEFT JOIN seg s ON s.pool = c.c_mktsegment"""
