"""Jobs over the rankings feed, league documents and customers against plain SQL."""

from __future__ import annotations

import pytest
from vorpark.plans import customer


def test_customer_slice_benchmarks(spark, data_dir):
    out = customer.customer_value_over_replacement(spark, str(data_dir / "sf0.001"))
    got = {r["c_mktsegment"]: (r["pos_benchmark"], r["flex_benchmark"])
           for r in out.select("c_mktsegment", "pos_benchmark", "flex_benchmark").distinct().collect()}
    assert got == {"AUTOMOBILE": (5391.67, 3828.03), "BUILDING": (5127.35, 3828.03),
                   "FURNITURE": (7234.68, 3828.03), "HOUSEHOLD": (5933.11, 3828.03),
                   "MACHINERY": (6278.27, 3828.03)}
    assert out.count() == 150


def test_short_flex_pool_empties_the_result(spark):
    rows = [(i, "BUILDING", float(i)) for i in range(50)] + [(99, "AUTOMOBILE", 1.0)]
    df = spark.createDataFrame(rows, "c_custkey bigint, c_mktsegment string, c_acctbal double")
    assert customer.value_over_replacement(df).count() == 0
    more = spark.createDataFrame(rows + [(100, "HOUSEHOLD", 100.0)], df.schema)
    assert customer.value_over_replacement(more).count() == 52
