"""Approximate monitoring queries stay within their stated error bounds."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from tierflow.plans import layers, silver_reports


def test_approx_quantiles_rank_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    s = layers.silver(spark, folder).filter(F.col("c_acctbal").isNotNull())
    values = {}
    for r in s.select("c_mktsegment", "c_acctbal").collect():
        values.setdefault(r.c_mktsegment, []).append(r.c_acctbal)
    got = silver_reports.approx_acctbal_quantiles(spark, folder).collect()
    assert {r.c_mktsegment for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.c_mktsegment])
        n = len(vals)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9
