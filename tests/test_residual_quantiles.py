"""Approximate residual quantiles are residuals whose rank is within 1% of n of the exact rank."""

import math
import os

import numpy as np
from pyspark.sql import functions as F

from hiercast.functions.labels import tier_of_label
from hiercast.plans.common import frame
from hiercast.plans.inputs import Inputs
from hiercast.plans.reconciliation import residual_quantiles_by_tier_job


def test_rank_bounds(spark, data_root):
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        if not os.path.isdir(folder):
            continue
        f = frame(Inputs(spark, folder))
        res = (f.select(tier_of_label("level").alias("tier"), (F.col("actual") - F.col("base")).alias("r"))
               .toPandas())
        got = {r["tier"]: r for r in residual_quantiles_by_tier_job(spark, folder).collect()}
        assert set(got) == set(res["tier"])
        for tier, rows in res.groupby("tier"):
            values = np.sort(rows["r"].to_numpy())
            n = len(values)
            assert got[tier]["n"] == n
            for p, col in ((0.05, "q05"), (0.5, "q50"), (0.95, "q95")):
                q = got[tier][col]
                target = math.ceil(p * n)
                # ranks (1-based) that hold the value q
                lo = int(np.searchsorted(values, q, side="left")) + 1
                hi = int(np.searchsorted(values, q, side="right"))
                assert hi >= lo, (tier, col, q)
                assert lo - 0.01 * n <= target <= hi + 0.01 * n, (tier, col, q, lo, hi, target)
