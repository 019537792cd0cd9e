"""Prediction intervals and monthly errors of reconciled forecasts."""

import math
import os

import pytest

from hiercast.operators.evaluate import prediction_intervals
from hiercast.plans.reconciliation import compare_methods_job, reconciled_rmse_by_month_job


def test_interval_bounds_and_coverage(spark):
    rows = spark.createDataFrame(
        [(1, "a", "item", True, 10.0, 10.0, 4.0), (2, "a", "item", True, 13.0, 10.0, 4.0),
         (3, "a", "item", False, 0.0, 10.0, 4.0), (1, "b", "class", True, 5.0, 5.0, 0.0)],
        "date int, level string, tier string, observed boolean, actual double, predicted_reconcil double, variance double")
    got = {(r["level"], r["date"]): r for r in prediction_intervals(rows).collect()}
    assert got["a", 3]["lower_80"] == pytest.approx(10 - 2 * 1.2815515655)
    assert got["a", 3]["upper_95"] == pytest.approx(10 + 2 * 1.9599639845)
    assert (got["a", 3]["coverage_80"], got["a", 3]["coverage_95"]) == (0.5, 1.0)
    assert got["b", 1]["lower_95"] == got["b", 1]["upper_95"] == 5.0 and got["b", 1]["coverage_80"] == 1.0


def test_months_add_up_to_the_whole_period(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    whole = {r["method"].removesuffix("_rmse").lower(): r for r in compare_methods_job(spark, folder).collect()}
    months = reconciled_rmse_by_month_job(spark, folder).collect()
    for name, method in (("normal", "base"), ("bu", "bu"), ("ols", "ols"), ("wlsv", "wlsv")):
        for tier in ("item", "class", "total"):
            own = [r for r in months if r["method"] == method and r["tier"] == tier]
            pooled = math.sqrt(sum(r["rows"] * r["rmse"] ** 2 for r in own) / sum(r["rows"] for r in own))
            assert pooled == pytest.approx(whole[name][tier])
