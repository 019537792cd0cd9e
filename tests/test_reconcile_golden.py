"""Reconciliation against values derived from the dense matrix formulas.

The hierarchy has classes 1 and 10 (so a prefix match would wrongly put the
items of class_10 under class_1) and one missing cell that reconciles to a
non-zero value.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hiercast.functions.labels import tier_of_label
from hiercast.plans.reconciliation import _reconciled_all
from hiercast.operators import evaluate

D1, D2, D3 = dt.date(2017, 1, 1), dt.date(2017, 1, 2), dt.date(2017, 1, 3)
ROWS = [
    # date, level, actual, base, BU, OLS, WLSV
    (D1, "total", 100, 104, 100, 102.0, 100.304697),
    (D1, "class_1", 30, 33, 29, 33.0, 31.037445),
    (D1, "class_10", 70, 66, 71, 69.0, 69.267252),
    (D1, "class_1-item_1", 10, 11, 11, 13.0, 12.018723),
    (D1, "class_1-item_2", 20, 18, 18, 20.0, 19.018723),
    (D1, "class_10-item_3", 30, 33, 33, 32.0, 32.081435),
    (D1, "class_10-item_4", 40, 38, 38, 37.0, 37.185817),
    (D2, "total", 110, 106, 107, 107.571429, 108.715102),
    (D2, "class_1", 36, 34, 38, 34.285714, 36.063955),
    (D2, "class_10", 74, 77, 69, 73.285714, 72.651147),
    (D2, "class_1-item_1", 12, 13, 13, 11.142857, 12.031977),
    (D2, "class_1-item_2", 24, 25, 25, 23.142857, 24.031977),
    (D2, "class_10-item_3", 28, 26, 26, 28.142857, 27.935548),
    (D2, "class_10-item_4", 46, 43, 43, 45.142857, 44.715599),
    (D3, "total", 80, 86, 76, 83.142857, 80.837213),
    (D3, "class_1", 33, 31, 32, 33.238095, 32.120288),
    (D3, "class_10", 47, 50, 44, 49.904762, 48.716925),
    (D3, "class_1-item_1", 11, 9, 9, 9.619048, 9.060144),
    (D3, "class_1-item_2", 22, 23, 23, 23.619048, 23.060144),
    (D3, "class_10-item_3", 47, 44, 44, 46.952381, 46.500538),
    (D3, "class_10-item_4", None, None, 0, 2.952381, 2.216386),
]


@pytest.fixture(scope="module")
def reconciled(spark):
    observed = [(d, lv, float(a), float(b)) for d, lv, a, b, *_ in ROWS if a is not None]
    frame = (spark.createDataFrame(observed, "date date, level string, actual double, base double")
             .withColumn("tier", tier_of_label("level")))
    return {(r["date"], r["level"]): r for r in _reconciled_all(frame).collect()}


def test_grid_is_complete(reconciled):
    assert len(reconciled) == 21
    filled = reconciled[(D3, "class_10-item_4")]
    assert filled["observed"] is False and filled["base"] == 0.0


@pytest.mark.parametrize("row", ROWS, ids=lambda r: f"{r[0]}-{r[1]}")
def test_methods_match_dense_formulas(reconciled, row):
    d, lv, _, _, bu, ols, wls = row
    got = reconciled[(d, lv)]
    assert got["bu"] == pytest.approx(bu, abs=1e-6)
    assert got["ols"] == pytest.approx(ols, abs=1e-5)
    assert got["wlsv"] == pytest.approx(wls, abs=1e-5)


def test_rmse_table(spark, reconciled):
    observed = [(d, lv, float(a), float(b)) for d, lv, a, b, *_ in ROWS if a is not None]
    frame = (spark.createDataFrame(observed, "date date, level string, actual double, base double")
             .withColumn("tier", tier_of_label("level")))
    table = evaluate.method_rmse_table(_reconciled_all(frame), {
        "base": "base", "BU": "bu", "OLS": "ols", "WLSV": "wlsv"})
    got = {r["method"]: r for r in table.collect()}
    expected = {
        "base": (2.067058, 2.915476, 4.760952),
        "BU": (2.067058, 2.614065, 2.886751),
        "OLS": (1.616818, 1.912386, 2.567457),
        "WLSV": (1.479632, 1.092278, 0.902723),
    }
    for method, (item, cls, total) in expected.items():
        assert got[method]["item"] == pytest.approx(item, abs=1e-5)
        assert got[method]["class"] == pytest.approx(cls, abs=1e-5)
        assert got[method]["total"] == pytest.approx(total, abs=1e-5)
