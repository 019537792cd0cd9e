"""The trend-plus-seasonality forecaster recovers held-out hours of a seasonal series."""

import datetime as dt

import numpy as np
import pandas as pd

from hiercast.operators.timeseries import forecast_additive


def _series(node, hours, level, slope, amp, seed):
    # Made-up hourly takings: linear trend, a daily cycle and small noise.
    rng = np.random.default_rng(seed)
    start = dt.datetime(2021, 3, 1)
    h = np.arange(hours, dtype=float)
    y = level + slope * h + amp * np.sin(2 * np.pi * h / 24.0) + rng.normal(scale=0.1, size=hours)
    return [(node, start + dt.timedelta(hours=int(i)), float(v)) for i, v in zip(h, y)]


def test_held_out_hours(spark):
    horizon, seen = 10, 24 * 21
    rows = _series("a", seen + horizon, 50.0, 0.02, 8.0, 1) + _series("b", seen + horizon, 5.0, 0.0, 2.0, 2)
    pdf = pd.DataFrame(rows, columns=["node", "hour", "amount"])
    cutoff = pdf["hour"].min() + pd.Timedelta(hours=seen)
    train = spark.createDataFrame(pdf[pdf["hour"] < cutoff], "node string, hour timestamp_ntz, amount double")
    got = forecast_additive(train, horizon=horizon).toPandas()
    held = pdf[pdf["hour"] >= cutoff].rename(columns={"hour": "ts"})
    merged = got.merge(held, on=["node", "ts"], how="inner")
    assert len(got) == 2 * horizon and len(merged) == 2 * horizon
    assert sorted(got["step"].unique()) == list(range(1, horizon + 1))
    for node, part in merged.groupby("node"):
        err = np.sqrt(np.mean((part["predictions"] - part["amount"]) ** 2))
        assert err < 0.5, (node, err)


def test_a_trend_that_bends(spark):
    # Made-up takings that rise until two thirds of the time and fall from there.
    seen, horizon = 24 * 42, 10
    value = lambda h: 100 + 0.1 * min(h, 672) - 0.2 * max(h - 672, 0) + 5 * np.sin(2 * np.pi * h / 24)
    start = dt.datetime(2021, 3, 1)
    hours = spark.createDataFrame([("a", start + dt.timedelta(hours=h), float(value(h))) for h in range(seen)],
                                  "node string, hour timestamp_ntz, amount double")
    worst = {bends: max(abs(r.predictions - value(seen - 1 + r.step)) for r in forecast_additive(hours, horizon, bends).collect())
             for bends in (0, 12)}
    assert worst[12] < 2 < 20 < worst[0]


def test_no_hours(spark):
    assert forecast_additive(spark.createDataFrame([], "node string, hour timestamp_ntz, amount double")).count() == 0
