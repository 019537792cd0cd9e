"""Forecasts several days ahead: against the same model fitted by hand, and by their laws."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from hiercast.operators import horizon

START = dt.date(2017, 1, 1)
SCHEMA = "date date, level string, tier string, unit_sales double"


@pytest.fixture(scope="module")
def rows():
    """A made-up hierarchy with weekly rhythm, gaps, a constant item, short items and one that stopped early."""
    rng = random.Random(4)
    items = defaultdict(dict)
    for day in range(120):
        for item in ("class_3-item_1", "class_3-item_2", "class_30-item_1"):
            if rng.random() < 0.9:
                items[item][day] = 20 + 8 * (day % 7 > 4) + rng.gauss(0, 1)
        items["class_30-item_5"][day] = 7.3
    items["class_4-item_8"] = {100: 5.0, 101: 9.0, 118: 1.0}
    items["class_4-item_9"] = {day: day * 1.0 for day in range(12)}
    sums = defaultdict(lambda: defaultdict(float))
    for item, days in items.items():
        for day, value in days.items():
            sums[item.split("-")[0]][day] += value
            sums["total"][day] += value
    tier = lambda level: "item" if "item" in level else "total" if level == "total" else "class"
    return [(START + dt.timedelta(days=day), level, tier(level), value)
            for series in (items, sums) for level, days in series.items() for day, value in days.items()]


def by_hand(values, steps):
    """The model of one series: ridge regression on centred lags of its logarithms, fed back."""
    values = np.log1p(np.array(values))
    whole = [(values[i], *(values[i - lag] for lag in horizon.LAGS)) for i in range(7, len(values))]
    centre, factors = values.mean(), np.zeros(3)
    if whole:
        data = np.array(whole)
        centre = data[:, 0].mean()
        spread = np.cov(data.T, bias=True)
        if spread[1:, 1:].diagonal().max() > 1e-9:
            inner = spread[1:, 1:] + np.diag(spread[1:, 1:].diagonal() * 10 / len(data))
            factors = np.linalg.solve(inner, spread[1:, 0])
            factors /= max(1, abs(factors).sum())
    past = [0.0] * 7 + list(values - centre)
    for _ in range(steps):
        past.append(sum(f * past[-lag] for f, lag in zip(factors, horizon.LAGS)))
    return [np.expm1(centre + change) for change in past[-steps:]]


@pytest.mark.parametrize("day", [50, 101, 120])
def test_equals_the_model_fitted_by_hand(spark, rows, day):
    """Other origins in the same run change nothing, nor do rows on or after the origin."""
    origin = START + dt.timedelta(days=day)
    origins = [START + dt.timedelta(days=d) for d in (30, day, 125)]
    found = defaultdict(list)
    for r in sorted(horizon.forecasts_ahead(spark.createDataFrame(rows, SCHEMA), origins).where(f"origin = '{origin}'").collect(), key=lambda r: r["step"]):
        assert r["date"] == origin + dt.timedelta(days=r["step"] - 1)
        found[r["level"]].append(r["base"])
    history = defaultdict(list)
    for date, level, _, value in sorted(rows):
        if date < origin:
            history[level].append(value)
    assert set(found) == set(history)
    for level, values in history.items():
        assert found[level] == pytest.approx(by_hand(values, 14), abs=1e-6), level


def test_results_are_coherent_and_constant_series_stay(spark, rows):
    found = horizon.coherent_forecasts_ahead(spark.createDataFrame(rows, SCHEMA), [START + dt.timedelta(days=120)]).collect()
    assert len(found) == 14 * len({r[1] for r in rows})
    for step in range(1, 15):
        x = {r["level"]: r["predicted_reconcil"] for r in found if r["step"] == step}
        classes = [level for level in x if level != "total" and "item" not in level]
        assert x["total"] == pytest.approx(sum(x[c] for c in classes))
        for c in classes:
            assert x[c] == pytest.approx(sum(v for level, v in x.items() if level.startswith(c + "-")))
    assert [r["base"] for r in found if r["level"] == "class_30-item_5"] == pytest.approx([7.3] * 14, abs=1e-9)


def test_accuracy_is_that_of_the_forecasts(spark, rows):
    df, origins = spark.createDataFrame(rows, SCHEMA), [START + dt.timedelta(days=d) for d in (60, 100)]
    forecasts = {(r["level"], r["date"]): r for r in horizon.coherent_forecasts_ahead(df, origins).collect()}
    errors = defaultdict(list)
    for date, level, tier, value in rows:
        if (r := forecasts.get((level, date))) is not None:
            errors[tier, r["step"]].append([value - r["last"], value - r["base"], value - r["predicted_reconcil"]])
    got = {(r["tier"], r["step"]): r for r in horizon.accuracy_ahead(df, origins).collect()}
    assert set(got) == set(errors)
    for key, found in errors.items():
        assert got[key]["rows"] == len(found)
        assert [got[key][name] for name in ("naive_rmse", "base_rmse", "ols_rmse")] == pytest.approx(list(np.sqrt(np.mean(np.square(found), 0))))
    assert sum(r["base_rmse"] for r in got.values()) < sum(r["naive_rmse"] for r in got.values())
