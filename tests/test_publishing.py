"""Forecasts published before the day, against a dense solve of each date."""

import datetime as dt
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hiercast.plans.publishing import coherent_submissions
from hiercast.sources.schemas import TEAM_FORECASTS

DAY = dt.date(2017, 3, 1)


def expected(rows):
    """{(date, level): (base, x)} by least squares over the leaves of each date."""
    latest = {}
    for number, _, level, date, value, _, at in rows:
        if value is not None and at < dt.datetime.combine(date, dt.time()) and re.fullmatch(r"total|class_\d+(-item_\d+)?", level):
            latest[date, level] = max(latest.get((date, level), (dt.datetime.min, 0, 0.0)), (at, number, value))
    out = {}
    for date in {d for d, _ in latest}:
        base = {level: value[2] for (d, level), value in latest.items() if d == date}
        parent = lambda n: None if n == "total" else n.split("-item_")[0] if "-item_" in n else "total"
        nodes = set(base)
        for node in base:
            while (node := parent(node)) is not None:
                nodes.add(node)
        nodes = sorted(nodes)
        leaves = [n for n in nodes if n not in {parent(m) for m in nodes}]
        s = np.zeros((len(nodes), len(leaves)))
        for j, leaf in enumerate(leaves):
            node = leaf
            while node is not None:
                s[nodes.index(node), j] = 1
                node = parent(node)
        own = [i for i, n in enumerate(nodes) if n in base]
        x = s @ np.linalg.lstsq(s[own], np.array([base[nodes[i]] for i in own]), rcond=None)[0]
        out |= {(date, n): (base.get(n), v) for n, v in zip(nodes, x)}
    return out


@pytest.fixture(scope="module")
def submissions():
    """Made-up submissions with look-alike labels, gaps, copies, nulls, late ones and foreign labels."""
    rng = random.Random(1)
    levels = ["total", "class_30", "class_3008", "class_7"] + [f"class_{c}-item_{i}" for c in (30, 3008) for i in (1, 2, 12)] + ["class_5-item_9"]
    rows = []
    for _ in range(400):
        date = DAY + dt.timedelta(days=rng.randrange(12))
        at = dt.datetime.combine(date, dt.time()) + dt.timedelta(hours=rng.choice([-50, -49, -3, -1, 0, 5]))
        value = None if rng.random() < 0.05 else rng.uniform(0, 100)
        rows.append((len(rows), "t", rng.choice(levels + ["Total", "class_x", "class_3-item_", "class_7\n"]), date, value, "m", at))
    return rows + rows[:20]


def test_equals_a_dense_solve_of_each_date(spark, submissions):
    found = coherent_submissions(spark.createDataFrame(submissions, TEAM_FORECASTS).repartition(4)).collect()
    want = expected(submissions)
    assert {(r["date"], r["level"]) for r in found} == set(want) and len(found) == len(want)
    for r in found:
        base, x = want[r["date"], r["level"]]
        assert (r["base"], r["submitted"]) == (base, base is not None)
        assert r["predicted_reconcil"] == pytest.approx(x, abs=1e-6)
        assert r["tier"] == ("item" if "item" in r["level"] else "class" if "class" in r["level"] else "total")


def test_coherent_dates_stay_and_late_rows_change_nothing(spark):
    early, late = dt.datetime(2017, 2, 1), dt.datetime(2017, 3, 1)
    values = {"total": 10.0, "class_1": 4.0, "class_2": 6.0, "class_1-item_1": 1.0, "class_1-item_2": 3.0}
    rows = [(i, "t", level, DAY, v, "m", early) for i, (level, v) in enumerate(values.items())]
    rows += [(100 + i, "t", level, DAY, 99.0, "m", late) for i, level in enumerate(values)]
    found = coherent_submissions(spark.createDataFrame(rows, TEAM_FORECASTS)).collect()
    assert {r["level"]: r["predicted_reconcil"] for r in found} == pytest.approx(values)


def test_no_submissions(spark):
    assert coherent_submissions(spark.createDataFrame([], TEAM_FORECASTS)).collect() == []
