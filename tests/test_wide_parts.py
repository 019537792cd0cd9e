"""Wide tables in parts: an exact round trip with gaps, whatever the labels."""

import datetime as dt
import random

import pytest

from hiercast.operators import wide

SCHEMA = "date date, level string, unit_sales double, predictions double"


@pytest.mark.parametrize("width", [100, 3])
def test_round_trip(spark, monkeypatch, width):
    monkeypatch.setattr(wide, "WIDTH", width)
    monkeypatch.setattr(wide, "_GROUPS", 4)
    rng = random.Random(2)
    levels = ["total", "class_1", "class_10", "Class_1", " class_1", "a.b`c", "", "0_x"] + [f"class_1-item_{i}" for i in range(30)]
    days = [dt.date(2017, 1, 1) + dt.timedelta(days=d) for d in (0, 1, 5, 40)]
    rows = {(day, level): (rng.choice([None, 0.0, rng.random()]), rng.random()) for day in days for level in levels if rng.random() < 0.6}
    rows |= {(days[0], level): (1.0, 2.0) for level in levels}
    df = spark.createDataFrame([(*k, *v) for k, v in rows.items()], SCHEMA)
    columns, values = wide.column_map(df).cache(), ["unit_sales", "predictions"]
    laid_out = wide.to_wide(df, columns, values)
    assert len(laid_out.columns) == 2 + 2 * width
    found = wide.to_long(laid_out, columns, values).collect()
    assert len(found) == len(days) * len(levels)
    assert {(r["date"], r["level"]): (r["unit_sales"], r["predictions"]) for r in found} == {
        (day, level): rows.get((day, level), (None, None)) for day in days for level in levels}


def test_repeated_key_and_empty_table(spark):
    day = dt.date(2017, 1, 1)
    df = spark.createDataFrame([(day, "a", 1.0, 1.0), (day, "a", 2.0, 1.0)], SCHEMA)
    with pytest.raises(Exception, match="several rows for a on 2017-01-01"):
        wide.to_wide(df, wide.column_map(df), ["unit_sales"]).collect()
    none = df.limit(0)
    assert wide.to_long(wide.to_wide(none, wide.column_map(none), ["unit_sales"]), wide.column_map(none), ["unit_sales"]).collect() == []
