"""Tier models: when training stops, and what they learn from."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hiercast.operators import learn
from hiercast.operators.features import calendar_features, lag_features, time_split


def test_training_stops_after_rounds_without_gain():
    falling = [100 - i for i in range(50)]
    assert learn.rounds_until_stop(falling, 10) is None
    assert learn.rounds_until_stop(falling + [60] * 9, 10) is None
    assert learn.rounds_until_stop(falling + [60] * 10, 10) == 50
    assert learn.rounds_until_stop([5, 3, 3, 3, 3, 1], 3) == 2  # the later gain comes too late
    assert learn.rounds_until_stop([], 3) is None


@pytest.fixture(scope="module")
def panel(spark):
    """Made-up sales that depend on the weekday, in one class of two items; a third item has test rows only."""
    rng, rows = random.Random(6), []
    for day in range(0, 1500, 4):
        date = dt.date(2013, 3, 1) + dt.timedelta(days=day)
        values = {"class_1-item_1": 10.0 + 30 * (date.isoweekday() > 5), "class_1-item_2": 25.0 - 2 * date.isoweekday()}
        if date.year == 2017:
            values["class_1-item_3"] = 12.0
        values = {level: value + rng.gauss(0, 0.5) for level, value in values.items()}
        values["class_1"] = values["total"] = sum(values.values())
        for level, value in values.items():
            tier = "item" if "item" in level else "total" if level == "total" else "class"
            rows.append((date, level, tier, 1 if tier == "item" else None, value, 0.5, 0.0, None, rng.choice([None, "Holiday", "Event"]), None, None, None))
    schema = ("date date, level string, tier string, class int, unit_sales double, onpromotion double, perishable double, "
              "dcoilwtico double, type string, locale string, locale_name string, transferred boolean")
    frame = lag_features(time_split(spark.createDataFrame(rows, schema)))
    calendar = calendar_features(frame.select("date").distinct())
    return frame.join(calendar.withColumn("is_weekend", F.col("is_weekend").cast("int")), "date").cache()
