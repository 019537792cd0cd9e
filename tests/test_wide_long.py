"""Long → wide → long is an exact round trip, including gaps and look-alike labels."""

import datetime as dt

from hiercast.operators.forecasts import long_from_wide, wide_by_key

D1, D2 = dt.date(2017, 1, 1), dt.date(2017, 1, 2)
ROWS = [
    (D1, "total", 10.0),
    (D1, "class_1", 4.0),
    (D1, "class_10", 6.0),
    (D1, "class_1-item_1", 4.0),
    (D2, "total", 0.0),
    (D2, "class_10", -1.5),
    # class_1 and its item have no row on D2: the wide cells stay empty
]


def test_round_trip(spark):
    long = spark.createDataFrame(ROWS, "date date, level string, base double")
    wide = wide_by_key(long, "base")
    assert wide.count() == 2
    assert sorted(c for c in wide.columns if c != "date") == sorted({r[1] for r in ROWS})
    back = long_from_wide(wide, value="base")
    assert sorted(tuple(r) for r in back.collect()) == sorted(ROWS)
