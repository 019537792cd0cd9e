"""CSV files return the table that was written, whatever its texts hold."""

import datetime as dt

from hiercast.sources.schemas import HOLIDAY_EVENTS
from hiercast.sources.tables import ORDER_COL, load_csv, read_csv, write_csv

# Made-up texts that CSV readers and writers tend to change.
TEXTS = [None, "", " ", "  a b ", "\t", "a,b", '"', '""', 'say "hi", ok', "\\", "\\\\", "\\N", "\\n", "a\nb", "\r\n", "\\\n", "\\\\n", "x\\", "été 日本 \U0001f600",
         "#c", "null", "NaN", "'", "\x00", "\x85 ", "\\0", "end\\\\", "a\"\\\"b"]


def test_round_trip(spark, tmp_path):
    schema = "i long, t string, d double, day date, at timestamp_ntz, b boolean, u string"
    numbers = [0.1, 1 / 3, -0.0, 1e300, 5e-324, None, float("inf"), 2.0 ** 53 + 2]
    rows = [(2**62 + i, text, numbers[i % 8], dt.date(1900 + i, 1, 31), dt.datetime(2017, 3, 26, 2, 30, 1, i), i % 3 == 0 if i % 5 else None, TEXTS[-i])
            for i, text in enumerate(TEXTS)] + [(None,) * 7]
    df = spark.createDataFrame(rows, schema).repartition(3)
    back = read_csv(spark, write_csv(df, str(tmp_path / "csv")), df.schema)
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_stored_order_is_kept(spark, tmp_path):
    day = dt.date(2017, 1, 1)
    rows = [(day, f"type {i * 7919 % 1000}", None, None, f"line\n{i}", None) for i in range(1000)]
    path = write_csv(spark.createDataFrame(rows, HOLIDAY_EVENTS).coalesce(1), str(tmp_path / "csv"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        found = read_csv(spark, path, HOLIDAY_EVENTS, with_order=True)
        assert found.rdd.getNumPartitions() > 1
        assert [r["description"] for r in sorted(found.collect(), key=lambda r: r[ORDER_COL])] == [r[4] for r in rows]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_foreign_files_may_hold_line_breaks(spark, tmp_path):
    (tmp_path / "made_up.csv").write_text('day,text,n\n2017-01-02,"a ""b""\nc",1\n2017-01-03,d,2\n')
    found = load_csv(spark, str(tmp_path / "made_up.csv"), date_columns=["day"], columns=[0, 1])
    assert sorted(map(tuple, found.collect())) == [(dt.date(2017, 1, 2), 'a "b"\nc'), (dt.date(2017, 1, 3), "d")]
