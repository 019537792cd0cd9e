"""Hours across a clock change, feeds stored as folders of files, and repeated keys."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hiercast.operators.forecasts import wide_by_key
from hiercast.operators.hierarchy import tree_validation
from hiercast.operators.timeseries import hourly_sums
from hiercast.plans import streams
from hiercast.plans.common import actuals
from hiercast.plans.inputs import Inputs


def test_hours_stay_across_a_clock_change(spark):
    rows = [(i, "a", dt.datetime(2017, 3, 26, hour, 10), 1.0) for i, hour in enumerate((1, 2, 3))]
    readings = spark.createDataFrame(rows, "reading_id long, node string, ts timestamp_ntz, amount double")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Amsterdam")
    try:
        sums = hourly_sums(readings)
        assert dict(sums.dtypes)["hour"] == "timestamp_ntz"
        assert sorted(r.hour.hour for r in sums.collect()) == [1, 2, 3]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name,job", [
    ("daily_sales", streams.sales_stream_ingest_job), ("daily_sales", streams.sales_stream_daily_totals_job),
    ("till_readings", streams.readings_stream_hourly_job)])
def test_streams_read_folders_of_files(spark, data_root, tmp_path, monkeypatch, name, job):
    monkeypatch.setattr(streams, "FILES_PER_BATCH", 2)
    source = os.path.join(data_root, "sf0.001")
    table = spark.read.parquet(f"{source}/{name}.parquet")
    key = F.col(table.columns[0])
    table = table.where(key < table.agg(F.min(key)).first()[0] + 3000)
    table.repartition(4).write.parquet(str(tmp_path / "parts" / f"{name}.parquet"))
    table.coalesce(1).write.parquet(str(tmp_path / "whole" / f"{name}.parquet"))
    parts, whole = (job(spark, str(tmp_path / kind)) for kind in ("parts", "whole"))
    if name == "daily_sales":
        assert parts.count() == whole.count() > 0
    else:
        assert parts.count() > 0


def test_date_filter_reaches_every_sales_scan(spark, data_root):
    plan = actuals(Inputs(spark, os.path.join(data_root, "sf0.001")), F.col("date") >= F.lit("2017-01-01").cast("date"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "FileScan" in line and "unit_sales" in line]
    assert scans and all("GreaterThanOrEqual(date" in line for line in scans)


def test_repeated_key_is_an_error(spark):
    rows = spark.createDataFrame([("d", "a", 1.0), ("d", "a", 2.0)], "date string, level string, v double")
    with pytest.raises(Exception, match="several values"):
        wide_by_key(rows, "v").collect()


def test_repeated_edges_are_listed_once_by_node(spark):
    edges = [("t", None), ("s", None), ("a", "t"), ("a", "t"), ("a", "s"), ("a", "s")]
    found = tree_validation(spark.createDataFrame(edges, "node string, parent string")).where("problem = 'repeated_edge'")
    assert found.count() == 1
