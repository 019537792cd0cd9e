"""Hourly till takings from the readings feed, closing each hour 24 hours after it ends.

A reading is too late, and goes to a side table, when it is received more
than ``grace`` after the end of its hour. An hour is *closed* once a later-received
reading shows the clock past its deadline. Each batch lands its new readings
exactly once, writes its late readings and its partial hourly sums, and emits the
hours that closed during that batch. Where readings are out of order, one received in
time may still follow; its hour is then emitted again, with all its readings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiercast.operators.timeseries import hour_of
from hiercast.sources.schemas import TILL_READINGS
from hiercast.streaming.landing import new_records, read_landed, stream_source, write_batch

GRACE_HOURS = 24


def _with_hour(df: DataFrame, grace_hours: int) -> DataFrame:
    hour = hour_of("ts")
    return (df.withColumn("hour", hour)
            .withColumn("deadline", hour + F.expr(f"INTERVAL {grace_hours + 1} HOURS"))
            .withColumn("day", F.to_date("ts")))


def run_readings_stream(spark: SparkSession, source: str, root: str, *,
                        grace_hours: int = GRACE_HOURS,
                        max_files_per_trigger: int | None = None,
                        file_glob: str | None = None) -> dict[str, str]:
    """Run the readings stream until the available input is consumed."""
    names = ("readings", "late", "partials", "clock", "closed", "checkpoint")
    paths = {n: os.path.join(root, n) for n in names}
    schema = T.StructType(TILL_READINGS.fields + [T.StructField("day", T.DateType())])

    def process(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        fresh = new_records(batch.withColumn("day", F.to_date("ts")), batch_id,
                            paths["readings"], schema, "reading_id", "day")
        fresh = _with_hour(fresh, grace_hours).cache()
        write_batch(fresh.drop("hour", "deadline"), paths["readings"], batch_id, partition_col="day")
        too_late = F.col("received_at") > F.col("deadline")
        write_batch(fresh.filter(too_late).drop("hour", "deadline", "day"), paths["late"], batch_id)
        kept = fresh.filter(~too_late)
        write_batch(kept.groupBy("node", "hour").agg(
            F.count("*").alias("readings"),
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount")), paths["partials"], batch_id)
        write_batch(fresh.agg(F.max("received_at").alias("clock")), paths["clock"], batch_id)
        clocks = spark_.read.parquet(paths["clock"])
        now = clocks.filter(F.col("batch") <= batch_id).select(F.max("clock")).scalar()
        before = clocks.filter(F.col("batch") < batch_id).select(F.max("clock")).scalar()
        partials = spark_.read.parquet(paths["partials"]).filter(F.col("batch") <= batch_id)
        deadline = F.col("hour") + F.expr(f"INTERVAL {grace_hours + 1} HOURS")
        hours = partials.filter(deadline < now).groupBy("node", "hour").agg(
            F.sum("readings").alias("readings"), F.sum("amount").alias("amount"), F.max("batch").alias("changed"))
        closing = hours.filter(before.isNull() | (deadline >= before) | (F.col("changed") == batch_id))
        write_batch(closing.drop("changed"), paths["closed"], batch_id)
        fresh.unpersist()

    stream = stream_source(spark, source, TILL_READINGS, max_files_per_trigger, file_glob)
    (stream.writeStream.foreachBatch(process)
     .option("checkpointLocation", paths["checkpoint"])
     .trigger(availableNow=True).start().awaitTermination())
    return paths


def hourly_result(spark: SparkSession, root: str) -> DataFrame:
    """All hours with kept readings: closed hours plus those still open at the end of input."""
    partials = spark.read.parquet(os.path.join(root, "partials"))
    return partials.groupBy("node", "hour").agg(F.sum("readings").alias("readings"),
                                                F.sum("amount").alias("amount"))


def closed_hours(spark: SparkSession, root: str) -> DataFrame:
    """Closed hours, each once and as emitted last."""
    closed = spark.read.parquet(os.path.join(root, "closed"))
    return (closed.groupBy("node", "hour").agg(F.max_by(F.struct("readings", "amount"), "batch").alias("last"))
            .select("node", "hour", "last.readings", "last.amount"))


def late_readings(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, "late")).drop("batch")
