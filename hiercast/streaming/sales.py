"""Streaming jobs over the raw daily-sales feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiercast.sources.schemas import DAILY_SALES
from hiercast.streaming.landing import new_records, read_landed, stream_source, write_batch

SALES_COLUMNS = ["id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion"]


def daily_totals(records: DataFrame) -> DataFrame:
    """(date, store_nbr, records, unit_sales, returns) over distinct records."""
    return records.groupBy("date", "store_nbr").agg(
        F.count("*").alias("records"),
        F.coalesce(F.sum("unit_sales"), F.lit(0.0)).alias("unit_sales"),
        F.count_if(F.col("unit_sales") < 0).alias("returns"))


def run_sales_stream(spark: SparkSession, source: str, root: str, *,
                     max_files_per_trigger: int | None = None, file_glob: str | None = None, totals: bool = True,
                     stop_after_batches: int | None = None) -> dict[str, str]:
    """Land the sales feed exactly once and maintain per-batch daily-total deltas.

    ``root`` holds ``sales`` (landed records, partitioned by batch and month), ``totals_delta`` (per-batch
    additions to the daily totals) and ``checkpoint`` (stream progress). The
    stream drains what is available and stops; rerunning it with the same
    ``root`` continues where it stopped. ``stop_after_batches`` ends the run
    early after that many batches of this run, to exercise restarts.
    """
    paths = {name: os.path.join(root, name) for name in ("sales", "totals_delta", "checkpoint")}
    seen_batches = []

    def process(batch: DataFrame, batch_id: int) -> None:
        bucketed = batch.withColumn("month", F.trunc("date", "month"))
        fresh = new_records(bucketed, batch_id, paths["sales"], DAILY_SALES, "id", "month").cache()
        write_batch(fresh, paths["sales"], batch_id, partition_col="month")
        if totals:
            write_batch(daily_totals(fresh.drop("month")), paths["totals_delta"], batch_id)
        fresh.unpersist()
        seen_batches.append(batch_id)

    stream = stream_source(spark, source, DAILY_SALES, max_files_per_trigger, file_glob)
    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", paths["checkpoint"])
             .trigger(availableNow=True).start())
    if stop_after_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and len(seen_batches) < stop_after_batches:
            query.awaitTermination(0.2)
        query.stop()
    return paths


def landed_sales(spark: SparkSession, root: str) -> DataFrame:
    """The landed sales table: one row per distinct id with its six columns."""
    landed = read_landed(spark, os.path.join(root, "sales"), DAILY_SALES, "month")
    if landed is None:
        return spark.createDataFrame([], DAILY_SALES)
    return landed.select(*SALES_COLUMNS)


def current_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals per store: the sum of all per-batch deltas."""
    deltas = spark.read.parquet(os.path.join(root, "totals_delta"))
    return deltas.groupBy("date", "store_nbr").agg(
        F.sum("records").alias("records"), F.sum("unit_sales").alias("unit_sales"),
        F.sum("returns").alias("returns"))
