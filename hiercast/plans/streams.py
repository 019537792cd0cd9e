"""Streaming jobs run to completion over the available feed, returning their final tables.

Each job keeps its tables and its progress in a fixed folder for its data. Run again, it goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hiercast.session import table_folder
from hiercast.streaming import readings, sales

#: Files of the feed in one micro-batch, so that a long backlog comes in parts.
FILES_PER_BATCH = 200


def feed(data_dir: str, table: str) -> str:
    """A pattern that only the table's own path matches.

    A stream takes a pattern for a single file as well as for a folder of files, but a plain path only
    for a folder.
    """
    return f"{data_dir}/{table}.parque[t]"


def sales_stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the sales feed exactly once per record; returns the landed table."""
    root = table_folder(spark, data_dir, "sales_stream")
    sales.run_sales_stream(spark, feed(data_dir, "daily_sales"), root, totals=False,
                           max_files_per_trigger=FILES_PER_BATCH)
    return sales.landed_sales(spark, root)


def sales_stream_daily_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per store maintained from the sales feed."""
    root = table_folder(spark, data_dir, "sales_totals_stream")
    sales.run_sales_stream(spark, feed(data_dir, "daily_sales"), root, max_files_per_trigger=FILES_PER_BATCH)
    return sales.current_totals(spark, root)


def readings_stream_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly takings per series from the readings feed; late readings go to a side table."""
    root = table_folder(spark, data_dir, "readings_stream")
    readings.run_readings_stream(spark, feed(data_dir, "till_readings"), root,
                                 max_files_per_trigger=FILES_PER_BATCH)
    return readings.hourly_result(spark, root)
