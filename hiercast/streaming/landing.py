"""Exactly-once landing of a record feed keyed by a record id.

Each micro-batch is written by ``foreachBatch`` into its own ``batch=<id>``
partition with dynamic partition overwrite. A batch replayed after a failure
(Structured Streaming replays the same files under the same batch id)
rewrites exactly the same partition, so nothing is lost or doubled. Copies of
a record are removed within the batch and against everything landed by
earlier batches; that check reads only the id column of landed files whose
date partition occurs in the batch (dynamic partition pruning).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stream_source(spark: SparkSession, folder: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Read Parquet files in ``folder`` (optionally only names matching ``file_glob``) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def read_landed(spark: SparkSession, table: str, schema: T.StructType,
                partition_col: str, partition_type: T.DataType = T.DateType()) -> DataFrame | None:
    """The landed table with its ``batch`` and partition columns, or None before the first batch."""
    full = T.StructType([f for f in schema.fields if f.name != partition_col]
                        + [T.StructField("batch", T.LongType()),
                           T.StructField(partition_col, partition_type)])
    try:
        df = spark.read.schema(full).parquet(table)
        df.limit(1).count()
        return df
    except AnalysisException:
        return None


def new_records(batch: DataFrame, batch_id: int, table: str, schema: T.StructType,
                key: str, partition_col: str) -> DataFrame:
    """Rows of ``batch`` whose ``key`` was not landed by an earlier batch, one per key.

    ``partition_col`` must already be a column of ``batch`` and be equal on all
    copies of a record (a coarse date bucket, for instance).
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates([key])
    landed = read_landed(spark, table, schema, partition_col)
    if landed is None:
        return fresh
    probe = fresh.select(partition_col, key)
    seen = (landed.filter(F.col("batch") < F.lit(batch_id))
            .select(partition_col, key)
            .join(probe, [partition_col, key], "left_semi"))
    return fresh.join(seen, [partition_col, key], "left_anti")


def write_batch(df: DataFrame, table: str, batch_id: int, partition_col: str | None = None) -> None:
    """Write one batch's rows into ``batch=<id>`` (and ``partition_col``) partitions, replacing only those."""
    cols = ["batch"] + ([partition_col] if partition_col else [])
    (df.withColumn("batch", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(table))
