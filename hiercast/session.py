"""Spark session and shared working-folder helpers."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "hiercast", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume.

    UTC session time keeps date and hour buckets stable; AQE re-plans joins and
    coalesces shuffle partitions at runtime; ANSI mode stays on, so every
    division in the library is guarded.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session runs in local mode, a fresh folder is created for this process and
    registered as the checkpoint directory; on a cluster an unset folder is an
    error, because a machine-local path would not survive executor loss.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    ctx_dir = spark.sparkContext.getCheckpointDir()
    root = conf_dir or ctx_dir
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder on the cluster")
        root = tempfile.mkdtemp(prefix="hiercast-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not ctx_dir:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared root for one run of one job."""
    path = os.path.join(shared_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def table_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """The fixed folder of the table ``name`` that jobs make from the tables in ``data_dir``.

    It lies below ``spark.hiercast.tables.dir``, or else below the shared root.
    """
    root = spark.conf.get("spark.hiercast.tables.dir", None) or os.path.join(shared_root(spark), "tables")
    return os.path.join(root, re.sub(r"[^\w.-]+", "_", data_dir).strip("_"), name)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Let the file system remove a folder that this run made once the session's JVM ends."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)


def scratch_table(df, name: str, partition_by: list[str] | None = None):
    """Write ``df`` once below the shared folder and continue from the stored Parquet files.

    Any executor can reread the files, so a lost one costs no upstream work. The folder
    belongs to this run and goes when the session ends.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.option("compression", "zstd").partitionBy(*(partition_by or [])).parquet(path)
    delete_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df):
    """Store ``df`` in the shared checkpoint folder and continue from the stored copy.

    This cuts lineage (a lost executor re-reads the stored files instead of
    recomputing the upstream plan) and keeps later plans small.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
