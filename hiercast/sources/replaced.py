"""Tables at a fixed path that each run replaces as a whole.

A table's folder has two slots and a small file that names the current one. A new version is written to
the other slot, and only then does the file change, in one rename. A run that stops half-way leaves the
table as it was. The former version stays until the next run writes over it, so that readers can finish.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_SLOTS = ("a", "b")


def _file(spark: SparkSession, path: str):
    """(file system, file) of the note that names a table's current slot."""
    note = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "current")
    return note.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), note


def current_slot(spark: SparkSession, path: str) -> str | None:
    """The slot that holds the table now, or None before its first version."""
    files, note = _file(spark, path)
    if not files.exists(note):
        return None
    stream = files.open(note)
    try:
        return chr(stream.read())
    finally:
        stream.close()


def _switch(spark: SparkSession, path: str, slot: str) -> None:
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    files, note = _file(spark, path)
    new = jvm.org.apache.hadoop.fs.Path(path, f".current-{uuid.uuid4().hex}")
    stream = files.create(new)
    stream.write(ord(slot))
    stream.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    whole = files.makeQualified(note)
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(whole.toUri(), conf).rename(files.makeQualified(new), whole, how)


def read_current(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table's current version, or None before its first one."""
    slot = current_slot(spark, path)
    if slot is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{path}/{slot}")


def replace_files(spark: SparkSession, path: str, write: Callable[[str], object]) -> str:
    """Let ``write`` fill the table's other slot, make that the current one, and return its folder."""
    slot = _SLOTS[current_slot(spark, path) == _SLOTS[0]]
    write(f"{path}/{slot}")
    _switch(spark, path, slot)
    return f"{path}/{slot}"


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Make ``df`` the table's new version, and return it as read back.

    ``df`` may read the version that it replaces.
    """
    writer = df.write.mode("overwrite").partitionBy(*(partition_by or []))
    folder = replace_files(df.sparkSession, path, writer.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
