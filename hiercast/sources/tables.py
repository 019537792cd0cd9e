"""Scans and sinks.

Tables are read with the explicit schemas of :mod:`hiercast.sources.schemas`,
so a changed upstream type fails loudly instead of being re-inferred. Column
pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiercast.sources.schemas import SCHEMAS

# Name of the column that carries the stored row order when requested.
ORDER_COL = "_row_order"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, *,
               with_order: bool = False, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` below ``base_dir`` with its explicit schema.

    ``with_order`` adds ``_row_order``, a struct of (file path, row index)
    that orders rows as they are stored. It is what "first in file order"
    means, since Spark itself promises no row order.
    """
    reader = spark.read.schema(SCHEMAS[name]).format(fmt)
    path = table_path(base_dir, name) if fmt == "parquet" else os.path.join(base_dir, name)
    df = reader.load(path)
    if with_order:
        df = df.withColumn(ORDER_COL, F.struct(F.col("_metadata.file_path").alias("file"),
                                               F.col("_metadata.row_index").alias("row")))
    return df


def load_csv(spark: SparkSession, path: str, *, schema: T.StructType | None = None,
             date_columns: list[str] | None = None, columns: list[int] | None = None,
             date_format: str = "yyyy-MM-dd", **options) -> DataFrame:
    """Read a headed CSV file from anywhere.

    With ``schema`` the types are fixed; without it they are inferred (the
    slow, two-pass path kept for ad-hoc files). ``date_columns`` are parsed
    with ``date_format``; ``columns`` keeps only the given column positions.
    Quoted text may hold line breaks and doubled quotes. Extra reader options pass through.
    """
    reader = spark.read.options(header=True, dateFormat=date_format, multiLine=True, escape='"').options(**options)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    for name in date_columns or []:
        df = df.withColumn(name, F.to_date(F.col(name), date_format))
    if columns is not None:
        df = df.select([df.columns[i] for i in columns])
    return df


#: How ``write_csv`` spells what a CSV field can't hold or tell apart. The backslash itself comes first.
_SPELLINGS = (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r"), ("\0", "\\0"))
_CSV = {"header": True, "nullValue": "\\N", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
        "dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _texts(df: DataFrame, change) -> DataFrame:
    return df.withColumns({f.name: change(F.col(f"`{f.name}`")) for f in df.schema.fields if isinstance(f.dataType, T.StringType)})


def _replacing(old: str, new: str):
    return lambda text: F.replace(text, F.lit(old), F.lit(new))


def write_csv(df: DataFrame, path: str) -> str:
    """Write a headed CSV folder that ``read_csv`` turns back into the same table, replacing earlier output.

    Null is ``\\N`` and empty text is ``""``. In texts, a backslash is doubled and line breaks are ``\\n`` and ``\\r``, so a
    record is always one line and large files can be read in parts.
    """
    def spelled(text):
        for plain, written in _SPELLINGS:
            text = F.replace(text, F.lit(plain), F.lit(written))
        return text

    _texts(df, spelled).write.mode("overwrite").options(**_CSV, emptyValue='""').csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType, with_order: bool = False) -> DataFrame:
    """Read what ``write_csv`` wrote. A field that doesn't fit its type is an error.

    ``with_order`` adds ``_row_order``, which orders rows as they are stored.
    """
    df = spark.read.schema(schema).options(**_CSV, emptyValue="", mode="FAILFAST").csv(path)
    if with_order:
        df = df.withColumn(ORDER_COL, F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                                               F.monotonically_increasing_id().alias("row")))

    def plain(text):
        # Split at doubled backslashes, so that none of them is taken for the start of another spelling.
        parts = F.split(text, r"\\\\")
        for wanted, written in _SPELLINGS[1:]:
            parts = F.transform(parts, _replacing(written, wanted))
        return F.when(text.isNotNull(), F.array_join(parts, "\\"))

    return _texts(df, plain)


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``path`` in ``fmt``, replacing what the path held before."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path
