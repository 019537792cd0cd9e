"""Writing a corpus as evenly shuffled shards, by a two-pass external shuffle.

The first pass scatters records by seeded hashes into buckets that fit in a task's memory. The
second shuffles each bucket on its own and writes it.
"""

from __future__ import annotations

import math
import random

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from hiercast.llm.rows import packed, unpacked
from hiercast.session import delete_at_exit, run_folder

#: Bytes of text in a bucket, on average; a task holds one bucket at a time.
BUCKET_BYTES = 16 << 20


def record_size(text: Column) -> Column:
    """UTF-8 bytes of the text, with 16 for the rest of the record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(16)


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard from 0 whose seeded hash with the key is highest.

    One more shard takes keys only into itself, as the order of the others stays.
    """
    ranked = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                         lambda n: F.struct(F.xxhash64(key, n, F.lit(seed)).alias("h"), n.alias("n")))
    return F.array_max(ranked).getField("n")


def shuffled_shards(docs: DataFrame, shards: int = 40, key: str = "doc_id", text: str = "text",
                    seed: int = 29, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All input columns, with ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0).

    The key and the number of shards decide the shard; a null key counts as a key. Rows of one shard
    go on to its buckets by a hash of key and text, so equal texts under different keys spread out.
    Each bucket is put in a fixed order and then Fisher-Yates shuffled with a seed of its own, so
    a rerun gives the same slots whatever order rows arrive in. Input columns named shard or slot are
    replaced.
    """
    place = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    scattered = packed(docs, shard=shard_of(F.col(key), shards, seed), place=place)
    return _shuffled(scattered, docs.columns, _buckets(docs, text, shards, bucket_bytes), seed)


def shuffled_stream(docs: DataFrame, shards: int = 40, text: str = "text", seed: int = 29,
                    bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All input columns of a stored table, cut into ``shards`` in its stored order, each shuffled on its own.

    A curriculum in the order of the rows so stays from shard to shard. Shards differ by one row at most. Every row counts
    by its place in the table, so equal rows are told apart, and readings of one document lie as far apart as in
    the table. ``docs`` must come straight from Parquet files. Adds ``shard`` and ``slot`` like ``shuffled_shards``.
    """
    file, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    total = docs.count()
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    start = docs.groupBy(file.alias("file")).count().select("file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    placed = packed(docs, file=file, at=row).join(start, "file").withColumn("at", F.col("first") + F.col("at"))
    scattered = placed.select("row", F.floor(F.col("at") * shards / max(total, 1)).cast("int").alias("shard"),
                              F.xxhash64(F.lit(seed), "at").alias("place"))
    return _shuffled(scattered, docs.columns, _buckets(docs, text, shards, bucket_bytes), seed)


def _buckets(docs: DataFrame, text: str, shards: int, bucket_bytes: int) -> int:
    """How many buckets of ``bucket_bytes`` a shard has on average."""
    total = docs.select(F.sum(record_size(F.col(text)))).first()[0] or 0
    return max(1, math.ceil(total / shards / bucket_bytes))


def _shuffled(scattered: DataFrame, columns: list[str], buckets: int, seed: int) -> DataFrame:
    """The rows of (row, shard, place), dealt to buckets by place and shuffled in each."""
    scattered = scattered.withColumn("bucket", F.pmod("place", F.lit(buckets)).cast("int"))
    counts = scattered.groupBy("shard", "bucket").count()
    running = F.sum("count").over(Window.partitionBy("shard").orderBy("bucket"))
    starts = counts.select(F.col("shard").alias("of_shard"), F.col("bucket").alias("of_bucket"), (running - F.col("count")).alias("start"))
    schema = StructType([scattered.schema["row"], StructField("shard", IntegerType()),
                         StructField("slot", LongType())])

    def shuffle_bucket(rows: pa.Table, start: pa.Table) -> pa.Table:
        rows = rows.take(pc.sort_indices(rows["place"]))
        shard, bucket = rows["shard"][0].as_py(), rows["bucket"][0].as_py()
        order = list(range(rows.num_rows))
        random.Random(f"{seed}/{shard}/{bucket}").shuffle(order)  # a Fisher-Yates shuffle
        first = start["start"][0].as_py()
        return pa.table({
            "row": rows["row"].take(pa.array(order, pa.int64())), "shard": rows["shard"],
            "slot": pa.array(range(first, first + len(order)), pa.int64())})

    placed = (scattered.groupBy("shard", "bucket").cogroup(starts.groupBy("of_shard", "of_bucket"))
              .applyInArrow(shuffle_bucket, schema))
    return unpacked(placed, columns, shard=F.col("shard"), slot=F.col("slot"))


def written_shards(docs: DataFrame, path: str | None = None, **options) -> DataFrame:
    """Shuffle ``docs`` into shards, write a folder ``shard=N`` for each and return the stored table.

    Without a path the shards go to a new folder of the run, which ends with the session.
    """
    spark = docs.sparkSession
    target = path or run_folder(spark, "shards")
    placed = shuffled_shards(docs, **options)
    (placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard")
     .option("compression", "zstd").parquet(target))
    if path is None:
        delete_at_exit(spark, target)
    return spark.read.schema(placed.schema).parquet(target)


def shard_digest(docs: DataFrame, shards: int = 40, key: str = "doc_id", text: str = "text",
                 seed: int = 29) -> DataFrame:
    """Where each document of the written shards lies: one row per document.

    Returns doc_id, size, text_crc32 (0 without a text), law (``key``: the key and the number of
    shards decide), shard, slot, and grown_shard, its shard if there were one more.
    """
    written = written_shards(docs, shards=shards, key=key, text=text, seed=seed)
    return written.select(
        F.col(key).alias("doc_id"), record_size(F.col(text)).alias("size"),
        F.coalesce(F.crc32(F.col(text)), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col(key), shards + 1, seed).alias("grown_shard"))
