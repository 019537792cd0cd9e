"""Approximate nearest neighbours by cosine, through cross-polytope hashing.

Random sign flips and Hadamard transforms rotate unit vectors; the nearest signed axis is a vector's code. With more
vectors, the codes of further rotations are joined to it, so that buckets get finer. Queries also look into the
buckets whose axes are next-nearest together, and what they meet there is ranked by exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiercast.session import scratch_table

#: Tables of buckets, and buckets that a query tries in each while a code is one axis.
TABLES, PROBES = 8, 8
#: Rows up to which buckets stay coarse. Measured on Gaussian vectors of 64 dimensions, where neighbours are hardest to
#: tell: at 2,000, 20,000 and 80,000 rows a query meets 37%, 29% and 21% of them, and 92% or more of its true top 5.
COARSE_ROWS = 2_500
#: Vectors, and queries, of a bucket that one task holds at once; larger buckets are split.
BLOCK = 50_000


def finer_axes(rows: int, width: int) -> list[int]:
    """Axes of each further rotation whose code is joined to the first: more with more rows, none with few."""
    wanted, axes = (rows / COARSE_ROWS) ** (2 / 3), []
    while wanted >= 2:
        axes.append(min(width, 1 << int(math.log2(wanted))))
        wanted /= 2 * axes[-1]
    return axes


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors with components of at most 1, by powers of two, which change no direction."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1))[1][:, None])


def rotated(vectors: np.ndarray, seed: list[int]) -> np.ndarray:
    """Three rounds of seeded sign flips and a fast Hadamard transform, padded to a power of two."""
    count, dim = vectors.shape
    width = 1 << max(0, dim - 1).bit_length()
    out = np.zeros((count, width), np.float32)
    out[:, :dim] = vectors
    signs = np.random.default_rng([*seed, width]).choice(np.float32([-1, 1]), (3, width))
    for flip in signs:
        out *= flip
        half = 1
        while half < width:
            pairs = out.reshape(count, -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(count, width)
            half *= 2
    return out


def nearest_codes(vectors: np.ndarray, probes: int, finer: list[int], seed: list[int]) -> np.ndarray:
    """The ``probes`` joint codes of each vector whose axes fall least short of its nearest ones."""
    codes, cost = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1), np.float32)
    for level, axes in enumerate([None, *finer]):
        turned = rotated(vectors, [*seed, level])[:, :axes]
        signed = np.concatenate([turned, -turned], 1)
        gap = (signed.max(1, keepdims=True) - signed) ** 2
        total = (cost[:, :, None] + gap[:, None]).reshape(len(vectors), -1)
        joint = (codes[:, :, None] * signed.shape[1] + np.arange(signed.shape[1])).reshape(len(vectors), -1)
        best = (total.argmin(1)[:, None] if probes == 1 else
                np.argsort(total, axis=1, kind="stable")[:, :probes])
        codes, cost = np.take_along_axis(joint, best, 1), np.take_along_axis(total, best, 1)
    return codes


def with_codes(vectors: DataFrame, rows: int, probes: int, tables: int, seed: int) -> DataFrame:
    """A row (rep, embedding, dim, table, codes, finer) for each vector and table; a code's first axis is ``code div finer``.

    ``rows`` sets how fine the codes are. ``probes`` is 1 for stored vectors. For queries it rises with the codes.
    """
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, part in batch.groupby(batch["embedding"].map(len)):
                finer = finer_axes(rows, 1 << max(0, dim - 1).bit_length())
                parts = math.prod(2 * axes for axes in finer)
                tried = 1 if probes == 1 else math.ceil(probes * parts**0.7)
                for at in range(0, len(part), 256):
                    some = part.iloc[at:at + 256]
                    unit = scaled(np.stack(some["embedding"].to_numpy()))
                    unit /= np.sqrt((unit * unit).sum(1))[:, None]
                    codes = np.concatenate([nearest_codes(unit, tried, finer, [seed, table]) for table in range(tables)], 1)
                    yield pd.DataFrame({"rep": some["rep"], "embedding": some["embedding"], "dim": dim, "every": list(codes), "finer": parts})

    schema = "rep long, embedding array<double>, dim int, every array<long>, finer long"
    each = (F.size("every") / tables).cast("int")
    return (vectors.select("rep", "embedding").mapInPandas(hashed, schema)
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(tables - 1))).alias("table"))
            .select("rep", "embedding", "dim", "table", F.slice("every", F.col("table") * each + 1, each).alias("codes"), "finer"))


def best_of(found: list[tuple[np.ndarray, ...]], keep: int) -> tuple[np.ndarray, ...]:
    """Of lists of (query, rep, score), the ``keep`` highest scores of each query, ties to the smaller vector."""
    query, rep, score = (np.concatenate(values) for values in zip(*found))
    order = np.lexsort((rep, -score, query))
    nth = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    kept = order[nth < keep]
    return query[kept], rep[kept], score[kept]


def nearest_with_code(queries: pd.DataFrame, vectors: pd.DataFrame, keep: int) -> pd.DataFrame:
    """(query_rep, rep, score): the ``keep`` nearest of the vectors whose code is among those of a query."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    table = lambda columns: pd.DataFrame(dict(zip(("query_rep", "rep", "score"), columns)))
    if queries.empty or vectors.empty:
        return table(found[0])
    a, b = (scaled(np.stack(side["embedding"].to_numpy())) for side in (queries, vectors))
    a, b = (side / np.sqrt((side * side).sum(1))[:, None] for side in (a, b))
    asking, reps = queries["rep"].to_numpy(), vectors["rep"].to_numpy()
    rows_of = vectors.groupby("code").indices
    wanted = pd.DataFrame({"code": np.concatenate(queries["codes"].to_numpy()),
                           "query": np.repeat(np.arange(len(queries)), queries["codes"].map(len))})
    for code, askers in wanted[wanted["code"].isin(list(rows_of))].groupby("code")["query"]:
        rows, askers = rows_of[code], askers.to_numpy()
        step = max(1, 1_000_000 // len(rows))
        for at in range(0, len(askers), step):
            some = askers[at:at + step]
            rough = a[some] @ b[rows].T
            least = np.partition(rough, -keep, axis=1)[:, -keep, None] if len(rows) > keep else -np.inf
            query, row = np.nonzero(rough >= least - 1e-9)
            query, row = some[query], rows[row]
            score = np.concatenate([(a[query[i:i + 100_000]] * b[row[i:i + 100_000]]).sum(1) for i in range(0, len(query), 100_000)])
            found.append((asking[query], reps[row], score))
            if sum(len(scores) for *_, scores in found[1:]) > 1_000_000:
                found = [best_of(found, keep)]
    return table(best_of(found, keep))


def nearest_in_buckets(queries: DataFrame, vectors: DataFrame, rows: int, keep: int, probes: int, tables: int, seed: int) -> DataFrame:
    """(query_rep, rep, score): the ``keep`` nearest vectors that each query meets in any of its buckets.

    Rows are shuffled by the first axis of their code, so a query travels once for all its buckets below an axis.
    """
    axis = lambda code: F.floor(code / F.col("finer")).cast("long")
    bucket = ["dim", "table", "axis"]
    stored = with_codes(vectors, rows, 1, tables, seed).withColumn("code", F.col("codes")[0]).withColumn("axis", axis(F.col("code")))
    asked = with_codes(queries, rows, probes, tables, seed).withColumn(
        "axis", F.explode(F.array_distinct(F.transform("codes", axis))))
    parts = lambda side, name: side.groupBy(bucket).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = scratch_table(parts(stored, "blocks").join(parts(asked, "turns"), bucket), "bucket-blocks")
    dealt = lambda count: F.pmod(F.xxhash64("rep"), count).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    stored = stored.join(sizes, bucket).select(*bucket, "rep", "embedding", "code", dealt("blocks").alias("block"), every("turns").alias("turn"))
    asked = asked.join(sizes, bucket).select(*bucket, "rep", "embedding", "codes", dealt("turns").alias("turn"), every("blocks").alias("block"))
    keys = [*bucket, "block", "turn"]
    met = (asked.groupBy(keys).cogroup(stored.groupBy(keys))
           .applyInPandas(lambda left, right: nearest_with_code(left, right, keep), "query_rep long, rep long, score double"))
    best = Window.partitionBy("query_rep").orderBy(F.desc("score"), "rep")
    return (met.groupBy("query_rep", "rep").agg(F.max("score").alias("score"))
            .withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= keep).drop("nth"))


def usable(vectors: DataFrame, key: str, embedding: str) -> DataFrame:
    """Rows with a key and a vector that has a direction: finite throughout and not all zero."""
    values = F.col("embedding")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & values.isNotNull()).where(finite & F.exists(values, lambda x: x != 0)))


def nearest_neighbours(vectors: DataFrame, every: int = 50, nearest: int = 5, key: str = "vec_id",
                       embedding: str = "embedding", tables: int = TABLES, probes: int = PROBES, seed: int = 41) -> DataFrame:
    """The ``nearest`` other rows by cosine for each row whose key is divisible by ``every``.

    Returns query_id, rank (from 1), vec_id and score, nearest first and ties to the smaller vec_id. Vectors
    without a direction (null, zero, or with null or non-finite components) and null keys take no part.
    Vectors of different lengths never meet. Rows equal in key and vector are one row. Equal vectors are
    searched and found once and stand for all their rows. A query that meets too few vectors looks into
    every bucket, which compares it with all vectors.
    """
    rows = usable(vectors, key, embedding)
    keep = nearest + 1
    least = lambda ids: F.slice(F.array_sort(F.array_distinct(ids)), 1, keep)
    parted = rows.groupBy("embedding", F.pmod(F.xxhash64("vec_id"), F.lit(256)).alias("part")).agg(
        least(F.collect_set("vec_id")).alias("ids"))
    distinct = parted.groupBy("embedding").agg(least(F.flatten(F.collect_list("ids"))).alias("ids"))
    distinct = scratch_table(distinct.withColumn("rep", F.col("ids")[0]), "distinct-vectors")
    queries = scratch_table(
        rows.where(F.pmod("vec_id", F.lit(every)) == 0).distinct().join(distinct.drop("ids"), "embedding"), "vector-queries")
    asked = queries.select("rep", "embedding").distinct()

    found = scratch_table(nearest_in_buckets(asked, distinct, distinct.count(), keep, probes, tables, seed), "near-vectors")
    enough = found.groupBy("query_rep").count().where(F.col("count") >= keep)
    short = asked.join(enough, F.col("rep") == F.col("query_rep"), "left_anti")
    every_axis = 1 << 30  # more than there are
    rest = nearest_in_buckets(short, distinct, 0, keep, every_axis, 1, seed)
    found = found.join(enough, "query_rep", "left_semi").unionByName(rest)

    ids = distinct.select("rep", F.explode("ids").alias("vec_id"))
    pairs = (queries.select(F.col("vec_id").alias("query_id"), F.col("rep").alias("query_rep"))
             .join(found, "query_rep").join(ids, "rep").where(F.col("vec_id") != F.col("query_id")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score")
            .where(F.col("rank") <= nearest))
