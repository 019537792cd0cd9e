"""Joining documents whose sets of word n-grams are similar, through MinHash banding.

Texts that share a band of MinHash values are candidates. Candidates are then compared on their
full n-gram sets, block by block, and only sums per text leave a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiercast.llm.components import connected_components
from hiercast.llm.rows import held, identity, packed, unpacked, without
from hiercast.llm.wordhash import Words, mixed, shingles, text_slices
from hiercast.session import scratch_table

THRESHOLD, NGRAM = 0.8, 5
#: Share of pairs right at the threshold that must meet in a band, and MinHash values to spend.
RECALL, MOST_HASHES = 0.995, 256
#: Texts compared with each other in one block.
BLOCK = 400


def banding(threshold: float = THRESHOLD, recall: float = RECALL, most: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, rows in each): the most rows, so the fewest false candidates, that reach the recall."""
    best = (most, 1)
    for rows in range(1, most + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-threshold**rows)) if threshold < 1 else 1
        if bands * rows > most:
            break
        best = (bands, rows)
    return best


def sketches(docs: DataFrame, key: str, text: str, ngram: int, bands: int, rows: int, seed: int) -> DataFrame:
    """(doc, text_id, bands, grams) by document: MinHash bands and the set of n-gram hashes.

    ``text_id`` is a hash of the words in order; it is null without words.
    """
    rng = np.random.default_rng(seed)
    flips = rng.integers(0, 2**32, bands * rows, np.uint32)
    factors = rng.integers(0, 2**31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
    weights = rng.integers(0, 2**63, rows, np.uint64) * np.uint64(2) + np.uint64(1)

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs_, texts = batch.column(0), batch.column(1)
            for first, data, offsets in text_slices(texts):
                words = Words(data, offsets)
                doc, gram = shingles(words, ngram)
                count = np.bincount(doc, minlength=len(offsets) - 1)
                ids = np.zeros(len(count), np.uint64)
                full = np.flatnonzero(count)
                out = [None] * len(count)
                sets = [None] * len(count)
                if len(full):
                    starts = (np.cumsum(count) - count)[full]
                    place = np.arange(len(words.doc)) - (np.cumsum(words.count) - words.count)[words.doc]
                    ordered = mixed(words.hash + mixed(place.astype(np.uint64)))
                    ids[full] = np.add.reduceat(ordered, (np.cumsum(words.count) - words.count)[full])
                    short = (gram >> np.uint64(32)).astype(np.uint32)
                    least = np.stack([np.minimum.reduceat((short ^ flip) * factor, starts)
                                      for flip, factor in zip(flips, factors)], 1).astype(np.uint64)
                    banded = mixed((least.reshape(len(full), bands, rows) * weights).sum(2, dtype=np.uint64)
                                   + np.arange(bands, dtype=np.uint64)).view(np.int64)
                    for i, at in enumerate(full):
                        out[at] = banded[i]
                        sets[at] = np.unique(short[starts[i]:starts[i] + count[at]]).tobytes()
                yield pa.RecordBatch.from_arrays([
                    docs_.slice(first, len(count)), pa.array(ids.view(np.int64), mask=count == 0),
                    pa.array(out, pa.list_(pa.int64())), pa.array(sets, pa.binary())],
                    ["doc", "text_id", "bands", "grams"])

    kept = docs.select(identity(key, text).alias("doc"), F.col(text).alias("text"))
    kind = kept.schema["doc"].dataType.simpleString()
    return kept.mapInArrow(sketched, f"doc {kind}, text_id long, bands array<long>, grams binary")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two sets have in common, as a matrix."""
    size = len(sets)
    owner = np.repeat(np.arange(size), [len(s) for s in sets])
    value = np.concatenate(sets)
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    first = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]]))
    count = np.diff(np.append(first, len(value)))
    often = np.repeat(count > 16, count)
    common = np.zeros((size, size))
    column = np.repeat(np.cumsum(count > 16) - 1, count)[often]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = (column >= low) & (column < low + 4096)
        table = np.zeros((size, 4096), np.float32)
        table[owner[often][part], column[part] - low] = 1
        common += table @ table.T
    owner, value = owner[~often], value[~often]
    for step in range(1, 16):
        same = value[step:] == value[:-step]
        if not same.any():
            break
        pairs = owner[:-step][same] * size + owner[step:][same]
        met = np.bincount(pairs, minlength=size * size).reshape(size, size)
        common += met + met.T
    return common


def block_links(rows: pa.Table, threshold: float) -> pa.Table:
    """(text_id, root, links) of one block: links counted in documents, and the least text reached.

    Texts are compared if they share a cluster and either block is new to the other, so that
    each pair of texts is counted in exactly one place.
    """
    ids = rows["text_id"].to_numpy()
    order = np.argsort(ids)
    rows, ids = rows.take(pa.array(order)), ids[order]
    sets = [np.frombuffer(x.as_buffer(), np.uint32) for x in rows["grams"].combine_chunks()]
    cluster, part, copies = (rows[name].to_numpy() for name in ("cluster", "part", "copies"))
    size = np.array([len(s) for s in sets])
    common = shared_counts(sets)
    similar = common >= threshold * (size[:, None] + size - common) - 1e-9
    similar &= cluster[:, None] == cluster
    if rows["left"][0].as_py() != rows["right"][0].as_py():
        similar &= part[:, None] != part
    np.fill_diagonal(similar, False)
    root = np.arange(len(ids))
    while True:
        reached = np.minimum(root, np.where(similar, root, len(ids)).min(1))
        if (reached == root).all():
            break
        root = reached
    return pa.table({"text_id": ids, "root": ids[root], "links": (similar * copies).sum(1).astype(np.int64)})


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD,
                      ngram: int = NGRAM, seed: int = 3) -> DataFrame:
    """One row per document with its class of similar documents.

    Returns doc_id, class_id (the smallest doc_id of the class), n_links (other documents whose sets of
    ``ngram``-word runs have a Jaccard similarity of ``threshold`` or more, copies included) and
    class_size. Classes join linked documents, directly or through others. Words are runs of anything
    but white space, in either case of A to Z; a shorter text is one run. A text without words has no
    links and is a class of its own. Rows without a key belong to classes too; a class of only such
    rows has a null class_id.

    Equal texts are compared once. N-grams are compared by 32-bit hashes, texts as a whole by 64-bit ones.
    """
    every = document_classes(docs, key, text, threshold, ngram, seed).select(
        F.col("doc.key").alias("doc_id"), "text_id", "class", "n_links")
    named = every.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")).where("class IS NOT NULL")
    alone = F.col("text_id").isNull()
    return every.join(named, "class", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"))


def document_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD,
                     ngram: int = NGRAM, seed: int = 3) -> DataFrame:
    """(doc, text_id, class, n_links) of each document, stored; all but ``doc`` are null without words."""
    bands, rows = banding(threshold)
    sketched = scratch_table(sketches(docs, key, text, ngram, bands, rows, seed), "sketches")
    texts = sketched.where("text_id IS NOT NULL").groupBy("text_id").agg(
        F.count("*").alias("copies"), F.min("doc").alias("doc"))
    texts = scratch_table(texts, "texts")
    owners = texts.select("text_id", "doc")
    in_bands = sketched.select("text_id", "doc", "bands").join(owners, ["text_id", "doc"], "left_semi").select(
        "text_id", F.explode("bands").alias("band"))
    in_bands = scratch_table(in_bands.distinct(), "bands")
    buckets = in_bands.groupBy("band").agg(F.min("text_id").alias("least"), F.max("text_id").alias("most")).where("least != most")
    met = connected_components(in_bands.join(buckets, "band").select(F.col("text_id").alias("a"), F.col("least").alias("b")))
    clusters = scratch_table(met.select(F.col("node").alias("text_id"), F.col("root").alias("cluster")), "clusters")

    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    bundles = max(1, math.ceil(clusters.count() / BLOCK))  # clusters that fit in one block share blocks
    member = (clusters.join(sizes, "cluster").join(texts, "text_id")
              .withColumn("part", F.pmod(F.xxhash64("text_id"), "parts").cast("int")))
    sets = sketched.select("doc", "text_id", "grams").join(member, ["doc", "text_id"]).dropDuplicates(["text_id"])
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    blocks = (sets.withColumn("other", other)
              .withColumn("left", F.least("part", "other")).withColumn("right", F.greatest("part", "other"))
              .withColumn("place", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("cluster"), F.lit(bundles)))
                          .otherwise(F.col("cluster")))
              .select("text_id", "grams", "copies", "cluster", "part", "left", "right", "place",
                      (F.col("parts") == 1).alias("bundled")))
    linked = scratch_table(
        blocks.groupBy("bundled", "place", "left", "right").applyInArrow(
            lambda rows: block_links(rows, threshold), "text_id long, root long, links long"), "links")

    classes = connected_components(linked.select(F.col("text_id").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("text_id").agg(F.sum("links").alias("links"))
    of_text = (texts.select("text_id", "copies").join(links, "text_id", "left")
               .join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
               .select("text_id", F.coalesce("root", "text_id").alias("class"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return scratch_table(sketched.select("doc", "text_id").join(of_text, "text_id", "left"), "classes")


def one_of_each_class(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents without those that resemble another: of each class the smallest key stays.

    All columns are kept. A row without a key stays only if its whole class has none. Rows equal in key and
    text stay once; different texts under one key are judged apart. Texts without words all stay.
    """
    every = document_classes(docs, key, text, **options).where("class IS NOT NULL").select("doc", "class")
    smallest = F.min(F.struct(F.col("doc.key").isNull().alias("keyless"), F.col("doc")))
    firsts = every.groupBy("class").agg(smallest.getField("doc").alias("first"), F.count("*").alias("size")).where("size > 1")
    shared = every.join(held(scratch_table(firsts.drop("size"), "first-documents")), "class")
    kept = without(docs, shared.where("doc != first"), key, text)
    repeated = scratch_table(shared.where("doc = first").groupBy("doc").count().where("count > 1").select("doc"), "repeated-documents")
    if repeated.isEmpty():
        return kept
    rows = packed(kept, doc=identity(key, text))
    once = rows.join(held(repeated), "doc", "left_semi").dropDuplicates(["doc"])
    return unpacked(rows.join(held(repeated), "doc", "left_anti").unionByName(once), docs.columns)
