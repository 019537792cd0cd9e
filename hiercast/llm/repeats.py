"""Removing text that repeats anywhere in a corpus, byte for byte.

A string of 100 bytes contains an anchor, its 20-byte piece with the smallest hash, wherever it
stands. So copies of a string always meet at their anchor. Stretches around an anchor that are the same
everywhere need no closer look. The rest goes into suffix arrays, where equal strings are neighbours.
An anchor with more surroundings than one suffix array holds is dealt over several; the strings that come
first in each of them are then compared across them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiercast.llm.rows import held, identity
from hiercast.llm.suffix_array import suffix_array
from hiercast.llm.wordhash import Ranges, text_slices
from hiercast.session import scratch_table

#: Bytes of a repeated string, and of its anchor.
LENGTH, ANCHOR = 100, 20
#: Bytes of text in one suffix array, on average.
SHARD_BYTES = 2 << 20
#: Bytes of a stretch, on average.
STRETCH_BYTES = 140
#: Repeated anchors that every task may hold, at 9 bytes each; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, start, strings, anchor, content) of each run of strings with one anchor.

    The run has ``strings`` strings of ``LENGTH`` bytes, the first at ``start`` in its text.
    """
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, none
    ranges = Ranges(data)
    pieces = ranges.runs(ANCHOR)
    ranked = (pieces & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(pieces), dtype=np.uint64)
    width, left = 1, LENGTH - ANCHOR + 1
    least = ranked
    while width * 2 <= left:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (left - width)], least[left - width:])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.arange(len(place))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(place)]
    whole = starts + LENGTH <= offsets[text + 1]
    starts, text, place = starts[whole], text[whole], place[whole]
    if not len(starts):
        return none, none, none, none, none
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (text[1:] != text[:-1])]))
    first, strings = starts[new], np.diff(np.append(new, len(starts)))
    content = ranges.of(first, first + strings + LENGTH - 1) + strings.astype(np.uint64)
    return text[new], first - offsets[text[new]], strings, pieces[place[new]].view(np.int64), content.view(np.int64)


def anchored(docs: DataFrame) -> DataFrame:
    """(anchor, content, doc, start, strings) of every stretch of the texts (doc, text)."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, data, offsets in text_slices(batch.column(1)):
                text, start, strings, anchor, content = stretches(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(content), ids.take(pa.array(first + text)),
                     pa.array(start.astype(np.int32)), pa.array(strings.astype(np.int32))],
                    ["anchor", "content", "doc", "start", "strings"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.select("doc", "text").mapInArrow(scan, f"anchor long, content long, doc {kind}, start int, strings int")


def cut_out(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(shard, doc, start, bytes) of the stretches ``wanted`` (doc, pieces) of the texts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, pieces = batch.column(0), batch.column(2).to_pylist()
            for first, data, offsets in text_slices(batch.column(1)):
                owner, shard, start, found = [], [], [], []
                for row, low in enumerate(offsets[:-1], first):
                    for piece in pieces[row]:
                        at = low + piece["start"]
                        owner.append(row)
                        shard.append(piece["shard"])
                        start.append(piece["start"])
                        found.append(data[at:at + piece["strings"] + LENGTH - 1].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard, pa.int64()), ids.take(pa.array(owner, pa.int64())), pa.array(start, pa.int32()),
                     pa.array(found, pa.binary())], ["shard", "doc", "start", "bytes"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.join(wanted, "doc").select("doc", "text", "pieces").mapInArrow(
        cut, f"shard long, doc {kind}, start int, bytes binary")


def later_strings(rows: pa.Table) -> pa.Table:
    """(doc, start, end, string) of the strings in these stretches that also start earlier in one of them.

    ``string`` is null there. From a negative shard, which has only a part of its anchors' stretches, the
    first of each equal strings follows too, with its hash as ``string``.

    All stretches form one text with an end mark after each. In its suffix array, equal strings are
    neighbours; the common prefix of a suffix with its predecessor is taken in text order, up to ``LENGTH``.
    """
    pieces = [np.frombuffer(b.as_buffer(), np.uint8) for b in rows["bytes"].combine_chunks()]
    docs = rows["doc"].combine_chunks()
    keys = pc.struct_field(docs, "key")
    known = pc.is_valid(keys).to_numpy(zero_copy_only=False)
    number = np.zeros(len(keys), np.int64)
    number[known] = pc.rank(keys.drop_null(), sort_keys="ascending", tiebreaker="dense").to_numpy()
    hashes = pc.struct_field(docs, "hash").to_numpy()
    _, rank = np.unique(np.stack([number, hashes], 1), axis=0, return_inverse=True)  # nulls first, as in Spark
    size = np.array([len(p) for p in pieces]) + 1
    first = np.cumsum(size) - size
    text = np.zeros(size.sum(), np.int64)
    owner = np.repeat(np.arange(len(pieces)), size)
    inside = np.ones(len(text), bool)
    inside[first + size - 1] = False
    text[inside] = np.concatenate(pieces).astype(np.int64) + 1
    order = suffix_array(text)
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    strings = np.flatnonzero(np.arange(len(text)) + LENGTH < (first + size)[owner])
    prefix = Ranges(np.where(inside, text - 1, 0).astype(np.uint8)).runs(LENGTH)
    whole = np.zeros(len(text), bool)
    whole[strings] = True
    same = np.zeros(len(text), bool)
    known = strings[(before[strings] >= 0) & whole[before[strings]]]
    same[known] = prefix[known] == prefix[before[known]]
    ranked = order[whole[order]]
    group = np.cumsum(~same[ranked])
    place = (rows["start"].to_numpy()[owner] + np.arange(len(text)) - first[owner]).astype(np.int64)
    key = (rank.reshape(-1)[owner] << 32) + place
    opens = np.flatnonzero(np.diff(np.append(0, group)))
    earliest = np.minimum.reduceat(key[ranked], opens)[group - 1] if len(ranked) else key[:0]
    later = np.sort(ranked[key[ranked] > earliest])
    new = np.flatnonzero(np.append(True, np.diff(later) != 1)) if len(later) else later
    low = later[new]
    high = later[np.append(new[1:], len(later)) - 1] if len(later) else later
    opening = ranked[key[ranked] == earliest] if rows["shard"][0].as_py() < 0 else ranked[:0]
    at, last = np.concatenate([low, opening]), np.concatenate([high, opening])
    string = np.concatenate([np.zeros(len(low), np.int64), prefix[opening].view(np.int64)])
    return pa.table({"doc": rows["doc"].take(pa.array(owner[at])), "start": place[at].astype(np.int32),
                     "end": (place[last] + LENGTH).astype(np.int32),
                     "string": pa.array(string, mask=np.arange(len(at)) < len(low))})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc, start, end): byte ranges of the texts (doc, text) that repeat an earlier string; they may overlap."""
    rows = anchored(docs)  # scanned twice: stored, all stretches take about as much room as the texts
    known = scratch_table(rows.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    known = F.broadcast(known) if known.count() <= BROADCAST_ROWS else known
    met = scratch_table(rows.join(known, "anchor"), "repeated-stretches")
    place = F.struct("doc", "start")
    firsts = scratch_table(met.groupBy("anchor", "content").agg(
        F.min(place).alias("first"), F.first("strings").alias("strings")), "first-stretches")
    end = (F.col("start") + F.col("strings") + (LENGTH - 1)).alias("end")
    copies = met.join(firsts.select("anchor", "content", "first"), ["anchor", "content"]).where(place != F.col("first"))

    surroundings = scratch_table(firsts.groupBy("anchor").count().where("count > 1"), "mixed-anchors")
    most = max(1, SHARD_BYTES // STRETCH_BYTES)
    shards = max(1, -(-(surroundings.agg(F.sum("count")).first()[0] or 0) // most))
    dealt = -1 - F.pmod(F.xxhash64("doc", "start"), F.lit(shards))
    mixed = firsts.join(held(surroundings), "anchor").select("anchor", "first.doc", "first.start", "strings", "count").withColumn(
        "shard", F.when(F.col("count") <= most, F.pmod("anchor", F.lit(shards))).otherwise(dealt).cast("long"))
    wanted = mixed.groupBy("doc").agg(F.collect_list(F.struct("shard", "start", "strings")).alias("pieces"))
    kind = docs.schema["doc"].dataType.simpleString()
    later = cut_out(docs, wanted).groupBy("shard").applyInArrow(later_strings, f"doc {kind}, start int, end int, string long")
    if not surroundings.where(F.col("count") > most).isEmpty():
        # Rows without a string stand alone. All in one plan, so that the texts are shuffled once for this and for what follows.
        alone = F.when(F.col("string").isNull(), F.xxhash64("doc", "start"))
        first = F.min(place).over(Window.partitionBy("string", alone))
        later = later.withColumn("first", first).where(F.col("string").isNull() | (place != F.col("first")))
    return copies.select("doc", "start", end).unionAll(later.select("doc", "start", "end"))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_spans, kept): each text in UTF-8 without the bytes that repeat earlier ones.

    A byte goes if a string of ``LENGTH`` bytes around it also starts earlier: in a document with a smaller key, or
    further up in the same one. Strings are judged on the whole input, before anything is removed, and never
    cross documents. ``n_spans`` counts the maximal removed runs. A null text is empty; a null key is the
    smallest. Different texts under one key are ordered by a hash; rows equal in key and text are one document
    and lose the same bytes. Strings are compared by 64-bit hashes.
    """
    texts = docs.select(identity(key, text).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spans = repeated_spans(texts).groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans_ = batch.column(2)
            for first, data, offsets in text_slices(batch.column(1)):
                size = np.diff(offsets)
                count, kept = np.zeros(len(size), np.int64), []
                for at, low in enumerate(offsets[:-1]):
                    own = data[low:offsets[at + 1]]
                    if spans_[first + at].is_valid:
                        span = spans_[first + at].values
                        edges = np.zeros(len(own) + 1, np.int64)
                        np.add.at(edges, span.field("start").to_numpy(), 1)
                        np.add.at(edges, span.field("end").to_numpy(), -1)
                        gone = np.cumsum(edges)[:-1] > 0
                        count[at] = (np.diff(np.append(0, gone.view(np.int8))) == 1).sum()
                        own = own[~gone]
                    kept.append(own.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pc.struct_field(batch.column(0), "key").slice(first, len(size)), pa.array(size), pa.array(count), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "n_spans", "kept"])

    kind = docs.schema[key].dataType.simpleString()
    return texts.join(spans, "doc", "left").select("doc", "text", "spans").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, n_spans long, kept binary")


def repeat_digest(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and kept_sha256 of the bytes left."""
    left = without_repeats(docs, key, text)
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                       "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
