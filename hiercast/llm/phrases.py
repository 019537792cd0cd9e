"""Phrases whose words belong together, counted exactly by Toivonen's method.

A sample of the documents proposes which phrases may be frequent. A pass over all documents then counts
these and their negative border: every phrase whose two shorter parts are proposed. Where a phrase of the
border turns out frequent, its own extensions have not been counted, so an expansion pass counts them. That pass
also extends what it is yet to count, as if it were frequent, so that nothing can be left for another pass.

These passes know phrases by 64-bit hashes, which are small to shuffle. A last pass reads the words of the frequent
ones, each in a few documents that are known to have it. Sets of phrases reach the tasks as bit tables of fixed size. Phrases that share a bit only make a pass read more than
it must; they never change a count.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiercast.llm import wordhash
from hiercast.session import scratch_table

#: Words of the longest phrase.
LONGEST = 4
#: One document in so many is in the sample.
SAMPLE = 8
#: Bits of the table of proposed phrases: 16 MB, whatever the number of phrases.
BITS = 1 << 27
#: Bits of one row of Spark's bitmap functions.
_ROW_BITS = 32_768

_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_WORD = ~_BREAKS & ~np.isin(np.arange(256), list(b" \t"))
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text whose phrases are counted at once, and phrases written out at once.
SLICE, _TOGETHER = 1 << 19, 20_000
#: Phrases, and bytes of them, that a task adds up before it writes them out.
HELD, HELD_BYTES = 1 << 18, 1 << 24
#: Groups of documents, one of which is noted for each phrase, and how far their number is shifted in bit tables.
GROUPS, _SHIFT = 1 << 16, 11


class Runs:
    """All runs of 1 to ``LONGEST`` words of one slice of texts that no punctuation interrupts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray):
        self.data, self.words = data, wordhash.Words(data, offsets, _WORD)
        piece = np.cumsum(_BREAKS[data])[self.words.start] if len(self.words.start) else self.words.start
        doc, total = self.words.doc, seeds[self.words.doc]
        self.places, self.hashes = [], []
        for length in range(1, LONGEST + 1):
            last = len(doc) - length + 1
            total = total[:max(last, 0)] * _BASE + self.words.hash[length - 1:]
            whole = (doc[:len(total)] == doc[length - 1:]) & (piece[:len(total)] == piece[length - 1:])
            self.places.append(np.flatnonzero(whole))
            self.hashes.append(wordhash.mixed(total))

    def texts(self, first: np.ndarray, length: int) -> pa.Array:
        """The runs of ``length`` words from the words ``first``, in lower case with single blanks."""
        at = first[:, None] + np.arange(length)
        start, size = self.words.start[at].ravel(), (self.words.end - self.words.start)[at].ravel() + 1
        ends = np.cumsum(size)
        source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)
        joined = _LOWER[self.data[np.minimum(source, len(self.data) - 1)]] if len(source) else np.zeros(0, np.uint8)
        joined[ends - 1] = 0x20
        stops = ends.reshape(-1, length)[:, -1]
        # Every run ends with a blank of its own, which the strings leave out.
        padded = pa.Array.from_buffers(pa.binary(), len(first), [
            None, pa.py_buffer(np.concatenate([[0], stops]).astype(np.int32)), pa.py_buffer(joined)])
        return pa.compute.binary_slice(padded, 0, -1).cast(pa.string())


class Tally:
    """Counts of phrases over many slices of text, by hash, so that each leaves the task about once."""

    def __init__(self):
        self.hashes, self.entry = np.zeros(0, np.uint64), np.zeros(0, int)
        self.n, self.group, self.phrases = np.zeros(0, np.int64), np.zeros(0, np.int32), []

    def add(self, hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Count the hashes, found in these groups of documents; returns where each new one first stands, in the order of its entry in ``n``."""
        each, first, n = np.unique(hashes, return_index=True, return_counts=True)
        at = np.searchsorted(self.hashes, each)
        known = (np.append(self.hashes, np.uint64(0))[at] == each) & (at < len(self.hashes))
        self.n[self.entry[at[known]]] += n[known]
        new = ~known
        self.hashes = np.insert(self.hashes, at[new], each[new])
        self.entry = np.insert(self.entry, at[new], len(self.n) + np.arange(new.sum()))
        self.n = np.concatenate([self.n, n[new]])
        self.group = np.concatenate([self.group, groups[first[new]]])
        return first[new]

    def full(self) -> bool:
        return len(self.n) > HELD or sum(batch.nbytes for batch in self.phrases) > HELD_BYTES


def _seeds(langs: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Each text's language and a hash of it, so that phrases of two languages never meet."""
    coded = langs.dictionary_encode()
    names = coded.dictionary.to_pylist()
    own = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in names], np.uint64)
    return coded, wordhash.mixed(own + _BASE)[coded.indices.to_numpy()]


def _held(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which phrases the bit table holds."""
    at = hashes & np.uint64(BITS - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _unpacked(bits) -> np.ndarray:
    return np.frombuffer(zlib.decompress(bits.value), np.uint8)


def hash_counts(texts: DataFrame, lengths: range, proposed=None, before=None) -> DataFrame:
    """(length, hash, n, group) of phrases of (lang, text, group) with as many words as ``lengths`` says.

    The group is one that has the phrase.

    ``proposed`` and ``before`` are broadcast bit tables. A longer phrase than a word counts if both its parts,
    without its last and without its first word, are proposed. With ``before``, phrases whose parts were proposed
    then don't count again, and those that do count are taken as proposed parts of longer ones.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, then = proposed and _unpacked(proposed), before and _unpacked(before)
        tallies = {length: Tally() for length in lengths}
        for batch in batches:
            (_, seeds), groups = _seeds(batch["lang"]), batch["group"].to_numpy()
            for row, data, offsets in wordhash.text_slices(batch["text"], SLICE):
                runs = Runs(data, offsets, seeds[row:])
                asked = np.zeros(len(runs.hashes[0]), bool)
                for length in lengths:
                    places = runs.places[length - 1]
                    if length > 1:
                        parts = _held(now, runs.hashes[length - 2])
                        if then is not None:
                            parts |= asked
                        asked = parts[:-1] & parts[1:]
                        if then is not None:
                            parts = _held(then, runs.hashes[length - 2])
                            asked &= ~(parts[:-1] & parts[1:])
                        places = places[asked[places]]
                    tallies[length].add(runs.hashes[length - 1][places], groups[row + runs.words.doc[places]])
                    if tallies[length].full():
                        yield _hashes(length, tallies[length])
                        tallies[length] = Tally()
        for length, tally in tallies.items():
            yield _hashes(length, tally)

    return (texts.mapInArrow(count, "length int, hash long, n long, group int")
            .groupBy("length", "hash").agg(F.sum("n").alias("n"), F.min("group").alias("group")))


def _hashes(length: int, tally: Tally) -> pa.RecordBatch:
    return pa.record_batch([pa.array(np.full(len(tally.n), length, np.int32)), pa.array(tally.hashes.view(np.int64)),
                            pa.array(tally.n[tally.entry]), pa.array(tally.group[tally.entry])], ["length", "hash", "n", "group"])


def phrase_words(texts: DataFrame, wanted, places) -> DataFrame:
    """(hash, lang, phrase, n) of the phrases in the broadcast bit table ``wanted``, read where ``places`` has their group.

    Each task also gives the number of all words of a language as ``n`` of the phrase ``""``.
    """
    names = ["hash", "lang", "phrase", "n"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, at_place, tally = _unpacked(wanted), _unpacked(places), Tally()
        for batch in batches:
            (langs, seeds), groups = _seeds(batch["lang"]), batch["group"].to_numpy()
            for row, data, offsets in wordhash.text_slices(batch["text"], SLICE):
                runs = Runs(data, offsets, seeds[row:])
                own = langs.slice(row, len(offsets) - 1).indices.to_numpy()
                sums, held = np.bincount(own, runs.words.count).astype(np.int64), np.unique(own)
                yield pa.record_batch([pa.nulls(len(held), pa.int64()), langs.dictionary.take(pa.array(held)),
                                       pa.array([""] * len(held)), pa.array(sums[held])], names)
                for length, (first, hashes) in enumerate(zip(runs.places, runs.hashes), 1):
                    first = first[_held(table, hashes[first])]
                    group = groups[row + runs.words.doc[first]]
                    here = _held(at_place, hashes[first] ^ group.astype(np.uint64) << np.uint64(_SHIFT))
                    first = first[here]
                    new = first[tally.add(hashes[first], group[here])]
                    for at in range(0, len(new), _TOGETHER):
                        some = new[at:at + _TOGETHER]
                        lang = langs.take(pa.array(runs.words.doc[some] + row)).cast(pa.string())
                        tally.phrases.append(pa.record_batch([pa.array(hashes[some].view(np.int64)), lang, runs.texts(some, length),
                                                              pa.nulls(len(some), pa.int64())], names))
                if tally.full():
                    yield from tally.phrases
                    tally = Tally()
        yield from tally.phrases

    return texts.mapInArrow(read, "hash long, lang string, phrase string, n long")


def bit_table(hashes: DataFrame, earlier: np.ndarray | None = None) -> np.ndarray:
    """A table with one bit set for each ``hash``, besides those of the ``earlier`` table."""
    place = F.col("hash").bitwiseAND(F.lit(BITS - 1).cast("long")) + 1
    rows = (hashes.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("row"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).toLocalIterator())
    table = (np.zeros(BITS // 8, np.uint8) if earlier is None else earlier.copy()).reshape(-1, _ROW_BITS // 8)
    for row in rows:
        table[row["row"] - 1] |= np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def _words(phrase: str = "phrase"):
    return F.when(F.col(phrase) == "", 0).otherwise(F.size(F.split(phrase, " ")))


def frequent_phrases(texts: DataFrame, least: int, sample: int = SAMPLE) -> DataFrame:
    """(lang, phrase, n) of every phrase of (lang, text) that occurs ``least`` times or more.

    Phrases with equal 64-bit hashes would be counted as one. The phrase ``""`` of a language has the number of all its words.
    """
    send = lambda table: texts.sparkSession.sparkContext.broadcast(zlib.compress(table, 1))
    texts = texts.withColumn("group", F.pmod(F.xxhash64("text", "lang"), F.lit(GROUPS)).cast("int"))
    some = scratch_table(texts.where(F.pmod(F.xxhash64("text", "lang", F.lit(0)), F.lit(sample)) == 0), "phrase-sample")
    bits, proposed = None, None
    for length in range(1, LONGEST):
        often = hash_counts(some, range(length, length + 1), proposed).where(F.col("n") >= max(2, -(-least // sample)))
        bits = bit_table(often, bits)
        proposed = send(bits)

    every = range(1, LONGEST + 1)
    often = scratch_table(hash_counts(texts, every, proposed).where(F.col("n") >= least), "frequent-hashes")
    parts = bit_table(often.where(F.col("length") < LONGEST))
    frequent = bit_table(often.where(F.col("length") == LONGEST), parts)
    if (parts & ~bits).any():  # the border failed
        more = scratch_table(hash_counts(texts, every[1:], send(parts), proposed).where(F.col("n") >= least), "frequent-hashes")
        often, frequent = often.unionAll(more), bit_table(more, frequent)
    places = bit_table(often.select(F.col("hash").bitwiseXOR(F.shiftleft(F.col("group").cast("long"), _SHIFT)).alias("hash")))
    read = scratch_table(phrase_words(texts, send(frequent), send(places)), "phrase-words")
    totals = read.where("hash IS NULL").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    phrases = read.where("hash IS NOT NULL").select("hash", "lang", "phrase").distinct().join(often.select("hash", "n"), "hash")
    return scratch_table(phrases.select("lang", "phrase", "n").unionAll(totals), "phrase-counts")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80, text: str = "text", lang: str = "lang",
                 sample: int = SAMPLE) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language whose parts are mostly found together.

    Texts are split at ``. , ; : ! ?`` and line breaks, and there at blanks and tabs; A to Z count as a to z.
    A phrase that occurs ``a`` times and is cut into parts that occur ``l`` and ``r`` times scores
    ``2000000 * a / (l + r)``, rounded down, at its weakest cut (the first of equal ones). Phrases within a
    longer one that has ``covered`` percent of their count or more are left out.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score. A null text is empty and a
    null language is ``und``. Repeated rows count as often as they occur. Without a frequent phrase, a
    language has no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = frequent_phrases(texts, least, sample)
    counts = found.where(_words() > 0)
    phrases = found.where(_words() > 1).select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("parts"))

    part = lambda start, size: F.array_join(F.slice("parts", start, size), " ")
    cut = F.explode(F.sequence(F.lit(1), F.size("parts") - 1)).alias("cut")
    cuts = phrases.select("*", cut).select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"),
                                           part(F.col("cut") + 1, F.size("parts") - F.col("cut")).alias("rest"))
    cuts = (cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]))
    score = F.expr("cast(a as decimal(19, 0)) * 2000000 div (cast(l as decimal(19, 0)) + r)").alias("score")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "cut", "l", "r")).alias("cut"))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.size("parts") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("parts") - size + 1), lambda start: part(start, size)))))
    longer = (phrases.where(F.size("parts") > 2).select("lang", "a", inner.alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    mostly_within = F.expr(f"cast(longer as decimal(19, 0)) * 100 >= cast(a as decimal(19, 0)) * {covered}")
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~mostly_within)
    totals = found.where(_words() == 0).select("lang", F.col("n").alias("total"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"))
