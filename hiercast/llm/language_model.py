"""A hidden Markov language model over words, trained on all partitions at once.

The model walks through latent states and emits symbols: frequent words have their own, other words
share one by their ending. A word then follows its symbol in proportion to its count, so the model
covers any vocabulary while its own size stays fixed. Baum-Welch counts are summed over partitions,
and a scaled forward recursion gives the exact likelihood of each text.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiercast.llm.wordhash import Words, text_slices
from hiercast.session import scratch_table

STATES = 8
#: Frequent words with a symbol of their own, and symbols that other words share by their ending.
OWN_SYMBOLS, ENDINGS = 8190, 1024
ENDING_BYTES = 3
#: Frequent words whose counts every task holds; the counts of others are joined.
HELD_WORDS = 1 << 16
#: Training texts fall into parts of these shares. A visit of the schedule replaces a part's counts, so
#: the first ones are cheap and each text has its say.
PARTS = (1 / 32, 1 / 32, 1 / 16, 1 / 8, 1 / 4, 1 / 2)
SCHEDULE = (0, 0, 0, 0, 0, 0, 1, 1, 1, 2, 2, 3, 4, 5)
#: Weight, in words, of the overall symbol frequencies in each state.
SMOOTHING = 50.0
#: Words of texts whose recursions run side by side.
BATCH_WORDS = 1 << 17
#: Stands for the end of a text.
END = np.int64(0)


def held_out(key: Column) -> Column:
    """Documents that the model never learns from: a fifth, by a checksum of the key."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 1, F.lit(False))


def endings(words: Words) -> np.ndarray:
    return (words.of(np.maximum(words.start, words.end - ENDING_BYTES), words.end) % np.uint64(ENDINGS)).astype(np.int32)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, ending, n) for each distinct word hash in the texts; the end of a text is a word."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size, texts = [], 0, 0

        def merged() -> pa.RecordBatch:
            word, ending, n = (np.concatenate(x) for x in zip(*pending))
            value, first, place = np.unique(word, return_index=True, return_inverse=True)
            return value, ending[first], np.bincount(place, n).astype(np.int64)

        def batch_of(word, ending, n):
            return pa.RecordBatch.from_arrays([pa.array(word), pa.array(ending), pa.array(n)], ["word", "ending", "n"])

        for batch in batches:
            texts += batch.num_rows
            for _, data, offsets in text_slices(batch.column(0)):
                words = Words(data, offsets)
                value, first, n = np.unique(words.hash.view(np.int64), return_index=True, return_counts=True)
                pending.append((value, endings(words)[first], n))
                size += len(value)
                if size > 1 << 20:
                    pending = [merged()]
                    size = len(pending[0][0])
                    if size > 1 << 19:
                        yield batch_of(*pending[0])
                        pending, size = [], 0
        if pending:
            yield batch_of(*merged())
        yield batch_of(np.array([END]), np.array([-1], np.int32), np.array([texts]))

    return (docs.select("text").mapInArrow(counted, "word long, ending int, n long")
            .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")).where("n > 0"))


class Hmm:
    """Start, transition and emission probabilities, with the exact recursions over batches of texts."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit  # (K), (K, K), (symbols, K)

    @classmethod
    def first(cls, share: np.ndarray, states: int, seed: int) -> Hmm:
        rng = np.random.default_rng(seed)
        emit = (share[:, None] + 1e-12) * rng.uniform(0.5, 1.5, (len(share), states))
        move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(0))

    @classmethod
    def from_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray, share: np.ndarray) -> Hmm:
        states = len(start)
        emit = emit + SMOOTHING * share[:, None]
        move = move + 0.1 + np.eye(states)
        start = start + 1.0
        return cls(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))

    def forward(self, symbols: np.ndarray, active: np.ndarray, keep: bool = False):
        """Log10 likelihood by text for a (time, text) matrix; ``active`` texts at each time come first."""
        texts = symbols.shape[1]
        total, state = np.zeros(texts), np.zeros((texts, len(self.start)))
        trail, scales = [], []
        for at, count in enumerate(active):
            before = self.start if at == 0 else state[:count] @ self.move
            now = before * self.emit[symbols[at, :count]]
            scale = now.sum(1)
            now /= scale[:, None]
            state[:count] = now
            total[:count] += np.log10(scale)
            if keep:
                trail.append(now)
                scales.append(scale)
        return (total, trail, scales) if keep else total

    def counts(self, symbols: np.ndarray, active: np.ndarray):
        """Expected starts, moves and emissions (state by text and time) by Baum-Welch."""
        _, trail, scales = self.forward(symbols, active, keep=True)
        states = len(self.start)
        move = np.zeros((states, states))
        later = np.ones((symbols.shape[1], states))
        seen, weights = [], []
        for at in range(len(active) - 1, -1, -1):
            count = active[at]
            here = trail[at] * later[:count]
            seen.append(symbols[at, :count])
            weights.append(here)
            if at:
                ahead = later[:count] * self.emit[symbols[at, :count]] / scales[at][:, None]
                move += trail[at - 1][:count].T @ ahead
                later[:count] = ahead @ self.move.T
        return weights[-1].sum(0), move * self.move, np.concatenate(seen), np.concatenate(weights)


def side_by_side(codes: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of like length as (places, (time, text) matrix, texts active at each time)."""
    length = np.array([len(c) for c in codes])
    order = np.argsort(-length, kind="stable")
    at = 0
    while at < len(order):
        count = max(1, BATCH_WORDS // max(1, length[order[at]]))
        places = order[at:at + count]
        table = np.zeros((length[places[0]], len(places)), np.uint16)
        for column, place in enumerate(places):
            table[:length[place], column] = codes[place]
        active = np.searchsorted(-length[places], -np.arange(len(table)), "left")
        yield places, table, active
        at += count


def encoded(docs: DataFrame, held: tuple, own: int) -> DataFrame:
    """Each text as symbols (16 bits each), with the words whose counts no task holds."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(pickle.dumps(held))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, count, symbol = pickle.loads(shared.value)
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(batch.num_columns - 1)):
                words = Words(data, offsets)
                value = words.hash.view(np.int64)
                place = np.minimum(np.searchsorted(word, value), len(word) - 1)
                known = word[place] == value
                code = np.where(known & (symbol[place] >= 0), symbol[place], own + endings(words)).astype(np.uint16)
                texts = len(offsets) - 1
                logs = np.bincount(words.doc, np.where(known, np.log10(count[place] + 0.5), 0), texts)
                ends = np.cumsum(words.count)
                rare = np.split(value[~known], np.cumsum(np.bincount(words.doc[~known], minlength=texts))[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(first, texts) for i in range(batch.num_columns - 1)] + [
                        pa.array(words.count + 1), pa.array(np.bincount(words.doc[known], minlength=texts)), pa.array(logs),
                        pa.array([code[e - n:e].tobytes() for e, n in zip(ends, words.count)], pa.binary()),
                        pa.array(rare, pa.list_(pa.int64()))],
                    ["doc_id", "held_out", "part", "n_tokens", "n_held", "held_logs", "codes", "rare"])

    part = F.lit(len(PARTS) - 1)
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / float(1 << 20)
    for at in range(len(PARTS) - 2, -1, -1):
        part = F.when(place < sum(PARTS[:at + 1]), at).otherwise(part)
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), part.alias("part"), "text")
    rows = rows.withColumn("part", F.when(F.col("held_out"), -1).otherwise(F.col("part")))
    key = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {key}, held_out boolean, part int, n_tokens long, n_held long, "
                                   "held_logs double, codes binary, rare array<long>")


def with_end(codes: pa.Array, end: int) -> list[np.ndarray]:
    return [np.append(np.frombuffer(c.as_buffer(), np.uint16), np.uint16(end)) for c in codes]


def trained(texts: DataFrame, share: np.ndarray, states: int, seed: int) -> Hmm:
    """Fit by Baum-Welch: a visit sums a part's expected counts over its partitions; all latest counts make the model."""
    size, spark = len(share), texts.sparkSession
    model, latest = Hmm.first(share, states, seed), {}
    for part in SCHEDULE:
        shared = spark.sparkContext.broadcast(pickle.dumps(model))

        def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hmm = pickle.loads(shared.value)
            start, move, emit = np.zeros(states), np.zeros((states, states)), np.zeros((size, states))
            for batch in batches:
                for _, table, active in side_by_side(with_end(batch.column(0), size - 1)):
                    first, moves, seen, weights = hmm.counts(table, active)
                    start += first
                    move += moves
                    for state in range(states):
                        emit[:, state] += np.bincount(seen, weights[:, state], size)
            every = np.concatenate([start[None], move, emit])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(every), dtype=np.int32)), *[pa.array(every[:, s].copy()) for s in range(states)]],
                ["place", *[f"s{s}" for s in range(states)]])

        names = [f"s{s}" for s in range(states)]
        rows = (texts.where(F.col("part") == part).select("codes")
                .mapInArrow(expected, "place int, " + ", ".join(f"{n} double" for n in names))
                .groupBy("place").agg(*[F.sum(n).alias(n) for n in names]).toPandas())
        every = np.zeros((1 + states + size, states))
        every[rows["place"].to_numpy(int)] = rows[names].to_numpy(float)
        latest[part] = every
        total = sum(latest.values())
        model = Hmm.from_counts(total[0], total[1:1 + states], total[1 + states:], share)
    return model


def text_scores(docs: DataFrame, states: int = STATES, seed: int = 5) -> DataFrame:
    """One row per document: how likely its whole text is, for a unigram model and the hidden Markov model.

    Learns from documents that are not held out. Returns doc_id, held_out, n_tokens (words, with A to Z in
    lower case, and one end), n_known (tokens seen in training), train_tokens, base_score (log10, by
    counts with half a count for each word and for an unseen one) and score (log10, by the model).
    A null text is empty. Words are told apart by 64-bit hashes. Equal rows are documents of their own.
    """
    docs = docs.select("doc_id", "text")
    counts = scratch_table(word_counts(docs.where(~held_out(F.col("doc_id")))), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scale = tokens + 0.5 * (distinct + 1)
    top = counts.where(F.col("word") != int(END)).orderBy(F.desc("n"), "word").limit(HELD_WORDS).toPandas()
    ends = (counts.where(F.col("word") == int(END)).select("n").first() or [0])[0]
    rank = np.arange(len(top))
    symbol = np.where(rank < OWN_SYMBOLS, rank, -1)
    order = np.argsort(top["word"].to_numpy(np.int64))
    held = (np.append(top["word"].to_numpy(np.int64)[order], np.iinfo(np.int64).max),
            np.append(top["n"].to_numpy(float)[order], 0.0), np.append(symbol[order], -1))

    own = min(OWN_SYMBOLS, len(top))
    share = np.zeros(own + ENDINGS + 1)
    share[own:-1] = 0.5  # an unseen word of each ending
    for row in counts.where("ending >= 0").groupBy("ending").agg(F.sum(F.col("n") + 0.5).alias("n")).collect():
        share[own + row["ending"]] += row["n"]
    np.subtract.at(share, own + top["ending"].to_numpy(int)[:own], top["n"].to_numpy(float)[:own] + 0.5)
    share[:own] = top["n"].to_numpy(float)[:own] + 0.5
    share[-1] = ends + 0.5
    share /= scale

    texts = encoded(docs, held, own)
    texts = scratch_table(texts.withColumn("row", F.monotonically_increasing_id()), "encoded-texts", ["part"])
    model = trained(texts, share / share.sum(), states, seed)
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps((model, np.log10(share))))

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hmm, logs = pickle.loads(shared.value)
        for batch in batches:
            codes = with_end(batch.column(0), len(logs) - 1)
            gain = np.zeros(len(codes))
            for places, table, active in side_by_side(codes):
                gain[places] = hmm.forward(table, active)
            gain -= [logs[c].sum() for c in codes]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(gain)], [*batch.schema.names[1:], "gain"])

    kept = texts.select("codes", "row", "doc_id", "held_out", "n_tokens", "n_held", "held_logs")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema.fields[1:])
    scored = kept.mapInArrow(gains, schema + ", gain double")
    rare = (texts.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"), F.count("n").alias("n_rare")))
    none = F.lit(0)
    base = (F.col("held_logs") + F.coalesce("rare_logs", F.lit(0.0)) + F.lit(float(np.log10(ends + 0.5)))
            - F.col("n_tokens") * F.lit(float(np.log10(scale))))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_held") + F.coalesce("n_rare", none) + (1 if ends else 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("gain")).alias("score"))
