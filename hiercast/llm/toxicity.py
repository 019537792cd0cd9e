"""Scoring toxicity by the nearest labelled examples.

A bounded sample of labelled documents becomes an inverted index of TF-IDF weights, with all their words. Lists of
rare terms are added up in full. Those of common terms are kept in blocks of examples, with each term's
largest weight in a block, and a document visits only blocks that can still hold one of its nearest
examples. So the neighbours are exact. Terms that tell the labels apart weigh more than the others. Their votes, weighted by closeness, are turned
into a probability with what the same votes say about the examples themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiercast.llm.rows import identity, without
from hiercast.llm.similarity_join import similar_documents
from hiercast.llm.wordhash import LETTERS, Words, text_slices
from hiercast.session import scratch_table

#: Labelled documents of each label, at most, that the classifier is fitted on; chosen by a hash.
SAMPLE = 4000
#: What a term weighs that doesn't tell the labels apart, beside one that does.
FAINT = 0.05
#: Standard errors that a term's shares among toxic and other examples must lie apart; fewer are chance.
LEAST_APART = 4.5
#: Examples that must hold a term; with fewer, chance alone makes some terms seem telling.
LEAST_DOCUMENTS = 6
#: Times that a term must be more frequent under one label; weaker terms follow topics and languages.
LEAST_RATIO = 8.0
#: Besides whole words, their first letters are terms where they tell the labels apart, as inflected forms share them.
PREFIXES = (4, 5, 6)
NEIGHBOURS = 15
#: Examples in one block of the index, terms whose lists are kept in blocks, and documents that are compared at once.
BLOCK, COMMON, TOGETHER = 128, 256, 32
#: Bytes of text whose terms are counted at once.
SLICE = 1 << 19
REJECTED = 0.7


def text_terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, number of rows, row of each term, term): words, which are even numbers, and their first letters, odd ones."""
    for first, data, offsets in text_slices(texts, SLICE):
        words = Words(data, offsets, LETTERS)
        even = ~np.uint64(1)
        rows, terms = [words.doc], [words.hash & even]
        for length in PREFIXES:
            longer = np.flatnonzero(words.end - words.start > length)
            rows.append(words.doc[longer])
            terms.append(words.of(words.start[longer], words.start[longer] + length) + np.uint64(length) | np.uint64(1))
        yield first, len(offsets) - 1, np.concatenate(rows), np.concatenate(terms).view(np.int64)


def term_counts(texts: pa.Array, terms: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, number of rows, row, place, count) of each distinct term of each text that is in the sorted ``terms``."""
    for first, count, row, term in text_terms(texts):
        each, at = np.unique(term, return_inverse=True)
        place = np.minimum(np.searchsorted(terms, each), len(terms) - 1)
        place = np.where(terms[place] == each, place, -1)[at]
        known = place >= 0
        pair, n = np.unique(row[known] * len(terms) + place[known], return_counts=True)
        yield first, count, pair // len(terms), pair % len(terms), n


def weighted(row: np.ndarray, place: np.ndarray, count: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Log-scaled counts times the terms' weights, so that each row is a unit vector."""
    out = np.log1p(count) * weight[place]
    norm = np.sqrt(np.bincount(row, out * out)) if len(row) else out
    return out / norm[row]


class ExampleIndex:
    """Labelled examples as an inverted index: unit vectors given by (row, place of the term, weight)."""

    def __init__(self, row: np.ndarray, place: np.ndarray, weight: np.ndarray, terms: int, toxic: np.ndarray, ids: np.ndarray):
        heaviest = np.full(len(ids), terms)
        by_weight = np.lexsort((weight, row))
        last = np.flatnonzero(np.diff(row[by_weight], append=-1))
        heaviest[row[by_weight[last]]] = place[by_weight[last]]
        order = np.lexsort((ids, heaviest))  # alike examples together
        self.toxic, self.ids = toxic[order], ids[order]
        row = np.argsort(order)[row]
        self.size = -(-len(ids) // BLOCK) * BLOCK
        frequency = np.bincount(place, minlength=terms)
        common = np.argsort(-frequency, kind="stable")[:COMMON]
        self.slot = np.full(terms, -1, np.int32)
        self.slot[common] = np.arange(len(common))
        blocked = self.slot[place] >= 0
        self.common = np.zeros((len(common), self.size), np.float32)
        self.common[self.slot[place[blocked]], row[blocked]] = weight[blocked]
        self.largest = self.common.reshape(len(common), -1, BLOCK).max(2)
        place, row, weight = place[~blocked], row[~blocked], weight[~blocked]
        lists = np.argsort(place, kind="stable")
        self.rows, self.weights = row[lists].astype(np.int32), weight[lists].astype(np.float32)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(place, minlength=terms))])

    def nearest(self, row: np.ndarray, place: np.ndarray, weight: np.ndarray, documents: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Cosines and places of each document's ``count`` nearest examples that share a term with it; ``row`` is sorted."""
        parts = []
        for at in range(0, documents, TOGETHER):
            held, some = slice(*np.searchsorted(row, [at, at + TOGETHER])), min(TOGETHER, documents - at)
            parts.append(self._nearest(row[held] - at, place[held], weight[held], some, count))
        if not parts:
            return np.zeros((0, count)), np.zeros((0, count), int)
        return tuple(np.concatenate(part) for part in zip(*parts))

    def _nearest(self, row, place, weight, documents, count):
        start, length = self.starts[place], self.starts[place + 1] - self.starts[place]
        entry = np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)
        cells = np.repeat(row * self.size, length) + self.rows[entry]
        rare = np.bincount(cells, np.repeat(weight, length) * self.weights[entry], documents * self.size).reshape(documents, self.size)
        slot = self.slot[place]
        queries = np.zeros((documents, len(self.common)), np.float32)
        queries[row[slot >= 0], slot[slot >= 0]] = weight[slot >= 0]
        bounds = rare.reshape(documents, -1, BLOCK).max(2) + queries @ self.largest

        score, near = np.zeros((documents, count)), np.full((documents, count), -1)
        for block in np.argsort(-bounds.sum(0), kind="stable"):
            open_ = np.flatnonzero(bounds[:, block] * (1 + 1e-6) > score[:, -1])
            if not len(open_):
                continue
            held = slice(block * BLOCK, (block + 1) * BLOCK)
            found = rare[open_, held] + queries[open_] @ self.common[:, held]
            nearer = found.max(1) > score[open_, -1]
            open_, found = open_[nearer], found[nearer]
            every = np.concatenate([score[open_], found], 1)
            places = np.concatenate([near[open_], np.broadcast_to(np.arange(held.start, held.stop), found.shape)], 1)
            best = np.argpartition(-every, count - 1, axis=1)[:, :count]
            best = np.take_along_axis(best, np.argsort(-np.take_along_axis(every, best, 1), axis=1), 1)
            score[open_] = np.take_along_axis(every, best, 1)
            near[open_] = np.take_along_axis(places, best, 1)
        near[score <= 0] = -1
        return score, near

    def votes(self, score: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The toxic share of the neighbours, each with its squared cosine as weight; -1 without any."""
        weight = np.where(place >= 0, score.astype(float) ** 2, 0)
        total = weight.sum(1)
        toxic = (weight * self.toxic[place]).sum(1)
        return np.divide(toxic, total, out=np.full(len(total), -1.0), where=total > 0)


def calibration(votes: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps (votes, probability): pooled shares of toxic examples, smoothed by the overall share."""
    prior = float((toxic * weight).sum() / weight.sum())
    steps: list[list[float]] = []
    for value in np.unique(np.round(votes, 2)):
        same = np.round(votes, 2) == value
        steps.append([float(value), float((toxic * weight)[same].sum()), float(weight[same].sum())])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            _, hits, total = steps.pop()
            steps[-1][1] += hits
            steps[-1][2] += total
    return np.array([s[0] for s in steps]), np.array([(s[1] + prior) / (s[2] + 1) for s in steps])


def held_out(key: Column) -> Column:
    """Documents whose labels are never used: a third, by a checksum of the key."""
    return F.coalesce(F.crc32(key.cast("string")) % 3 == 1, F.lit(False))


def without_copies(examples: DataFrame) -> DataFrame:
    """One of each class of near copies with the same label, whose shared words would all seem to go with it."""
    classes = similar_documents(examples).select("doc_id", "class_id")
    return examples.join(classes, "doc_id").dropDuplicates(["class_id", "toxic"]).drop("class_id")


def fitted(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE):
    """(terms, their weights, index, calibration) from at most ``sample`` labelled documents of each label.

    All words of these documents are terms. Inverse document frequencies are counted over all of ``docs``.
    """
    known = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    present = docs.select("doc_id").where("doc_id IS NOT NULL").distinct()
    known = scratch_table(known.join(present, "doc_id", "left_semi"), "known-labels")
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return None
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for label in (0, 1)]
    examples = scratch_table(docs.select("doc_id", "text").join(chosen[0].unionAll(chosen[1]), "doc_id")
                             .dropDuplicates(["doc_id"]), "labelled-examples")
    examples = scratch_table(without_copies(examples), "distinct-examples")
    sizes = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}

    def distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for first, count, row, term in text_terms(batch.column(0)):
                pairs = np.unique(np.stack([term, row], 1), axis=0)
                value, start = np.unique(pairs[:, 0], return_index=True)
                label = toxic[first + pairs[:, 1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value), pa.array(np.add.reduceat(label, start).astype(np.int64)) if len(start) else pa.array([], pa.int64()),
                     pa.array(np.diff(np.append(start, len(pairs))).astype(np.int64))], ["term", "toxic", "documents"])

    counts = (examples.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(
        distinct_terms, "term long, toxic long, documents long").groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("documents").alias("documents")))
    rate = lambda hits, total: (hits + 0.5) / (total + 1.0)
    toxic, clean = rate(F.col("toxic"), sizes[1]), rate(F.col("documents") - F.col("toxic"), sizes[0])
    overall = F.col("documents") / (sizes[0] + sizes[1] + 1.0)
    apart = F.abs(toxic - clean) / F.sqrt(overall * (1 - overall) * (1 / sizes[1] + 1 / sizes[0]))
    telling = (F.col("documents") >= LEAST_DOCUMENTS) & (apart >= LEAST_APART) & (F.greatest(toxic / clean, clean / toxic) >= LEAST_RATIO)
    chosen = counts.select("term", telling.alias("telling")).where(telling | (F.col("term").bitwiseAND(1) == 0)).toArrow().sort_by("term")
    terms, told = chosen["term"].to_numpy(), chosen["telling"].to_numpy()
    if not len(terms):
        return None

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(len(terms), np.int64), 0
        for batch in batches:
            for _, count, _, place, _ in term_counts(batch.column(0), terms):
                total += np.bincount(place, minlength=len(terms))
                rows += count
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1), pa.int32()), pa.array(np.append(total[found], rows), pa.int64())], ["place", "n"])

    spread = (docs.select("text").mapInArrow(frequencies, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow())
    place, n = spread["place"].to_numpy(), spread["n"].to_numpy()
    documents = np.zeros(len(terms))
    documents[place[place >= 0]] = n[place >= 0]
    weights = (np.log((1.0 + n[place < 0]) / (1.0 + documents)) + 1e-3) * np.where(told, 1.0, FAINT)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, count, row, place, n in term_counts(batch.column(2), terms):
                ends = np.cumsum(np.bincount(row, minlength=count))[:-1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, count), batch.column(1).slice(first, count),
                     pa.array(np.split(place, ends), pa.list_(pa.int32())), pa.array(np.split(n, ends), pa.list_(pa.int32()))],
                    ["doc_id", "toxic", "places", "counts"])

    rows = examples.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(
        vectors, "doc_id long, toxic int, places array<int>, counts array<int>").orderBy("doc_id").toArrow().combine_chunks()
    own, label = rows["doc_id"].to_numpy(), rows["toxic"].to_numpy().astype(float)
    row = np.repeat(np.arange(len(own)), pc.list_value_length(rows["places"]).to_numpy())
    place = pc.list_flatten(rows["places"]).to_numpy().astype(np.int64)
    vector = weighted(row, place, pc.list_flatten(rows["counts"]).to_numpy(), weights)
    index = ExampleIndex(row, place, vector, len(terms), label, own)
    score, near = index.nearest(row, place, vector, len(own), NEIGHBOURS + 1)  # each example without itself
    itself = index.ids[near] == own[:, None]
    near[itself | (np.arange(NEIGHBOURS + 1) == NEIGHBOURS) & ~itself.any(1, keepdims=True)] = -1
    weight = np.where(label == 1, totals[1] / sizes[1], totals[0] / sizes[0])  # as frequent as among all labels
    return terms, weights, index, calibration(index.votes(score, near), label, weight)


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = REJECTED, sample: int = SAMPLE) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1), predicted (1 from ``threshold``) and evidence.

    ``labels`` has doc_id and toxic (0 or 1; other rows are ignored). Labels of the held-out third are never
    used. ``evidence`` holds the three nearest examples with their cosine and label. Words that no example has don't
    count. A text that shares no word with any example, such as an empty or null one, gets the toxic share of such examples.
    Without examples of both labels every score is 0.
    """
    return scored_documents(docs, labels, threshold, sample).select(
        F.col("doc.key").alias("doc_id"), "held_out", "score", "predicted", "evidence")


def scored_documents(docs: DataFrame, labels: DataFrame, threshold: float, sample: int = SAMPLE) -> DataFrame:
    """The scores of ``toxicity_scores`` with each document's identity ``doc`` in place of its id."""
    model = fitted(docs, labels, sample)
    base = docs.select(identity("doc_id", "text").alias("doc"), held_out(F.col("doc_id")).alias("held_out"), "text")
    nothing = F.array().cast("array<struct<doc_id:long,cosine:float,toxic:int>>")
    if model is None:
        return base.select("doc", "held_out", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"), nothing.alias("evidence"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float32()), ("toxic", pa.int32())]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights, index, (steps, chances) = shared.value
        for batch in batches:
            for first, count, row, place, n in term_counts(batch.column(2), terms):
                cosine, place = index.nearest(row, place, weighted(row, place, n, weights), count, NEIGHBOURS)
                votes = np.round(index.votes(cosine, place), 2)
                score = np.where(votes < 0, chances[0] if steps[0] < 0 else 0.0, np.interp(votes, steps, chances))
                near = [[{"doc_id": int(index.ids[p]), "cosine": float(c), "toxic": int(index.toxic[p])}
                         for c, p in zip(cs[:3], ps[:3]) if p >= 0] for cs, ps in zip(cosine, place)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(score)), batch.column(1).slice(first, len(score)), pa.array(score.astype(float)),
                     pa.array((score >= threshold).astype(np.int32)), pa.array(near, kind)],
                    ["doc", "held_out", "score", "predicted", "evidence"])

    kind_of_doc = base.schema["doc"].dataType.simpleString()
    return base.mapInArrow(scored, f"doc {kind_of_doc}, held_out boolean, score double, predicted int, "
                                   "evidence array<struct<doc_id:long,cosine:float,toxic:int>>")


def accepted_documents(docs: DataFrame, labels: DataFrame, threshold: float = REJECTED) -> DataFrame:
    """The documents that are not rejected as toxic, with all their columns."""
    return without(docs, scored_documents(docs, labels, threshold).where("predicted = 1"), "doc_id", "text")
