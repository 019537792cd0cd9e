"""Hard negatives: vectors of another label that lie almost as near to an anchor as its positives.

Both searches are threshold joins on inner products. A block of vectors is held as an inverted index, one list of
components for each dimension. With a threshold, a vector is left out of the lists of its last dimensions
as long as their norm alone can't reach it. The lists of the other dimensions give partial scores, and only
pairs whose partial score and remaining norms reach the threshold are scored exactly. Anchors that find too few
vectors repeat the search with a lower threshold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiercast.session import scratch_table

#: Vectors and anchors that one task holds at once.
BLOCK, ANCHORS = 20_000, 2_000
#: Dimensions whose lists are added up together, and anchors that do so together.
_STEP, _TOGETHER = 8, 128
#: Thresholds of the search for positives, as shares of the largest product of norms; the last lets all pass.
_NEARNESS = (0.8, 0.6, 0.45, 0.3, 0.15, -np.inf)
#: Thresholds of the search for negatives, between the lowest positive score (0) and the end of its window (1).
_DEPTHS = (0.25, 0.5, 1.0)


def _remaining_norms(values: np.ndarray) -> np.ndarray:
    """The norms of what follows after 0, 8, 16, … dimensions, and after the last."""
    squares = np.cumsum((values ** 2)[:, ::-1], 1)[:, ::-1][:, ::_STEP]
    return np.sqrt(np.concatenate([squares, np.zeros((len(values), 1))], 1))


class Postings:
    """Whole-numbered vectors, searched by threshold."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        values = vectors.astype(float)
        self.order = np.argsort(-(values ** 2).sum(0), kind="stable")
        self.values = values[:, self.order]
        self.rest = _remaining_norms(self.values)

    def reaching(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, vector, score) of every pair whose inner product is ``least`` of the query or more."""
        asked = queries.astype(float)[:, self.order]
        norms = np.sqrt((asked ** 2).sum(1))
        # A vector leaves the lists where the norm of its remaining dimensions can't reach any query's threshold.
        lowest = np.min(np.divide(least, norms, out=np.full(len(least), -np.inf), where=norms > 0))
        within = self.rest >= (lowest * (1 - 1e-9) if lowest > 0 else -np.inf)
        lists = np.minimum(within.sum(1), self.rest.shape[1] - 1)
        by_length = np.argsort(-lists, kind="stable")
        by_length = by_length[within[by_length, 0]]
        lists = lists[by_length]
        scores = np.zeros((len(queries), len(by_length)))
        for step in range(lists[0] if len(lists) else 0):
            held, at = np.searchsorted(-lists, -step, "left"), slice(step * _STEP, (step + 1) * _STEP)
            scores[:, :held] += asked[:, at] @ self.values[by_length[:held], at].T
        bound = scores + _remaining_norms(asked)[:, lists] * self.rest[by_length, lists]
        slack = 1e-9 * norms[:, None] * self.rest[by_length, 0] + 1e-6
        query, vector = np.nonzero(bound + slack >= least[:, None])
        vector = by_length[vector]
        if len(by_length) and norms.max() * self.rest[:, 0].max() >= 2**56:
            raise OverflowError("inner products of 2**56 or more")
        exact = np.zeros(len(query), np.int64)
        for at in range(0, len(query), 1 << 18):
            part = slice(at, at + (1 << 18))
            exact[part] = (queries[query[part]] * self.vectors[vector[part]]).sum(1)
        good = exact >= least[query]
        return query[good], vector[good], exact[good]


def _first(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, keep: int) -> np.ndarray:
    """Places of the ``keep`` highest scores of each group, ties to the smaller id."""
    order = np.lexsort((ids, -scores, groups))
    ranked = groups[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < keep]


def _stacked(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64)


def _positives(anchors: pd.DataFrame, pool: pd.DataFrame, keep: int) -> pd.DataFrame:
    """(anchor_id, vec_id, score): the first ``keep`` vectors of each anchor's own label."""
    found = []
    for label, asking in anchors.groupby("label"):
        same = pool[pool["label"] == label]
        if same.empty:
            continue
        postings, ids = Postings(_stacked(same["vector"])), same["vec_id"].to_numpy()
        longest = postings.rest[:, 0].max()
        for at in range(0, len(asking), _TOGETHER):
            part = asking.iloc[at:at + _TOGETHER]
            own, queries = part["anchor_id"].to_numpy(), _stacked(part["vector"])
            reach = np.sqrt((queries.astype(float) ** 2).sum(1)) * longest
            left = np.arange(len(part))
            for share in _NEARNESS:
                least = reach[left] * share if np.isfinite(share) else np.full(len(left), -np.inf)
                query, vector, score = postings.reaching(queries[left], least)
                other = ids[vector] != own[left[query]]
                query, vector, score = query[other], vector[other], score[other]
                full = np.bincount(query, minlength=len(left)) >= min(keep, len(ids)) if np.isfinite(share) else np.full(len(left), True)
                best = _first(query, score, ids[vector], keep)
                best = best[full[query[best]]]
                found.append(pd.DataFrame({"anchor_id": own[left[query[best]]], "vec_id": ids[vector[best]], "score": score[best]}))
                left = left[~full]
                if not len(left):
                    break
    return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "vec_id": [], "score": []})


def _negatives(anchors: pd.DataFrame, pool: pd.DataFrame, keep: int, floor: int) -> pd.DataFrame:
    """The first ``keep`` vectors of other labels in the window under each positive of each anchor."""
    postings, ids, labels = Postings(_stacked(pool["vector"])), pool["vec_id"].to_numpy(), pool["label"].to_numpy()
    found = []
    for at in range(0, len(anchors), _TOGETHER):
        part = anchors.iloc[at:at + _TOGETHER]
        queries, own = _stacked(part["vector"]), part["label"].to_numpy()
        lowest = np.array([min(scores) for scores in part["scores"]])
        left = np.arange(len(part))
        for depth in _DEPTHS:
            least = lowest[left] * (1 - depth * (100 - floor) / 100)
            query, vector, score = postings.reaching(queries[left], least - 1e-6 * np.abs(least))
            other = labels[vector] != own[left[query]]
            query, vector, score = left[query[other]], vector[other], score[other]
            full = np.full(len(part), True)
            results = []
            for nth in range(max(map(len, part["scores"]))):
                has = np.array([len(scores) > nth for scores in part["scores"]])
                top = np.array([scores[nth] if len(scores) > nth else -1 for scores in part["scores"]])
                inside = np.flatnonzero(has[query] & (score <= top[query]) & (100 * score >= floor * top[query]))
                best = inside[_first(query[inside], score[inside], ids[vector[inside]], keep)]
                full &= ~has | (np.bincount(query[best], minlength=len(part)) == keep)
                results.append((nth, best))
            done = full | (depth == _DEPTHS[-1])
            for nth, best in results:
                best = best[done[query[best]]]
                rows = part.iloc[query[best]]
                found.append(pd.DataFrame({
                    "anchor_id": rows["anchor_id"].to_numpy(), "positive_id": [row[nth] for row in rows["positives"]],
                    "positive_score": [row[nth] for row in rows["scores"]], "negative_id": ids[vector[best]], "negative_score": score[best]}))
            left = left[~done[left]]
            if not len(left):
                break
    return pd.concat(found)


def _met(anchors: DataFrame, pool: DataFrame, search, schema: str) -> DataFrame:
    """The results of ``search`` for every block of anchors with every block of vectors of the same length."""
    parallel = anchors.sparkSession.sparkContext.defaultParallelism
    blocks, groups = max(parallel, -(-pool.count() // BLOCK)), max(1, -(-anchors.count() // ANCHORS))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = lambda key, count: F.pmod(F.xxhash64(key), F.lit(count)).cast("int")
    asked = anchors.withColumn("dim", F.size("vector")).withColumn("group", dealt("anchor_id", groups)).withColumn("block", every(blocks))
    stored = pool.withColumn("dim", F.size("vector")).withColumn("block", dealt("vec_id", blocks)).withColumn("group", every(groups))
    names = [part.split()[0] for part in schema.split(", ")]

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return search(left, right)[names] if len(left) and len(right) else pd.DataFrame({name: [] for name in names})

    keys = ["dim", "block", "group"]
    return asked.groupBy(keys).cogroup(stored.groupBy(keys)).applyInPandas(meet, schema)


def whole_numbered(vectors: DataFrame, key: str, embedding: str, label: str, scale: int) -> DataFrame:
    """(vec_id, label, vector) with components ``floor(scale * x)``, one row for each key.

    Rows without a key or label, or with a null or non-finite component, are left out. Of several rows with one
    key, the one with the smallest label, then vector, counts.
    """
    values = F.col(embedding).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(embedding).isNotNull()).where(finite)
    whole = F.transform(values, lambda x: F.floor(x * scale)).alias("vector")
    return (rows.select(F.col(key).cast("long").alias("vec_id"), F.struct(F.col(label).cast("long").alias("label"), whole).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector"))


def hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, floor: int = 80, scale: int = 256,
                   key: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives for each anchor, which is each vector whose key is divisible by ``every``, and each of its positives.

    A vector's score is its inner product with the anchor, after all components became ``floor(scale * x)``.
    Positives are the first ``positives`` other vectors of the anchor's label. For each of them, the first
    ``negatives`` vectors of other labels are returned that score no more than it and ``floor`` percent of it or
    more. Higher scores come first, ties to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. Vectors of
    different lengths never meet. See ``whole_numbered`` for rows that take no part and for repeated keys. Scores of
    2**56 or more are an error.
    """
    rows = scratch_table(whole_numbered(vectors, key, embedding, label, scale), "whole-numbered-vectors")
    # Of equal vectors, an anchor can only ever return the first few.
    equal = Window.partitionBy("vector", "label").orderBy("vec_id")
    nth = F.row_number().over(equal)
    pool = scratch_table(rows.withColumn("nth", nth).where(F.col("nth") <= max(positives + 1, negatives)).drop("nth"), "candidate-vectors")
    anchors = rows.where(F.pmod("vec_id", F.lit(every)) == 0).withColumnRenamed("vec_id", "anchor_id")

    found = _met(anchors, pool, lambda asked, stored: _positives(asked, stored, positives), "anchor_id long, vec_id long, score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("nth", F.row_number().over(best)).where((F.col("nth") <= positives) & (F.col("score") >= 0))
    windows = found.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("nth", "vec_id", "score"))).alias("found"))
    asked = scratch_table(anchors.join(windows, "anchor_id").select(
        "anchor_id", "label", "vector", F.col("found.vec_id").alias("positives"), F.col("found.score").alias("scores")), "anchors")

    found = _met(asked, pool, lambda asked, stored: _negatives(asked, stored, negatives, floor),
                 "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
