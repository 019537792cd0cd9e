import math

import numpy as np
import pytest

from hiercast.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, every=50, k=5):
    good = {i: np.array(v, float) for i, v, _ in rows if i is not None and v is not None
            and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    ids = np.array(sorted(good))
    unit = np.stack([good[i] / np.linalg.norm(good[i]) for i in ids])
    out = {}
    for i in ids[ids % every == 0]:
        score = np.round(unit @ unit[ids == i][0], 12)
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
        out[int(i)] = [(int(ids[j]), float(score[j])) for j in order]
    return out


@pytest.mark.parametrize("count", [4000, 9000])  # codes of one rotation, and of two
def test_recall_and_exact_scores(spark, count):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in np.float32(rng.normal(size=64))], 0) for i in range(count)]
    rows += [(10000 + i, rows[50][1], 0) for i in range(300)]  # one vector many times
    rows += [(20000, None, 0), (20050, [0.0] * 64, 0), (20100, [None] + [1.0] * 63, 0), (20150, [float("nan")] * 64, 0), (None, rows[1][1], 0)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    truth, got = brute(rows), {}
    for r in found:
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(got) == set(truth) and all(sorted(x) == [1, 2, 3, 4, 5] for x in got.values())
    hits = sum(len({v for v, _ in got[q].values()} & {v for v, _ in truth[q]}) for q in truth)
    assert hits / (5 * len(truth)) >= 0.9
    assert [got[50][r][0] for r in range(1, 6)] == [10000, 10001, 10002, 10003, 10004]


def test_few_vectors_are_all_found(spark):
    rows = [(i, [float(i == j) + 0.1 for j in range(7)], 0) for i in range(4)] + [(50, [1.0] * 7, 0)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA)).collect()
    truth = brute(rows)
    assert {q: [v for v, _ in x] for q, x in truth.items()} == {
        q: [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in truth}


def test_no_vectors(spark):
    assert neighbours.nearest_neighbours(spark.createDataFrame([], SCHEMA)).count() == 0


def test_buckets_get_finer_and_keep_their_recall():
    rng, shares = np.random.default_rng(1), []
    for count in (2000, 30_000):
        vectors = rng.normal(size=(count, 64)).astype(np.float32)
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        queries = np.arange(100)
        near = vectors[queries] @ vectors.T
        near[queries, queries] = -2
        true = np.argsort(-near, axis=1)[:, :5]
        finer = neighbours.finer_axes(count, 64)
        parts = math.prod(2 * axes for axes in finer)
        met = np.zeros((len(queries), count), bool)
        for table in range(neighbours.TABLES):
            stored = neighbours.nearest_codes(vectors, 1, finer, [41, table])[:, 0]
            asked = neighbours.nearest_codes(vectors[queries], math.ceil(neighbours.PROBES * parts**0.7), finer, [41, table])
            met |= np.stack([np.isin(stored, codes) for codes in asked])
        assert met[queries[:, None], true].mean() >= 0.9
        shares.append(met.mean())
    assert shares[1] < 0.8 * shares[0]


def test_very_small_and_large_components(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 8))
    rows = [(i, [float(x) for x in v * 10.0 ** (-200 if i % 2 else 200)], 0) for i, v in enumerate(base)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    truth = brute([(i, list(v), 0) for i, v in enumerate(base)])
    first = {r.query_id: r.score for r in found if r["rank"] == 1}
    assert {q: round(score, 9) for q, score in first.items()} == {q: round(x[0][1], 9) for q, x in truth.items()}
