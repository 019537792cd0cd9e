import math
import random

import numpy as np
import pytest

from hiercast.llm import hard_negatives
from hiercast.llm.hard_negatives import Postings

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows, every, positives=5, negatives=5):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, query, label in usable:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i, other) for i, v, other in usable
                        if i != anchor and len(v) == len(query))
        for high, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and 80 * -high <= 100 * -s[0] <= 100 * -high][:negatives]
            out += [(anchor, positive, rank, i, -high, -score) for rank, (score, i, _) in enumerate(inside, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors around a few centres, with copies, opposite and zero vectors, and unusable rows."""
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, 0.7) for c in rng.choice(centres)], rng.randrange(4)) for i in range(500)]
    rows += [(1000 + i, centres[0], i % 3) for i in range(100)]  # copies
    rows += [(2000 + i, [0.0] * 12, i % 2) for i in range(12)]
    rows += [(3000 + i, [-c / 9 for c in centres[i % 4]], 7) for i in range(20)]  # a label that lies far from all others
    rows += [(4000, None, 1), (4010, [math.nan] * 12, 1), (4020, [None] + [1.0] * 11, 1), (4030, [math.inf] * 12, 2),
             (4040, centres[1], None), (None, centres[1], 1), (4050, [1.0, 2.0], 1), (4060, [2.0, 2.0], 1), (4061, [1.0, 2.0], 2),
             (4070, [], 1), (4071, [], 1), (4072, [], 2), (4080, centres[2], 99)]
    return rows


@pytest.mark.parametrize("block", [20_000, 60])
def test_equals_brute_force(spark, vectors, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", block)
    found = hard_negatives.hard_negatives(spark.createDataFrame(vectors, SCHEMA).repartition(3), every=10)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == brute_force(vectors, 10)


def test_a_threshold_loses_no_pair():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-50, 50, (300, 30)) * rng.integers(0, 3, (300, 1))
    queries = rng.integers(-50, 50, (40, 30))
    all_scores = queries @ vectors.T
    for least in (-20_000, 0, 1, 10_000, 40_000, 10**6):
        query, vector, score = Postings(vectors).reaching(queries, np.full(40, float(least)))
        assert sorted(zip(query, vector)) == sorted(zip(*np.nonzero(all_scores >= least)))
        assert (score == all_scores[query, vector]).all()


def test_repeated_keys_and_an_empty_table(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (0, [9.0, 0.0], 2), (1, [1.0, 0.1], 1), (2, [0.9, 0.0], 3)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA))
    assert [tuple(r)[:4] for r in found.collect()] == [(0, 1, 1, 2)]
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []
