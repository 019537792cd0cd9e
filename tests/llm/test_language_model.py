import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np

from hiercast.llm import language_model as lm


def test_forward_and_counts_match_all_paths():
    rng = np.random.default_rng(0)
    unit = lambda x, axis: x / x.sum(axis, keepdims=True)
    model = lm.Hmm(unit(rng.random(3), 0), unit(rng.random((3, 3)), 1), unit(rng.random((4, 3)), 0))
    texts = [np.array(t, np.uint16) for t in ([0, 3, 1, 2], [2, 2], [1], [3, 0, 0])]
    start, move, emit, logs = np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3)), np.zeros(4)
    for i, text in enumerate(texts):
        paths = {}
        for path in itertools.product(range(3), repeat=len(text)):
            p = model.start[path[0]] * model.emit[text[0], path[0]]
            for a, b, symbol in zip(path, path[1:], text[1:]):
                p *= model.move[a, b] * model.emit[symbol, b]
            paths[path] = p
        total = sum(paths.values())
        logs[i] = math.log10(total)
        for path, p in paths.items():
            start[path[0]] += p / total
            for a, b in zip(path, path[1:]):
                move[a, b] += p / total
            for symbol, state in zip(text, path):
                emit[symbol, state] += p / total
    found, sums = np.zeros(4), [np.zeros(3), np.zeros((3, 3)), np.zeros((4, 3))]
    for places, table, active in lm.side_by_side(texts):
        found[places] = model.forward(table, active)
        first, moves, seen, weights = model.counts(table, active)
        sums[0] += first
        sums[1] += moves
        np.add.at(sums[2], seen, weights)
    assert np.allclose(found, logs)
    assert all(np.allclose(a, b) for a, b in zip(sums, (start, move, emit)))


def base(documents):
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    out = lambda key: key is not None and zlib.crc32(str(key).encode()) % 5 == 1
    counts = Counter(t for k, text, *_ in documents if not out(k) for t in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    return Counter((k, out(k), len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)), total, round(sum(
        math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in tokens(text)), 4)) for k, text, *_ in documents)


def test_base_scores_match_plain_counts(docs, documents, monkeypatch):
    monkeypatch.setattr(lm, "HELD_WORDS", 50)  # so that the counts of most words are joined
    monkeypatch.setattr(lm, "OWN_SYMBOLS", 20)
    rows = lm.text_scores(docs).collect()
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in rows) == base(documents)
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows)


def test_latent_states_help_on_held_out_texts(spark):
    rng = random.Random(1)
    tongues = [[f"{a}{i}" for i in range(100)] for a in "abcd"]
    rows = [(i, " ".join(rng.choice(tongues[i % 4]) for _ in range(60))) for i in range(800)]
    out = lm.text_scores(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").collect()
    gain = sum(r.score - r.base_score for r in out) / sum(r.n_tokens for r in out)
    assert gain > 0.45  # knowing the tongue is worth log10(4) = 0.6 a word


def test_no_documents(no_docs):
    assert lm.text_scores(no_docs).count() == 0
