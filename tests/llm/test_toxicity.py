import math
import random
import zlib
from collections import Counter

import numpy as np

from hiercast.llm import toxicity

INSULTS = ["grumbo", "snarfel", "blixter"]  # made up for the test


def corpus():
    rng = random.Random(8)
    words = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    docs, labels = [], []
    for i in range(900):
        text = [rng.choice(words) for _ in range(rng.randrange(5, 80))]
        toxic = i % 5 == 0
        if toxic:
            text[rng.randrange(len(text))] = rng.choice(INSULTS)
        docs.append((i, " ".join(text), "row"))
        if i % 3:
            labels.append((i, 1, int(toxic)))
    return docs + [(2000, "", "row"), (2001, None, "row"), (None, "grumbo", "row")], labels + [(5000, 1, 1), (1, 1, None)]


def test_held_out_documents_are_told_apart(spark):
    docs, labels = corpus()
    table = spark.createDataFrame(docs, "doc_id long, text string, row string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = toxicity.toxicity_scores(table, known).collect()
    assert len(found) == len(docs) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)
    out = [r for r in found if r.held_out]
    assert np.mean([r.predicted == (r.doc_id % 5 == 0) for r in out if r.doc_id < 900]) > 0.97
    assert all(r.evidence[0].toxic == 1 for r in out if r.predicted)
    kept = toxicity.accepted_documents(table, known)
    assert kept.columns == table.columns and 680 < kept.count() < 760


def test_nearest_examples_are_exact(monkeypatch):
    monkeypatch.setattr(toxicity, "COMMON", 12)
    rng = np.random.default_rng(2)
    unit = lambda x: x / np.maximum(np.sqrt((x * x).sum(1, keepdims=True)), 1e-9)
    examples = unit(rng.random((700, 40)) * (rng.random((700, 40)) < np.linspace(0.01, 0.5, 40)))
    queries = unit(rng.random((150, 40)) * (rng.random((150, 40)) < 0.2))
    entries = lambda x: (*np.nonzero(x), x[np.nonzero(x)])
    index = toxicity.ExampleIndex(*entries(examples), 40, np.zeros(700), np.arange(700))
    score, place = index.nearest(*entries(queries), 150, 7)
    every = queries @ examples.T
    assert np.allclose(score, -np.sort(-every, axis=1)[:, :7], atol=1e-6)
    assert np.allclose(np.take_along_axis(every, index.ids[place], 1)[place >= 0], score[place >= 0], atol=1e-6)


def test_neighbours_equal_a_search_by_hand_from_the_texts(spark):
    """Too few labels for any word to be telling, so the weights are plain TF-IDF."""
    docs, labels = corpus()
    docs, labels = docs[:60] + [(700, docs[5][1], "copy")], [label for label in labels if label[0] < 60]
    found = toxicity.toxicity_scores(spark.createDataFrame(docs, "doc_id long, text string, row string"),
                                     spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    used = {i for i, *_ in labels if zlib.crc32(str(i).encode()) % 3 != 1}
    texts = {i: Counter(text.split()) for i, text, _ in docs}
    spread = Counter(word for words in texts.values() for word in words)
    known = {word for i in used for word in texts[i]}
    vectors = {i: {w: math.log1p(n) * (math.log((1 + len(docs)) / (1 + spread[w])) + 1e-3) for w, n in words.items() if w in known}
               for i, words in texts.items()}
    norm = {i: math.sqrt(sum(x * x for x in v.values())) or 1 for i, v in vectors.items()}
    for r in found:
        cosines = sorted((sum(x * vectors[i].get(w, 0) for w, x in vectors[r.doc_id].items()) / norm[i] / norm[r.doc_id] for i in used), reverse=True)
        assert np.allclose([e.cosine for e in r.evidence], [c for c in cosines[:3] if c > 0], atol=1e-5)
    assert len({r.score for r in found}) > 1
    if 5 in used:
        assert abs(next(r for r in found if r.doc_id == 700).evidence[0].cosine - 1) < 1e-6


def test_no_documents_and_no_labels(spark, docs, documents, no_docs):
    nothing = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.toxicity_scores(no_docs, nothing).count() == 0
    assert toxicity.toxicity_scores(docs, nothing).where("score = 0").count() == len(documents)


def test_only_the_toxic_text_of_a_key_is_rejected(spark):
    docs, labels = corpus()
    same = [(3000, "grumbo", "toxic"), (3000, "balbel bilbol", "clean"), (None, "grumbo", "toxic"), (None, "balbel", "clean"), (None, None, "clean")]
    schema = "doc_id long, text string, row string"
    kept = toxicity.accepted_documents(spark.createDataFrame(docs[:900] + same, schema),
                                       spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert sorted(r.row for r in kept.where("row != 'row'").collect()) == ["clean"] * 3
