import hashlib
from collections import defaultdict

import numpy as np
import pytest

from hiercast.llm import copies


def test_the_hash_is_minimal_and_perfect():
    rng = np.random.default_rng(1)
    for count in (0, 1, 2, 5000):
        words = rng.integers(0, 2**63, (count, 4), np.uint64)
        words[:count // 2, 0] = 7  # made up: digests that agree in their first quarter
        sizes, bits = copies.perfect_hash(words)
        assert sorted(copies.slots(words, sizes, bits)) == list(range(count))


def brute_force(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[text or ""].append(key)
    out = []
    for key, text in rows:
        group = groups[text or ""]
        keep = max((k for k in group if k is not None), default=None)
        out.append((key, keep, len(group), key == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("part", [4000, 7])
def test_groups_equal_brute_force(spark, docs, documents, monkeypatch, part):
    monkeypatch.setattr(copies, "PART", part)
    found = copies.copy_groups(docs)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == brute_force([(r[0], r[1]) for r in documents])


def test_one_text_with_most_rows_large_keys_and_repeated_rows(spark):
    big = 2**60  # beyond what a double holds exactly
    rows = [(big + i, "same") for i in range(3000)] + [(i, f"text {i % 50}") for i in range(100)] + [(5, "text 5"), (None, "same")]
    found = copies.copy_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(rows)


def test_new_texts_leave_out_known_ones(spark, docs, documents):
    known = copies.known_texts(docs.where("doc_id < 30 or doc_id = 121"))
    found = copies.new_texts(docs, known)
    assert found.columns == docs.columns
    old = {text or "" for key, text, *_ in documents if key is not None and (key < 30 or key == 121)}
    kept = [(r["doc_id"], r["text"]) for r in found.collect()]
    expected = {(keep, digest) for _, keep, _, _, digest in brute_force([r[:2] for r in documents])}
    expected -= {(keep, digest) for keep, digest in expected if digest in {hashlib.sha256(t.encode()).hexdigest() for t in old}}
    assert sorted(((k, hashlib.sha256((t or "").encode()).hexdigest()) for k, t in kept), key=str) == sorted(expected, key=str)


def test_empty_table(no_docs):
    assert copies.copy_groups(no_docs).collect() == []
    assert copies.new_texts(no_docs, copies.known_texts(no_docs)).collect() == []
