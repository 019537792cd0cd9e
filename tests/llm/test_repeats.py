import hashlib
import random

import numpy as np

from hiercast.llm import repeats
from hiercast.llm.suffix_array import suffix_array


def expected(rows, length=100):
    seen, out = set(), {}
    for key, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            if data[at:at + length] in seen:
                gone[at:at + length] = True
            seen.add(data[at:at + length])
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        out[key] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_suffix_array_matches_plain_sort():
    rng = np.random.default_rng(0)
    for _ in range(500):
        text = rng.integers(0, rng.integers(1, 5), rng.integers(1, 40))
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_removed_bytes_match_plain_search(spark, documents, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 5000)
    rng = random.Random(9)
    prose = lambda n: "".join(rng.choice("abcdé ,") for _ in range(n))
    passage, line = prose(250), "This line stands in many texts, word for word, and each time with something else around it, as licences do. "
    rows = [(i, prose(rng.randrange(0, 400)) + (passage[rng.randrange(60):] if i % 3 else "") + prose(rng.randrange(90)) + line * (i % 4))
            for i in range(60)]
    rows += [(100, "x" * 500), (101, "ab" * 200 + "c" + "ab" * 90), (102, "x" * 99), (103, passage), (104, passage), (105, ""), (106, None)]
    rows += [(k if k is None else k + 1000, t) for k, t, _, _ in documents if k is not None or t]
    found = repeats.repeat_digest(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected(rows)


def test_odd_rows(docs, documents, no_docs):
    assert repeats.repeat_digest(docs).count() == len(documents)
    assert repeats.repeat_digest(no_docs).count() == 0


def test_a_passage_with_many_surroundings_takes_several_suffix_arrays(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 5000)
    plain = repeats.later_strings

    def measured(rows):
        (tmp_path / f"{rows['shard'][0]}-{rows.num_rows}").touch()
        return plain(rows)

    monkeypatch.setattr(repeats, "later_strings", measured)
    rng = random.Random(3)
    prose = lambda n: "".join(rng.choice("abcd ,") for _ in range(n))
    passage, edges = prose(130), [prose(40) for _ in range(9)]
    rows = [(i, prose(30) + rng.choice(edges) + passage + rng.choice(edges) + prose(30)) for i in range(400)]
    found = repeats.repeat_digest(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected(rows)
    sizes = [int(p.name.rsplit("-", 1)[1]) for p in tmp_path.iterdir()]
    assert len(sizes) > 5 and max(sizes) < 200
