import re
from collections import Counter, defaultdict

from hiercast.llm import mixing


def filled(sizes, passes=3):
    """Targets by sharing what is above a cap again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, open_, left = dict.fromkeys(names, 0.0), set(names), float(sum(sizes.values()))
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        share = {s: left * weight[s] / total for s in open_}
        left = 0.0
        for s in list(open_):
            target[s] += share[s]
            if target[s] >= passes * sizes[s]:
                left += target[s] - passes * sizes[s]
                target[s] = passes * sizes[s]
                open_.discard(s)
    return target


def test_sources_meet_their_targets(docs, documents):
    rows = mixing.mixed_documents(docs).collect()
    assert len(rows) == len(documents)
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes, largest, source = defaultdict(int), defaultdict(int), {}
    for key, text, _, src in documents:
        sizes[src] += size(text)
        largest[src] = max(largest[src], size(text))
        source[key] = src if key is not None else None
    target, taken = filled(sizes), defaultdict(int)
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        if r.doc_id is not None:
            assert r.source_size == sizes[source[r.doc_id]]
            assert abs(r.target - target[source[r.doc_id]]) < 1e-6
            taken[source[r.doc_id]] += r.taken
    for src in ("s0", "s1", "s2", "lonely"):
        assert abs(taken[src] - target[src]) <= largest[src] / 2 + 1


def test_reruns_agree_and_positions_rise(docs):
    first, again = (mixing.mixed_documents(d).collect() for d in (docs, docs.repartition(7)))
    assert Counter(map(str, first)) == Counter(map(str, again))
    at = [r.positions[0] for r in first if r.positions]
    assert at == sorted(at) and 0 <= at[0] and at[-1] <= 1


def test_weights_shift_over_training(spark):
    rows = [(i, "w " * 10, "en", "ac"[i % 2] if i % 3 else "b", 20) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    stream = [r.source for r in mixing.training_stream(docs).collect()]
    early, late = Counter(stream[:500]), Counter(stream[-500:])
    assert early["a"] > 1.5 * late["a"] and late["c"] > 1.5 * early["c"]


def test_stream_repeats_documents_and_keeps_columns(docs):
    taken = {r.doc_id: r.passes for r in mixing.mixed_documents(docs).collect() if r.doc_id is not None}
    stream = mixing.training_stream(docs)
    assert stream.columns == docs.columns
    assert Counter(r.doc_id for r in stream.collect() if r.doc_id is not None) == {k: v for k, v in taken.items() if v}


def test_no_documents(no_docs):
    assert mixing.mixed_documents(no_docs).count() == 0
    assert mixing.training_stream(no_docs).count() == 0
