import random
from collections import defaultdict

from hiercast.llm import similarity_join
from hiercast.llm.components import connected_components

SCHEMA = "doc_id long, text string"


def grams(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {k: grams(t) for k, t in rows}
    links, root = defaultdict(set), {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a].add(b)
                links[b].add(a)
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {k: (find(k), len(links[k])) for k in sets}


def test_classes_and_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK", 20)  # so that one group takes several blocks
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    rows = [(i, " ".join(word() for _ in range(rng.randrange(0, 80)))) for i in range(150)]
    base = [word() for _ in range(150)]
    for i in range(90):  # near copies of one text, not all of them similar to each other
        changed = list(base)
        for at in rng.sample(range(150), rng.randrange(0, 5)):
            changed[at] = word()
        rows.append((200 + i, " ".join(changed)))
    rows += [(300 + i, "a b c") for i in range(3)] + [(310, "A  b\nC"), (311, ""), (312, None), (313, " ")]
    found = similarity_join.similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == expected(rows)


def test_odd_rows(docs, documents, no_docs):
    found = similarity_join.similar_documents(docs).collect()
    assert len(found) == len(documents)
    of = {r.doc_id: r.class_id for r in found}
    assert all(of[k] == 100 for k in [*range(100, 106), 110, 111])
    assert similarity_join.similar_documents(no_docs).count() == 0


def test_banding_reaches_its_recall():
    bands, rows = similarity_join.banding(0.8, 0.995, 256)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.995 and bands * rows <= 256 and rows >= 7


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_one_text_of_each_class_stays(spark):
    a, b, c, d = (" ".join(f"{letter}{i}" for i in range(30)) for letter in "abcd")
    rows = [(1, a), (5, a), (5, b), (None, a), (None, c), (None, c), (7, d), (7, d), (8, None), (None, ""), (None, None)]
    kept = similarity_join.one_of_each_class(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    wanted = [(1, a), (5, b), (None, c), (7, d), (8, None), (None, ""), (None, None)]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, wanted))
