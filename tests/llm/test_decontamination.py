import hashlib
import random
import re
import string

from hiercast.llm import decontamination


def words(text):
    lowered = (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        item_words = words(item_text)
        n = min(10, len(item_words))
        for i in range(len(item_words) - n + 1) if n else ():
            for at in range(len(own) - n + 1):
                if own[at:at + n] == item_words[i:i + n]:
                    hit.update(range(at, at + n))
                    found.add(str(item))
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_matches_plain_search(spark, docs, documents):
    rng = random.Random(2)
    texts = [t for _, t, _, _ in documents if t and 30 < len(t.split()) < 300]
    items = [(i, " ".join(rng.choice(texts).split()[5:5 + n])) for i, n in enumerate([14, 10, 25, 9, 3, 40, 12, 1])]
    items += [(20, None), (21, "--"), (22, items[0][1].upper()), (23, "never seen words in this corpus at all")]
    extra = [(900, "x " + items[0][1].replace(" ", ", ") + " y " + items[0][1], "en", "s"), (901, items[2][1][:60], "en", "s")]
    table = spark.createDataFrame([(*r, 0) for r in documents + extra + extra[:1]], "doc_id long, text string, lang string, source string, n_chars long")
    found = decontamination.contamination(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(documents) + 3
    text = {k: t for k, t, _, _ in documents + extra}
    for r in found:
        if r.doc_id not in (None, 123):
            assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == expected(text[r.doc_id], items), r
            assert r.n_near >= r.n_items


def test_no_documents_and_no_benchmark(spark, docs, documents, no_docs):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(no_docs, nothing).count() == 0
    found = decontamination.contamination(docs, nothing)
    assert found.count() == len(documents) and found.where("contaminated").count() == 0


def test_only_the_contaminated_text_of_a_key_goes(spark):
    leak = "one two three four five six seven eight nine ten eleven"
    rows = [(5, leak), (5, "something else"), (None, f"so {leak}"), (None, "a clean text"), (None, None), (6, leak)]
    kept = decontamination.clean_documents(spark.createDataFrame(rows, "doc_id long, text string"),
                                           spark.createDataFrame([(1, leak)], "item_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {(5, "something else"), (None, "a clean text"), (None, None)}


def test_words_repeated_throughout_a_text_meet_only_nearby(spark):
    leak = "one two three four five six seven eight nine ten"
    text = " ".join(["one two three"] * 20_000 + [leak] + ["nine ten"] * 500)
    docs = spark.createDataFrame([(1, text), (2, f"x {leak}"), (3, "one two three " * 70)], "doc_id long, text string")
    items = [(7, leak), (8, "three one two three")]
    found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in found}
    # The four-word item covers all but the first two words of the repeats, and the longer one starts with the next three.
    assert got == {1: (61_010, 60_008, 2, True), 2: (11, 10, 1, True), 3: (210, 208, 1, True)}
