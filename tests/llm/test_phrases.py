import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hiercast.llm import phrases


def brute_force(rows, least, top=2000):
    """The definition, word by word."""
    counts = {}
    for text, lang in rows:
        found = counts.setdefault(lang or "und" if lang is None else lang, Counter())
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        n = sum(a for phrase, a in found.items() if len(phrase) == 1)
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        within = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    within[p[i:i + size]] = max(within[p[i:i + size]], a)
        scored = []
        for p, a in candidates.items():
            if p in within and 100 * within[p] >= 80 * a:
                continue
            score, _, l, r = min((2000000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                 for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, n, -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts(documents):
    """Made-up prose of few words, so that phrases of all lengths recur, with odd separators."""
    rng = random.Random(3)
    words = "The the of A tree Straße été x1 \x00 (b) over-there".split(" ")
    weights = [2.0 ** -i for i in range(len(words))]
    rows = [("".join(rng.choices(words, weights)[0] + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x85"])
                     for _ in range(rng.randrange(60))), rng.choice(["en", "de", None, "und", ""])) for _ in range(300)]
    return rows + [(r[1], r[2]) for r in documents] + [("rare phrase that comes once", "fr"), (",.;", "xx")]


@pytest.mark.parametrize("sample", [8, 1, 10_000])
def test_equals_the_definition_whatever_the_sample(spark, texts, sample):
    df = spark.createDataFrame(texts, "text string, lang string").repartition(3)
    df = df.withColumns({name: F.lit(1) for name in ("n", "phrase", "rank", "words")})
    found = phrases.collocations(df, least=5, top=40, sample=sample)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(row) for row in found.collect()) == brute_force(texts, 5, 40)


def test_empty_table(no_docs):
    assert phrases.collocations(no_docs).collect() == []
