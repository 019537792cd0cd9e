import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents with null, empty, very long, repeated and odd texts, and clashing extra columns."""
    rng = random.Random(5)
    vocabulary = [a + b for a in "ba de ki lo mu na pe ri so tu".split() for b in "ra st el on im".split()]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    base = prose(120)
    rows = [(i, prose(rng.randrange(1, 200)), "en", f"s{i % 4}") for i in range(60)]
    rows += [(100 + i, base, "en", "s0") for i in range(6)]  # exact copies
    rows += [(110 + i, base.replace("bara", "zzz", i), "en", "s0") for i in range(4)]  # near copies
    rows += [(120, None, "en", "s1"), (121, "", None, "s1"), (122, " \t\n ", "en", None), (123, prose(30_000), "en", "s2"),
             (124, "Ünïcode Straße 日本語 " + prose(20), "de", None), (None, prose(12), "en", "s3"), (None, None, None, None),
             (125, "one", "en", "lonely"), (126, "a\x00b\x0bc d", "en", "s1")]
    return rows


@pytest.fixture(scope="session")
def docs(spark, documents):
    """The rows as a table whose further columns have names that operators use themselves."""
    from pyspark.sql import functions as F
    rows = [(*r, len(r[1] or "")) for r in documents]
    df = spark.createDataFrame(rows, DOCUMENTS).repartition(3)
    return df.withColumns({n: F.lit(n) for n in ("row", "size", "shard", "position", "score", "doc", "term", "place")})


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)
