import zlib
from collections import Counter, defaultdict

from hiercast.llm import sharding


def test_digest_of_every_document(docs, documents):
    rows = sharding.shard_digest(docs, shards=5).collect()
    data = lambda text: (text or "").encode()
    assert (Counter((r.doc_id, r.size, r.text_crc32) for r in rows)
            == Counter((k, len(data(t)) + 16, zlib.crc32(data(t))) for k, t, _, _ in documents))
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 5)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_written_rows_are_the_input_and_reruns_agree(docs):
    first = sharding.written_shards(docs, shards=3, bucket_bytes=20_000)
    again = sharding.written_shards(docs.repartition(5), shards=3, bucket_bytes=20_000)
    assert Counter(map(str, first.collect())) == Counter(map(str, again.select(first.columns).collect()))
    plain = ["doc_id", "text", "source", "size"]
    assert Counter(map(str, first.select(plain).collect())) == Counter(map(str, docs.select(plain).collect()))
    slots = sorted((r.shard, r.slot) for r in first.select("shard", "slot").collect())
    assert len(slots) == len(set(slots))


def test_order_is_shuffled(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "'text' AS text")
    order = [r.doc_id for r in sharding.shuffled_shards(docs, shards=1).orderBy("slot").collect()]
    rising = sum(a < b for a, b in zip(order, order[1:]))
    assert 900 < rising < 1100


def test_no_documents(no_docs):
    assert sharding.shard_digest(no_docs).count() == 0
