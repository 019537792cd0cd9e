"""The corpus pipeline end to end on made-up rows, and its stages on odd ones."""

import random
from collections import defaultdict

import corpus_pipeline
from hiercast.llm import mixing
from hiercast.session import scratch_table


def test_each_stage_keeps_columns_and_clean_documents(spark, documents, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    leak = next(t for _, t, _, _ in documents if t and 40 < len(t.split()) < 200)
    rows = [(k, t, lang, src, len(t or "")) for k, t, lang, src in documents]
    folder = str(tmp_path)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(leak.split()[3:20]))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        out.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert name == "sharding" or docs.columns == [c for c in schema.replace(" long", "").replace(" string", "").split(", ")]
        seen[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert seen["toxicity"] == {k for k, *_ in documents}
    assert seen["near_copies"] == seen["toxicity"] - {*range(101, 106), 110, 111, 112, 113} | (seen["near_copies"] & {112, 113})
    assert {k for k, t, _, _ in documents if t == leak}.isdisjoint(seen["decontamination"])
    assert {"shard", "slot"} <= set(docs.columns)


def test_shards_keep_the_curriculum_and_spread_repeats(spark, tmp_path):
    """Made-up sources of which the small one is read several times, and weights that change over training."""
    rng = random.Random(1)
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, " ".join(rng.choices("abcdefgh", k=rng.randrange(5, 60))), "en", "small" if i % 20 == 0 else f"s{i % 3}", 0) for i in range(2400)]
    stream = scratch_table(mixing.training_stream(spark.createDataFrame(rows, schema)), "stream")
    placed = corpus_pipeline.shuffle_into_shards(spark, stream, str(tmp_path)).cache()
    found = placed.collect()
    assert placed.columns == [*stream.columns, "shard", "slot"] and len(found) == stream.count()
    shards = defaultdict(list)
    for r in found:
        shards[r.shard].append(r)
    assert sorted(shards) == list(range(40)) and max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in shards.values())

    order = [r.doc_id for r in stream.collect()]
    ends = {0: order[:len(order) // 40], 39: order[-(len(order) // 40):]}
    for shard, expected in ends.items():
        assert len(set(expected) & {r.doc_id for r in shards[shard]}) >= len(set(expected)) - 2
        assert [r.doc_id for r in sorted(shards[shard], key=lambda r: r.slot)][:20] != expected[:20]  # shuffled inside
    where = defaultdict(list)
    for r in found:
        where[r.doc_id].append(r.shard)
    repeated = [places for places in where.values() if len(places) > 1]
    assert repeated and sum(len(set(places)) == len(places) for places in repeated) > 0.9 * len(repeated)
    share = lambda part: sum(r.source == "s2" for r in part) / len(part)
    early, late = ([r for shard in group for r in shards[shard]] for group in (range(8), range(32, 40)))
    assert abs(share(early) - share(late)) > 0.02


def test_a_run_replaces_the_shards_at_its_path(spark, documents, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    folder, out = str(tmp_path / "data"), str(tmp_path / "out")
    spark.createDataFrame([(k, t, lang, src, len(t or "")) for k, t, lang, src in documents], schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = [sorted(map(tuple, corpus_pipeline.run(spark, folder, out).select("doc_id", "shard", "slot").collect()), key=str) for _ in range(2)]
    assert found[0] == found[1] and len(found[0]) > 50
