"""From raw documents to shuffled training shards, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents that go on. ``run`` stores every
stage's result, so a lost executor never repeats an earlier stage. Documents may repeat, and may lack a key or text;
each stage's function says what becomes of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hiercast.llm import decontamination, mixing, sharding, similarity_join, toxicity
from hiercast.llm.jobs import table
from hiercast.session import scratch_table, table_folder
from hiercast.sources.replaced import replace_table


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score under the threshold.

    A null text counts as empty. Other texts under the key of a rejected one stay, and so do other rows without a key.
    """
    return toxicity.accepted_documents(docs, table(spark, data_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies: that with the smallest key.

    A row without a key stays only if its whole class has none. Null and empty texts all stay.
    """
    return similarity_join.one_of_each_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark. Null and empty texts stay; a key's other texts are judged apart."""
    return decontamination.clean_documents(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in training order, each as often as its source's target asks. A null source is a source of its own."""
    return mixing.training_stream(docs)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The stored documents with their shard and their slot in it; the shards follow the training order."""
    return sharding.shuffled_stream(docs).sortWithinPartitions("shard", "slot")


STAGES = [
    ("toxicity", reject_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """All stages over the documents of a data folder.

    The shards are written once, to ``path`` or the data's folder for saved tables, over those of the last run. There is a
    folder ``shard=N`` for each, and they outlive the session.
    """
    docs = table(spark, data_dir, "documents")
    *first, (name, last) = STAGES
    for stage_name, stage in first:
        docs = scratch_table(stage(spark, docs, data_dir), stage_name)
    return replace_table(last(spark, docs, data_dir), path or table_folder(spark, data_dir, "training_shards"), partition_by=["shard"])
