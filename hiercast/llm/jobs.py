"""Jobs over the tables of one data folder: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hiercast.llm import (copies, decontamination, language_model, mixing, neighbours, phrases, repeats, secrets,
                          sharding, similarity_join, toxicity)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mixed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all sources takes of each document, in training order."""
    return mixing.mixed_documents(table(spark, data_dir, "documents"))


def shard_digest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus written as 40 shuffled shards, and where each document lies."""
    return sharding.shard_digest(table(spark, data_dir, "documents"))


def secret_spans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document, with weak parts only where they belong together."""
    return secrets.secret_spans(table(spark, data_dir, "documents"))


def nearest_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest_neighbours(table(spark, data_dir, "embeddings"))


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is copied from benchmark items."""
    return decontamination.contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def text_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a language model of the others."""
    return language_model.text_scores(table(spark, data_dir, "documents"))


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that are copies or near copies."""
    return similarity_join.similar_documents(table(spark, data_dir, "documents"))


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, from the nearest labelled ones."""
    return toxicity.toxicity_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def repeat_digest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without text that repeats earlier text."""
    return repeats.repeat_digest(table(spark, data_dir, "documents"))


def copy_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text, and which of them stays."""
    return copies.copy_groups(table(spark, data_dir, "documents"))


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of each language whose words mostly occur together."""
    return phrases.collocations(table(spark, data_dir, "documents"))
