"""From raw documents to a training mix: identify the language, drop near-duplicates and test items, mix, shard.

Each stage takes the session, the documents that the stage before kept and the folder of the raw tables, and returns the
documents that go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.llm import contamination, languages, mixing, near_duplicates, sharding
from sightline.llm.storage import store


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is in doubt."""
    return languages.keep_identified(docs, languages.learn_dictionaries(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of copies: 80 % of their five-word shingles are the same."""
    return near_duplicates.drop_near_duplicates(spark, docs, near_duplicates.Rule(shingle_words=5, similarity_percent=80))


def drop_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source at its weight; a document can occur up to three times."""
    return mixing.take_mix(spark, docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the mix out to shards of equal bytes."""
    return sharding.deal_to_shards(spark, docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_test_items),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each one's result is stored before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(spark, stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
