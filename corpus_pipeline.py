"""From raw documents to training shards, stage by stage.

Every stage takes ``(spark, docs, corpus_dir)`` and works on all documents the stage
before it kept.  ``run`` stores each result and reads it back, so a later stage never
repeats an earlier one.  All stages but the last return the columns of ``documents``;
the last adds each document's slot and shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mrrflow.llm import decontaminate, mixing, quality_rules, sharding, simhash
from mrrflow.session import new_workspace
from mrrflow.sources.tables import publish_table


def drop_bad_texts(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Documents that the weighed quality rules reject go."""
    return quality_rules.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Documents that hold an item of the ``benchmark`` table go."""
    return decontaminate.drop_leaking_documents(docs, spark.read.parquet(f"{corpus_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Sources are brought to their target sizes; a document taken twice is there twice."""
    return mixing.take_mix(docs)


def place_on_shards(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Every document gets its slot and shard."""
    return sharding.place(docs)


STAGES = [
    ("quality rules", drop_bad_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", place_on_shards),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The ``documents`` of ``corpus_dir`` after all stages."""
    root = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = publish_table(stage(spark, docs, corpus_dir), f"{root}/{number}")
    return docs
