"""Builds a training corpus from raw documents in stages, each written as Parquet before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agendix.llm import decontamination, mixing, sharding, similarity_join, toxicity
from agendix.llm.queries import cyclic_weights, table
from agendix.llm.text import WORD, shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the toxicity classifier rejects."""
    return toxicity.without_toxic(docs, table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near copies, that with the smallest id."""
    return similarity_join.without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that contain a benchmark item."""
    return decontamination.without_items(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and samples documents until the sources have their target shares; a document taken twice has two rows."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    mix = mixing.mixed(docs, size, cyclic_weights(docs), total_share=1.5)
    return mix.withColumn("copies", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(*docs.columns)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives every row its shard and slot in the shuffled corpus."""
    return sharding.into_shards(docs, 8)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents under ``sf_dir``; each result is written to the session's checkpoint folder."""
    docs, folder = table(spark, sf_dir, "documents"), shared_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
