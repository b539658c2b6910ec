"""From raw documents to training shards, stage by stage.

Each stage takes the documents that the one before it kept and returns documents
with the same columns; the last one adds the shard.  ``run`` writes every stage's
result as Parquet and reads it again, so a lost executor never sets the run back
by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatline.llm import decontamination, mixing, near_dedup, sharding, toxicity
from beatline.session import stage


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier trained on the labels rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~toxicity.held_out("doc_id"))
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_dedup.drop_near_copies(docs)


def reject_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its target weight."""
    return mixing.mix(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document a shard of limited size."""
    return sharding.assign_shards(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", reject_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
