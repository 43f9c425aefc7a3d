"""Prepare a corpus for training: filter by language and toxicity, remove near
duplicates and benchmark items, and mix the sources to target weights.

Every stage takes the documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.llm import decontamination, language_id, mixing, near_duplicates, toxicity
from clicktrail.session import fresh_dir, own_tables


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return language_id.keep_identified(docs, language_id.fit(docs))


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely than not toxic, by a wide margin."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels), threshold=0.7)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group whose fingerprints differ in few bits."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents so that the sources meet their target weights."""
    return mixing.apply_mix(docs, weights=(3, 1, 2), budget_share=1.5, max_epochs=2.0)


STAGES = [
    ("language_id", identify_language),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_items),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder.

    Each stage's result is written below the session's checkpoint folder, so a
    lost executor never sets the job back by more than one stage. Only the last
    result stays; the others, and what the stages store for themselves, are
    removed.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    result = fresh_dir(spark, "prepared-corpus")
    with own_tables(spark, "corpus-stages") as folder:
        for name, stage in STAGES:
            path = result if name == STAGES[-1][0] else f"{folder}/{name}"
            with own_tables(spark, f"{name}-tables"):
                stage(spark, docs, data_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
