"""The corpus jobs over a folder of tables, one function ``(spark, data_dir)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import (chat_format, decontamination, html_text, language_id, language_model, mixing,
                            near_duplicates, token_counts, toxicity, vector_duplicates)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, up to 3 differing bits."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document when sources weigh 3, 1, 2 in turn and share 150 % of the corpus."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"), weights=(3, 1, 2), budget_share=1.5, max_epochs=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "weight")


def _fold(folds: int) -> Column:
    """The fold of a document by the checksum of its id, for holding rows out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three of four labelled documents."""
    docs = _table(spark, data_dir, "documents")
    network = language_id.fit(docs.where(_fold(4) != 2))
    return docs.select("doc_id", (_fold(4) == 2).alias("held_out"),
                       language_id.language_of(network, "text").alias("found")).select("doc_id", "held_out", "found.*")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two of three labelled documents."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.fit(docs.where(_fold(3) != 1), _table(spark, data_dir, "labels"))
    return docs.select("doc_id", (_fold(3) == 1).alias("held_out"), toxicity.toxicity_of(model, "text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with up to one edit in twenty characters."""
    return decontamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens that every context limit keeps."""
    return token_counts.context_limits(token_counts.length_histogram(_table(spark, data_dir, "documents")))


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations that are not the beginning of a longer one, as training text."""
    return chat_format.format_conversations(_table(spark, data_dir, "conversations"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    model = html_text.train(html_text.labelled_layouts())
    return _table(spark, data_dir, "pages").select("page_id", "url", html_text.main_text_of(model, "html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a model that learns from four of five."""
    return language_model.score_texts(_table(spark, data_dir, "documents"), training=_fold(5) != 1)


def find_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all vectors of a label with a cosine of 0.98 or more."""
    return vector_duplicates.near_duplicate_vectors(_table(spark, data_dir, "embeddings"), threshold=0.98)
