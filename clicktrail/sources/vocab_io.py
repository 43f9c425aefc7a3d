"""Vocabulary persistence.

The stored form is a Parquet table ``item_id, idx, size, start_id`` (size and
start id repeated on every row, so the table is self-describing). A JSON
object of item text to id, as older exports hold it, can be read too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_vocab(vocab: DataFrame, path: str, start_id: int = 1) -> str:
    """Write ``item_id, idx`` with its size and start id."""
    size = vocab.agg(F.count(F.lit(1)).alias("size"))
    (vocab.select("item_id", "idx").crossJoin(F.broadcast(size))
     .withColumn("start_id", F.lit(start_id).cast("bigint"))
     .write.mode("overwrite").parquet(path))
    return path


def read_vocab(spark: SparkSession, path: str) -> DataFrame:
    """Read a vocabulary written by write_vocab, or a JSON map of item text to id.

    In a JSON map, keys that are not integers are skipped, and a wrapped form
    ``{"item2id": {...}}`` is unwrapped.
    """
    if path.rstrip("/").lower().endswith(".json"):
        return read_vocab_json(spark, path)
    return spark.read.schema("item_id bigint, idx bigint, size bigint, start_id bigint").parquet(path)


def read_vocab_json(spark: SparkSession, path: str) -> DataFrame:
    text = spark.read.option("wholetext", True).text(path)
    m = F.from_json(F.col("value"), "map<string,string>")
    wrapped = F.from_json(F.get_json_object(F.col("value"), "$.item2id"), "map<string,string>")
    pairs = text.select(F.explode(F.coalesce(wrapped, m)).alias("k", "v"))
    items = pairs.select(F.trim("k").try_cast("bigint").alias("item_id"),
                         F.trim("v").try_cast("bigint").alias("idx")).where(
        F.col("item_id").isNotNull() & F.col("idx").isNotNull())
    stats = items.agg(F.count(F.lit(1)).alias("size"), F.min("idx").alias("start_id"))
    return items.crossJoin(F.broadcast(stats)).select(
        "item_id", "idx", F.col("size").cast("bigint"), F.coalesce("start_id", F.lit(1)).cast("bigint").alias("start_id"))

