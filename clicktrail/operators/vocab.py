"""Item vocabulary: a bijection between raw item ids and dense ids from ``start_id``.

The vocabulary is a DataFrame ``item_id, idx``. Joins against it are plain
equi-joins; adaptive execution broadcasts it when its measured size is small
and falls back to a shuffle join (with skew splitting for hot items) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.ranking import with_global_rank


def build_vocab(train: DataFrame, sort_by: str = "first_seen", start_id: int = 1) -> DataFrame:
    """Dense ids for the distinct items of ``train``.

    ``first_seen`` orders items by their first occurrence in (session id, pos)
    order, not by global time; ``frequency`` by row count descending, ties by
    item; ``item`` by item value. idx runs start_id..start_id+n-1 with no gaps.
    """
    if sort_by == "first_seen":
        per_item = train.groupBy("item_id").agg(
            F.min(F.struct(F.col("session_id").cast("bigint").alias("s"),
                           F.col("pos").cast("bigint").alias("p"))).alias("_first"))
        order = [F.col("_first"), F.col("item_id")]
    elif sort_by == "frequency":
        per_item = train.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n"))
        order = [F.col("_n").desc(), F.col("item_id")]
    elif sort_by == "item":
        per_item = train.select("item_id").distinct()
        order = [F.col("item_id")]
    else:
        raise ValueError(f"unknown sort_by: {sort_by}")
    ranked = with_global_rank(per_item, order, "_rank")
    return ranked.select(F.col("item_id").cast("bigint").alias("item_id"),
                         (F.col("_rank") + F.lit(start_id)).cast("bigint").alias("idx"))


def encode_items(df: DataFrame, vocab: DataFrame, unknown: str = "drop") -> DataFrame:
    """Add the dense id ``idx`` of each row's item; unknown items are dropped or get 0."""
    if unknown == "drop":
        return df.join(vocab, "item_id", "inner")
    if unknown == "zero":
        return df.join(vocab, "item_id", "left").withColumn("idx", F.coalesce("idx", F.lit(0).cast("bigint")))
    raise ValueError("unknown must be 'drop' or 'zero'")


def decode_items(ids: DataFrame, vocab: DataFrame, unknown: str = "drop") -> DataFrame:
    """Raw ``item_id`` for each dense ``idx``; unknown ids are dropped or passed through."""
    if unknown == "drop":
        return ids.join(vocab, "idx", "inner")
    if unknown == "keep":
        return ids.join(vocab, "idx", "left").withColumn("item_id", F.coalesce("item_id", "idx"))
    raise ValueError("unknown must be 'drop' or 'keep'")


def drop_unknown_items(df: DataFrame, vocab: DataFrame, min_length: int = 2) -> DataFrame:
    """Remove out-of-vocabulary events, closing the gaps, then drop sessions
    left with fewer than ``min_length`` events. pos is renumbered in the old order.

    The parts of a session that lie in different splits count as sessions of their own."""
    known = df.join(vocab.select("item_id"), "item_id", "left_semi")
    w = Window.partitionBy("session_id", *[c for c in df.columns if c == "split"])
    kept = (known.withColumn("_len", F.count(F.lit(1)).over(w))
            .where(F.col("_len") >= min_length).drop("_len"))
    return kept.withColumn("pos", F.row_number().over(w.orderBy("pos")))


def vocab_size(vocab: DataFrame) -> DataFrame:
    """One row: the number of items in the vocabulary."""
    return vocab.agg(F.count(F.lit(1)).alias("size"))
