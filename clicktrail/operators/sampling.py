"""Repeatable sampling and synthetic perturbations of session windows.

Choices come from an MD5 hash of the seed and the row's key, so the same seed
and input give the same rows on any partitioning, and no random state is kept.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.ranking import rows_at_ranks, with_global_rank


def seeded_hash(seed: int, *keys: Column) -> Column:
    """Hex MD5 of 'seed:key1:key2...' (order by it for a seeded shuffle)."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys]))


def sample_sessions(df: DataFrame, n: int | None, seed: int = 42) -> DataFrame:
    """All rows of exactly n whole sessions (those first in seeded hash order).

    The input is returned unchanged when n is null, <= 0 or at least the number
    of sessions. The cut is found as the n-th key of a distributed sort and
    applied as a filter, so no session list is collected or joined.
    """
    if n is None or n <= 0:
        return df
    sessions = df.where(F.col("session_id").isNotNull()).select("session_id").distinct().select(
        seeded_hash(seed, F.col("session_id")).alias("_h"), F.col("session_id"))
    total = sessions.count()
    if n >= total:
        return df
    cut = rows_at_ranks(sessions, ["_h", "session_id"], [n - 1])[n - 1]
    key = F.struct(seeded_hash(seed, F.col("session_id")).alias("_h"), F.col("session_id"))
    bound = F.struct(F.lit(cut["_h"]).alias("_h"), F.lit(cut["session_id"]).cast(
        dict(df.dtypes)["session_id"]).alias("session_id"))
    return df.where(F.col("session_id").isNotNull() & (key <= bound))


def mask_items(df: DataFrame, vocab: DataFrame | None, rate: float, seed: int = 42) -> DataFrame:
    """Give m = min(n, max(1, round_half_even(n*rate))) rows distinct new item ids
    above both the largest vocabulary item and the largest item in the data.

    Rows are picked in seeded hash order of (session, pos); other rows and
    columns are unchanged. A rate <= 0 changes nothing.
    """
    if rate <= 0:
        return df
    n = df.count()
    if n == 0:
        return df
    m = min(n, max(1, _round_half_even(n * rate)))
    top = df.agg(F.max("item_id").alias("d"))
    if vocab is not None:
        top = top.crossJoin(vocab.agg(F.max("item_id").alias("v")))
        base = F.greatest(F.coalesce("d", F.lit(0)), F.coalesce("v", F.lit(0)))
    else:
        base = F.coalesce(F.col("d"), F.lit(0))
    base_val = top.select(base.alias("b")).first()["b"]
    cols = df.columns
    keyed = df.withColumn("_h", seeded_hash(seed, F.col("session_id"), F.col("pos")))
    ranked = with_global_rank(keyed, ["_h", "session_id", "pos"], "_rank")
    new_id = F.when(F.col("_rank") < m, F.lit(int(base_val)) + F.col("_rank") + 1).otherwise(F.col("item_id"))
    return ranked.withColumn("item_id", new_id.cast("bigint")).select(*cols)


def _round_half_even(x: float) -> int:
    return int(round(x))


def resample_sessions(df: DataFrame, factor: float, seed: int = 42) -> DataFrame:
    """Shrink or grow the window.

    Below 1: the first max(1, ceil(L*factor)) events of each session. Above 1:
    floor(factor) copies of every row plus a seeded sample of the fractional
    share. 1 changes nothing; factor <= 0 is an error.
    """
    if factor <= 0:
        raise ValueError("factor must be positive")
    if factor == 1.0:
        return df
    if factor < 1.0:
        from pyspark.sql import Window
        L = F.count(F.lit(1)).over(Window.partitionBy("session_id"))
        keep = F.greatest(F.lit(1), F.ceil(L * factor))
        return df.withColumn("_keep", keep).where(F.col("pos") <= F.col("_keep")).drop("_keep")
    whole = int(math.floor(factor))
    frac = factor - whole
    copies = df.select("*", F.explode(F.sequence(F.lit(1), F.lit(whole))).alias("_copy")).drop("_copy")
    if frac <= 0:
        return copies
    # Hash to a uniform number in [0, 1) and keep the fractional share.
    u = F.conv(F.substring(seeded_hash(seed, F.col("session_id"), F.col("pos")), 1, 12), 16, 10).cast("double") / float(16 ** 12)
    return copies.unionByName(df.where(u < frac))
