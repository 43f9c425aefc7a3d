"""Temporal train / validation / test splits.

``M`` is the latest event time, ``T = M - test_days`` and ``V = T - val_days``.
The cut points come from a one-row aggregate joined back by broadcast, so the
event rows never leave their partitions. Rows that are split for several results
pass their stored :func:`latest_event` as ``latest``, so that it is looked up once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.ranking import rows_at_ranks

SPLITS = ("train", "validation", "test")


def latest_event(df: DataFrame) -> DataFrame:
    """One row: the latest event time."""
    return df.agg(F.max("event_ts").alias("_m"))


def _with_bounds(df: DataFrame, test_days: int, val_days: int, latest: DataFrame | None = None) -> DataFrame:
    bounds = (latest_event(df) if latest is None else latest).select(
        (F.col("_m") - F.make_dt_interval(F.lit(test_days))).alias("_t"),
        (F.col("_m") - F.make_dt_interval(F.lit(test_days + val_days))).alias("_v"))
    return df.crossJoin(F.broadcast(bounds))


def split_by_days(df: DataFrame, test_days: int = 7, val_days: int = 7, latest: DataFrame | None = None) -> DataFrame:
    """Each row by its own time: train before V, validation in [V, T), test from T."""
    b = _with_bounds(df, test_days, val_days, latest)
    split = (F.when(F.col("event_ts") < F.col("_v"), "train")
             .when(F.col("event_ts") < F.col("_t"), "validation").otherwise("test"))
    return b.withColumn("split", split).drop("_t", "_v")


def with_session_end(df: DataFrame) -> DataFrame:
    """Add ``session_end``, the last event time of each row's session, unless the rows have it."""
    if "session_end" in df.columns:
        return df
    return df.withColumn("session_end", F.max("event_ts").over(Window.partitionBy("session_id")))


def split_by_session(df: DataFrame, test_days: int = 7, val_days: int = 7, latest: DataFrame | None = None) -> DataFrame:
    """Whole sessions by their last event time, with the cuts of split_by_days."""
    b = _with_bounds(with_session_end(df), test_days, val_days, latest)
    split = (F.when(F.col("session_end") < F.col("_v"), "train")
             .when(F.col("session_end") < F.col("_t"), "validation").otherwise("test"))
    return b.withColumn("split", split).drop("_t", "_v", "session_end")


def split_with_embargo(df: DataFrame, test_days: int = 7, val_days: int = 7, latest: DataFrame | None = None) -> DataFrame:
    """Whole sessions by end time; test after T, and sessions ending exactly at T dropped.

    On date-only data the dropped sessions are a whole day, which keeps the
    test week apart from what the model saw.
    """
    b = _with_bounds(with_session_end(df), test_days, val_days, latest)
    split = (F.when(F.col("session_end") > F.col("_t"), "test")
             .when(F.col("session_end") == F.col("_t"), None)
             .when(F.col("session_end") >= F.col("_v"), "validation").otherwise("train"))
    return (b.withColumn("split", split).where(F.col("split").isNotNull())
            .drop("_t", "_v", "session_end"))


def split_by_ratio(df: DataFrame, val_ratio: float = 0.1, test_ratio: float = 0.1) -> DataFrame:
    """Cut rows in (event_ts, session, pos) order at fixed shares; sessions may be cut.

    The cut rows a = floor(n(1-val-test)) and b = floor(n(1-test)) use double
    arithmetic. Only the two keys at those ranks are looked up, sorting just the
    rows of the times they fall on; then every row is compared with them in place.
    """
    if not (0 <= val_ratio < 1 and 0 <= test_ratio < 1 and val_ratio + test_ratio < 1):
        raise ValueError("ratios must lie in [0, 1) and sum below 1")
    keys = df.select("event_ts", "session_id", "pos")
    n = keys.count()
    a = int(n * (1.0 - val_ratio - test_ratio))
    b = int(n * (1.0 - test_ratio))
    order = ["event_ts", "session_id", "pos"]
    found = rows_at_ranks(keys, order, [a, b])

    def key_of(rank: int):
        row = found.get(rank)
        if row is None:
            return None
        return F.struct(F.lit(row["event_ts"]).cast("timestamp").alias("event_ts"),
                        F.lit(row["session_id"]).cast("bigint").alias("session_id"),
                        F.lit(row["pos"]).cast("int").alias("pos"))

    me = F.struct(F.col("event_ts"), F.col("session_id").cast("bigint").alias("session_id"),
                  F.col("pos").cast("int").alias("pos"))
    ka, kb = key_of(a), key_of(b)
    train = me < ka if ka is not None else F.lit(True)
    val = me < kb if kb is not None else F.lit(True)
    return df.withColumn("split", F.when(train, "train").when(val, "validation").otherwise("test"))
