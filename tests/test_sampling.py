"""Sampling and perturbation of the current window: exact counts, whole sessions, repeatable choices."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from clicktrail.operators import sampling
from clicktrail.plans import cleaning, monitoring


def test_sample_sessions_keeps_whole_sessions_repeatably(spark, small_dir):
    clean = cleaning.clean_view_log(spark, small_dir).select("session_id", "pos", "item_id", "event_ts")
    first = sampling.sample_sessions(clean, 25, 42)
    again = sampling.sample_sessions(clean, 25, 42)
    chosen = {r.session_id for r in first.select("session_id").distinct().collect()}
    assert len(chosen) == 25
    assert chosen == {r.session_id for r in again.select("session_id").distinct().collect()}
    whole = clean.where(F.col("session_id").isin(list(chosen)))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, whole.collect()))
    assert sampling.sample_sessions(clean, None, 42).count() == clean.count()
    assert sampling.sample_sessions(clean, 0, 42).count() == clean.count()


def test_mask_items_replaces_exactly_m_rows_with_new_ids(spark, small_dir):
    _, cur = monitoring.windows(spark, small_dir)
    cur = cur.select("session_id", "pos", "item_id", "event_ts")
    masked = monitoring.mask_items(spark, small_dir)
    n = cur.count()
    m = min(n, max(1, round(n * 0.3)))
    joined = masked.alias("a").join(cur.alias("b"), ["session_id", "pos"])
    changed = joined.where(F.col("a.item_id") != F.col("b.item_id")).select("a.item_id")
    assert masked.count() == n and changed.count() == m
    assert changed.distinct().count() == m
    ceiling = cur.agg(F.max("item_id")).first()[0]
    assert changed.agg(F.min("item_id")).first()[0] > ceiling


def test_resample_keeps_the_leading_share_of_each_session(spark, small_dir):
    _, cur = monitoring.windows(spark, small_dir)
    out = monitoring.resample_sessions(spark, small_dir)
    lengths = {r.session_id: r.n for r in cur.groupBy("session_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = {r.session_id: r.n for r in out.groupBy("session_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert kept == {s: max(1, math.ceil(n * 0.5)) for s, n in lengths.items()}
