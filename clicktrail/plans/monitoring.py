"""Drift monitoring jobs: the reference window is the clean log before the
last week, the current window is that last week, and the vocabulary is the
default dataset's training vocabulary."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators import drift, drift_summaries, sampling
from clicktrail.operators.profile import item_counts
from clicktrail.plans.cleaning import clean_log
from clicktrail.plans.dataset import dataset
from clicktrail.session import fresh_dir, stored

log = logging.getLogger(__name__)

WINDOW_COLUMNS = ["session_id", "pos", "item_id", "event_ts"]


class CriticalDrift(RuntimeError):
    """Raised by callers that want a critical drift report to stop a pipeline."""


def windows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Reference and current window of the clean log (the last 7 days are current).

    The clean rows are stored first, since every drift measure reads both windows.
    """
    return drift.split_windows(stored(clean_log(spark, data_dir, by_session=True), "clean"), 7)


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-session monitoring features of the clean log with OOV counts."""
    ds = dataset(spark, data_dir)
    return drift.session_features(ds.clean, ds.vocab)


def psi(spark: SparkSession, data_dir: str) -> DataFrame:
    ref, cur = windows(spark, data_dir)
    return drift.psi(drift.session_features(ref), drift.session_features(cur))


def js_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    ref, cur = windows(spark, data_dir)
    return drift.js_divergence(item_counts(ref), item_counts(cur))


def top_n_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    ref, cur = windows(spark, data_dir)
    return drift.top_n_overlap(item_counts(ref), item_counts(cur), 100)


def vocab_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    _, cur = windows(spark, data_dir)
    return drift.vocab_coverage(cur, dataset(spark, data_dir).vocab)


def report(ref: DataFrame, cur: DataFrame, vocab: DataFrame, out_dir: str | None,
           fail_on_critical: bool = False) -> DataFrame:
    return _published(drift.drift_report(ref, cur, vocab, 100), out_dir, fail_on_critical)


def _published(rep: DataFrame, out_dir: str | None, fail_on_critical: bool) -> DataFrame:
    """The report written as a table; a critical one is logged and, if asked for, raised."""
    spark = rep.sparkSession
    out = out_dir or fresh_dir(spark, "drift_report")
    rep.write.mode("overwrite").parquet(out)
    written = spark.read.parquet(out)
    overall = written.where(F.col("check") == "overall").first()
    if overall is not None and overall["status"] == "critical":
        log.warning("drift report is critical")
        if fail_on_critical:
            raise CriticalDrift(f"critical drift, report at {out}")
    return written


def drift_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 fail_on_critical: bool = False) -> DataFrame:
    """Graded drift checks, written as a table; a critical overall status is logged
    (and raised as CriticalDrift when ``fail_on_critical``)."""
    ref, cur = windows(spark, data_dir)
    return report(ref, cur, dataset(spark, data_dir).vocab, out_dir, fail_on_critical)


def nightly_drift_report(spark: SparkSession, data_dir: str, summary_dir: str | None = None, out_dir: str | None = None,
                         fail_on_critical: bool = False) -> DataFrame:
    """The drift report from summaries that every run extends by the days since the run before.

    The first run in a ``summary_dir`` adds the whole history, then the newest day as
    a batch of its own. Days must be complete when they are added; rows that arrive
    later can be added as further batches with ``drift_summaries.add_batch``.
    """
    base = summary_dir or fresh_dir(spark, "drift-summaries")
    views, day = clean_log(spark, data_dir).select("session_id", "item_id", "event_ts"), F.to_date("event_ts")
    newest = views.agg(F.max(day)).first()[0]
    if newest is None:
        raise ValueError("no views to report on")
    covered = drift_summaries.last_event(spark, base)
    if covered is None:
        drift_summaries.add_batch(views.where(day < F.lit(newest)), base, f"before {newest}")
        covered = drift_summaries.last_event(spark, base)
    new = views if covered is None else views.where(day > F.to_date(F.lit(covered)))
    drift_summaries.add_batch(new, base, f"until {newest}")
    return _published(drift_summaries.report(spark, base, dataset(spark, data_dir).vocab), out_dir, fail_on_critical)


def overall_status(spark: SparkSession, data_dir: str) -> str:
    rep = drift.drift_report(*windows(spark, data_dir), dataset(spark, data_dir).vocab, 100)
    row = rep.where(F.col("check") == "overall").first()
    return row["status"] if row else "unknown"


def sample_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 whole clean sessions, repeatable for seed 42."""
    return sampling.sample_sessions(clean_log(spark, data_dir).select(WINDOW_COLUMNS), 100, 42)


def mask_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """30% of current-window events given brand-new item ids."""
    _, cur = windows(spark, data_dir)
    return sampling.mask_items(cur.select(WINDOW_COLUMNS), dataset(spark, data_dir).vocab, 0.3, 42)


def resample_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current session cut to its leading half."""
    _, cur = windows(spark, data_dir)
    return sampling.resample_sessions(cur.select(WINDOW_COLUMNS), 0.5, 42)


def drift_replay(spark: SparkSession, data_dir: str, sample_size: int | None = None,
                 length_factor: float = 1.0, oov_rate: float = 0.3, seed: int = 42,
                 out_dir: str | None = None) -> DataFrame:
    """Replay drift monitoring on a perturbed current window.

    Both windows are sampled to ``sample_size`` sessions (all when None), the
    current window's sessions are resampled by ``length_factor`` and a share
    ``oov_rate`` of its events get unseen ids; the report then shows how the
    checks react to injected unknown items.
    """
    ref, cur = windows(spark, data_dir)
    vocab = dataset(spark, data_dir).vocab
    ref = sampling.sample_sessions(ref.select(WINDOW_COLUMNS), sample_size, seed)
    cur = sampling.sample_sessions(cur.select(WINDOW_COLUMNS), sample_size, seed)
    cur = sampling.resample_sessions(cur, length_factor, seed)
    cur = sampling.mask_items(cur, vocab, oov_rate, seed)
    return report(ref, cur, vocab, out_dir)


def drift_replay_synthetic_oov(spark: SparkSession, data_dir: str) -> DataFrame:
    """The synthetic unknown-item scenario: whole windows, 30% of current events masked."""
    return drift_replay(spark, data_dir)
