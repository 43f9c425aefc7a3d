"""Reports from summaries added batch by batch equal the report on the views themselves."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from clicktrail.operators import drift, drift_summaries
from clicktrail.plans import monitoring
from clicktrail.plans.dataset import dataset

START = dt.datetime(2026, 3, 1)


def scores(report):
    return {r["check"]: (pytest.approx(r["score"], abs=1e-9), r["status"]) for r in report.collect()}


@pytest.fixture(scope="module")
def views():
    """Made-up views over 12 days; many sessions cross midnight, some go on for days."""
    rng = random.Random(5)
    rows = []
    for session in range(220):
        at = START + dt.timedelta(minutes=rng.randrange(12 * 24 * 60))
        gap = rng.choice([1, 5, 300, 1500])
        for _ in range(rng.randint(1, 9)):
            at += dt.timedelta(minutes=rng.randint(0, gap))
            rows.append((session, rng.randint(1, 15) + (at - START).days // 5, at))
    return rows


def test_batches_add_up(spark, tmp_path, views):
    schema = "session_id bigint, item_id bigint, event_ts timestamp"
    vocab = spark.createDataFrame([(i,) for i in range(1, 15)], "item_id bigint")
    last_day = max(at for *_, at in views).date()
    late = [v for i, v in enumerate(views) if i % 29 == 0]  # arrive after all days were added
    on_time = [v for i, v in enumerate(views) if i % 29]
    batches = {"history": [v for v in on_time if v[2].date() < last_day - dt.timedelta(days=3)]}
    for back in (3, 2, 1, 0):
        day = last_day - dt.timedelta(days=back)
        batches[str(day)] = [v for v in on_time if v[2].date() == day]
    batches["late"] = late
    base = str(tmp_path / "summaries")
    for name, rows in batches.items():
        added = drift_summaries.add_batch(spark.createDataFrame(rows, schema), base, name)
        assert added == bool(rows)
    assert not drift_summaries.add_batch(spark.createDataFrame(late, schema), base, "late")

    ref, cur = drift.split_windows(spark.createDataFrame(views, schema), 7)
    assert scores(drift_summaries.report(spark, base, vocab)) == scores(drift.drift_report(ref, cur, vocab))


def test_unfinished_batches_are_ignored(spark, tmp_path, views):
    schema = "session_id bigint, item_id bigint, event_ts timestamp"
    base = str(tmp_path / "summaries")
    drift_summaries.add_batch(spark.createDataFrame(views, schema), base, "all")
    vocab = spark.createDataFrame([(1,)], "item_id bigint")
    expected = scores(drift_summaries.report(spark, base, vocab))
    # What a job that died before its last write leaves behind.
    spark.read.parquet(f"{base}/items").drop("batch").write.parquet(f"{base}/items/batch=broken")
    assert scores(drift_summaries.report(spark, base, vocab)) == expected


def test_no_summaries_is_an_error(spark, tmp_path):
    with pytest.raises(ValueError, match="no summaries"):
        drift_summaries.report(spark, str(tmp_path / "none"), spark.createDataFrame([], "item_id bigint"))


def test_job_equals_report_on_the_log(spark, small_dir):
    ref, cur = monitoring.windows(spark, small_dir)
    expected = drift.drift_report(ref, cur, dataset(spark, small_dir).vocab)
    assert scores(monitoring.nightly_drift_report(spark, small_dir)) == scores(expected)


def test_replay_reports_the_masked_items(spark, small_dir):
    checks = {r["check"]: r for r in monitoring.drift_replay_synthetic_oov(spark, small_dir).collect()}
    assert 0.3 - 1e-3 <= checks["oov_ratio"]["score"] < 1
    assert checks["oov_ratio"]["status"] == checks["overall"]["status"] == "critical"
