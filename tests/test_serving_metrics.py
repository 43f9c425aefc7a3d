"""Request monitoring: bucket quantiles, windows and alert runs on small hand-built logs."""

from __future__ import annotations

import datetime as dt

import pytest

from clicktrail.operators import serving_metrics as sm

LOG_SCHEMA = ("log_id bigint, request_id bigint, logged_at timestamp, endpoint string, status int, "
              "latency_s double, input_items int, oov_items int, top_k int, model_ready boolean")
T0 = dt.datetime(2026, 5, 20, 12, 0)


def call(i, minute, endpoint="/recommend", status=200, latency=0.02, items=4, oov=0, k=10, ready=True):
    return (i, i, T0 + dt.timedelta(minutes=minute, seconds=i % 50), endpoint, status, latency,
            items if endpoint == "/recommend" else None, oov if endpoint == "/recommend" else None,
            k if endpoint == "/recommend" else None, ready)


def test_rates_histograms_and_quantiles(spark):
    rows = [call(1, 0, latency=0.003), call(2, 1, latency=0.03, status=500), call(3, 2, latency=0.2, oov=2),
            call(3, 2, latency=0.2, oov=2),                       # the same log_id twice counts once
            call(4, 3, latency=7.0, items=None), call(5, 0, endpoint="/health")]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    metrics = sm.window_metrics(sm.served_calls(log), "5 minutes").cache()
    rates = metrics.transform(sm.request_rates).first()
    assert rates.requests == 4
    assert rates.rps == pytest.approx(4 / 300)
    assert rates.items_per_s == pytest.approx(12 / 300)
    assert rates.oov_ratio == pytest.approx(2 / 12)
    assert rates.error_ratio == pytest.approx(0.25)
    hist = {(r.metric, r.le): r["count"] for r in sm.request_histograms(metrics).collect()}
    assert hist[("latency_s", 0.005)] == 1 and hist[("latency_s", 0.05)] == 2
    assert hist[("latency_s", 5.0)] == 3 and hist[("latency_s", float("inf"))] == 4
    assert hist[("input_items", float("inf"))] == 3
    q = {r.p: r.latency_s for r in sm.latency_quantiles(metrics).collect()}
    # rank 2 of 4 falls in (0.025, 0.05] holding one value: its upper bound.
    assert q[0.5] == pytest.approx(0.05)
    # rank 3.8 lies beyond the last finite bucket.
    assert q[0.95] == pytest.approx(5.0)


def test_alert_runs_need_consecutive_minutes(spark):
    rows = []
    i = 0
    for minute in range(12):
        bad = minute not in (6,)                        # minute 6 has rows but no breach: ends the run
        for _ in range(3):
            i += 1
            rows.append(call(i, minute, status=500 if bad else 200))
    i += 1
    rows.append(call(i, 30, endpoint="/ready", ready=False))
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    alerts = sorted(tuple(r) for r in sm.sustained_alerts(sm.minute_breaches(log)).collect())
    m = lambda k: T0 + dt.timedelta(minutes=k)
    assert alerts == [("high_errors", m(0), m(5), m(6)), ("high_errors", m(7), m(12), m(12)),
                      ("model_not_ready", m(30), m(31), m(31))]
