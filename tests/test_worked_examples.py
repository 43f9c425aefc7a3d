"""Operators on small inputs whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from clicktrail.operators import drift, evaluate, examples, graphs, prepare, sampling, splits, vocab
from clicktrail.sources.tables import read_table, write_table

LOG = "session_id bigint, pos int, item_id bigint, event_ts timestamp, timeframe bigint"
DAY = dt.datetime(2026, 1, 1)


def sessions(spark, *items, times=None):
    """A clean log with one session per list of items, ids from 1, an event every ten seconds."""
    rows = [(s, p, item, times[s - 1] if times else DAY + dt.timedelta(seconds=10 * (p - 1)), p)
            for s, session in enumerate(items, 1) for p, item in enumerate(session, 1)]
    return spark.createDataFrame(rows, LOG)


def as_lists(df, column="item_id"):
    rows = df.groupBy("session_id").agg(F.sort_array(F.collect_list(F.struct("pos", column))).alias("l")).collect()
    return {r["session_id"]: [e[column] for e in r["l"]] for r in rows}


def known(spark, *items):
    return spark.createDataFrame([(i, n) for n, i in enumerate(items, 1)], "item_id bigint, idx bigint")


def counts(spark, values):
    return spark.createDataFrame(list(values.items()), "item_id bigint, n bigint")


def test_session_features(spark):
    log = sessions(spark, [10, 10], [20, 999])
    found = {r["session_id"]: r for r in drift.session_features(log, known(spark, 10, 20)).collect()}
    assert [found[1][c] for c in ("session_length", "unique_items", "repeat_ratio", "duration_seconds",
                                  "first_event_hour", "oov_count")] == [2, 1, 0.5, 10.0, 0, 0]
    assert (found[2]["unique_items"], found[2]["oov_count"], found[2]["oov_ratio"]) == (2, 1, 0.5)


@pytest.mark.parametrize("reference, current, expected", [
    ([1, 2, 3, 4], [1, 2, 3, 4], 0.0),
    # Nothing in common with two shares floored at a millionth: 2 * (1 - 1e-6) * ln(1e6).
    ([1] * 100, [10] * 100, 2 * (1 - 1e-6) * math.log(1e6)),
    ([0] * 99 + [1], [5] * 100, 0.0),  # equal quantiles leave a single bin
    ([], [1], 1.0), ([], [], 0.0),
])
def test_population_stability(spark, reference, current, expected):
    table = lambda values: spark.createDataFrame([(float(v),) for v in values], "v double")
    assert drift.psi(table(reference), table(current), ["v"]).first()["psi"] == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("current, overlap, divergence", [
    ({1: 10, 2: 9, 3: 8}, 1.0, 0.0), ({4: 10, 5: 9, 6: 8}, 0.0, math.log(2)), ({}, 0.0, 1.0)])
def test_item_drift(spark, current, overlap, divergence):
    reference = counts(spark, {1: 10, 2: 9, 3: 8})
    current = counts(spark, current) if current else reference.limit(0)
    assert drift.top_n_overlap(reference, current, 3).first()["overlap"] == overlap
    assert drift.js_divergence(reference, current).first()["js"] == pytest.approx(divergence)


def test_prefixes_popularity_and_transitions(spark):
    log = sessions(spark, [1, 2, 3, 4]).withColumn("idx", F.col("item_id"))
    pairs = lambda m: sorted((r["input_items"], r["target_item"]) for r in examples.prefix_examples(log, m).collect())
    assert pairs(1) == [([1], 2), ([1, 2], 3), ([1, 2, 3], 4)] and pairs(2) == pairs(1)[1:]
    assert {r["idx"]: r["n"] for r in examples.session_popularity(log).collect()} == {1: 3, 2: 3, 3: 2, 4: 1}
    steps = {(r["src"], r["dst"]): r["n"] for r in examples.session_transitions(log).collect()}
    assert steps == {(1, 2): 2, (2, 3): 1}


def test_session_graphs(spark):
    rows = spark.createDataFrame([([4, 9, 5, 9, 2],), ([7],)], "items array<bigint>")
    made = rows.select(*[c.alias(n) for n, c in examples.graph_of(F.col("items")).items()]).collect()
    assert [tuple(r) for r in made] == [([4, 9, 5, 2], [0, 1, 2, 1, 3], [[0, 1, 2, 1], [1, 2, 1, 3]]), ([7], [0], [[], []])]


def test_adjacency_entries(spark):
    schema = "session_id bigint, item_seq_len bigint, x array<bigint>, edge_index array<array<bigint>>"
    graph = spark.createDataFrame([
        (1, 3, [10, 20], [[0, 2, 1], [1, 0, -1]]),         # two edges point outside
        (2, 5, [10, 20, 30], [[0, 1, 0, 0], [1, 0, 1, 2]]),
        (3, 1, [10], [[], []])], schema)
    entries = lambda df: {(r["session_id"], r["block"], r["row"], r["col"]): round(r["weight"], 6) for r in df.collect()}
    plain = {(1, "out", 0, 1): 1.0, (1, "in", 1, 0): 1.0, (2, "out", 0, 1): 0.666667, (2, "out", 0, 2): 0.333333,
             (2, "out", 1, 0): 1.0, (2, "in", 1, 0): 1.0, (2, "in", 0, 1): 1.0, (2, "in", 2, 0): 1.0}
    assert entries(graphs.adjacency(graph)) == plain
    full = entries(graphs.adjacency_full(graph))
    assert {k: w for k, w in full.items() if "full" not in k[1]} == plain
    assert full[(1, "full_in", 0, 1)] == 1.0 and full[(2, "full_out", 2, 0)] == 0.5 and not any(k[0] == 3 for k in full)
    # 10 goes to 20 in 1 of 4 cases and to 30 in 3 of 4; 20 to 10 was never seen.
    steps = spark.createDataFrame([(10, 20, 1, 4), (10, 30, 3, 4)], "src bigint, dst bigint, n bigint, out_total bigint")
    assert entries(graphs.adjacency_global(graph, steps)) == {
        (1, "out", 0, 1): 1.0, (1, "in", 1, 0): 1.0, (2, "out", 0, 1): 0.4, (2, "out", 0, 2): 0.6,
        (2, "in", 1, 0): 1.0, (2, "in", 2, 0): 1.0}


def test_truncation_and_unknown_items(spark):
    assert as_lists(prepare.truncate_sessions(sessions(spark, [1, 2, 3, 4], [5]), 2)) == {1: [3, 4], 2: [5]}
    assert as_lists(vocab.drop_unknown_items(sessions(spark, [1, 99, 2], [1, 99]), known(spark, 1, 2))) == {1: [1, 2]}
    cut = sessions(spark, [1, 2, 1, 2, 1]).withColumn("split", F.when(F.col("pos") < 3, "validation").otherwise("test"))
    kept = vocab.drop_unknown_items(cut, known(spark, 1, 2)).groupBy("split").agg(F.max("pos").alias("last")).collect()
    assert {r["split"]: r["last"] for r in kept} == {"validation": 2, "test": 3}


def test_splits_by_session_end(spark):
    ends = [15, 16, 23, 24, 30]
    log = sessions(spark, *[[1]] * 5, times=[dt.datetime(2026, 1, d) for d in ends])
    split = lambda f: {ends[r["session_id"] - 1]: r["split"] for r in f(log).collect()}
    assert split(splits.split_by_session) == {15: "train", 16: "validation", 23: "test", 24: "test", 30: "test"}
    assert split(splits.split_with_embargo) == {15: "train", 16: "validation", 24: "test", 30: "test"}


def test_split_by_ratio_cuts_at_whole_rows(spark):
    log = sessions(spark, list(range(90)))
    sizes = dict(splits.split_by_ratio(log, 0.15, 0.15).groupBy("split").count().collect())
    assert sizes == {"train": 62, "validation": 14, "test": 14}


def test_ranking_metrics_and_gate(spark):
    schema = "prediction_id bigint, target_item bigint, recommended array<bigint>"
    good = spark.createDataFrame([(1, 5, [4, 5, 6]), (2, 9, [1, 2, 3, 9])], schema)
    quality = evaluate.evaluate_ranking(good, 3).first()
    assert (quality["hr"], quality["mrr"]) == (0.5, 0.25)
    poor = spark.createDataFrame([(1, 5, None), (2, 9, [])], schema)
    passed = lambda *a, **k: evaluate.challenger_gate(*a, k=3, **k).first()["passed"]
    assert passed(good, min_threshold=0.4) and not passed(good, min_threshold=0.6)
    assert passed(good, poor, require_improvement=True) and not passed(good, good, require_improvement=True)


def test_sampling_and_resampling_keep_whole_counts(spark):
    log = sessions(spark, [1, 2, 3], [4, 5], [6])
    assert sampling.sample_sessions(log, 1).select("session_id").distinct().count() == 1
    assert sampling.resample_sessions(log, 2.0).count() == 12
    assert as_lists(sampling.resample_sessions(log, 0.5)) == {1: [1, 2], 2: [4], 3: [6]}
    masked = sampling.mask_items(log, known(spark, 1, 2, 3, 4, 5, 6), 0.5)
    assert masked.where("item_id > 6").count() == 3


def test_tables_written_by_suffix_read_back(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a,b", [1, 2]), (2, None, [])], "id bigint, name string, items array<bigint>")
    assert read_table(spark, write_table(rows, f"{tmp_path}/t.parquet")).orderBy("id").collect() == rows.collect()
    text = read_table(spark, write_table(rows, f"{tmp_path}/t.csv"), "id bigint, name string, items string").orderBy("id")
    assert [tuple(r) for r in text.collect()] == [(1, "a,b", "[1,2]"), (2, None, "[]")]
    with pytest.raises(ValueError):
        read_table(spark, f"{tmp_path}/t.xlsx")
