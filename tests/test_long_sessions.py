"""Sessions too long for one task give the same results as others, ordered over many tasks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from clicktrail.functions.parse import event_time_from_text
from clicktrail.functions.ranking import rows_at_ranks, with_group_rank
from clicktrail.operators import prepare
from clicktrail.session import stored

STEPS = {
    "clean": lambda clean, long: clean,
    "short": lambda clean, long: prepare.filter_short_sessions(clean.where("item_id > 10"), 15, long),
    "truncated": lambda clean, long: prepare.truncate_sessions(clean, 12, long),
    "renumbered": lambda clean, long: prepare.renumber(clean.where("item_id > 10"), long),
    "distinct": lambda clean, long: prepare.dedup_session_items(clean, "last", long),
    "preprocessed": lambda clean, long: prepare.preprocess(clean, 3, 25, 70, allow_duplicates=False, long=long),
}


def as_rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


@pytest.fixture(scope="module")
def raw(spark):
    """Half of all rows are in session 7, many of them equal in time or altogether."""
    rng = random.Random(3)
    rows = [(7 if i % 2 else rng.randrange(8, 200), rng.choice([None, 1, 2]), str(rng.randrange(40)), rng.randrange(300),
             f"2026-01-{rng.randrange(1, 4):02d}") for i in range(3000)]
    return spark.createDataFrame(rows + rows[:50], "session_id bigint, user_id bigint, item_id string, timeframe bigint, eventdate string")


@pytest.mark.parametrize("step", STEPS)
def test_long_sessions_change_no_result(raw, step):
    long = prepare.long_sessions(raw, 100)
    assert [r[0] for r in long.collect()] == [7]
    expected = as_rows(STEPS[step](prepare.clean_interactions(raw), None))
    assert as_rows(STEPS[step](prepare.clean_interactions(raw, long), long)) == expected


def test_a_long_session_is_dealt_to_all_tasks(raw):
    one = prepare.clean_interactions(raw, prepare.long_sessions(raw, 100)).where("session_id = 7")
    per_task = [r["count"] for r in one.groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) >= 4 and max(per_task) < sum(per_task) / 2
    assert prepare.long_sessions(raw, 5000) is None and prepare.long_sessions(raw, 2000) is None


def test_ranks_within_groups(spark):
    rows = [(g, v) for g, n in ((None, 3), ("a", 50), ("b", 1)) for v in range(n)]
    ranked = with_group_rank(spark.createDataFrame(rows, "g string, v int").repartition(3), ["g"], [F.col("v").desc()], "r", "n")
    sizes = {None: 3, "a": 50, "b": 1}
    assert {(r.g, r.v): (r.r, r.n) for r in ranked.collect()} == {(g, v): (sizes[g] - 1 - v, sizes[g]) for g, v in rows}


def test_rows_at_ranks_equal_sorting_all_rows(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, 1, 2, 2, 2, 3]), i) for i in range(200)]
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    found = rows_at_ranks(spark.createDataFrame(rows, "day int, id int"), ["day", "id"], [0, 57, 120, 199, 200, None])
    assert found == {i: dict(zip(("day", "id"), ordered[i], strict=True)) for i in (0, 57, 120, 199)}


def test_tasks_follow_the_rows_of_the_log(spark, raw, monkeypatch):
    assert prepare.session_tasks(raw) is None
    monkeypatch.setattr(prepare, "TASK_ROWS", 100)
    tasks = prepare.session_tasks(raw)
    assert tasks == 31
    dealt = prepare.clean_interactions(raw, tasks=tasks)
    assert dealt.rdd.getNumPartitions() == 31
    assert as_rows(dealt) == as_rows(prepare.clean_interactions(raw))


def test_a_counted_log_is_not_counted_again(raw, monkeypatch):
    size, found = raw.count(), prepare.long_sessions(raw, 100).collect()
    monkeypatch.setattr(prepare, "TASK_ROWS", 100)
    tasks = prepare.session_tasks(raw)
    monkeypatch.setattr(raw, "count", None)
    assert prepare.long_sessions(raw, 100, size).collect() == found
    assert prepare.session_tasks(raw, size) == tasks


def test_counted_items_filter_rows_in_place(raw):
    clean = prepare.clean_interactions(raw)
    kept = prepare.filter_rare_items(clean, 70, stored(prepare.item_frequencies(clean), "item-views"))
    assert as_rows(kept) == as_rows(prepare.filter_rare_items(clean, 70))
    assert "hashpartitioning(item_id" not in kept._jdf.queryExecution().executedPlan().toString()


def test_filters_order_each_session_one_way(raw, capsys):
    """Rows stay in order from one filter to the next, so no step sorts them backwards."""
    prepare.preprocess(prepare.clean_interactions(raw)).explain()
    plan = capsys.readouterr().out
    assert "ASC" in plan and "DESC" not in plan


def test_event_times_are_cast_and_keep_to_their_forms(spark, capsys):
    texts = {"2024-02-29": "2024-02-29 00:00:00", "2026-01-01 23:59:59": "2026-01-01 23:59:59", "2026-02-29": None, "2026-01-01 24:00:00": None,
             " 2026-01-01": None, "2026-01-01\n": None, "2026-1-1": None, "2026-01-01T10:00:00": None, "2026-01-01 10:00": None, "": None}
    times = spark.createDataFrame([(t,) for t in texts], "t string").select("t", event_time_from_text(F.col("t")).cast("string").alias("time"))
    assert {r["t"]: r["time"] for r in times.collect()} == texts
    times.explain()
    assert "gettimestamp" not in capsys.readouterr().out  # parsing by a format takes several times as long
