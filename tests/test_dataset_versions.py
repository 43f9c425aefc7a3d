"""Dataset versions and the build over online views equal a plain Python build of the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from clicktrail.operators import prepare
from clicktrail.operators.examples import split_stats
from clicktrail.plans import cleaning, dataset_jobs
from clicktrail.plans.dataset import RECIPES, VERSIONS, SessionDataset, build_dataset

WEEK = dt.timedelta(days=7)


def build(sessions: dict, min_length: int, min_frequency: int, min_prefix: int) -> dict:
    """(split, session, prefix length) -> (input items, next item); a session is a list of (time, item)."""
    kept = {k: v[-20:] for k, v in sessions.items() if len(v) >= min_length}
    counts = Counter(item for v in kept.values() for _, item in v)
    kept = {k: [e for e in v if counts[e[1]] >= min_frequency] for k, v in kept.items()}
    kept = {k: v for k, v in kept.items() if len(v) >= min_length}
    test_from = max(t for v in kept.values() for t, _ in v) - WEEK
    splits = defaultdict(dict)
    for k, v in kept.items():
        end = max(t for t, _ in v)
        if end != test_from:
            split = "test" if end > test_from else "validation" if end >= test_from - WEEK else "train"
            splits[split][k] = [item for _, item in v]
    known = {item for v in splits["train"].values() for item in v}
    out = {}
    for split, rows in splits.items():
        for k, items in rows.items():
            items = items if split == "train" else [i for i in items if i in known]
            for n in range(min_prefix, len(items)):
                out[split, k, n] = (items[:n], items[n])
    return out


@pytest.fixture(scope="module")
def exported(spark, small_dir) -> dict:
    sessions = defaultdict(list)
    for r in cleaning.clean_view_log(spark, small_dir).orderBy("session_id", "pos").collect():
        sessions[r.session_id].append((r.event_ts, r.item_id))
    return sessions


def test_versions_equal_a_plain_build(spark, small_dir, exported, tmp_path):
    rows = dataset_jobs.build_dataset_versions(spark, small_dir, str(tmp_path)).collect()
    vocab = {(r.data_version, r.idx): r.item_id for r in spark.read.parquet(f"{tmp_path}/vocab").collect()}
    for version in VERSIONS:
        got = {(r.split, r.session_id, r.item_seq_len):
               ([vocab[version, r.x[a]] for a in r.alias_inputs], vocab[version, r.pos_items])
               for r in rows if r.data_version == version}
        r = RECIPES[version]
        assert got == build(exported, r.min_length, r.min_frequency, r.min_prefix)
    assert {r.data_version for r in spark.read.parquet(f"{tmp_path}/split_stats").collect()} == set(VERSIONS)


def test_a_build_groups_sessions_once(spark, tmp_path):
    """Checking and writing the examples share the grouped sessions, which are given up afterwards."""
    views = [(s, None, str(i), i, f"2026-01-{1 + s:02d}") for s in range(25) for i in range(4)]
    raw = spark.createDataFrame(views, "session_id bigint, user_id bigint, item_id string, timeframe bigint, eventdate string")
    ds = SessionDataset(prepare.clean_interactions(raw))
    kept = []
    ds.sequences.persist, persist = lambda level: kept.append(persist(level)) or kept[0], ds.sequences.persist
    examples = build_dataset(ds, str(tmp_path))
    assert len(kept) == 1 and not ds.sequences.is_cached
    assert "timeframe" not in ds.preprocessed.columns
    assert examples.count() == ds.examples.count() == 3 * 24  # the session that ends at the cut is dropped


def test_a_build_reads_cuts_and_statistics_from_what_it_has(spark, tmp_path):
    """The latest time is looked up once, and the statistics need the grouped sessions only."""
    # Made-up views: rows without keys, repeated rows, and an item that only the last sessions know.
    views = [(s, None, str(i % 3), i, f"2026-01-{1 + s:02d}") for s in range(25) for i in range(4)]
    views += [(None, 1, "1", 0, "2026-01-03"), (3, 1, None, 0, "2026-01-03"), (24, None, "99", 7, "2026-01-25")] + views[:9]
    raw = spark.createDataFrame(views, "session_id bigint, user_id bigint, item_id string, timeframe bigint, eventdate string")
    for i, log in enumerate((raw, raw.where("session_id < 5"), raw.limit(0))):
        ds = SessionDataset(prepare.clean_interactions(log))
        build_dataset(ds, f"{tmp_path}/{i}")
        written = spark.read.parquet(f"{tmp_path}/{i}/split_stats/data_version=default")
        assert sorted(written.collect()) == sorted(split_stats(ds.encoded, ds.vocab).collect())
        assert "max(event_ts" not in ds.split_rows._jdf.queryExecution().optimizedPlan().toString()
    ds = SessionDataset(prepare.clean_interactions(raw))
    ds.sequences.persist()
    assert not any("encoded" in path for path in ds.stats.inputFiles())
    ds.sequences.unpersist()
