"""Exports with other column names and orders read as one log; a missing column is an error."""

from __future__ import annotations

import pytest

from clicktrail.plans.cleaning import filter_rare_items, import_view_exports


def test_exports_merge_by_column_name(spark, tmp_path):
    # Made-up exports; one user value holds a separator, a quote and a line break.
    (tmp_path / "a.csv").write_text('sessionId;userId;itemId;timeframe;eventdate\n'
                                    '1;"a;b ""c""\nd";12.0;5;2026-01-02\n2;;n/a;0;2026-01-02\n')
    (tmp_path / "b.csv").write_text('timestamp;item_id;session_id;user_id;timeframe\n'
                                    '2026-01-01; 7 ;1;9;0\n2026-01-03;8;3;;1\n')
    rows = import_view_exports(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")]).collect()
    assert sorted((r.session_id, r.pos, r.item_id, r.user_id) for r in rows) == [
        (1, 1, 7, 9), (1, 2, 12, None), (3, 1, 8, None)]


@pytest.mark.parametrize("header, missing", [
    ("userId;itemId;timeframe;eventdate", "session_id"),
    ("session_id;timeframe;eventdate", "item_id"),
    ("session_id;item_id;timeframe;day", "eventdate"),
])
def test_missing_column_is_named(spark, tmp_path, header, missing):
    (tmp_path / "x.csv").write_text(header + "\n1;2;3;2026-01-01\n")
    with pytest.raises(ValueError, match=missing):
        import_view_exports(spark, [str(tmp_path / "x.csv")])


def test_rare_items_are_listed(spark, small_dir, tmp_path):
    kept = {r.item_id for r in filter_rare_items(spark, small_dir, str(tmp_path)).select("item_id").distinct().collect()}
    removed = spark.read.parquet(f"{tmp_path}/removed_items").collect()
    report = spark.read.parquet(f"{tmp_path}/report").first()
    assert removed and all(r.n < 5 for r in removed)
    assert not kept & {r.item_id for r in removed}
    assert report.items_before == len(kept) + len(removed) and report.items_after == len(kept)
