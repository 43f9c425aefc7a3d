"""Tables that a step stores for itself go when it ends."""

import os

import pytest

from clicktrail.session import checkpoint_dir, fresh_dir, own_tables, stored


def test_only_tables_of_the_step_are_removed(spark):
    kept = fresh_dir(spark, "kept")
    before = stored(spark.range(5).toDF("n"), "before")
    with own_tables(spark, "outer") as folder:
        first = stored(before, "first")
        with own_tables(spark, "inner") as inner:
            stored(first, "second").write.parquet(kept)
            assert inner.startswith(folder) and os.listdir(inner.removeprefix("file:"))
        assert not os.path.exists(inner.removeprefix("file:"))
        assert first.count() == 5
    assert not os.path.exists(folder.removeprefix("file:"))
    assert before.count() == spark.read.parquet(kept).count() == 5
    assert fresh_dir(spark, "later").startswith(f"{checkpoint_dir(spark)}/clicktrail/later-")


def test_tables_of_a_failed_step_are_removed(spark):
    with pytest.raises(ValueError), own_tables(spark, "failing") as folder:
        stored(spark.range(1).toDF("n"), "rows")
        raise ValueError
    assert not os.path.exists(folder.removeprefix("file:"))
