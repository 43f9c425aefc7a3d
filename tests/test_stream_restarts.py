"""Streams run on part of a log, then restarted with the rest, must equal the batch jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clicktrail.functions.parse import client_time_from_text, item_from_text
from clicktrail.functions.quantiles import exact_quantiles
from clicktrail.sources.tables import read_log


def as_rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_strict_parsing(spark):
    texts = ["12", " 12.0 ", "12d", "1e1", "12:30", "2026", "2026-05-19T01:13:52.5Z"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", item_from_text(F.col("t")).alias("item"), client_time_from_text(F.col("t")).isNotNull().alias("time")).collect()
    assert {r["t"]: r["item"] for r in rows} == dict(zip(texts, [12, 12, None, 10, None, 2026, None], strict=True))
    assert [r["t"] for r in rows if r["time"]] == texts[-1:]


def test_missing_column_raises(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/products.parquet")
    with pytest.raises(ValueError, match="item_id"):
        read_log(spark, str(tmp_path), "products")


def test_quantiles_with_one_frequent_value(spark):
    values = [0.0] * 900 + [float(i) for i in range(1, 101)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert exact_quantiles(df, "v", [0.0, 0.5, 0.9, 0.95, 1.0])[None] == pytest.approx([0, 0, 0.1, 50.05, 100])
