"""Jobs that split the preprocessed view log into train, validation and test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators import splits
from clicktrail.plans.dataset import dataset
from clicktrail.session import fresh_dir

COLUMNS = ["session_id", "pos", "item_id", "event_ts", "split"]


def split_by_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """80 / 10 / 10 by global (time, session, pos) order."""
    return splits.split_by_ratio(dataset(spark, data_dir).preprocessed, 0.1, 0.1).select(COLUMNS)


def split_by_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event by its own time: last week test, the week before validation."""
    return splits.split_by_days(dataset(spark, data_dir).preprocessed, 7, 7).select(COLUMNS)


def split_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole sessions by their last event time."""
    return splits.split_by_session(dataset(spark, data_dir).preprocessed, 7, 7).select(COLUMNS)


def split_with_embargo(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The default split, written partitioned by split."""
    df = splits.split_with_embargo(dataset(spark, data_dir).preprocessed, 7, 7).select(COLUMNS)
    out = out_dir or fresh_dir(spark, "split_events")
    df.write.mode("overwrite").partitionBy("split").parquet(out)
    return spark.read.parquet(out).select(*[F.col(c) for c in COLUMNS])
