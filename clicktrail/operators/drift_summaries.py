"""Drift reports from summaries that grow by one batch of the click log at a time.

Counts of separate days can be added up, so a report over months of views needs no
scan of them. Two things can't be added up: a session that lies in several days or
batches, whose distinct items overlap, and the day in which the windows are cut. The
rows of such sessions are kept apart, and that day's rows are read again.

A summary folder holds these tables, each with one ``batch=<id>`` folder a batch:

* ``rows``: the batch's views by day
* ``items``: views per day and item
* ``features``: how often each value of a session feature occurs per day; a session
  that turns out to go on in a later batch is taken out again by negative counts
* ``apart``: all views of the sessions kept apart
* ``batches``: one row per finished batch, written last; a batch without one is ignored
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators import drift
from clicktrail.operators.profile import item_counts
from clicktrail.session import stored

VIEW = "session_id bigint, item_id bigint, event_ts timestamp, day date"
SCHEMAS = {
    "rows": VIEW,
    "items": "day date, item_id bigint, n bigint",
    "features": "day date, feature string, v double, n bigint",
    "apart": VIEW,
    "batches": "name string, last_event timestamp",
}


def _read(spark: SparkSession, base: str, table: str, batches: list[str]) -> DataFrame:
    """A summary table over the given batches."""
    if not batches:
        return spark.createDataFrame([], SCHEMAS[table])
    return (spark.read.schema(f"{SCHEMAS[table]}, batch string").option("basePath", f"{base}/{table}")
            .parquet(*[f"{base}/{table}/batch={b}" for b in batches]).drop("batch"))


def _finished(spark: SparkSession, base: str) -> dict[str, tuple[str, datetime]]:
    """Name -> (id, latest event) of every finished batch."""
    try:
        rows = spark.read.schema(f"{SCHEMAS['batches']}, batch string").parquet(f"{base}/batches").collect()  # one a batch
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r["name"]: (r["batch"], r["last_event"]) for r in rows}


def last_event(spark: SparkSession, base: str) -> datetime | None:
    """The latest event time that the summaries below ``base`` cover."""
    return max((event for _, event in _finished(spark, base).values()), default=None)


def _feature_counts(views: DataFrame, sign: int) -> DataFrame:
    """Value counts of the features of sessions that lie within one day."""
    per_day = drift.session_features(views.select(F.struct("day", "session_id").alias("session_id"), "item_id", "event_ts"))
    cells = F.explode(drift.feature_cells(drift.PSI_FEATURES)).alias("cell")
    return (per_day.select(F.col("session_id.day").alias("day"), cells).select("day", "cell.*")
            .groupBy("day", "feature", "v").agg((sign * F.count(F.lit(1))).alias("n")))


def add_batch(views: DataFrame, base: str, name: str) -> bool:
    """Add clean views (``session_id, item_id, event_ts``, none null) to the summaries below ``base``.

    A batch is usually a day, but may hold any rows, late ones of earlier days too.
    It is read once. Of earlier batches, only the session ids are read, and the full
    rows of those days that hold an earlier part of one of the batch's sessions.
    A name that was added before is skipped, so a failed job can be run again.
    Returns whether anything was added; an empty batch is not.
    """
    spark = views.sparkSession
    finished = _finished(spark, base)
    if name in finished:
        return False
    old = [batch for batch, _ in finished.values()]
    batch = uuid.uuid4().hex
    (views.select("session_id", "item_id", "event_ts", F.to_date("event_ts").alias("day"))
     .write.partitionBy("day").parquet(f"{base}/rows/batch={batch}"))
    new = _read(spark, base, "rows", [batch])
    latest = new.agg(F.max("event_ts")).first()[0]
    if latest is None:
        return False
    before, apart = _read(spark, base, "rows", old), _read(spark, base, "apart", old)

    sessions = new.groupBy("session_id").agg((F.min("day") != F.max("day")).alias("_split"))
    earlier = stored(before.select("session_id", "day").join(sessions, "session_id", "left_semi").distinct(), "earlier-parts")
    cut = stored(sessions.where("_split").select("session_id").union(earlier.select("session_id")).distinct(), "cut-sessions")
    days = [r["day"] for r in earlier.select("day").distinct().collect()]  # at most one row a day of the log
    # Sessions in several earlier parts have been kept apart already.
    moved = stored(before.where(F.col("day").isin(days)).join(cut, "session_id", "left_semi")
                   .join(apart.select("session_id").distinct(), "session_id", "left_anti"), "moved-sessions")

    new.groupBy("day", "item_id").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{base}/items/batch={batch}")
    (_feature_counts(new.join(cut, "session_id", "left_anti"), 1).unionByName(_feature_counts(moved, -1))
     .write.parquet(f"{base}/features/batch={batch}"))
    new.join(cut, "session_id", "left_semi").unionByName(moved).write.parquet(f"{base}/apart/batch={batch}")
    (spark.createDataFrame([(name, latest)], SCHEMAS["batches"]).coalesce(1)
     .write.parquet(f"{base}/batches/batch={batch}"))
    return True


def _per_window(counts: DataFrame, keys: list[str], cut_day: Column) -> DataFrame:
    """Daily counts added up to the days before (``ref``) and after (``cur``) the day of the cut."""
    return counts.where(F.col("day") != cut_day).groupBy(*keys).agg(
        F.sum(F.when(F.col("day") < cut_day, F.col("n")).otherwise(0)).alias("ref"),
        F.sum(F.when(F.col("day") > cut_day, F.col("n")).otherwise(0)).alias("cur"))


def report(spark: SparkSession, base: str, vocab: DataFrame, days: int = 7, top_n: int = 100) -> DataFrame:
    """The drift report of the views summarised below ``base``: the last ``days`` days against all before.

    Equal to ``drift.drift_report`` on the views themselves.
    """
    finished = _finished(spark, base)
    if not finished:
        raise ValueError(f"no summaries in {base}")
    batches = [batch for batch, _ in finished.values()]
    last = F.lit(max(event for _, event in finished.values()))
    cut = last - F.make_dt_interval(F.lit(days))
    cut_day = F.to_date(cut)
    apart = _read(spark, base, "apart", batches)
    on_cut_day = _read(spark, base, "rows", batches).where(F.col("day") == cut_day)

    whole = on_cut_day.join(apart.select("session_id").distinct(), "session_id", "left_anti").unionByName(apart)
    by_time = drift.value_counts(drift.session_features(whole.where(F.col("event_ts") < cut)),
                                 drift.session_features(whole.where(F.col("event_ts") >= cut)))
    features = (_per_window(_read(spark, base, "features", batches), ["feature", "v"], cut_day).unionByName(by_time)
                .groupBy("feature", "v").agg(F.sum("ref").alias("ref"), F.sum("cur").alias("cur"))
                .where("ref > 0 or cur > 0"))

    before = item_counts(on_cut_day.where(F.col("event_ts") < cut)).select("item_id", F.col("n").alias("ref"), F.lit(0).alias("cur"))
    after = item_counts(on_cut_day.where(F.col("event_ts") >= cut)).select("item_id", F.lit(0).alias("ref"), F.col("n").alias("cur"))
    items = stored(_per_window(_read(spark, base, "items", batches), ["item_id"], cut_day).unionByName(before).unionByName(after)
                   .groupBy("item_id").agg(F.sum("ref").alias("ref"), F.sum("cur").alias("cur")), "item-counts")
    ref_items, cur_items = (items.where(F.col(w) > 0).select("item_id", F.col(w).alias("n")) for w in ("ref", "cur"))
    unknown = F.sum(F.when(F.col("_known").isNull(), F.col("n")).otherwise(0))
    oov = cur_items.join(vocab.select("item_id", F.lit(True).alias("_known")), "item_id", "left").agg(
        F.coalesce(unknown / F.sum("n"), F.lit(0.0)).alias("oov_ratio"))
    return drift.graded_checks(drift.psi_of_counts(stored(features, "feature-counts")), ref_items, cur_items, oov, top_n)
