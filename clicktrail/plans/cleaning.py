"""Jobs over a folder of shop tables: ingesting, checking and cleaning the view log.

Each job takes the Spark session and the folder holding ``<table>.parquet``
files and returns a DataFrame. Jobs that persist results write below
``out_dir``, or a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators import prepare
from clicktrail.operators.quality import validate_interactions
from clicktrail.plans.dataset import RECIPES
from clicktrail.session import fresh_dir, stored
from clicktrail.sources.tables import ingest_views, read_log, read_view_exports, table_path

log = logging.getLogger(__name__)


def clean_log(spark: SparkSession, data_dir: str, by_session: bool = False) -> DataFrame:
    """The clean log of the folder's view_log.

    Jobs that need the order inside sessions ask for it ``by_session``, dealt to
    as many tasks as it has rows for; others may read it without that shuffle.
    """
    if by_session:
        return _clean_and_long(spark, data_dir)[0]
    raw = read_log(spark, data_dir, "view_log")
    return prepare.clean_interactions(raw, prepare.long_sessions(raw))


def _clean_and_long(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame | None]:
    """The clean log, and its sessions that are too long for one task."""
    raw = read_log(spark, data_dir, "view_log")
    long = prepare.long_sessions(raw)
    return prepare.clean_interactions(raw, long, prepare.session_tasks(raw)), long


def ingest_view_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw view log tagged as views, written grouped by session and ordered by timeframe."""
    out = out_dir or fresh_dir(spark, "interactions")
    return ingest_views(spark, table_path(data_dir, "view_log"), out_path=out)


def clean_view_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, ordered session events; logs how many rows each drop reason removed."""
    raw = read_log(spark, data_dir, "view_log")
    for row in prepare.clean_drop_counts(raw).collect():
        log.info("clean log dropped %s rows: %s", row["rows"], row["reason"])
    return prepare.clean_interactions(raw, prepare.long_sessions(raw), prepare.session_tasks(raw))


def validate_view_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quality report of the raw view log (min length 2, max length 20, repeats allowed), written as a table."""
    raw = read_log(spark, data_dir, "view_log")
    report = validate_interactions(raw, min_length=2, max_length=20, allow_duplicates=True)
    out = out_dir or fresh_dir(spark, "validation_report")
    report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def filter_short_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-log rows of sessions with at least 2 rows."""
    clean, long = _clean_and_long(spark, data_dir)
    return prepare.filter_short_sessions(clean.select("session_id", "pos", "item_id", "event_ts", "timeframe"), 2, long)


def filter_rare_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean-log rows of items with at least 5 rows.

    The item and row counts before and after go to ``<out>/report``, the
    removed items with their row counts to ``<out>/removed_items``.
    """
    counts = stored(prepare.item_frequencies(clean_log(spark, data_dir)), "item-views")
    out = out_dir or fresh_dir(spark, "rare-items")
    prepare.rare_item_report(counts, 5).write.mode("overwrite").parquet(f"{out}/report")
    prepare.removed_items(counts, 5).write.mode("overwrite").parquet(f"{out}/removed_items")
    rows = clean_log(spark, data_dir, by_session=True).select("session_id", "pos", "item_id", "event_ts", "timeframe")
    return prepare.filter_rare_items(rows, 5, counts)


def truncate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 4 clean events of every session, renumbered."""
    clean, long = _clean_and_long(spark, data_dir)
    return prepare.truncate_sessions(clean.select("session_id", "pos", "item_id", "event_ts"), 4, long)


def dedup_session_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first clean event of each (session, item), renumbered."""
    clean, long = _clean_and_long(spark, data_dir)
    return prepare.dedup_session_items(clean.select("session_id", "pos", "item_id", "event_ts"), "first", long)


def preprocess_view_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The default recipe's one-pass filtering, persisted as a table."""
    r = RECIPES["default"]
    clean, long = _clean_and_long(spark, data_dir)
    df = prepare.preprocess(clean, r.min_length, r.max_length, r.min_frequency, r.allow_duplicates, long)
    out = out_dir or fresh_dir(spark, "clean_interactions")
    df.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def import_view_exports(spark: SparkSession, paths: Sequence[str], out_dir: str | None = None) -> DataFrame:
    """One clean log over export files with differing headers, written as a table.

    The files are merged before sessions are ordered, so a session may be spread over them.
    """
    out = out_dir or fresh_dir(spark, "imported-views")
    prepare.clean_interactions(read_view_exports(spark, paths)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
