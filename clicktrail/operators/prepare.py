"""Cleaning and filtering of the interaction log.

The clean log has one row per kept view: ``session_id, pos, item_id,
event_ts, timeframe, user_id``. ``pos`` numbers the views of a session from 1
in the order (event time, timeframe, item, user with nulls first), which is the
only order the later jobs use. Every step keeps the data partitioned by
session, so chained steps reuse one shuffle.

That puts a session into one task. The few sessions too long for it, crawlers or
a shared device, are found once in the raw log and passed to the steps as
``long``; their rows are ordered over many tasks, with the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.parse import event_time_from_text, item_from_text
from clicktrail.functions.ranking import with_group_rank
from clicktrail.session import stored

LONG_SESSION = 1_000_000  # rows of a session that one task still orders
TASK_ROWS = 1_000_000  # rows of many sessions that one task orders


def session_order() -> list[Column]:
    """Order of views inside a session: time, timeframe, item, then user (nulls first)."""
    return [F.col("event_ts"), F.col("timeframe"), F.col("item_id"), F.col("user_id").asc_nulls_first()]


def long_sessions(log: DataFrame, rows: int = LONG_SESSION, size: int | None = None) -> DataFrame | None:
    """Ids of the sessions with more than ``rows`` rows, or None if there are none.

    ``size``: the number of rows of the log, if it is at hand.
    """
    if (log.count() if size is None else size) <= rows:
        return None
    found = log.groupBy("session_id").agg(F.count(F.lit(1)).alias("_n")).where((F.col("_n") > rows) & F.col("session_id").isNotNull())
    found = stored(found.select("session_id"), "long-sessions")
    return None if found.isEmpty() else found


def _by_length(df: DataFrame, long: DataFrame | None, short_step: Callable[[DataFrame], DataFrame],
               long_step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``short_step`` on the rows of ordinary sessions and ``long_step`` on those of long ones."""
    if long is None:
        return short_step(df)
    return short_step(df.join(long, "session_id", "left_anti")).unionByName(long_step(df.join(long, "session_id", "left_semi")))


def _numbered(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Set ``pos`` to 1..n within each session in the given order, whatever the sessions' length."""
    ranked = with_group_rank(df.drop("pos"), ["session_id"], order, "_rank", "_size")
    return ranked.withColumn("pos", (F.col("_rank") + 1).cast("int")).drop("_rank", "_size")


def _parsed(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("session_id"), F.col("user_id"),
        item_from_text(F.col("item_id").cast("string")).alias("item_id"),
        event_time_from_text(F.col("eventdate").cast("string")).alias("event_ts"),
        F.col("timeframe").try_cast("bigint").alias("timeframe"))


def session_tasks(log: DataFrame, size: int | None = None) -> int | None:
    """Tasks to deal the log's sessions to, or None if the session's shuffle partitions are enough.

    Their number follows the rows, so that the memory of a task does not grow with the log.
    ``size``: the number of rows of the log, if it is at hand.
    """
    tasks = math.ceil((log.count() if size is None else size) / TASK_ROWS)
    return tasks if tasks > int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def clean_interactions(raw: DataFrame, long: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Typed, ordered session events from the raw view log.

    Drops rows whose session, item, event date or timeframe is null or
    unparsable; repeated rows stay and get consecutive positions. ``tasks`` is
    the number of tasks that share the sessions, see :func:`session_tasks`.
    """
    kept = _parsed(raw).where(F.col("session_id").isNotNull() & F.col("item_id").isNotNull()
                              & F.col("event_ts").isNotNull() & F.col("timeframe").isNotNull())
    w = Window.partitionBy("session_id").orderBy(*session_order())

    def ordered(rows: DataFrame) -> DataFrame:
        return (rows.repartition(tasks, "session_id") if tasks else rows).withColumn("pos", F.row_number().over(w))

    return _by_length(kept, long, ordered,
                      lambda rows: _numbered(rows, session_order())).select(
        "session_id", "pos", "item_id", "event_ts", "timeframe", "user_id")


def clean_drop_counts(raw: DataFrame) -> DataFrame:
    """Rows the cleaner drops, by first failing reason, in one pass.

    Reasons: null_key (session, item or date missing), bad_date, bad_item,
    null_timeframe. One row per reason, zero counts included.
    """
    parsed = raw.select(
        "session_id", F.col("item_id").alias("raw_item"), F.col("eventdate").alias("raw_date"),
        item_from_text(F.col("item_id").cast("string")).alias("item"),
        event_time_from_text(F.col("eventdate").cast("string")).alias("ts"),
        F.col("timeframe").try_cast("bigint").alias("timeframe"))
    reason = (F.when(F.col("session_id").isNull() | F.col("raw_item").isNull() | F.col("raw_date").isNull(),
                     "null_key")
              .when(F.col("ts").isNull(), "bad_date")
              .when(F.col("item").isNull(), "bad_item")
              .when(F.col("timeframe").isNull(), "null_timeframe"))
    counts = parsed.agg(*[F.count_if(reason == F.lit(r)).alias(r)
                          for r in ("null_key", "bad_date", "bad_item", "null_timeframe")])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("reason"), F.col(r).alias("rows"))
        for r in ("null_key", "bad_date", "bad_item", "null_timeframe")])).alias("r")).select("r.*")


def renumber(df: DataFrame, long: DataFrame | None = None) -> DataFrame:
    """Renumber ``pos`` 1..n within each session, keeping the existing order."""
    w = Window.partitionBy("session_id").orderBy("pos")
    return _by_length(df, long, lambda rows: rows.withColumn("pos", F.row_number().over(w)),
                      lambda rows: _numbered(rows.withColumn("_old", F.col("pos")), ["_old"]).select(df.columns))


def _with_length(df: DataFrame, long: DataFrame | None) -> DataFrame:
    """Add ``_len``, the number of rows of the session."""
    w = Window.partitionBy("session_id")

    def joined(rows: DataFrame) -> DataFrame:
        return rows.join(rows.groupBy("session_id").agg(F.count(F.lit(1)).alias("_len")), "session_id")

    return _by_length(df, long, lambda rows: rows.withColumn("_len", F.count(F.lit(1)).over(w)), joined)


def filter_short_sessions(df: DataFrame, min_length: int = 2, long: DataFrame | None = None) -> DataFrame:
    """Keep sessions with at least ``min_length`` rows, repeats counted; pos unchanged."""
    return _with_length(df, long).where(F.col("_len") >= min_length).drop("_len")


def item_frequencies(df: DataFrame) -> DataFrame:
    """Rows per item (map-side partial counts, so a hot item costs nothing extra)."""
    return df.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))


def filter_rare_items(df: DataFrame, min_frequency: int = 5, counts: DataFrame | None = None) -> DataFrame:
    """Keep rows of items with at least ``min_frequency`` rows; pos unchanged (gaps allowed).

    ``counts``: the :func:`item_frequencies` of the rows, if they are at hand.
    A stored table of them is broadcast when small, and the rows stay where they are.
    """
    frequent = (item_frequencies(df) if counts is None else counts).where(F.col("n") >= min_frequency).select("item_id")
    return df.join(frequent, "item_id", "left_semi")


def rare_item_report(counts: DataFrame, min_frequency: int = 5) -> DataFrame:
    """Item and row counts before and after the rare-item filter, in one row, from the :func:`item_frequencies`."""
    return counts.agg(
        F.count(F.lit(1)).alias("items_before"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows_before"),
        F.count_if(F.col("n") >= min_frequency).alias("items_after"),
        F.coalesce(F.sum(F.when(F.col("n") >= min_frequency, F.col("n"))), F.lit(0)).alias("rows_after"))


def removed_items(counts: DataFrame, min_frequency: int = 5) -> DataFrame:
    """Items removed by the rare-item filter with their row counts, from the :func:`item_frequencies`."""
    return counts.where(F.col("n") < min_frequency)


def truncate_sessions(df: DataFrame, max_length: int, long: DataFrame | None = None) -> DataFrame:
    """Keep the last ``max_length`` rows of every session, renumbering pos from 1."""
    if max_length is None:
        return df
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    kept = _with_length(df, long).where(F.col("pos") > F.col("_len") - max_length)
    return renumber(kept.drop("_len"), long)


def truncate_tail(df: DataFrame, max_length: int, long: DataFrame | None = None) -> DataFrame:
    """Keep the last ``max_length`` rows per session (gapped pos allowed).

    Rows are ranked in ascending order, which they mostly have already and which later steps need again.
    """
    w = Window.partitionBy("session_id")

    def last_rows(rows: DataFrame) -> DataFrame:
        ranked = rows.withColumn("_r", F.row_number().over(w.orderBy("pos"))).withColumn("_n", F.count(F.lit(1)).over(w))
        return ranked.where(F.col("_r") > F.col("_n") - max_length).drop("_r", "_n")

    return _by_length(
        df, long, last_rows,
        lambda rows: with_group_rank(rows, ["session_id"], ["pos"], "_r", "_n").where(F.col("_r") >= F.col("_n") - max_length).drop("_r", "_n"))


def dedup_session_items(df: DataFrame, keep: str = "first", long: DataFrame | None = None) -> DataFrame:
    """One row per (session, item): the first or last occurrence; pos renumbered."""
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    order: Column = F.col("pos").asc() if keep == "first" else F.col("pos").desc()
    w = Window.partitionBy("session_id", "item_id").orderBy(order)
    kept = df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
    return renumber(kept, long)


def preprocess(clean: DataFrame, min_length: int = 2, max_length: int | None = 20,
               min_frequency: int = 5, allow_duplicates: bool = True, long: DataFrame | None = None) -> DataFrame:
    """The fixed one-pass recipe: short sessions, truncation, rare items, short
    sessions and truncation again, then optional per-session dedup.

    There is no iteration to a fixed point, so final item counts may fall below
    ``min_frequency``. pos is renumbered 1..n per session.
    """
    df = clean.select("session_id", "pos", "item_id", "event_ts", "timeframe")
    df = filter_short_sessions(df, min_length, long)
    if max_length is not None:
        df = truncate_tail(df, max_length, long)
    df = filter_rare_items(df, min_frequency)
    df = filter_short_sessions(df, min_length, long)
    if max_length is not None:
        df = truncate_tail(df, max_length, long)
    if not allow_duplicates:
        df = dedup_session_items(df, long=long)
    return renumber(df, long)
