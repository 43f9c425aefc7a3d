"""Readers and writers for the shop's tables.

Every log is read with an explicit schema, so a changed export fails loudly
instead of being re-inferred.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.sources.delimited import read_delimited

log = logging.getLogger(__name__)

# Schemas of the exported tables, in Spark DDL.
SCHEMAS = {
    "view_log": "session_id bigint, user_id bigint, item_id string, timeframe bigint, eventdate string",
    "view_events": ("session_id string, user_id string, item_id bigint, timeframe bigint, "
                    "eventdate string, received_at timestamp"),
    "products": "item_id bigint, pricelog2 double, product_name_tokens string",
    "product_categories": "item_id bigint, category_id bigint",
    "purchase_log": ("session_id bigint, user_id bigint, timeframe bigint, eventdate string, "
                     "order_number bigint, item_id bigint"),
    "query_item_clicks": "query_id bigint, timeframe bigint, item_id bigint",
    "rec_requests": "request_id bigint, received_at timestamp, payload string",
    "serving_log": ("log_id bigint, request_id bigint, logged_at timestamp, endpoint string, "
                    "status int, latency_s double, input_items int, oov_items int, top_k int, "
                    "model_ready boolean"),
    "item_embeddings": "item_id bigint, vector array<float>",
    "run_predictions": ("prediction_id bigint, data_version string, model_profile string, "
                        "split string, session_id bigint, seq_len int, target_item bigint, "
                        "recommended array<bigint>"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the shop's tables, read from ``<data_dir>/<name>.parquet`` with its schema.

    A table without one of the schema's columns raises; it would otherwise read as nulls.
    """
    path = table_path(data_dir, name)
    table = spark.read.schema(SCHEMAS[name]).parquet(path)
    missing = set(table.columns) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    return table


# Names under which exports of the view log carry each of its columns.
VIEW_COLUMN_NAMES = {
    "session_id": ("session_id", "sessionId"),
    "user_id": ("user_id", "userId"),
    "item_id": ("item_id", "itemId"),
    "timeframe": ("timeframe",),
    "eventdate": ("eventdate", "event_date", "timestamp"),
}


def canonicalize(views: DataFrame, source: str) -> DataFrame:
    """The view log's columns found by name, in the order and types of its schema.

    Only the user may be missing; any other missing column raises, because the
    cleaner would drop every row without it.
    """
    found = {column: next((n for n in names if n in views.columns), None)
             for column, names in VIEW_COLUMN_NAMES.items()}
    missing = [c for c, name in found.items() if name is None and c != "user_id"]
    if missing:
        raise ValueError(f"{source} lacks the columns {missing}")
    types = [field.split() for field in SCHEMAS["view_log"].split(", ")]
    return views.select(*[(F.col(f"`{found[c]}`") if found[c] else F.lit(None)).try_cast(t).alias(c)
                          for c, t in types])


def read_view_exports(spark: SparkSession, paths: Sequence[str], sep: str = ";") -> DataFrame:
    """View log exports as delimited text with a header, merged into the view log's columns.

    Each path is a file, or a folder of files that share one header. Quoted
    values may hold separators, quotes (doubled) and line breaks.
    """
    if not paths:
        raise ValueError("no export files given")
    merged = None
    for path in paths:
        views = canonicalize(read_delimited(spark, path, sep), path)
        merged = views if merged is None else merged.unionByName(views)
    return merged


def read_table(spark: SparkSession, path: str, schema: str | None = None, sep: str = ",") -> DataFrame:
    """Read a Parquet or CSV table chosen by the path's suffix; other suffixes are errors."""
    lowered = path.rstrip("/").lower()
    if lowered.endswith(".parquet"):
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    if lowered.endswith(".csv"):
        reader = spark.read.option("header", True).option("sep", sep)
        reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
        return reader.csv(path)
    raise ValueError(f"unsupported table format: {path}")


def write_table(df: DataFrame, path: str, compression: str = "snappy", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write Parquet, CSV or JSON chosen by suffix. Arrays bound for CSV become JSON text."""
    lowered = path.rstrip("/").lower()
    writer_df = df
    if lowered.endswith(".csv"):
        for name, dtype in df.dtypes:
            if dtype.startswith(("array", "map", "struct")):
                writer_df = writer_df.withColumn(name, F.to_json(name))
        writer = writer_df.write.mode(mode).option("header", True).option("compression", "none")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.csv(path)
        return path
    writer = writer_df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if lowered.endswith(".json"):
        writer.option("compression", "none").json(path)
    else:
        writer.option("compression", compression).parquet(path)
    return path


def ingest_views(spark: SparkSession, path: str, out_path: str | None = None,
                 sep: str = ";", **csv_options) -> DataFrame:
    """Read the raw view log with its fixed schema and tag every row as a view.

    Parquet or ``sep``-delimited CSV with a header. A missing path raises.
    Nothing is parsed, trimmed or dropped. With ``out_path`` the rows are
    written grouped by session and ordered by timeframe (nulls last) inside
    each session, and the written table is returned.
    """
    schema = SCHEMAS["view_log"]
    if path.rstrip("/").lower().endswith(".csv"):
        raw = (spark.read.schema(schema).option("header", True).option("sep", sep)
               .options(**csv_options).csv(path))
    else:
        raw = spark.read.schema(schema).parquet(path)
    tagged = raw.withColumn("event_type", F.lit("view"))
    if out_path is None:
        return tagged
    (tagged.repartition("session_id")
     .sortWithinPartitions("session_id", F.col("timeframe").asc_nulls_last())
     .write.mode("overwrite").parquet(out_path))
    written = spark.read.parquet(out_path)
    summary = written.agg(F.count(F.lit(1)).alias("rows"),
                          F.count_distinct("session_id").alias("sessions"),
                          F.count_distinct("item_id").alias("items")).first()
    log.info("ingested view log: %s rows, %s sessions, %s items",
             summary["rows"], summary["sessions"], summary["items"])
    return written
