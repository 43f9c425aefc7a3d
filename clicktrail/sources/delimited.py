"""Delimited text with quoted line breaks, read by many tasks a file.

A line break ends a record unless it is quoted, and it is quoted if the number of
quotes before it in the file is odd. Quotes are therefore counted per block of the
file first. Blocks without a quoted line break, usually all, are parsed line by line;
only in the others are lines put in order and joined, across blocks if need be.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = ["file", "block"]


def read_delimited(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """All columns, as text, of a file or a folder of files that share one header.

    Values may be quoted, with quotes inside doubled; an unquoted value holds no
    quotes. Empty values are null. The header is a single line; where it comes
    again, it is skipped again. A file with another header raises, and so does
    one whose quotes don't pair up.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    first = lines.where("block = 0").first()
    if first is None:
        raise ValueError(f"{path} has no header")
    header = first["value"]
    names = next(csv.reader([header.lstrip("\ufeff").rstrip("\r")], delimiter=sep))
    records = _records(lines, header, path).select(F.regexp_replace("value", r"\r$", "").alias("value"))
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
    parsed = F.from_csv("value", schema, {"sep": sep, "quote": '"', "escape": '"'})
    # Unpacked as a row of its own, a record is parsed once. As a column, it would be parsed
    # again for every later filter on one of its values.
    return (records.where((F.trim("value") != "") & (F.col("value") != header.rstrip("\r")))
            .select(F.inline(F.array(parsed))))


def _records(lines: DataFrame, header: str, path: str) -> DataFrame:
    """One row (``value``) per record, headers included."""
    lines = lines.withColumn("quotes", F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
    in_file = Window.partitionBy("file").orderBy("block")
    blocks = lines.groupBy(*BLOCK).agg(  # a row for every 128 MB or so
        F.sum("quotes").alias("n"), F.max(F.col("quotes") % 2).alias("odd_lines"),
        F.count_if(F.col("value") == header).alias("headers")).checkpoint()
    files = blocks.groupBy("file").agg(F.sum("n").alias("n"), F.sum("headers").alias("headers"))
    wrong = files.where("n % 2 = 1 or headers = 0").first()
    if wrong is not None:
        problem = "a header unlike the others" if wrong["headers"] == 0 else "quotes that don't pair up"
        raise ValueError(f"{wrong['file']} in {path} has {problem}")
    blocks = blocks.withColumn("inside", (F.sum("n").over(in_file) - F.col("n")) % 2)  # 1: begins within quotes
    # A block with a quoted line break, or the end of a record that began before it.
    joined = blocks.where("odd_lines = 1 or inside = 1").select(*BLOCK, "inside")
    if joined.isEmpty():
        return lines.select("value")
    whole = lines.join(joined, BLOCK, "left_anti").select("value")
    return whole.unionByName(_joined_lines(lines.withColumn("line", F.monotonically_increasing_id()).join(joined, BLOCK)))


def _joined_lines(lines: DataFrame) -> DataFrame:
    """Records of blocks with quoted line breaks: ``file, block, line, value, quotes, inside``.

    A record is known by its block and the number of records that begin after it
    there. Lines before a block's first beginning go on with the last record of the
    nearest block before that has one.
    """
    in_block = Window.partitionBy(*BLOCK).orderBy("line")
    before = F.sum("quotes").over(in_block) - F.col("quotes") + F.col("inside")
    begins = lines.withColumn("begins", (before % 2 == 0).cast("int"))
    after = begins.withColumn("later", F.sum("begins").over(Window.partitionBy(*BLOCK).orderBy(F.desc("line"))) - F.col("begins"))
    placed = after.withColumn("starts", F.sum("begins").over(Window.partitionBy(*BLOCK))).checkpoint()
    homes = placed.select(*BLOCK, "starts").distinct().select(*BLOCK, F.max(F.when(F.col("starts") > 0, F.col("block"))).over(
        Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("home"))
    carried = F.col("later") == F.col("starts")
    keyed = placed.join(homes, BLOCK).select(
        "file", F.when(carried, F.col("home")).otherwise(F.col("block")).alias("from"),
        F.when(carried, 0).otherwise(F.col("later")).alias("record"), F.struct("block", "line", "value").alias("part"))
    return keyed.groupBy("file", "from", "record").agg(F.array_sort(F.collect_list("part")).alias("parts")).select(
        F.array_join("parts.value", "\n").alias("value"))
