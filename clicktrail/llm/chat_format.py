"""Collapse logged snapshots of growing conversations and render what remains.

A chat service that logs a conversation after every turn writes the same first
turns many times. A running hash over the turns identifies every prefix; a
conversation whose last hash is a prefix of a longer one is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_TURNS = 1024  # turn numbers in one part: long conversations are hashed and rendered in parts
_SEEDS = (11, 12)  # two 64-bit hashes, so that equal hashes mean equal turns


def _xor(column: str, window: Window | None = None) -> Column:
    value = F.bit_xor(column)
    return F.coalesce(value.over(window) if window is not None else value, F.lit(0).cast("bigint"))


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id, part, turn, h0, h1``: for every turn the hash of the conversation up to it.

    Each turn is hashed with its number, so hashes can be combined in any
    order: first within parts of 1024 turn numbers, then over the parts before.
    """
    marked = turns.select("conv_id", "part", "turn", *[
        F.xxhash64(F.coalesce("turn", F.lit(-1)), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")), F.lit(seed)).alias(f"t{n}")
        for n, seed in enumerate(_SEEDS)])
    # Equal rows count once: a repeated log line is not another turn.
    marked = marked.distinct()
    parts = marked.groupBy("conv_id", "part").agg(*[F.bit_xor(f"t{n}").alias(f"p{n}") for n in (0, 1)])
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("conv_id", "part", *[_xor(f"p{n}", before).alias(f"s{n}") for n in (0, 1)])
    upto = Window.partitionBy("conv_id", "part").orderBy("turn")  # turns with the same number count together
    running = marked.select("conv_id", "part", "turn", *[_xor(f"t{n}", upto).alias(f"r{n}") for n in (0, 1)]).distinct()
    return running.join(starts, ["conv_id", "part"]).select(
        "conv_id", "part", "turn", *[F.col(f"r{n}").bitwiseXOR(F.col(f"s{n}")).alias(f"h{n}") for n in (0, 1)])


def _with_parts(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", "role", "text").withColumn(
        "part", F.floor(F.coalesce(F.col("turn"), F.lit(0)) / PART_TURNS))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The ``conv_id`` of every conversation that is not a prefix of another.

    Of equal conversations the smallest ``conv_id`` stays. Null turn numbers
    come before all others, null roles and texts count as empty.
    """
    hashes = prefix_hashes(_with_parts(turns))
    last = hashes.groupBy("conv_id").agg(F.max(F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), "h0", "h1")).alias("last"))
    ends = last.select("conv_id", F.col("last.turn").alias("end"), F.col("last.h0").alias("h0"), F.col("last.h1").alias("h1"))
    distinct_ends = ends.groupBy("h0", "h1").agg(F.min("conv_id").alias("conv_id"))
    longer = (hashes.join(ends.select("conv_id", "end"), "conv_id").where(F.coalesce("turn", F.lit(-1)) < F.col("end"))
              .select("h0", "h1").distinct())
    return distinct_ends.join(longer, ["h0", "h1"], "left_anti").select("conv_id")


def format_conversations(turns: DataFrame, opening: str = "<|im_start|>", closing: str = "<|im_end|>") -> DataFrame:
    """Render every maximal conversation as training text.

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored.
    Returns ``conv_id, part, n_turns, text``. A turn is ``opening role newline
    text closing newline``; repeated rows appear once, rows with the same turn
    number in the order of role and text. Conversations with turn numbers from
    1024 on have a row for every 1024 numbers, to be read in order of ``part``.
    ``<|`` inside a role or text becomes ``< |``, so no text can pose as a marker.
    """
    parted = _with_parts(turns)
    kept = maximal_conversations(turns)
    # Joined and grouped on conversation and part, so that one long conversation is dealt to many tasks.
    parts = parted.select("conv_id", "part").distinct().join(kept, "conv_id")
    plain = lambda c: F.replace(F.coalesce(c, F.lit("")), F.lit("<|"), F.lit("< |"))
    rows = parted.join(parts, ["conv_id", "part"]).groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_set(F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), plain("role").alias("role"), plain("text").alias("text")))).alias("turns"))
    line = lambda t: F.concat(F.lit(opening), t["role"], F.lit("\n"), t["text"], F.lit(f"{closing}\n"))
    return rows.select("conv_id", "part", F.size("turns").alias("n_turns"), F.array_join(F.transform("turns", line), "").alias("text"))
