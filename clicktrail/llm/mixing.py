"""Mix the sources of a corpus to target weights.

Every source gets a share of a word budget by its weight, but no more than a
number of passes over its own words. What a capped source cannot take is
shared out again by weight (water-filling) until no source is above its cap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.ranking import with_global_rank
from clicktrail.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: Sequence[float], budget_share: float, max_epochs: float) -> DataFrame:
    """Add ``weight`` and the word ``target`` of every row ``source, source_size``.

    Weights repeat over the sources in code point order, null last. Each pass
    of the water-filling is one small aggregate; only its two sums reach the driver.
    """
    ranked = with_global_rank(sources.withColumn("_last", F.col("source").isNull()), ["_last", "source"], "_rank")
    weighted = ranked.select(
        "source", "source_size", (F.col("source_size") * F.lit(float(max_epochs))).alias("_cap"),
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                     (F.col("_rank") % len(weights) + 1).cast("int")).alias("weight")).checkpoint()
    budget = budget_share * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, -1
    while True:
        full = F.col("_cap") <= F.col("weight") * level
        row = weighted.agg(F.count_if(full).alias("n"), F.sum(F.when(full, F.col("_cap"))).alias("taken"),
                           F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if row["n"] == capped or not row["open"]:
            break
        capped, level = row["n"], (budget - (row["taken"] or 0.0)) / row["open"]
    return weighted.select("source", "source_size", "weight",
                           F.least("_cap", F.col("weight") * F.lit(level)).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget_share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 17, slots: int = 1024) -> DataFrame:
    """How many words the mix takes of every document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored. Returns one row per input row: ``doc_id, source, size`` (words;
    null text: 0), ``source_size, weight, target`` of its source and ``taken``.

    A source whose target is e times its size is taken floor(e) times in whole.
    For the rest its documents are drawn in a seeded order until the target is
    met, the last one in part, so the words taken are the target rounded.
    Documents of a source are spread over ``slots`` by their hash, and running
    sums over the slots replace one sorted pass, so a source of any size is
    dealt out over many tasks. An empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("_draw")).withColumn(
        "_slot", F.pmod(F.shiftright("_draw", 20), F.lit(slots))).checkpoint()
    in_slots = sized.groupBy("source", "_slot").agg(F.sum("size").alias("_slot_size"))
    before = Window.partitionBy("source").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slot_starts = in_slots.select("source", "_slot", F.coalesce(F.sum("_slot_size").over(before), F.lit(0)).alias("_start"))
    targets = source_targets(in_slots.groupBy("source").agg(F.sum("_slot_size").alias("source_size")),
                             weights, budget_share, max_epochs)
    per_slot = slot_starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        F.col("s.source").alias("_source"), F.col("_slot").alias("_in"), "_start", "source_size", "weight", "target")
    inside = Window.partitionBy("source", "_slot").orderBy("_draw", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = sized.withColumn("_upto", F.sum("size").over(inside))
    joined = placed.join(per_slot, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slot") == F.col("_in")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("bigint")
    drawn = F.greatest(F.lit(0), F.least("size", rest - (F.col("_start") + F.col("_upto") - F.col("size"))))
    return joined.select("doc_id", "source", "size", "source_size", "weight", "target",
                         (epochs * F.col("size") + drawn).cast("bigint").alias("taken"))


def apply_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix: every document as often as ``mix_sources`` takes it.

    All columns are kept; ``copy`` numbers the repetitions from 0 and replaces a column of that name. The
    document that a source takes in part appears with the leading words of its
    text. Rows that share a ``doc_id`` are each taken as often as the most taken of them.
    """
    taken = (mix_sources(docs, **options).where("taken > 0").groupBy(F.col("doc_id").alias("_id"))
             .agg(F.max("taken").alias("_taken"), F.max("size").alias("_size")))
    rows = docs.select(F.struct("*").alias("_row")).join(taken, F.col("_row.doc_id").eqNullSafe(F.col("_id")))
    numbered = rows.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.ceil(F.col("_taken") / F.col("_size")).cast("int") - 1)))
    left = F.col("_taken") - F.col("_copy") * F.col("_size")
    # Only a partial repetition is cut; its words are joined by single spaces.
    head = F.array_join(F.slice(F.regexp_extract_all("_row.text", F.lit(WORD), F.lit(0)), F.lit(1), left.cast("int")), " ")
    text = F.when(left < F.col("_size"), head).otherwise(F.col("_row.text"))
    return numbered.select(*[text.alias(c) if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns if c != "copy"],
                           F.col("_copy").alias("copy"))
