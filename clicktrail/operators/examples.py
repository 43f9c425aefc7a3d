"""Next-item training examples and the statistics counted over them.

A session of length L gives one example per prefix length i in
``min_input_length..L-1``: the first i items predict item i+1. Output grows
quadratically with L, so sessions are truncated and encoded before expansion,
and the statistics below have closed forms that never expand at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.splits import SPLITS


def _session_arrays(df: DataFrame, item_col: str) -> DataFrame:
    """One row per session with its events sorted by pos (bounded by truncation)."""
    return df.groupBy("session_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("pos"), F.col(item_col).alias("item"),
                                             F.col("event_ts").alias("ts")))).alias("_ev"))


def prefix_examples(df: DataFrame, min_input_length: int = 1, item_col: str = "item_id",
                    order: str = "forward") -> DataFrame:
    """Every prefix of every session with the item that follows it.

    Columns: session_id, seq_len, input_items, target_item, target_ts, and
    example_no (0-based; ``order='reverse'`` numbers a session's examples from
    its longest prefix, the sequences themselves never change).
    """
    if min_input_length < 1:
        raise ValueError("min_input_length must be at least 1")
    s = _session_arrays(df, item_col).withColumn("_L", F.size("_ev"))
    s = s.where(F.col("_L") - 1 >= min_input_length)
    e = s.select("session_id", "_ev", "_L",
                 F.explode(F.sequence(F.lit(min_input_length), F.col("_L") - 1)).alias("seq_len"))
    example_no = (F.col("seq_len") - min_input_length if order == "forward"
                  else F.col("_L") - 1 - F.col("seq_len"))
    return e.select(
        "session_id", F.col("seq_len").cast("int").alias("seq_len"),
        F.transform(F.slice("_ev", 1, F.col("seq_len")), lambda v: v["item"]).alias("input_items"),
        F.element_at("_ev", F.col("seq_len") + 1)["item"].alias("target_item"),
        F.element_at("_ev", F.col("seq_len") + 1)["ts"].alias("target_ts"),
        example_no.cast("int").alias("example_no"))


def graph_of(items: Column) -> dict[str, Column]:
    """Session graph of an item sequence: distinct nodes in first-occurrence order,
    0-based aliases per position and one edge per adjacent pair (repeats and
    self-loops kept). A one-item sequence gives edges [[], []]."""
    x = F.array_distinct(items)
    alias = F.transform(items, lambda v: F.array_position(x, v) - 1)
    n = F.size(items)
    edges = F.array(F.slice(alias, 1, n - 1), F.slice(alias, 2, n - 1))
    return {"x": x, "alias_inputs": alias, "edge_index": edges}


def graph_examples(prefixes: DataFrame) -> DataFrame:
    """Graph layout of prefix examples whose ``input_items``/``target_item`` are encoded ids."""
    g = graph_of(F.col("input_items"))
    return prefixes.select(
        "session_id", F.col("seq_len").cast("bigint").alias("item_seq_len"),
        g["x"].alias("x"), g["alias_inputs"].alias("alias_inputs"),
        g["edge_index"].alias("edge_index"), F.col("target_item").cast("bigint").alias("pos_items"))


def session_sequences(encoded: DataFrame, idx_col: str = "idx") -> DataFrame:
    """One row per session with its items in order: ``session_id, items``."""
    return (encoded.groupBy("session_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("pos"), F.col(idx_col).alias("item")))).alias("_ev"))
        .select("session_id", F.transform("_ev", lambda v: v["item"]).alias("items")))


def session_graph_examples(encoded: DataFrame, min_input_length: int = 1,
                           idx_col: str = "idx") -> DataFrame:
    """Graph examples straight from encoded session rows."""
    return sequence_graph_examples(session_sequences(encoded, idx_col), min_input_length)


def sequence_graph_examples(sequences: DataFrame, min_input_length: int = 1) -> DataFrame:
    """Graph examples of the :func:`session_sequences`.

    Node order and aliases of a prefix are prefixes of those of the whole
    session, so the graph is built once per session and sliced per example.
    """
    s = sequences.select("session_id", F.col("items").alias("_seq"))
    s = s.withColumn("_L", F.size("_seq")).where(F.col("_L") - 1 >= min_input_length)
    g = graph_of(F.col("_seq"))
    s = s.select("session_id", "_seq", "_L", g["x"].alias("_x"), g["alias_inputs"].alias("_alias"))
    e = s.select("*", F.explode(F.sequence(F.lit(min_input_length), F.col("_L") - 1)).alias("_i"))
    prefix_alias = F.slice("_alias", 1, F.col("_i"))
    return e.select(
        "session_id", F.col("_i").cast("bigint").alias("item_seq_len"),
        F.slice("_x", 1, F.array_max(prefix_alias).cast("int") + 1).alias("x"),
        prefix_alias.alias("alias_inputs"),
        F.array(F.slice("_alias", 1, F.col("_i") - 1), F.slice("_alias", 2, F.col("_i") - 1)).alias("edge_index"),
        F.element_at("_seq", (F.col("_i") + 1).cast("int")).cast("bigint").alias("pos_items"))


def example_popularity(examples: DataFrame) -> DataFrame:
    """Per item: 1 per example whose node list holds it, plus 1 per example it is the target of."""
    items = examples.select(F.explode(F.concat("x", F.array("pos_items"))).alias("idx"))
    counts = items.groupBy("idx").agg(F.count(F.lit(1)).alias("n"))
    return _with_share(counts)


def _with_share(counts: DataFrame) -> DataFrame:
    total = counts.agg(F.sum("n").alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .select("idx", "n", (F.col("n") / F.col("_total")).alias("share")))


def session_popularity(encoded: DataFrame, min_input_length: int = 1, idx_col: str = "idx") -> DataFrame:
    """example_popularity without building the examples."""
    return _with_share(session_item_counts(encoded, min_input_length, idx_col))


def session_item_counts(rows: DataFrame, min_input_length: int = 1, idx_col: str = "idx",
                        by: Sequence[str] = ()) -> DataFrame:
    """The counts ``n`` of example_popularity per item and ``by``, columns that are constant in a session.

    In a session of length L with minimum prefix m, an item first seen at
    position p is a node of max(0, L - max(m, p)) examples, and every position
    t > m is the target of one.
    """
    m = min_input_length
    length = F.count(F.lit(1)).over(Window.partitionBy("session_id"))
    first = F.row_number().over(Window.partitionBy("session_id", idx_col).orderBy("pos"))
    w = rows.select(F.col(idx_col).alias("idx"), *by, "pos", length.alias("_L"), first.alias("_first"))
    node = F.when(F.col("_first") == 1, F.greatest(F.lit(0), F.col("_L") - F.greatest(F.lit(m), F.col("pos"))))
    weight = F.coalesce(node, F.lit(0)) + F.when(F.col("pos") > m, 1).otherwise(0)
    return (w.select("idx", *by, weight.cast("bigint").alias("_w")).groupBy("idx", *by)
            .agg(F.sum("_w").alias("n")).where(F.col("n") > 0))


def transition_counts(examples: DataFrame) -> DataFrame:
    """Adjacent pairs inside each example input (x[alias]); id 0 skipped; with per-source totals."""
    seq = F.transform("alias_inputs", lambda a: F.get(F.col("x"), a.cast("int")))
    pairs = examples.select(seq.alias("_s")).select(
        F.explode(F.arrays_zip(F.slice("_s", 1, F.size("_s") - 1).alias("src"),
                               F.slice("_s", 2, F.size("_s") - 1).alias("dst"))).alias("p"))
    counts = (pairs.select("p.src", "p.dst").where((F.col("src") != 0) & (F.col("dst") != 0))
              .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")))
    return _with_out_total(counts)


def _with_out_total(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("src").agg(F.sum("n").alias("out_total"))
    return counts.join(totals, "src").select("src", "dst", "n", "out_total")


def session_transitions(encoded: DataFrame, min_input_length: int = 1, idx_col: str = "idx") -> DataFrame:
    """transition_counts without building the examples."""
    counts = session_pair_counts(encoded, min_input_length, idx_col)
    return _with_out_total(counts.where((F.col("src") != 0) & (F.col("dst") != 0)))


def session_pair_counts(rows: DataFrame, min_input_length: int = 1, idx_col: str = "idx",
                        by: Sequence[str] = ()) -> DataFrame:
    """The counts ``n`` of transition_counts per pair and ``by``, columns that are constant in a session.

    The step from position j lies inside max(0, L - max(m, j+1)) example inputs.
    """
    m = min_input_length
    ws = Window.partitionBy("session_id")
    wo = ws.orderBy("pos")
    p = rows.select(F.col(idx_col).alias("src"), F.lead(idx_col).over(wo).alias("dst"), *by, "pos",
                    F.count(F.lit(1)).over(ws).alias("_L"))
    weight = F.greatest(F.lit(0), F.col("_L") - F.greatest(F.lit(m), F.col("pos") + 1))
    return (p.where(F.col("dst").isNotNull()).select("src", "dst", *by, weight.cast("bigint").alias("_w"))
            .groupBy("src", "dst", *by).agg(F.sum("_w").alias("n")).where(F.col("n") > 0))


def split_stats(rows: DataFrame, vocab: DataFrame, min_input_length: int = 1,
                sequences: DataFrame | None = None) -> DataFrame:
    """Per split (always train, validation, test): rows, sessions, distinct items,
    examples and session length mean, min, max and truncated median, plus the
    vocabulary size. An empty split has zeros.

    ``sequences``: the :func:`session_sequences` of the encoded rows, their
    ``session_id`` a struct of split and session, if they are at hand. They are
    then read instead of the rows, which need no grouping again.
    """
    spark = rows.sparkSession
    if sequences is None:
        lengths = rows.groupBy("split", "session_id").agg(F.count(F.lit(1)).alias("L"))
        seen = rows.select("split", "item_id")
    else:
        lengths = sequences.select("session_id.split", F.size("items").alias("L"))
        seen = sequences.select("session_id.split", F.explode("items").alias("item_id"))
    per_split = lengths.groupBy("split").agg(
        F.sum("L").alias("rows"), F.count(F.lit(1)).alias("sessions"),
        F.sum(F.greatest(F.lit(0), F.col("L") - min_input_length)).alias("examples"),
        F.avg("L").alias("mean_length"), F.min("L").alias("min_length"), F.max("L").alias("max_length"),
        F.floor(F.percentile(F.col("L"), F.lit(0.5))).alias("median_length"))
    items = seen.distinct().groupBy("split").agg(F.count(F.lit(1)).alias("items"))
    names = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    size = vocab.agg(F.count(F.lit(1)).alias("vocab_size"))
    out = names.join(per_split, "split", "left").join(items, "split", "left").crossJoin(F.broadcast(size))
    def z(c: str, t: str = "bigint") -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)

    return out.select("split", z("rows"), z("sessions"), z("items"), z("examples"),
                      z("mean_length", "double"), z("min_length"), z("max_length"), z("median_length"),
                      F.col("vocab_size").cast("bigint").alias("vocab_size"))


def merge_train_val(examples: DataFrame) -> DataFrame:
    """Training and validation examples united as 'train' for the final refit; test kept.

    The vocabulary is not refitted, so ids are unchanged; no validation rows remain.
    """
    return examples.withColumn(
        "split", F.when(F.col("split").isin("train", "validation"), F.lit("train")).otherwise(F.col("split")))


def _as_long_array(c: Column, dtype: str) -> Column:
    """A list column that may be stored as text like '[1, 2, 3]' or '1,2,3'."""
    if dtype.startswith("array"):
        return c.cast("array<bigint>")
    text = F.regexp_replace(F.btrim(c.cast("string")), r"^\[|\]$", "")
    parts = F.filter(F.split(text, ","), lambda s: F.length(F.trim(s)) > 0)
    return F.transform(parts, lambda s: F.trim(s).try_cast("double").try_cast("bigint"))


def normalize_examples(df: DataFrame) -> DataFrame:
    """One flat layout from context, sequence or graph layouts (tried in that order):
    context_items, input_items, target_item, last_item_id, context_length.

    Graph contexts are x[alias] with out-of-range aliases skipped; lists stored
    as text are parsed; empty contexts are dropped.
    """
    types = dict(df.dtypes)
    cols = set(df.columns)
    if "context_items" in cols:
        ctx = _as_long_array(F.col("context_items"), types["context_items"])
        target, filled = F.col("target_item"), F.size(ctx) > 0
    elif "input_items" in cols:
        ctx = _as_long_array(F.col("input_items"), types["input_items"])
        target, filled = F.col("target_item"), F.size(ctx) > 0
    elif {"x", "alias_inputs"} <= cols:
        x = _as_long_array(F.col("x"), types["x"])
        alias = _as_long_array(F.col("alias_inputs"), types["alias_inputs"])

        def inside(a: Column) -> Column:
            return (a >= 0) & (a < F.size(x))

        ctx = F.transform(F.filter(alias, inside), lambda a: F.get(x, a.cast("int")))
        # The first valid alias tells that the context is not empty, without building it twice.
        target, filled = F.col("pos_items"), F.exists(alias, inside)
    else:
        raise ValueError("no known example layout")
    keep = [c for c in ("data_version", "split", "session_id", "item_seq_len") if c in cols]
    out = df.where(filled).select(*keep, ctx.alias("context_items"), target.cast("bigint").alias("target_item"))
    return out.select(*keep, "context_items", F.col("context_items").alias("input_items"), "target_item",
                      F.element_at("context_items", -1).alias("last_item_id"),
                      F.size("context_items").alias("context_length"))
