"""Session item graphs: nodes and edges of whole sessions, and the normalised
adjacency entries of example graphs that the graph recommenders consume.

Adjacency is kept sparse: one row per nonzero entry with the example key,
block ('in', 'out', ...), row, col and weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXAMPLE_KEY = ["session_id", "item_seq_len"]


def session_nodes(df: DataFrame) -> DataFrame:
    """Per (session, item): 0-based node index in first-occurrence order and visit count."""
    per = df.groupBy("session_id", "item_id").agg(F.min("pos").alias("_first"), F.count(F.lit(1)).alias("visits"))
    w = Window.partitionBy("session_id").orderBy("_first")
    return per.select("session_id", "item_id", (F.row_number().over(w) - 1).cast("int").alias("node"),
                      F.col("visits").cast("bigint"))


def session_edges(df: DataFrame) -> DataFrame:
    """Distinct directed edges between consecutive items of each session, with multiplicity."""
    w = Window.partitionBy("session_id").orderBy("pos")
    pairs = df.select("session_id", F.col("item_id").alias("src"), F.lead("item_id").over(w).alias("dst"))
    return (pairs.where(F.col("dst").isNotNull()).groupBy("session_id", "src", "dst")
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("self_loop", F.col("src") == F.col("dst")))


def _edges() -> Column:
    """Every edge of an example as a struct u, v, w (1); edges with an index outside 0..size(x)-1 are left out."""
    ends = F.arrays_zip(F.get(F.col("edge_index"), 0).cast("array<int>").alias("u"),
                        F.get(F.col("edge_index"), 1).cast("array<int>").alias("v"))
    inside = F.filter(ends, lambda e: e["u"].between(0, F.size("x") - 1) & e["v"].between(0, F.size("x") - 1))
    return F.transform(inside, lambda e: F.struct(e["u"].alias("u"), e["v"].alias("v"), F.lit(1.0).alias("w")))


def _weight_where(edges: Column, condition) -> Column:
    return F.aggregate(F.filter(edges, condition), F.lit(0.0), lambda total, e: total + e["w"])


def _normalised(graphs: DataFrame, key: list[str]) -> DataFrame:
    """out(u,v) = w/sum over v and in(v,u) = w/sum over u of the column ``edges``; entries of zero weight give no rows.

    A graph lies in one row, so its sums are taken there.
    """
    pairs = F.array_distinct(F.transform("edges", lambda e: F.struct(e["u"].alias("u"), e["v"].alias("v"))))
    entry = F.transform(pairs, lambda p: F.struct(
        p["u"].alias("u"), p["v"].alias("v"),
        _weight_where(F.col("edges"), lambda e: (e["u"] == p["u"]) & (e["v"] == p["v"])).alias("w"),
        _weight_where(F.col("edges"), lambda e: e["u"] == p["u"]).alias("from_u"),
        _weight_where(F.col("edges"), lambda e: e["v"] == p["v"]).alias("to_v")))
    entries = graphs.select(*key, F.explode(entry).alias("e")).where(F.col("e.w") > 0)
    blocks = F.explode(F.array(
        F.struct(F.lit("out").alias("block"), F.col("e.u").alias("row"), F.col("e.v").alias("col"),
                 (F.col("e.w") / F.col("e.from_u")).alias("weight")),
        F.struct(F.lit("in").alias("block"), F.col("e.v").alias("row"), F.col("e.u").alias("col"),
                 (F.col("e.w") / F.col("e.to_v")).alias("weight"))))
    return entries.select(*key, blocks.alias("b")).select(*key, "b.*")


def adjacency(examples: DataFrame, key: list[str] = EXAMPLE_KEY) -> DataFrame:
    """Row-normalised out and in adjacency of every example graph (edge multiplicity counts)."""
    return _normalised(examples.select(*key, _edges().alias("edges")), key)


def adjacency_global(examples: DataFrame, transitions: DataFrame, key: list[str] = EXAMPLE_KEY) -> DataFrame:
    """Adjacency whose edge occurrences weigh n(a,b)/out_total(a) of the global
    transition counts (0 when the pair was never seen), then normalised."""
    e = examples.select(*key, "x", F.explode(_edges()).alias("e")).select(
        *key, F.col("e.u").alias("u"), F.col("e.v").alias("v"),
        F.get(F.col("x"), F.col("e.u")).alias("src"), F.get(F.col("x"), F.col("e.v")).alias("dst"))
    share = transitions.select("src", "dst", (F.col("n") / F.col("out_total")).alias("share"))
    weighted = e.join(share, ["src", "dst"], "left").groupBy(*key).agg(F.sort_array(F.collect_list(
        F.struct("u", "v", F.coalesce("share", F.lit(0.0)).alias("w")))).alias("edges"))
    return _normalised(weighted, key)


def full_blocks(examples: DataFrame, key: list[str] = EXAMPLE_KEY) -> DataFrame:
    """'full_in' and 'full_out' blocks: 1/(n-1) between every two distinct nodes
    of an example with n = size(x) > 1 nodes (n is bounded by the maximum
    session length)."""
    n = F.size("x")
    nodes = examples.select(*key, n.alias("_n")).where(F.col("_n") > 1)
    pairs = (nodes.select(*key, "_n", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("row"))
             .select(*key, "_n", "row", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("col"))
             .where(F.col("row") != F.col("col")))
    w = (1.0 / (F.col("_n") - 1)).alias("weight")
    blocks = F.explode(F.array(F.lit("full_in"), F.lit("full_out"))).alias("block")
    return pairs.select(*key, blocks, F.col("row").cast("int"), F.col("col").cast("int"), w)


def adjacency_full(examples: DataFrame, key: list[str] = EXAMPLE_KEY) -> DataFrame:
    """adjacency plus the full-connection blocks."""
    return adjacency(examples, key).unionByName(full_blocks(examples, key))
