"""Connected components of an edge table, computed by Spark jobs only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.session import checkpoint_dir


def _joined_to_least(edges: DataFrame) -> DataFrame:
    """Edges with the smallest ``dst`` of their ``src``.

    The minimum is pre-aggregated and joined back instead of collecting
    neighbour lists, so that the edges of a hub can be split over tasks.
    """
    return edges.join(edges.groupBy("src").agg(F.min("dst").alias("least")), "src")


def _large_star(edges: DataFrame) -> DataFrame:
    """Point the larger neighbours of every node at the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return (_joined_to_least(both).where("dst > src")
            .select(F.col("dst").alias("src"), F.least("src", "least").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them; ``src > dst`` throughout."""
    near = _joined_to_least(edges)
    others = near.where("dst != least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return others.unionByName(near.select("src", F.col("least").alias("dst"))).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """The smallest node reachable from every node that has an edge.

    ``edges`` has bigint columns ``src`` and ``dst`` in either direction; loops
    and repeats are harmless. Returns one row ``node, root`` per node of at
    least one edge between different nodes; an empty input gives no rows.
    Rounds are checkpointed, so a lost executor costs one round at most.
    """
    checkpoint_dir(edges.sparkSession)
    current = (edges.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
               .distinct().checkpoint())
    seen = None
    for _ in range(max_rounds):
        state = current.agg(F.count("*").alias("n"),
                            F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("digest")).first()
        if state["n"] == 0 or state == seen:
            return current.select(F.col("src").alias("node"), F.col("dst").alias("root")).unionByName(
                current.select(F.col("dst").alias("node"), F.col("dst").alias("root")).distinct())
        seen = state
        current = _small_star(_large_star(current)).checkpoint()
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
