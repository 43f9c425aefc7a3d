"""Merkle manifest of a dataset: one digest vouches for every row.

Rows are leaves. The leaves of a partition value form a tree in key order, and
the roots of these trees form another one, whose root is the dataset's. The
proof of a row lists the digests beside its path, so one row can be checked
against the root without reading the others.

Leaves are dealt to aligned blocks, each a whole subtree. The blocks then climb
in a butterfly: in round r a block meets the blocks whose position differs in
its r-th digit only, at most one of each, and they swap their subtree roots.
Every block hashes the common ancestor itself, so it has its whole upper proof
when it reaches the root, and nothing is sent down again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.ranking import with_group_rank
from clicktrail.session import checkpoint_dir, stored

NO_PROOF = "array<struct<before:string,after:string>>"


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 over values, each as its UTF-8 byte count, a colon and its text, or ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(digest: Column | str, proof: Column | str) -> Column:
    """The root that a leaf digest leads to with a proof."""
    return F.aggregate(proof, F.col(digest) if isinstance(digest, str) else digest,
                       lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 over all sibling digests of a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _hash_all(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _beside(digests: Column, first: Column, at: Column, fanout: int) -> Column:
    """The digests left and right of place ``at`` in the run that starts at place ``first``."""
    return F.struct(F.array_join(F.slice(digests, first + 1, at), "").alias("before"),
                    F.array_join(F.slice(digests, first + at + 2, fanout - 1 - at), "").alias("after"))


def _next_level(digests: Column, fanout: int) -> Column:
    """The digests of every run of ``fanout`` consecutive ones."""
    runs = F.sequence(F.lit(0), F.ceil(F.size(digests) / fanout).cast("int") - 1)
    return F.transform(runs, lambda run: _hash_all(F.slice(digests, run * fanout + 1, fanout)))


def _in_blocks(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """One row per aligned block of ``fanout ** levels`` leaves, with the digests of every level.

    A level of the tree with a single node is its root and is not hashed again.
    """
    blocks = nodes.groupBy("tree", "size", F.floor(F.col("at") / fanout ** levels).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("at", "digest", "member"))).alias("nodes"))
    blocks = blocks.withColumn("level0", F.col("nodes.digest"))
    for level in range(levels):
        below = F.col(f"level{level}")
        blocks = blocks.withColumn(f"level{level + 1}", F.when(F.col("size") > fanout ** level, _next_level(below, fanout)).otherwise(below))
    return blocks


def _swapped(tops: DataFrame, rounds: int, fanout: int) -> DataFrame:
    """Let all blocks climb from their subtree roots to the root of their tree.

    ``tops`` has ``tree, block, blocks`` (their number in the tree), ``digest``
    and ``proof``. Where the last subtree has fewer blocks than its siblings,
    its blocks also stand in for the missing partners.
    """
    for done in range(rounds):
        span = fanout ** done
        node = F.floor(F.col("block") / span)
        lane, width = F.col("block") % span, F.least(F.lit(span), F.col("blocks") - node * span)
        lanes = F.when((node % fanout > 0) & (width < span), F.sequence(lane, F.lit(span - 1).cast("bigint"), width)).otherwise(F.array(lane))
        sent = tops.withColumns({"parent": F.floor(node / fanout), "digit": (node % fanout).cast("int"), "lane": F.explode(lanes)})
        own = F.col("lane") == F.col("block") % span
        met = sent.groupBy("tree", "parent", "lane").agg(F.sort_array(F.collect_list(F.struct(
            "digit", "digest", own.alias("own"), "block", "blocks", F.when(own, F.col("proof")).alias("proof")))).alias("met"))
        each = met.select("tree", F.col("met.digest").alias("digests"), F.explode(F.filter("met", lambda m: m["own"])).alias("me"))
        climbs = F.col("me.blocks") > span
        tops = each.select(
            "tree", "me.block", "me.blocks", F.when(climbs, _hash_all(F.col("digests"))).otherwise(F.col("me.digest")).alias("digest"),
            F.when(climbs, F.concat("me.proof", F.array(_beside(F.col("digests"), F.lit(0), F.col("me.digit"), fanout))))
            .otherwise(F.col("me.proof")).alias("proof"))
    return tops


def _proven(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Blocks of ``nodes`` (``tree, size, at, digest, member``) with the ``root`` of their tree and the proof ``above`` them."""
    blocks = stored(_in_blocks(nodes, fanout, levels), "merkle-blocks")
    count = F.ceil(F.col("size") / fanout ** levels)
    largest = blocks.agg(F.max(count)).first()[0] or 1
    rounds = next(r for r in range(64) if fanout ** r >= largest)
    tops = _swapped(blocks.select("tree", "block", count.alias("blocks"), F.col(f"level{levels}")[0].alias("digest"),
                                  F.array().cast(NO_PROOF).alias("proof")), rounds, fanout)
    tops = tops.select(F.col("tree").alias("_tree"), F.col("block").alias("_block"), F.col("digest").alias("root"), F.col("proof").alias("above"))
    return blocks.join(tops, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block"))).drop("_tree", "_block")


def _members(blocks: DataFrame, fanout: int, levels: int, *kept: str) -> DataFrame:
    """The leaves of blocks, each with its whole ``proof``."""
    depth = sum(((F.col("size") > fanout ** level).cast("int") for level in range(levels)), F.lit(0))

    def proven(node: Column, at: Column) -> Column:
        inside = [_beside(F.col(f"level{level}"), F.floor(at / fanout ** (level + 1)).cast("int") * fanout,
                          (F.floor(at / fanout ** level) % fanout).cast("int"), fanout) for level in range(levels)]
        return F.struct(node["member"].alias("member"), node["digest"].alias("leaf"),
                        F.concat(F.slice(F.array(*inside), F.lit(1), depth), F.col("above")).alias("proof"))

    return blocks.select(*kept, F.inline(F.transform("nodes", proven)))


def manifest(rows: DataFrame, columns: Sequence[str], tree: str, key: str, carry: Sequence[str] = (),
             fanout: int = 8, block_levels: int = 3) -> DataFrame:
    """Leaf, roots and proof of every row.

    A row's leaf is ``leaf_digest`` of ``columns``. The leaves of each value of
    ``tree`` ascend by ``key``, and the trees' roots by that value, null first;
    every ``fanout`` consecutive nodes become one until a single node is left.
    Returns ``key``, the ``carry`` columns, ``leaf``, ``subroot`` (of the row's
    tree), ``root`` (of all) and ``proof``: per level the joined digests
    ``before`` and ``after`` the path. Other columns are ignored.

    Rows with an equal or null key are ordered by their digest, so equal data
    have equal roots however they are stored. An empty table gives no rows.
    """
    checkpoint_dir(rows.sparkSession)
    leaves = stored(rows.select(F.col(tree).alias("tree"), leaf_digest(*columns).alias("digest"),
                                F.struct(F.col(key).alias("key"), *[F.col(c).alias(f"carry{i}") for i, c in enumerate(carry)]).alias("member")), "leaves")
    placed = with_group_rank(leaves, ["tree"], ["member.key", "digest"], "at", "size")
    blocks = _proven(placed, fanout, block_levels).withColumnRenamed("root", "subroot")
    subroots = blocks.where("block = 0").select(F.lit(0).alias("tree"), F.col("subroot").alias("digest"), F.struct("tree").alias("member"))
    upper = _proven(with_group_rank(subroots, ["tree"], ["member.tree"], "at", "size"), fanout, block_levels)
    upper = stored(_members(upper, fanout, block_levels, "root").select(
        F.col("member.tree").alias("_tree"), "root", F.col("proof").alias("_proof")), "tree-roots")
    whole = blocks.join(upper, F.col("tree").eqNullSafe(F.col("_tree"))).withColumn("above", F.concat("above", "_proof"))
    return _members(whole, fanout, block_levels, "subroot", "root").select(
        F.col("member.key").alias(key), *[F.col(f"member.carry{i}").alias(c) for i, c in enumerate(carry)],
        "leaf", "subroot", "root", "proof")
