"""Near-duplicate embedding vectors by tiled comparison.

All vectors are turned so that their leading dimensions carry most of their
length (PCA). Vectors of a label are sorted by these dimensions and cut into
tiles; tiles that lie too far apart are never paired. Two tiles are compared a
few dimensions at a time. The product of what is left of two vectors is at most
the product of its lengths, so a pair whose sum so far plus this bound is below
the threshold is done with, and most pairs end after the first dimensions.

A tile pair returns the number of links of each vector and its group within the
comparison, never the links themselves, so a large group of similar vectors
costs no more rows than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.ranking import with_group_rank
from clicktrail.llm.components import connected_components
from clicktrail.session import checkpoint_dir, stored

LEADING = 4
_STRIP = 512
_SLACK = 1e-9


def unit_rows(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of a list column scaled to length one, padded to ``width``, and which of them are usable.

    Null vectors, zero vectors and those with null or non-finite components are not.
    """
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.zeros((len(vectors), width))
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows[np.repeat(np.arange(len(lengths)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    # Scaling by the largest component first keeps squares of very large or small ones finite.
    largest = np.abs(rows).max(1, initial=0)
    usable = np.isfinite(largest) & (largest > 0)
    rows[~usable], largest[~usable] = 0, 1
    rows /= largest[:, None]
    return rows / np.where(usable, np.linalg.norm(rows, axis=1), 1)[:, None], usable


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthogonal axes in columns, those that carry most of the unit vectors' length first.

    Tasks add up products of dimensions; only ``width`` squared sums reach the driver.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows, _ = unit_rows(batch.column(0), width)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "total"])

    sums = vectors.mapInArrow(products, "cell bigint, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect()
    total = np.zeros(width * width)
    for cell, value in sums:
        total[cell] = value
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1].copy()


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float, step: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and the matrix between them of all pairs whose product reaches ``threshold``.

    Products are accumulated over doubling numbers of dimensions. Rows and
    columns without a pair that can still reach the threshold are dropped.
    """
    width, at = left.shape[1], 0
    rows, columns = np.arange(len(left)), np.arange(len(right))
    total = np.zeros((len(rows), len(columns)))
    while at < width and total.size:
        upto = min(width, max(step, 2 * at))
        total += left[rows, at:upto] @ right[columns, at:upto].T
        rest = np.linalg.norm(left[rows, upto:], axis=1)[:, None] * np.linalg.norm(right[columns, upto:], axis=1)
        possible = total + rest >= threshold - _SLACK
        open_rows, open_columns = possible.any(1), possible.any(0)
        rows, columns, total = rows[open_rows], columns[open_columns], total[np.ix_(open_rows, open_columns)]
        at = upto
    return rows, columns, total >= threshold


def _groups(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows and columns of a link matrix, the smallest row that links lead to; those without links get the number of rows."""
    none = len(linked)
    of_rows = np.where(linked.any(1), np.arange(none), none)
    while True:
        of_columns = np.where(linked, of_rows[:, None], none).min(0, initial=none)
        smallest = np.minimum(of_rows, np.where(linked, of_columns, none).min(1, initial=none))
        if np.array_equal(smallest, of_rows):
            return of_rows, of_columns
        of_rows = smallest


def _compared(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """``node, links, root`` for every vector that a pair of tiles links."""

    def tile(column: pa.StructArray, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        members = column.field(column.type.get_field_index("members"))[at].values
        nodes, copies, vectors = (members.field(i) for i in range(3))
        return nodes.to_numpy(), copies.to_numpy(), vectors.flatten().to_numpy().reshape(len(nodes), -1)

    for batch in batches:
        for at in range(batch.num_rows):
            (nodes, copies, left), (others, other_copies, right) = tile(batch.column(0), at), tile(batch.column(1), at)
            same = nodes[0] == others[0]
            for start in range(0, len(nodes), _STRIP):
                rows, columns, linked = close_pairs(left[start:start + _STRIP], right, threshold)
                rows = rows + start
                if same:
                    linked &= rows[:, None] != columns
                if not linked.any():
                    continue
                row_roots, column_roots = _groups(linked)
                found = [(nodes[rows], linked @ other_copies[columns], row_roots)]
                # Within one tile every pair is seen from both of its vectors already.
                found.append((others[columns], np.zeros(len(columns), np.int64) if same else copies[rows] @ linked, column_roots))
                ids, links, roots = (np.concatenate(part) for part in zip(*found, strict=True))
                hit = roots < len(rows)
                yield pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array(links[hit]), pa.array(nodes[rows][roots[hit]])], ["node", "links", "root"])


def _tile_pairs(tiles: DataFrame, reach: float) -> DataFrame:
    """Pairs of tiles of one label whose boxes are at most ``reach`` apart, each pair once.

    Tiles meet in the strips of the first dimension that they touch, at the
    first strip that both have.
    """
    box = tiles.select("start", "tile", *[f"{end}{d}" for d in range(LEADING) for end in ("low", "high")],
                       F.floor(F.col("low0") / reach).alias("first"), F.floor(F.col("high0") / reach).alias("last"))
    left = box.select(F.struct("*").alias("a"), "start", (F.col("first") - 1).alias("from"), F.explode(F.sequence(F.col("first") - 1, F.col("last") + 1)).alias("strip"))
    right = box.select(F.struct("*").alias("b"), "start", "first", F.explode(F.sequence("first", "last")).alias("strip"))
    gap = sum(F.pow(F.greatest(F.lit(0.0), F.col(f"a.low{d}") - F.col(f"b.high{d}"), F.col(f"b.low{d}") - F.col(f"a.high{d}")), 2) for d in range(LEADING))
    return (left.join(right, ["start", "strip"])
            .where((F.col("a.tile") <= F.col("b.tile")) & (F.col("strip") == F.greatest("from", "first")) & (gap <= reach * reach + _SLACK))
            .select("start", F.col("a.tile").alias("left_tile"), F.col("b.tile").alias("right_tile")))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, tile_rows: int = 2048) -> DataFrame:
    """Links and groups of similar vectors with the same label.

    ``vectors`` needs ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored. Two vectors are linked if their labels and lengths are equal and
    their cosine is ``threshold`` or more. Returns one row per input row:
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest ``vec_id`` that links lead to, its own included) and ``kept``
    (whether that is its own). Rows with a null label, and vectors that are null,
    zero or hold null or non-finite components, are linked with nothing. An
    empty table gives no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    axes = principal_axes(vectors.select("embedding"), width) if width > 0 else np.zeros((0, 0))
    reach = float(np.sqrt(max(2 - 2 * threshold, 1e-6)))

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels, embeddings = batch.columns
            rows, usable = unit_rows(embeddings, width)
            usable &= labels.is_valid().to_numpy(zero_copy_only=False)
            rows = rows @ axes
            keys = [blake2b(row.tobytes(), digest_size=16).digest() if use else None for row, use in zip(rows, usable, strict=True)]
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
            yield pa.RecordBatch.from_arrays(
                [ids, labels, embeddings.value_lengths(), pa.array(keys, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))],
                ["vec_id", "label", "length", "key", "vector"])

    types = dict(vectors.dtypes)
    turned_rows = stored(vectors.select("vec_id", "label", "embedding").mapInArrow(
        turned, f"vec_id {types['vec_id']}, label {types['label']}, length int, key binary, vector array<double>"), "turned-vectors")
    # Equal vectors are compared once, and count as often as they occur.
    distinct = turned_rows.where("key is not null").groupBy("label", "length", "key").agg(
        F.min("vec_id").alias("smallest"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
    cells = [F.floor(F.col("vector")[d] / reach) for d in range(min(LEADING, width))]
    placed = stored(with_group_rank(distinct, ["label", "length"], [*cells, "key"], "rank", start_col="start")
                    .withColumn("node", F.col("start") + F.col("rank")), "placed-vectors")
    ends = [f(F.coalesce(F.get("vector", F.lit(d)), F.lit(0.0))).alias(f"{name}{d}") for d in range(LEADING) for name, f in (("low", F.min), ("high", F.max))]
    tiles = stored(placed.groupBy("start", F.floor(F.col("rank") / tile_rows).alias("tile")).agg(
        F.sort_array(F.collect_list(F.struct("node", "copies", "vector"))).alias("members"), *ends), "tiles")
    sides = {side: tiles.select("start", F.col("tile").alias(f"{side}_tile"), F.struct("members").alias(side)) for side in ("left", "right")}
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = stored(_tile_pairs(tiles, reach), "tile-pairs").repartition(tasks)
    linked = stored(pairs.join(sides["left"], ["start", "left_tile"]).join(sides["right"], ["start", "right_tile"]).select("left", "right")
                    .mapInArrow(lambda batches: _compared(batches, threshold), "node bigint, links bigint, root bigint"), "linked-vectors")
    roots = connected_components(linked.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    rooted = (placed.select("label", "length", "key", "node", "smallest", "copies")
              .join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("smallest").alias("component_id")), "root").select(
        F.col("label").alias("_label"), F.col("length").alias("_length"), F.col("key").alias("_key"), "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    same = (F.col("label") == F.col("_label")) & (F.col("length") == F.col("_length")) & (F.col("key") == F.col("_key"))
    component = F.coalesce("component_id", "vec_id")
    return turned_rows.select("vec_id", "label", "length", "key").join(groups, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
