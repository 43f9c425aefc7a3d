import math
import random

import numpy as np
import pytest

from clicktrail.llm.vector_duplicates import close_pairs, near_duplicate_vectors

SCHEMA = "vec_id bigint, label string, embedding array<float>, n_links string"


def plain_result(rows, threshold):
    def usable(row):
        return row[1] is not None and row[2] and all(v is not None and math.isfinite(v) for v in row[2]) and any(row[2])

    def linked(a, b):
        if not (usable(a) and usable(b)) or a[1] != b[1] or len(a[2]) != len(b[2]):
            return False
        x, y = np.float64(np.float32(a[2])), np.float64(np.float32(b[2]))
        return x @ y / np.sqrt(x @ x) / np.sqrt(y @ y) >= threshold

    near = [[j for j, b in enumerate(rows) if i != j and linked(a, b)] for i, a in enumerate(rows)]
    roots = [r[0] for r in rows]
    while (new := [min([roots[i], *(roots[j] for j in near[i])]) for i in range(len(rows))]) != roots:
        roots = new
    return sorted((r[0], len(n), root, root == r[0]) for r, n, root in zip(rows, near, roots, strict=True))


@pytest.mark.parametrize(("threshold", "tile_rows"), [(0.98, 7), (0.9, 16), (0.98, 2048)])
def test_equals_comparing_all_pairs(spark, threshold, tile_rows):
    rng, rows = random.Random(tile_rows), []

    def add(label, vector):
        rows.append((1000 - len(rows), label, vector, "x"))

    for label in ("a", "b"):
        for _ in range(9):
            centre = [rng.gauss(0, 1) for _ in range(12)]
            for _ in range(rng.choice([1, 2, 12])):
                scale = rng.uniform(0.5, 3)
                add(label, [scale * (v + rng.gauss(0, 0.13)) for v in centre])
    # A chain of small turns: neighbours are linked, its ends are not.
    for i in range(25):
        add("chain", [math.cos(i * 0.15), math.sin(i * 0.15)])
    for label, vector in [("a", [1.0] * 12), ("a", [1.0] * 12), ("b", [1.0] * 12), (None, [1.0] * 12), ("a", [1.0] * 11), ("a", [2.0] * 12),
                          ("a", None), ("a", []), ("a", [0.0] * 12), ("a", [1.0, None] * 6), ("a", [math.nan] * 12), ("a", [math.inf] * 12), ("a", [1e30] * 12)]:
        add(label, vector)
    table = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, near_duplicate_vectors(table, threshold, tile_rows).collect())) == plain_result(rows, threshold)


def test_tables_without_usable_vectors(spark):
    table = spark.createDataFrame([(1, "a", None, ""), (2, None, [1.0], "")], SCHEMA)
    assert sorted(map(tuple, near_duplicate_vectors(table).collect())) == [(1, 0, 1, True), (2, 0, 2, True)]
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_rows_without_a_possible_pair_are_dropped_early():
    rng = np.random.default_rng(1)
    left, right = (m / np.linalg.norm(m, axis=1)[:, None] for m in rng.normal(size=(2, 60, 32)))
    right[7] = left[3]
    rows, columns, linked = close_pairs(left, right, 0.98)
    assert rows.tolist() == [3] and columns.tolist() == [7] and linked.all()
