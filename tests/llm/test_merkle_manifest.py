from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from clicktrail.llm.merkle_manifest import folded, manifest, proof_digest

COLUMNS = ["doc_id", "lang", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def plain_tree(leaves, fanout):
    """Root and the siblings of every leaf, from the leaf up."""
    paths, nodes, places = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(nodes) > 1:
        for path, place in zip(paths, places, strict=True):
            start = place // fanout * fanout
            path += [n for i, n in enumerate(nodes[start:start + fanout], start) if i != place]
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        places = [place // fanout for place in places]
    return nodes[0], paths


def plain_manifest(rows, fanout):
    trees = {}
    for lang in sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode())):
        members = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r)))
        leaves = [plain_leaf(r) for r in members]
        trees[lang] = members, leaves, *plain_tree(leaves, fanout)
    root, above = plain_tree([t[2] for t in trees.values()], fanout)
    return sorted((str(r[0]), leaf, subroot, root, digest(*path, *upper))
                  for (members, leaves, subroot, paths), upper in zip(trees.values(), above, strict=True)
                  for r, leaf, path in zip(members, leaves, paths, strict=True))


@pytest.mark.parametrize(("fanout", "levels"), [(2, 1), (3, 1), (8, 3)])
def test_equals_plain_trees(spark, fanout, levels):
    sizes = {None: 1, "de": 23, "en": 61, "fr": 9, "é": 2, "z": 8}
    rows = [(i * 7 % 1009, lang, f"Text {i} é" if i % 5 else None) for lang, n in sizes.items() for i in range(n)]
    rows += [(None, "en", "without id"), (None, "en", ""), (3, "en", "twice"), (3, "en", "twice")]
    docs = spark.createDataFrame(rows, "doc_id int, lang string, text string").withColumn("root", F.lit("a column of that name")).repartition(5)
    found = manifest(docs, COLUMNS, "lang", "doc_id", fanout=fanout, block_levels=levels)
    assert sorted((str(r[0]), *r[1:]) for r in found.select("doc_id", "leaf", "subroot", "root", proof_digest("proof")).collect()) == plain_manifest(rows, fanout)
    assert found.where(folded("leaf", "proof") != F.col("root")).count() == 0
    assert found.where(folded(F.sha2("leaf", 256), "proof") == F.col("root")).count() == 0


def test_empty_and_single_row(spark):
    docs = spark.createDataFrame([(1, None, "only")], "doc_id int, lang string, text string")
    assert manifest(docs.limit(0), COLUMNS, "lang", "doc_id").count() == 0
    row = manifest(docs, COLUMNS, "lang", "doc_id", carry=["text"]).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof"] == [] and row["text"] == "only"
