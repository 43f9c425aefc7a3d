import random

import pytest
import xxhash

from clicktrail.llm.components import connected_components
from clicktrail.llm.near_duplicates import drop_near_duplicates, fingerprint, fingerprint_links, near_duplicate_groups


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(values, linked):
    roots = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if linked(a, b) and roots[a] != roots[b]:
                    roots[a] = roots[b] = min(roots[a], roots[b])
                    changed = True
    return roots


@pytest.mark.parametrize("text", [None, "", " \n\t", "One", "one  TWO", "a b c d a b c d", "É É x y\x1cz w", "w " * 70000])
def test_fingerprint_equals_the_definition(text):
    assert fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_connect_all_close_fingerprints(spark, distance):
    rng = random.Random(distance)
    prints = {0, -1}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(12):
            bits = rng.sample(range(64), rng.choice([1, 2, 3, 4])) if rng.random() < 0.6 else rng.sample(range(16, 32), 3)
            value = centre
            for bit in bits:
                value ^= 1 << bit
            prints.add(value - (1 << 64) if value >> 63 else value)
    links = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "simhash bigint"), distance).collect()
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= distance for a, b in links)
    close = plain_roots(prints, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= distance)
    found = {frozenset(link) for link in links}
    assert plain_roots(prints, lambda a, b: frozenset((a, b)) in found) == close


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    rows = connected_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()
    roots = dict(rows)
    assert len(rows) == len(roots) == 41 + 40 + 2
    assert all(roots[i] == (0 if i < 50 else 100 if i < 150 else 200) for i in roots)


def test_groups_of_copies_and_blank_texts(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(5, text, "x"), (3, text.upper(), None), (9, None, "x"), (8, "", "x"), (1, "something else entirely here", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string")
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()}
    assert groups == {5: 3, 3: 3, 9: 8, 8: 8, 1: 1}
    kept = drop_near_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 8]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_dropped_one_by_one(spark):
    copied = "one two three four five six seven eight nine ten"
    rows = [(1, copied), (2, copied), (2, "a text of its own"), (2, "and yet another one here"), (None, copied.upper()), (None, "without any id"),
            (None, "nor has this one got an id"), (None, "nor has this one got an id")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(kept) == 5 and {*map(tuple, kept)} == {*rows} - {(2, copied), (None, copied.upper())}
