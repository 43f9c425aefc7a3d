"""The corpus jobs over a folder: folds, decisions and digests beside their plain versions."""

from __future__ import annotations

import re
from zlib import crc32

import pytest
import xxhash

from clicktrail.llm import jobs


@pytest.fixture(scope="module")
def documents(spark, small_dir):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}


def _fold(doc_id, folds):
    return crc32(str(doc_id).encode()) % folds


def _plain_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    hashes = [xxhash.xxh64(b" ".join(words[i:i + 3]), seed=42).intdigest() for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, small_dir, documents):
    found = {r["doc_id"]: r for r in jobs.find_near_duplicates(spark, small_dir).collect()}
    prints = {i: _plain_simhash(r["text"]) for i, r in documents.items()}
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    root = {}
    for i in sorted(prints):
        if i in root:
            continue
        root[i], reached = i, [i]
        while reached:
            near = prints[reached.pop()]
            fresh = [j for j in prints if j not in root and (near ^ prints[j]).bit_count() <= 3]
            root |= dict.fromkeys(fresh, i)
            reached += fresh
    assert {i: r["component_id"] for i, r in found.items()} == root


def test_toxicity_decides_at_seven_tenths(spark, small_dir, documents):
    rows = jobs.score_toxicity(spark, small_dir).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(documents)
    for r in rows:
        assert r["held_out"] == (_fold(r["doc_id"], 3) == 1)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7)


def test_languages_are_learned_values(spark, small_dir, documents):
    rows = jobs.identify_languages(spark, small_dir).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(documents)
    learned = {r["lang"] for i, r in documents.items() if _fold(i, 4) != 2} - {None}
    for r in rows:
        text = documents[r["doc_id"]]["text"] or ""
        assert r["held_out"] == (_fold(r["doc_id"], 4) == 2)
        assert (r["lang_pred"] in learned) if any(c.isalpha() for c in text) else r["lang_pred"] == "und"


def test_taken_words_come_near_the_targets(spark, small_dir, documents):
    rows = jobs.mix_corpus(spark, small_dir).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(documents)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        longest = max(r["size"] for r in own)
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 2 * longest
        assert all(r["taken"] <= 2 * r["size"] for r in own)
