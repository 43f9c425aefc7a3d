import struct

import regex
import xxhash
from pyspark.sql import functions as F

from clicktrail.llm import fingerprints

SIGN = 1 << 63


def _hashed(parts, start=42):
    """Spark's xxhash64: every value is hashed with the hash before it as seed."""
    for part in parts:
        start = xxhash.xxh64(part, seed=start).intdigest()
    return start


def _plain_fingerprints(texts, min_share, max_share):
    """I-Match with Python sets."""
    found = [{_hashed([w.encode(), struct.pack("<i", fingerprints.TERM_SEED)]) for w in regex.split(r"[^\p{L}\p{N}]+", (t or "").lower()) if w} for t in texts]
    documents = {}
    for terms in found:
        for term in terms:
            documents[term] = documents.get(term, 0) + 1
    lexicon = {t for t, n in documents.items() if max(2, min_share * len(texts)) <= n <= max_share * len(texts)}
    prints = []
    for terms in found:
        kept = sorted(terms & lexicon or terms, key=lambda t: (t ^ SIGN))
        subsets = [kept] + [[t for t in kept if (t >> shift) % (1 << bits) == n]
                            for shift, bits in fingerprints.SUBSET_BITS for n in range(fingerprints.SUBSETS)]
        prints.append([f"{_hashed(struct.pack('<Q', t) for t in s) % (1 << 24):06x}" for s in subsets])
    return lexicon, prints


def test_equals_plain_version(spark, small_dir):
    texts = [r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    texts += [None, "", "Ünïcode 𝄞𝄞 x", "same words here", "same words here", "unheard-of", "  ,;  "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    lexicon, prints = _plain_fingerprints(texts, 0.01, 0.1)
    known = fingerprints.lexicon(docs, 0.01, 0.1)
    assert {t % (1 << 64) for t in known} == lexicon and lexicon
    found = dict(fingerprints.with_fingerprint(docs, known).select("doc_id", "fingerprint").collect())
    assert [found[i] for i in range(len(texts))] == prints


def test_likeness_ignores_subsets_without_terms(spark):
    empty = "00002a"
    pairs = [(["a", "b", empty], ["a", "c", empty], 0.5), (["a", empty], ["a", empty], 1.0), ([empty, empty], ["a", empty], 0.0)]
    rows = spark.createDataFrame(pairs, "a array<string>, b array<string>, expected double")
    assert rows.where(fingerprints.likeness(F.col("a"), F.col("b")) != F.col("expected")).isEmpty()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert fingerprints.with_fingerprint(docs, fingerprints.lexicon(docs)).count() == 0
