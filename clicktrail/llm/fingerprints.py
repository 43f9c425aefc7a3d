"""Document fingerprints from the terms that tell documents apart (I-Match).

Very common terms say little about a document and very rare ones change with
every edit. The fingerprint keeps the distinct terms in between, a band of
inverse document frequency, sorts them, and hashes those in each of several
random subsets of the lexicon. An edit spoils only the subsets that hold a
changed term. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TERM_SEED = 7
#: Random subsets of the lexicon: 16 that hold one term in ``1 << bits`` each, cut from ``bits`` bits of the term's hash.
SUBSETS = 16
SUBSET_BITS = ((20, 4), (24, 7), (31, 10))
#: The short hash of a subset without terms: the seed that Spark's hash functions start from.
_EMPTY = "00002a"


def terms(text: Column) -> Column:
    """Hashes of the distinct words and numbers of a text, in lower case."""
    words = F.array_remove(F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+")), "")
    return F.transform(words, lambda w: F.xxhash64(w, F.lit(TERM_SEED)))


def lexicon(docs: DataFrame, min_share: float = 0.002, max_share: float = 0.1) -> list[int]:
    """Hashes of the terms that occur in a share of documents between the two bounds.

    All documents are counted. At most (mean number of distinct terms of a
    document) / ``min_share`` terms can be that frequent, so the result stays
    small however large the corpus is.
    """
    total = docs.count()
    counts = docs.select(F.explode(terms(F.coalesce("text", F.lit("")))).alias("term")).groupBy("term").count()
    return sorted(r["term"] for r in counts.where(F.col("count").between(max(2.0, min_share * total), max_share * total)).select("term").collect())


def _lookup(known: list[int]) -> tuple[Column, int]:
    """The lexicon as a constant hash table: terms by their remainder, about one to a slot."""
    size = max(len(known), 1)
    slots: list[list[int]] = [[] for _ in range(size)]
    for term in known:
        slots[term % size].append(term)
    return F.from_json(F.lit(json.dumps(slots)), "array<array<bigint>>"), size


def lexicon_terms(text_terms: Column, known: list[int]) -> Column:
    """Those terms of a text that are in the lexicon."""
    table, size = _lookup(known)
    return F.filter(text_terms, lambda t: F.array_contains(F.get(table, F.pmod(t, F.lit(size)).cast("int")), t))


def _short(value: Column) -> Column:
    return F.lpad(F.lower(F.hex(F.xxhash64(value).bitwiseAND(F.lit(0xFFFFFF)))), 6, "0")


def _group(term: Column, shift: int, bits: int) -> Column:
    """The one in ``1 << bits`` random parts of the lexicon that a term is in."""
    return F.shiftrightunsigned(term, shift).bitwiseAND(F.lit((1 << bits) - 1))


def _in_subsets(kept: Column, shift: int, bits: int) -> Column:
    return F.filter(kept, lambda t: _group(t, shift, bits) < SUBSETS)


def _print_of(terms_inside: Column, number: int, shift: int, bits: int) -> Column:
    return _short(F.filter(terms_inside, lambda t: _group(t, shift, bits) == number))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets that hold a term of either text; the whole lexicon always counts."""
    pairs = F.arrays_zip(a.alias("a"), b.alias("b"))
    used = F.filter(pairs, lambda p, n: (n == 0) | (p["a"] != _EMPTY) | (p["b"] != _EMPTY))
    return F.size(F.filter(used, lambda p: p["a"] == p["b"])) / F.size(used)


def with_fingerprint(docs: DataFrame, known: list[int], text: str = "text", into: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column as an array of short hashes; null counts as empty.

    The first hash covers all lexicon terms, the others those in each subset. A
    text without any lexicon term is described by all its terms instead.
    Every step is a column of its own, because Spark would otherwise repeat it
    for each expression that uses it.
    """
    rows = docs.withColumn("_all_terms", terms(F.coalesce(F.col(text), F.lit(""))))
    rows = rows.withColumn("_inside", lexicon_terms(F.col("_all_terms"), known))
    rows = rows.withColumn("_terms", F.sort_array(F.when(F.size("_inside") > 0, F.col("_inside")).otherwise(F.col("_all_terms"))))
    rows = rows.withColumns({f"_terms_{bits}": _in_subsets(F.col("_terms"), shift, bits) for shift, bits in SUBSET_BITS})
    prints = [_short(F.col("_terms")), *[_print_of(F.col(f"_terms_{bits}"), n, shift, bits) for shift, bits in SUBSET_BITS for n in range(SUBSETS)]]
    return rows.withColumn(into, F.array(*prints)).drop("_all_terms", "_inside", "_terms", *[f"_terms_{bits}" for _, bits in SUBSET_BITS])
