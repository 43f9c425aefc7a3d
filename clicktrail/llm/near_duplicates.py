"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint: the bitwise majority over the hashes
of its word shingles. Fingerprints that differ in few bits are found by meeting
in the middle: each emits all variants within half the distance, and two close
fingerprints share a variant.

For an odd distance the half is not whole, so each variant is emitted four
times, each time leaving out one 16-bit block. Three differing bits either have
a block that holds exactly one of them, which leaves two for the halves, or lie
in one block together, which leaves the remaining 48 bits equal. A group of
fingerprints with the same variant therefore has at most 49 * 2^16 members,
whatever the corpus, and is linked by lookups instead of by comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.components import connected_components
from clicktrail.session import checkpoint_dir, fresh_dir

HASH_SEED = 42
BITS = 64
BLOCK = 16
REST = BITS - BLOCK
_CHUNK = 1 << 15


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned SimHash of a text.

    A-Z count as a-z; words are separated by ASCII white space. A text with
    fewer words than a shingle is one shingle; a text without words, or null,
    has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    stops = ends[size - 1:]
    starts = np.concatenate([[0], ends[:len(words) - size] + 1])
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(stops), _CHUNK):
        part = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                         zip(starts[at:at + _CHUNK].tolist(), stops[at:at + _CHUNK].tolist(), strict=True)], "<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(stops), bitorder="little").view("<u8")[0])


def simhash_of(text: Column | str, shingle_words: int = 3) -> Column:
    """The fingerprints of a column of texts as signed bigints."""

    @F.pandas_udf("bigint")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return simhash(text)


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every fingerprint and left-out block, the other 48 bits and their one-bit variants.

    ``rest`` holds what the variant lacks to restore the fingerprint: the block
    and which bit was flipped (0: none). It is small, which saves shuffled bytes.
    """
    flips = np.concatenate([[0], 1 << np.arange(REST)]).astype(np.uint64)
    order = np.arange(len(flips), dtype=np.int32) << BLOCK
    for batch in batches:
        for part in (batch.slice(i, 4096) for i in range(0, batch.num_rows, 4096)):
            prints = part.column(0).to_numpy().view(np.uint64)
            for block in range(BITS // BLOCK):
                turned = _rotated(prints, np.uint64(block))
                keys = ((turned >> np.uint64(BLOCK))[:, None] ^ flips) | np.uint64(block << REST)
                left = (turned & np.uint64((1 << BLOCK) - 1)).astype(np.int32)[:, None] | order
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(left.ravel())], ["variant", "rest"])


def restored(keys: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """The fingerprints behind rows of ``_variants``."""
    flip = (rest >> BLOCK).astype(np.uint64)
    flipped = np.where(flip > 0, np.uint64(1) << (np.maximum(flip, 1) - np.uint64(1)), np.uint64(0))
    turned = (((keys & np.uint64((1 << REST) - 1)) ^ flipped) << np.uint64(BLOCK)) | (rest & ((1 << BLOCK) - 1)).astype(np.uint64)
    return _rotated(turned, (np.uint64(BITS // BLOCK) - (keys >> np.uint64(REST))) % np.uint64(BITS // BLOCK))


def _rotated(prints: np.ndarray, block: np.ndarray | np.uint64) -> np.ndarray:
    """Rotate right so that the given 16-bit block comes last."""
    shift = block * np.uint64(BLOCK)
    return (prints >> shift) | (prints << ((np.uint64(BITS) - shift) % np.uint64(BITS)))


def link_variants(keys: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within ``max_distance`` bits and sharing a variant.

    ``keys`` is sorted; equal keys are complete. Work grows with the number of
    rows, not of pairs: fingerprints with an equal left-out block differ in two
    bits at most and are linked to one of them; the others are looked up.
    """
    new = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
    shared = ~(new & np.concatenate([new[1:], [True]])) if len(keys) else new
    keys, prints, group = keys[shared], prints[shared], np.cumsum(new)[shared].astype(np.uint64)
    if not len(keys):
        return prints, prints
    turned = _rotated(prints, keys >> np.uint64(REST))
    at_centre = (turned >> np.uint64(BLOCK)) == (keys & np.uint64((1 << REST) - 1))
    cell = (group << np.uint64(BLOCK)) | (turned & np.uint64((1 << BLOCK) - 1))
    order = np.lexsort((prints, ~at_centre, cell))
    cell, prints, at_centre = cell[order], prints[order], at_centre[order]
    first = np.concatenate([[True], cell[1:] != cell[:-1]])
    heads = np.flatnonzero(first)
    left, right = [prints], [prints[heads[np.cumsum(first) - 1]]]

    def look_up(cells: np.ndarray, owners: np.ndarray, offsets: list[int]) -> None:
        for offset in offsets:
            wanted = cells ^ np.uint64(offset)
            found = np.minimum(np.searchsorted(cells, wanted), len(cells) - 1)
            hit = (cells[found] == wanted) & (wanted > cells)
            left.append(owners[hit])
            right.append(owners[found[hit]])

    if max_distance > 2:
        several = np.bincount((cell[heads] >> np.uint64(BLOCK)).astype(np.int64))
        many = heads[several[(cell[heads] >> np.uint64(BLOCK)).astype(np.int64)] > 1]
        if len(many):
            look_up(cell[many], prints[many], [1 << i for i in range(BLOCK)])
            centres = many[at_centre[many]]
            count = np.bincount((cell[centres] >> np.uint64(BLOCK)).astype(np.int64)) if len(centres) else several
            centres = centres[count[(cell[centres] >> np.uint64(BLOCK)).astype(np.int64)] > 1]
            if len(centres):
                look_up(cell[centres], prints[centres], [x for x in range(1 << BLOCK) if x.bit_count() == 3])
    a, b = np.concatenate(left), np.concatenate(right)
    close = (a != b) & (np.bitwise_count(a ^ b) <= max_distance)
    return a[close], b[close]


def fingerprint_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links ``src, dst`` whose components are those of all pairs within ``max_distance`` (0 to 3) bits.

    ``prints`` has distinct, non-null bigint values ``simhash``.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be 0 to 3")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_keys, kept = np.zeros(0, np.uint64), np.zeros(0, np.int32)

        def found(keys: np.ndarray, rest: np.ndarray) -> pa.RecordBatch:
            a, b = link_variants(keys, restored(keys, rest), max_distance)
            pairs = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)], 1), axis=0).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["src", "dst"])

        for batch in batches:
            keys = np.concatenate([kept_keys, batch.column(0).to_numpy().view(np.uint64)])
            values = np.concatenate([kept, batch.column(1).to_numpy()])
            if not len(keys):
                continue
            # The last variant may go on in the next batch. Rows are sorted, so its start is a change of key.
            changes = np.flatnonzero(keys[1:] != keys[:-1])
            whole = changes[-1] + 1 if len(changes) else 0
            if whole:
                yield found(keys[:whole], values[:whole])
            kept_keys, kept = keys[whole:], values[whole:]
        yield found(kept_keys, kept)

    # Every fingerprint becomes 196 rows, so the few bytes of fingerprints are dealt to all tasks first.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = prints.select("simhash").repartition(tasks, "simhash").mapInArrow(_variants, "variant bigint, rest int")
    return (variants.repartition("variant").sortWithinPartitions("variant")
            .mapInArrow(links, "src bigint, dst bigint").distinct())


def _smallest_members(printed: DataFrame, member: str, max_distance: int) -> DataFrame:
    """``simhash, smallest``: for every fingerprint the smallest ``member`` in its group."""
    firsts = printed.groupBy("simhash").agg(F.min(member).alias("first"))
    if max_distance == 0:
        return firsts.withColumnRenamed("first", "smallest")
    roots = connected_components(fingerprint_links(firsts, max_distance))
    rooted = (firsts.join(roots, firsts["simhash"] == roots["node"], "left")
              .select("simhash", "first", F.coalesce("root", "simhash").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("smallest"))
    return rooted.join(smallest, "root").select("simhash", "smallest")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The near-duplicate group of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id, simhash, component_id`` with one row per input row;
    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_distance`` differing bits. Texts that are null, empty or only white
    space share fingerprint zero, which is linked like any other. An empty
    table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    printed = docs.select("doc_id", simhash_of("text", shingle_words).alias("simhash")).checkpoint()
    groups = _smallest_members(printed, "doc_id", max_distance).withColumnRenamed("smallest", "component_id")
    return printed.join(groups, "simhash").select("doc_id", "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Keep one row of every near-duplicate group: one with the smallest ``doc_id``, null being the largest.

    All columns of ``docs`` are returned. Rows are told apart by a number that
    is stored with them, so rows that share a ``doc_id`` but not a group all
    stay. The rows to drop are written as a table first: Spark then knows their
    size, and moves the texts only if they are too many to broadcast.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    path = fresh_dir(spark, "fingerprinted")
    docs.withColumns({"_row": F.monotonically_increasing_id(), "_simhash": simhash_of("text", shingle_words)}).write.parquet(path)
    stored = spark.read.parquet(path)
    printed = stored.select(F.col("_simhash").alias("simhash"), F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row").alias("member"))
    dropped = fresh_dir(spark, "near-duplicates")
    (printed.join(_smallest_members(printed, "member", max_distance), "simhash").where(F.col("member._row") != F.col("smallest._row"))
     .select("member._row").coalesce(int(spark.conf.get("spark.sql.shuffle.partitions"))).write.parquet(dropped))
    return stored.join(spark.read.parquet(dropped), "_row", "left_anti").drop("_row", "_simhash")
