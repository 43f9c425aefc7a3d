"""Find benchmark items inside corpus documents, allowing for a few edits.

An item of m characters that occurs with at most k edits shares at least
m - q + 1 - k * q of its character q-grams with the document, all of them on
neighbouring diagonals (position in the document minus position in the item).
So shared q-grams are counted in overlapping diagonal bands; only bands that
reach the bound are aligned.

In lines of dashes, table rules or padding one q-gram comes again and again. An
item with such a line is represented by every q-th of its q-grams instead. An
edit touches one of those at most, so fewer need to be shared, and a document's
own line of dashes meets a tenth of the places.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.session import fresh_dir, stored

Q = 10  # length of a q-gram, and of the shortest item that is searched for
REPEATS = 4  # times that a q-gram may occur in an item before only every q-th counts
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 20
_PIECE = 1 << 19  # characters scanned at once
_BAND_BITS = 32  # of a number that holds an item and a band
_HITS = 1 << 20  # shared q-grams counted at once
_ALIGNED = 4096  # bands aligned at once
_GAP = "\0"


def normalized(text: str | None) -> str:
    """Lower case, with every run of white space as one space and none at the ends."""
    return " ".join((text or "").lower().replace(_GAP, " ").split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _grams(codes: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit hash of the q-gram at every position."""
    count = max(len(codes) - q + 1, 0)
    hashed = codes[:count].astype(np.uint64)
    for j in range(1, q):
        hashed *= _PRIME
        hashed += codes[j:count + j]
    return hashed


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams * _PRIME) >> np.uint64(64 - _TABLE_BITS)


@dataclass
class ItemIndex:
    """The q-grams of a block of items, with the items and positions where each occurs."""

    q: int
    ids: list
    codes: list[np.ndarray]
    budget: np.ndarray
    needed: np.ndarray
    seen: np.ndarray
    grams: np.ndarray
    starts: np.ndarray
    item: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list[str], edit_rate: float) -> ItemIndex:
        # With q-grams this short, the bound is at least one for every length.
        q = min(Q, int((1 / edit_rate + 1) / 2 - 1e-9)) if edit_rate > 0 else Q
        if q < 3:
            raise ValueError("edit_rate must be under 0.2")
        codes = [_codes(t) for t in texts]
        size = np.array([len(c) for c in codes], np.int64)
        budget = (size * edit_rate).astype(np.int64)
        grams, offsets, needed = [], [], []
        for text, edits in zip(codes, budget.tolist(), strict=True):
            found = _grams(text, q)
            repeated = np.unique(found, return_counts=True)[1].max() > REPEATS
            at = np.arange(0, len(found), q if repeated else 1)
            grams.append(found[at])
            offsets.append(at)
            needed.append(len(at) - edits * (1 if repeated else q))
        item = np.repeat(np.arange(len(codes)), [len(g) for g in grams])
        offset, flat = np.concatenate(offsets), np.concatenate(grams)
        order = np.argsort(flat, kind="stable")
        unique, starts = np.unique(flat[order], return_index=True)
        seen = np.zeros(1 << _TABLE_BITS, bool)
        seen[_slots(unique)] = True
        return cls(q, ids, codes, budget, np.array(needed), seen, unique,
                   np.append(starts, len(flat)), item[order], offset[order])

    def _bands(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items and first diagonals of the bands that share enough q-grams."""
        grams = _grams(codes, self.q)
        place = np.flatnonzero(self.seen[_slots(grams)])
        found = np.minimum(np.searchsorted(self.grams, grams[place]), len(self.grams) - 1)
        real = self.grams[found] == grams[place]
        place, found = place[real], found[real]
        times = self.starts[found + 1] - self.starts[found]
        parts = np.searchsorted(np.cumsum(times), np.arange(_HITS, times.sum() + _HITS, _HITS), "right") if len(times) else []
        keys, counts, done = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        for upto in [*parts, len(times)]:
            more, more_counts = np.unique(self._met(place[done:upto], found[done:upto], times[done:upto]), return_counts=True)
            keys, at = np.unique(np.concatenate([keys, more]), return_inverse=True)
            counts, done = np.bincount(at, np.concatenate([counts, more_counts]), len(keys)), upto
        item = keys >> _BAND_BITS
        enough = counts >= self.needed[item]
        item, band = item[enough], (keys[enough] & ((1 << _BAND_BITS) - 1)) - (1 << _BAND_BITS - 1)
        return item, band * (self.budget[item] + 1)

    def _met(self, place: np.ndarray, found: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Item and band, as one number, of every q-gram at some places of the text; each counts for the two bands that overlap there."""
        entry = np.repeat(self.starts[found] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item = self.item[entry]
        band = (np.repeat(place, times) - self.offset[entry]) // (self.budget[item] + 1) + (1 << _BAND_BITS - 1)
        key = (item << _BAND_BITS) + band
        return np.concatenate([key, key - 1])

    def _aligned(self, codes: np.ndarray, item: np.ndarray, diagonal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits between each item and a passage within its band, and where that passage ends."""
        width = 2 * int(self.budget[item].max()) + 2
        size = np.array([len(self.codes[i]) for i in item])
        rows = np.zeros((int(size.max()), len(item)), np.uint32)
        for n, i in enumerate(item):
            rows[:size[n], n] = self.codes[i]
        padded = np.concatenate([np.zeros(width + len(rows), np.uint32), codes, np.zeros(2 * width + len(rows), np.uint32)])
        across = np.arange(width)
        at = diagonal[:, None] + across + width + len(rows)
        cost = np.zeros((len(item), width), np.int32)
        edits, end = np.full(len(item), 1 << 20), np.zeros(len(item), np.int64)
        for i in range(len(rows)):
            after = cost + (padded[at + i] != rows[i][:, None])
            after[:, :-1] = np.minimum(after[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(after - across, axis=1) + across
            done = size == i + 1
            if done.any():
                edits[done], end[done] = cost[done].min(1), (diagonal + size + cost.argmin(1))[done]
        return edits, end

    def _different(self, codes: np.ndarray, item: np.ndarray, diagonal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bands whose item or text differs, and for every band the place of its like among them.

        Passages are told apart by a rolling hash over their q-grams, which costs the same for any length.
        """
        width = 2 * int(self.budget.max()) + 2 + self.q
        size = np.array([len(c) for c in self.codes])
        margin = width + int(size.max())
        grams = _grams(np.pad(codes, margin), self.q)
        place = np.full(len(grams), _PRIME)
        place[0] = 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((grams ^ (grams >> np.uint64(29))) * np.cumprod(place))])
        place[1:] = pow(int(_PRIME), -1, 1 << 64)
        start = diagonal + margin
        stop = np.minimum(start + size[item] + width, len(grams))
        passage = (sums[stop] - sums[start]) * np.cumprod(place)[start]
        _, first, like = np.unique(passage ^ (item.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), return_index=True, return_inverse=True)
        return first, like

    def _fewest_edits(self, codes: np.ndarray, item: np.ndarray, diagonal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``_aligned`` for any number of bands; of many, those with equal passages are aligned once."""
        first = like = np.arange(len(item))
        if len(item) > _ALIGNED:
            first, like = self._different(codes, item, diagonal)
        edits, length = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
        for part in range(0, len(first), _ALIGNED):
            some = first[part:part + _ALIGNED]
            edits[part:part + _ALIGNED], end = self._aligned(codes, item[some], diagonal[some])
            length[part:part + _ALIGNED] = end - diagonal[some]
        return edits[like], diagonal + length[like]

    def matches(self, texts: list[str]) -> list[list[dict]]:
        """The items found in every normalised text, with start, end and edits of their best passage."""
        gap = _GAP * (2 * int(self.budget.max()) + self.q + 2)  # wider than any budget, so no passage spans two texts
        joined = _codes(gap.join(texts) + gap)
        lengths = np.array([len(t) for t in texts])
        starts = np.concatenate([[0], np.cumsum(lengths + len(gap))[:-1]])
        overlap = max(len(c) for c in self.codes) + 4 * int(self.budget.max()) + self.q + 4
        best: list[dict] = [{} for _ in texts]
        for first in range(0, len(joined), _PIECE):
            piece = joined[first:first + _PIECE + overlap]
            item, diagonal = self._bands(piece)
            edits, end = self._fewest_edits(piece, item, diagonal)
            good = edits <= self.budget[item]
            doc = np.searchsorted(starts, first + np.maximum(end[good] - 1, 0), "right") - 1
            for d, i, e, stop in zip(doc.tolist(), item[good].tolist(), edits[good].tolist(), end[good].tolist(), strict=True):
                stop = min(first + stop - int(starts[d]), int(lengths[d]))
                if i not in best[d] or (e, stop) < (best[d][i]["edits"], best[d][i]["end"]):
                    best[d][i] = {"item_id": self.ids[i], "start": max(stop - len(self.codes[i]), 0), "end": stop, "edits": e}
        return [[found[i] for i in sorted(found)] for found in best]


def _searches(benchmark: DataFrame, edit_rate: float, block_chars: int) -> tuple[int, Iterator[Callable[[Column | str], Column]]]:
    """The number of blocks of items, and for each block a function that adds its matches to a text column.

    A block's index leaves the driver and the tasks when the next one is asked for.
    """
    spark = benchmark.sparkSession
    items = benchmark.select("item_id", "text").where("text is not null and item_id is not null").distinct()
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars)

    def each() -> Iterator[Callable[[Column | str], Column]]:
        for block in range(blocks):
            rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
            rows = sorted((r["item_id"], clean) for r in rows if len(clean := normalized(r["text"])) >= Q)
            if rows:
                index = spark.sparkContext.broadcast(ItemIndex.of([r[0] for r in rows], [r[1] for r in rows], edit_rate))
                yield _matches_in(index, f"array<struct<{_found_type(benchmark)}>>")
                if blocks > 1:
                    index.unpersist()

    return blocks, each()


def _found_type(benchmark: DataFrame) -> str:
    return f"item_id:{benchmark.schema['item_id'].dataType.simpleString()},start:int,end:int,edits:int"


def _matches_in(index, returned: str):
    @F.pandas_udf(returned)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found: list[list[dict]] = []
            group: list[str] = []
            held = 0
            for text in texts:
                group.append(normalized(text))
                held += len(group[-1])
                if held > _PIECE:
                    found += index.value.matches(group)
                    group, held = [], 0
            yield pd.Series(found + (index.value.matches(group) if group else []), dtype=object)

    return search


def find_contamination(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.05, block_chars: int = 2_000_000) -> DataFrame:
    """One row ``doc_id, item_id, start, end, edits`` for every benchmark item found in a document.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``. An item is found if a passage of the text differs from it by at
    most ``edit_rate`` edits a character (under 0.2); case and the kind of white
    space do not count. Positions are in the text with white space reduced;
    ``start`` is exact up to the edits. Items under ten characters, null ones
    included, cannot be told from ordinary prose and match nothing. Documents
    without any item, null and empty texts among them, are not in the result;
    repeated rows are repeated.

    A benchmark may have any size: blocks of about ``block_chars`` characters
    are searched one after the other, each in a pass over the texts of its own.
    """
    spark = docs.sparkSession
    nothing = spark.createDataFrame([], f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_found_type(benchmark).replace(':', ' ')}")
    blocks, searches = _searches(benchmark, edit_rate, block_chars)
    matches = (docs.select("doc_id", F.explode(search("text")).alias("found")).select("doc_id", "found.*") for search in searches)
    if blocks <= 1:
        return next(matches, nothing)
    path = fresh_dir(spark, "contamination")
    nothing.write.parquet(path)
    for found in matches:
        found.write.mode("append").parquet(path)
    return spark.read.schema(nothing.schema).parquet(path)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.05, block_chars: int = 2_000_000) -> DataFrame:
    """Keep the documents in which ``find_contamination`` finds no benchmark item; all columns stay."""
    blocks, searches = _searches(benchmark, edit_rate, block_chars)
    for search in searches:
        docs = docs.where(F.size(search(docs["text"])) == 0)
        if blocks > 1:
            docs = stored(docs, "decontaminated")
    return docs
