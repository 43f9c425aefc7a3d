"""Score texts with a small causal self-attention model over subword ids.

A text is its words in lower case, encoded as subwords, and an end mark. The
model predicts the class of the next subword: frequent subwords are classes of
their own, the others share some. Its logits start from how often each class
follows the last subword in the corpus and are corrected by attention over the
subwords before. Within a class, subwords have their frequencies after the last
one. So the scores are the logarithms of proper probabilities.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.token_counts import RANKS, encoding
from clicktrail.session import checkpoint_dir, fresh_dir

END = 50256  # the id that the vocabulary leaves free
SYMBOLS = 2048  # the most frequent subwords; the last symbol stands for all others
CLASSES, SHARED = 128, 16
WIDTH = 16
WINDOW, OVERLAP = 32, 8
_PADDING = SYMBOLS  # fills training windows of short texts
_GROUP = 64  # windows computed together, so that their arrays stay in the processor's cache
_POSITIONS = 256  # positions whose class scores are computed together in training, for the same reason
_PROJECTIONS = ("query", "key", "value")
_OTHER_SPACE = re.compile(r"[^\S ]")
_COMMON = 1_000_000  # a word is common if it makes up one in so many tokens, so no more words than that are


def _seq(ids: np.ndarray) -> np.ndarray:
    return np.concatenate([[END], ids, [END]]).astype(np.uint16)


@dataclass
class AttentionModel:
    """Tables of the corpus and the trained weights.

    ``symbol_of`` and ``alone`` give every subword's symbol and its log share of
    it, ``class_of`` the class of a symbol, ``follows`` the log frequency of
    every class after a symbol, ``within`` that of a symbol in its class.
    """

    symbol_of: np.ndarray
    alone: np.ndarray
    class_of: np.ndarray
    follows: np.ndarray
    within: np.ndarray
    weights: dict[str, np.ndarray]

    @staticmethod
    def initial(seed: int = 9) -> dict[str, np.ndarray]:
        rng = np.random.default_rng(seed)
        shapes = {"token": (SYMBOLS, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH)}
        return {k: rng.normal(0, 0.25, v).astype(np.float32) for k, v in shapes.items()} | {"out": np.zeros((WIDTH, CLASSES), np.float32)}

    def _attend(self, given: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        x = w["token"].take(given, 0)
        x += w["place"]
        flat = x.reshape(-1, WIDTH)
        query, key, value = ((flat @ w[k]).reshape(x.shape) for k in _PROJECTIONS)
        query *= WIDTH ** -0.5
        seen = query @ np.ascontiguousarray(key.transpose(0, 2, 1))
        np.clip(seen, -30, 30, out=seen)
        np.exp(seen, out=seen)
        seen *= np.tri(WINDOW, dtype=np.float32)  # nothing after a position is visible to it
        seen /= (seen.reshape(-1, WINDOW) @ np.ones(WINDOW, np.float32)).reshape(*given.shape, 1)
        hidden = seen @ value
        hidden += x
        return x, query, key, value, seen, hidden

    def symbol_scores(self, given: np.ndarray, wanted: np.ndarray, counted: np.ndarray) -> np.ndarray:
        """Log probability of the wanted symbol at every counted position of windows of symbols."""
        before, wanted = given[counted], wanted[counted]
        after = self.class_of.take(wanted)
        scores = self._attend(given)[-1][counted] @ self.weights["out"]
        scores += self.follows.take(before, 0)
        chosen = scores[np.arange(len(scores)), after]
        np.exp(scores, out=scores)
        return chosen - np.log(scores @ np.ones(CLASSES, np.float32)) + self.within.ravel().take(before * SYMBOLS + wanted)

    def gradients(self, given: np.ndarray, wanted: np.ndarray, counted: np.ndarray | None = None) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy over all positions, or over the counted ones."""
        w = self.weights
        x, query, key, value, seen, hidden = self._attend(given)
        flat = lambda a: a.reshape(-1, WIDTH)
        before, after, states = given.ravel(), self.class_of.take(wanted.ravel()), flat(hidden)
        share = np.full(len(before), 1 / len(before), x.dtype) if counted is None else (counted.ravel() / counted.sum()).astype(x.dtype)
        d_hidden, out, back, ones = np.empty_like(states), np.zeros_like(w["out"]), np.ascontiguousarray(w["out"].T), np.ones(CLASSES, x.dtype)
        # Few positions at once, so that their class scores stay in the processor's cache. The scores are left
        # unscaled: their total and the position's share go into the narrow factors of both products.
        for at in range(0, len(before), _POSITIONS):
            part = slice(at, at + _POSITIONS)
            wrong = states[part] @ w["out"]
            wrong += self.follows.take(before[part], 0)
            np.exp(wrong, out=wrong)
            total = wrong @ ones
            wrong[np.arange(len(total)), after[part]] -= total
            scale = (share[part] / total)[:, None]
            np.multiply(wrong @ back, scale, out=d_hidden[part])
            out += (states[part] * scale).T @ wrong
        d_hidden = d_hidden.reshape(x.shape)
        d_score = d_hidden @ value.transpose(0, 2, 1)
        d_value = seen.transpose(0, 2, 1) @ d_hidden
        d_score -= np.einsum("ijk,ijk->ij", d_score, seen)[:, :, None]
        d_score *= seen
        d_query, d_key = d_score @ key, d_score.transpose(0, 2, 1) @ query
        d_query *= WIDTH ** -0.5
        d_joined = np.concatenate([flat(d_query), flat(d_key), flat(d_value)], 1)
        d_x = d_hidden + (d_joined @ np.concatenate([w[k].T for k in _PROJECTIONS])).reshape(x.shape)
        cells = (before * WIDTH)[:, None] + np.arange(WIDTH)
        token = np.bincount(cells.ravel(), d_x.ravel(), SYMBOLS * WIDTH).reshape(SYMBOLS, WIDTH).astype(x.dtype)
        return dict(zip(_PROJECTIONS, np.split(flat(x).T @ d_joined, 3, 1))) | {"out": out, "place": d_x.sum(0), "token": token}

    def train(self, windows: np.ndarray, epochs: int = 1, batch: int = 64, rate: float = 0.01) -> None:
        """Adam over windows of symbols, one longer than the model's. Padding at their ends is not learned."""
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        step = 0
        for epoch in range(epochs):
            order = np.random.default_rng(epoch).permutation(len(windows))
            for at in range(0, len(order), batch):
                step += 1
                part = windows[order[at:at + batch]].astype(np.int64)
                real = part != _PADDING
                part *= real
                for k, g in self.gradients(part[:, :-1], part[:, 1:], real[:, 1:]).items():
                    mean, square = moments[k]
                    mean += 0.1 * (g - mean)
                    square += 0.01 * (g * g - square)
                    self.weights[k] -= (rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)

    def log10_probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """Of whole texts, given as subword ids. Windows overlap, and each subword is scored in one of them."""
        seqs = [_seq(t) for t in texts]
        lengths = np.array([len(s) - 1 for s in seqs])
        ids = np.concatenate([*seqs, np.full(WINDOW + 1, END, np.uint16)])
        starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
        stride = WINDOW - OVERLAP
        times = 1 + np.maximum(0, -(-(lengths - WINDOW) // stride))
        text = np.repeat(np.arange(len(texts)), times)
        within_text = stride * (np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times))
        symbols, alone, total = self.symbol_of.take(ids).astype(np.int64), self.alone.take(ids), np.zeros(len(texts))
        place = np.arange(WINDOW)
        for at in range(0, len(text), _GROUP):
            doc, offset = text[at:at + _GROUP], within_text[at:at + _GROUP, None]
            index = (starts[doc] + offset[:, 0])[:, None] + place
            counted = (place < lengths[doc][:, None] - offset) & ((place >= OVERLAP) | (offset == 0))
            score = self.symbol_scores(symbols.take(index), symbols.take(index + 1), counted)
            score += alone.take(index[counted] + 1)
            total += np.bincount(np.repeat(doc, counted.sum(1)), score, len(texts))
        return total / math.log(10)


def _word_hashes(texts: list[list[bytes]]) -> np.ndarray:
    """64-bit hashes of all words of some texts, one after the other; few texts at once, to stay in the processor's cache."""
    return np.concatenate([np.zeros(0, np.int64), *[_hashes_at_once(texts[i:i + 20]) for i in range(0, len(texts), 20)]])


@cache
def _byte_values() -> np.ndarray:
    values = np.random.default_rng(0).integers(0, 1 << 64, 256, np.uint64)
    values[32] = 0
    return values


def _hashes_at_once(texts: list[list[bytes]]) -> np.ndarray:
    """Computed byte by byte for all words together."""
    joined = b" ".join(b" ".join(t) for t in texts if t)
    if not joined:
        return np.zeros(0, np.int64)
    data = np.frombuffer(joined, np.uint8)
    starts = np.concatenate([[0], np.flatnonzero(data == 32) + 1])
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    longest = int(place.max()) + 1
    powers = np.cumprod(np.full(longest, 0x9E3779B97F4A7C15, np.uint64))
    hashed = np.add.reduceat(_byte_values().take(data) * powers.take(place), starts)
    return (hashed ^ (hashed >> np.uint64(32))).view(np.int64)


def _words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def _encoded(distinct: list[bytes], word: np.ndarray, sizes: np.ndarray, ranks_file: str) -> list[bytes]:
    """Subword ids of texts of ``sizes`` words, given as places in ``distinct``."""
    ids, starts, lengths = word_subwords(distinct, ranks_file)
    length = lengths[word]
    ends = np.cumsum(length)
    spread = np.repeat(starts[word] - ends + length, length) + np.arange(length.sum())
    flat, bounds = ids[spread].astype(np.uint16), np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(sizes)])]
    return [flat[a:b].tobytes() for a, b in pairwise(bounds.tolist())]


def word_subwords(words: list[bytes], ranks_file: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Subword ids of words, each with a space before it, and where each word starts and how many it has.

    Words are encoded together where that gives the same ids as one by one. Some
    subwords join a plain space to other kinds of spaces, such as non-breaking
    ones, so words that hold those are encoded alone.
    """
    encode = encoding(ranks_file).encode_to_numpy
    spaced = np.zeros(len(words), bool)
    if _OTHER_SPACE.search(b" ".join(words).decode()):
        spaced[:] = [_OTHER_SPACE.search(w.decode()) is not None for w in words]
    together = encode(b"".join([b" " + w for w, own in zip(words, spaced.tolist(), strict=True) if not own]).decode(), disallowed_special=())
    alone = [encode(" " + words[i].decode(), disallowed_special=()) for i in np.flatnonzero(spaced)]
    starts, lengths = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    opens = np.flatnonzero(_opens_word(ranks_file)[together])
    starts[~spaced], lengths[~spaced] = opens, np.diff(opens, append=len(together))
    lengths[spaced] = [len(a) for a in alone]
    starts[spaced] = len(together) + np.cumsum(lengths[spaced]) - lengths[spaced]
    return np.concatenate([together, *alone]), starts, lengths


@cache
def _opens_word(ranks_file: str) -> np.ndarray:
    """Which subwords begin with a space."""
    tokens = encoding(ranks_file)
    return np.array([tokens.decode_single_token_bytes(i)[:1] == b" " for i in range(tokens.n_vocab)])


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (a 64-bit hash) and how often it occurs in all texts of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.column(0)[i:i + 2000] for i in range(0, batch.num_rows, 2000)):
                found, times = np.unique(_word_hashes([_words(t.as_py()) for t in part]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times.astype(np.int64))], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _sum_by_task(encoded: DataFrame, size: int, cells) -> np.ndarray:
    """How often each of ``size`` cells occurs in all texts; tasks send only what is not zero."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int32)
        for batch in batches:
            for part in (batch.column(0)[i:i + 1000] for i in range(0, batch.num_rows, 1000)):
                found = cells(np.concatenate([_seq(np.frombuffer(ids.as_buffer(), np.uint16)) for ids in part]))
                total += np.bincount(found, minlength=size).astype(np.int32)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some].astype(np.int64))], ["at", "n"])

    found = np.zeros(size, np.int64)
    sums = encoded.select("ids").mapInArrow(run, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    found[sums["at"].to_numpy(np.int64)] = sums["n"]
    return found


def training_windows(symbols: np.ndarray, sizes: np.ndarray | None = None) -> np.ndarray:
    """Texts with their end marks cut into windows, the last one of each padded: every subword is to be predicted in one of them.

    ``symbols`` is one text, or texts of the given ``sizes`` one after the other.
    """
    sizes = np.array([len(symbols)]) if sizes is None else sizes
    times = _window_counts(sizes)
    place = WINDOW * (np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times))[:, None] + np.arange(WINDOW + 1)
    padded = place >= np.repeat(sizes, times)[:, None]
    place += np.repeat(np.cumsum(sizes) - sizes, times)[:, None]
    windows = symbols.take(place, mode="clip")
    windows[padded] = _PADDING
    return windows


def _window_counts(sizes: np.ndarray) -> np.ndarray:
    return -(-(sizes - 1) // WINDOW)


def _windows_of(values: pa.BinaryArray) -> np.ndarray:
    """The windows that :func:`fit` stored as bytes of equal length, without a copy."""
    at, size = values.offset, WINDOW + 1
    return np.frombuffer(values.buffers()[2], np.uint16)[at * size:(at + len(values)) * size].reshape(-1, size)


def fit(encoded: DataFrame, shard_windows: int = 40_000, rounds: int = 2) -> AttentionModel:
    """Learn from ``ids`` (subwords as 16-bit numbers) of all training texts.

    Subword and transition counts cover every text, and the attention weights are
    trained on every subword of it once. The windows are dealt to the ``rounds``;
    in each, shards of about ``shard_windows`` windows are trained side by side
    from the same weights, which are averaged at its end.
    """
    counts = _sum_by_task(encoded, END + 1, lambda ids: ids)
    order = np.argsort(-counts, kind="stable")
    symbol_of = np.full(END + 1, SYMBOLS - 1, np.uint16)
    symbol_of[order[:SYMBOLS - 1]] = np.arange(SYMBOLS - 1)
    weight = counts + 0.1
    mass = np.bincount(symbol_of, weight)
    alone = np.log(weight / mass[symbol_of]).astype(np.float32)
    single = CLASSES - SHARED
    rest = np.cumsum(mass[single:])
    class_of = np.concatenate([np.arange(single), single + np.minimum((rest / rest[-1] * SHARED).astype(int), SHARED - 1)])
    # Two texts that meet in the counts add a transition from end to end, which is taken out again.
    pairs = _sum_by_task(encoded, SYMBOLS ** 2, lambda ids: symbol_of[ids[:-1]].astype(np.int64) * SYMBOLS + symbol_of[ids[1:]]).reshape(SYMBOLS, SYMBOLS)
    pairs[symbol_of[END], symbol_of[END]] = 0
    usual = mass / mass.sum()
    chance = (pairs + 20 * usual) / (pairs.sum(1, keepdims=True) + 20)
    by_class = np.maximum(chance @ np.eye(CLASSES)[class_of], 1e-30)  # a class may have no symbol
    within = np.log(chance / by_class[:, class_of]).astype(np.float32)
    tables = (symbol_of, alone, class_of, np.log(by_class).astype(np.float32), within)
    model = AttentionModel(*tables, AttentionModel.initial())

    @F.arrow_udf("array<binary>")
    def cut(texts: pa.Array) -> pa.Array:
        times, windows = [np.zeros(1, np.int64)], [np.zeros((0, WINDOW + 1), np.uint16)]
        for part in (texts[i:i + 200] for i in range(0, len(texts), 200)):
            seqs = [_seq(np.frombuffer(t.as_buffer(), np.uint16)) for t in part]
            sizes = np.array([len(s) for s in seqs])
            times.append(_window_counts(sizes))
            windows.append(training_windows(symbol_of.take(np.concatenate(seqs)), sizes))
        data = np.concatenate(windows)
        bounds = np.arange(len(data) + 1, dtype=np.int32) * data.itemsize * (WINDOW + 1)
        each = pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(times)), pa.int32()), each)

    # Dealt by window, so that a long text goes to many shards.
    windows = encoded.agg(F.sum(F.ceil((F.length("ids") / 2 + 1) / WINDOW))).first()[0] or 0
    shards = max(1, round(windows / rounds / shard_windows))
    dealt = encoded.select("doc_id", F.posexplode(cut("ids")).alias("at", "window")).select(F.xxhash64("doc_id", "at", "window").alias("key"), "window")
    dealt = dealt.select("key", "window", F.pmod("key", F.lit(shards * rounds)).alias("shard"))
    shared, weights = encoded.sparkSession.sparkContext.broadcast(tables), model.weights
    for turn in range(rounds if windows else 0):
        def trained(rows: pa.Table) -> pa.Table:
            ordered = rows.select(["key", "window"]).sort_by([("key", "ascending"), ("window", "ascending")])
            own = AttentionModel(*shared.value, {k: v.copy() for k, v in weights.items()})
            own.train(np.concatenate([_windows_of(c) for c in ordered["window"].chunks]))
            flat = np.concatenate([own.weights[k].ravel() for k in sorted(own.weights)])
            return pa.table({"weights": pa.array([flat], pa.list_(pa.float32())), "n": pa.array([len(rows)], pa.int64())})

        each = dealt.where(F.col("shard") % rounds == turn).groupBy("shard").applyInArrow(trained, "weights array<float>, n bigint")
        # Averaged weight by weight, so neither the driver nor a task holds the weights of all shards.
        mean = each.select("n", F.posexplode("weights").alias("at", "w")).groupBy("at").agg(F.sum(F.col("w") * F.col("n")) / F.sum("n")).collect()
        if mean:
            flat, at = np.array([w for _, w in sorted(mean)], np.float32), 0
            for k in sorted(weights):
                weights[k] = flat[at:at + weights[k].size].reshape(weights[k].shape)
                at += weights[k].size
    return model


def score_texts(docs: DataFrame, training: Column, ranks_file: str | None = None) -> DataFrame:
    """Score every text with the attention model and, for comparison, by its word frequencies.

    ``docs`` needs ``doc_id`` and ``text``; rows where ``training`` holds are
    learned from. Returns per row ``doc_id, held_out, n_tokens`` (words and the
    end), ``n_known`` (those that occur in training), ``train_tokens``,
    ``base_score`` and ``score``. Both scores are log10 probabilities; the base
    takes words as independent, with half a count added to each. Null texts
    count as empty; rows may repeat or share a ``doc_id``.

    Common words are looked up inside the tasks. There are at most a million,
    since each makes up a millionth of all tokens. Rare words are joined to
    their counts and summed by a row number that is stored with the encoded texts.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    rows = docs.select("doc_id", "text", (~training).alias("held_out"))
    ends = rows.where("not held_out").count()
    counts = word_counts(rows.where("not held_out")).checkpoint()
    known = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    total, distinct = (known["n"] or 0) + ends, known["v"] + (ends > 0)
    scale = total + 0.5 * (distinct + 1)
    common_rows = np.array(counts.where(F.col("n") * _COMMON >= total).collect(), np.int64).reshape(-1, 2)
    common = spark.sparkContext.broadcast(common_rows[np.argsort(common_rows[:, 0])])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = common.value.T.copy()
        chances = np.log10((times + 0.5) / scale)
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                texts = [_words(t.as_py()) for t in part.column(1)]
                sizes = np.array([len(t) for t in texts])
                # Each different word is looked up and encoded once.
                distinct, first, word = np.unique(_word_hashes(texts), return_index=True, return_inverse=True)
                at = np.minimum(np.searchsorted(known, distinct), max(len(known) - 1, 0))
                common_word = known[at] == distinct if len(known) else np.zeros(len(distinct), bool)
                chance = np.where(common_word, chances[at], 0) if len(known) else np.zeros(len(distinct))
                hit, text = common_word[word], np.repeat(np.arange(len(texts)), sizes)
                found = np.bincount(text[hit], minlength=len(texts))
                rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes - found)]), pa.int32()), pa.array(distinct[word[~hit]]))
                flat = list(chain.from_iterable(texts))
                ids = _encoded([flat[i] for i in first], word, sizes, ranks_file)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(2), part.column(3), pa.array(ids, pa.binary()), pa.array(sizes + 1, pa.int64()), pa.array(found, pa.int64()),
                    pa.array(np.bincount(text, chance[word], len(texts)).astype(float)), rare], ["doc_id", "held_out", "row", "ids", "n_tokens", "found", "base", "rare"])

    path = fresh_dir(spark, "encoded-texts")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows.select("doc_id", "text", "held_out", F.monotonically_increasing_id().alias("row")).mapInArrow(
        encode, f"doc_id {kind}, held_out boolean, row bigint, ids binary, n_tokens bigint, found bigint, base double, rare array<bigint>").write.parquet(path)
    encoded = spark.read.parquet(path)
    model = spark.sparkContext.broadcast(fit(encoded.where("not held_out")))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([model.value.log10_probabilities([np.frombuffer(t, np.uint16) for t in texts[i:i + 200]])
                                            for i in range(0, len(texts), 200)] or [np.zeros(0)]))

    unseen = math.log10(0.5 / scale) if scale else 0.0
    rare = (encoded.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count("*").alias("_known"), F.sum(F.log10((F.col("n") + 0.5) / scale) - unseen).alias("_more")))
    scored = encoded.select("row", "doc_id", "held_out", "n_tokens", (F.col("found") + int(ends > 0)).alias("found"),
                            (F.col("base") + F.size("rare") * F.lit(unseen) + math.log10((ends + 0.5) / scale)).alias("base"), score("ids").alias("score"))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("found") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), (F.col("base") + F.coalesce("_more", F.lit(0.0))).alias("base_score"), "score")
