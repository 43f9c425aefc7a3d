"""Language identification with a bidirectional gated recurrent network over bytes.

The UTF-8 bytes of a text are read in windows, in both directions. Every byte
position gets a language distribution, and a document's is their mean. The
network has a few thousand weights, is trained with backpropagation through
time on a bounded sample of labelled rows, and is applied to whole texts inside
Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
WINDOW = 64  # bytes that one pass of the network reads
_GROUP = 2048  # windows computed together, so that the arrays of a step stay in the processor's cache


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place; exp is the one transcendental that numpy vectorises on every machine."""
    np.negative(x, out=x)
    np.exp(np.clip(x, -30, 30, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _tanh(x: np.ndarray) -> np.ndarray:
    x *= 2
    _sigmoid(x)
    x *= 2
    x -= 1
    return x


@dataclass
class ByteNetwork:
    """Weights by name: for each direction a column per byte value, a recurrent matrix and an output matrix."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def initial(cls, languages: list[str], hidden: int, seed: int) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        weights = {"bias": np.zeros((len(languages), 1), np.float32)}
        for way in ("ahead", "back"):
            weights[f"{way}_byte"] = rng.normal(0, 0.3, (3 * hidden, 256)).astype(np.float32)
            weights[f"{way}_state"] = rng.normal(0, hidden ** -0.5, (3 * hidden, hidden)).astype(np.float32)
            weights[f"{way}_out"] = rng.normal(0, hidden ** -0.5, (len(languages), hidden)).astype(np.float32)
        return cls(languages, weights)

    def _steps(self, way: str, data: np.ndarray) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
        """Run one direction over ``data`` (position, window) and yield each position with its state and gates."""
        by_byte, by_state = self.weights[f"{way}_byte"], self.weights[f"{way}_state"]
        h = by_state.shape[1]
        state = np.zeros((h, data.shape[1]), np.float32)
        for at in range(len(data)) if way == "ahead" else range(len(data) - 1, -1, -1):
            given = by_byte.take(data[at], axis=1)
            recalled = by_state @ state
            gates = _sigmoid(given[:2 * h] + recalled[:2 * h])
            keep, reset = gates[:h], gates[h:]
            new = reset * recalled[2 * h:]
            new += given[2 * h:]
            _tanh(new)
            before, state = state, state - new
            state *= keep
            state += new
            yield at, (state, before, keep, reset, new, recalled[2 * h:])

    def position_probabilities(self, data: np.ndarray) -> np.ndarray:
        """Distribution over languages (position, language, window) for bytes (position, window)."""
        scores = np.empty((len(data), len(self.languages), data.shape[1]), np.float32)
        for at, (state, *_) in self._steps("ahead", data):
            np.matmul(self.weights["ahead_out"], state, out=scores[at])
        for at, (state, *_) in self._steps("back", data):
            scores[at] += self.weights["back_out"] @ state
        scores += self.weights["bias"]
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def gradients(self, data: np.ndarray, label: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all positions, and its gradient through time for every weight."""
        runs = {way: dict(self._steps(way, data)) for way in ("ahead", "back")}
        probabilities = self.position_probabilities(data)
        count, windows = data.size, np.arange(data.shape[1])
        loss = -float(np.log(probabilities[:, label, windows] + 1e-12).mean())
        wrong = probabilities
        wrong[:, label, windows] -= 1
        wrong /= count
        found = {"bias": wrong.sum((0, 2))[:, None]}
        for way, steps in runs.items():
            out, by_state = self.weights[f"{way}_out"], self.weights[f"{way}_state"]
            h = by_state.shape[1]
            d_out, d_state_matrix = np.zeros_like(out), np.zeros_like(by_state)
            d_given = np.empty((len(data), 3 * h, data.shape[1]), np.float32)
            carried = np.zeros((h, data.shape[1]), np.float32)
            for at in range(len(data) - 1, -1, -1) if way == "ahead" else range(len(data)):
                state, before, keep, reset, new, recalled = steps[at]
                d_out += wrong[at] @ state.T
                d = carried + out.T @ wrong[at]
                d_keep = d * (before - new) * keep * (1 - keep)
                d_new = d * (1 - keep) * (1 - new * new)
                d_reset = d_new * recalled * reset * (1 - reset)
                d_given[at] = np.concatenate([d_keep, d_reset, d_new])
                d_recalled = np.concatenate([d_keep, d_reset, d_new * reset])
                d_state_matrix += d_recalled @ before.T
                carried = d * keep + by_state.T @ d_recalled
            flat = data.ravel()
            found |= {f"{way}_out": d_out, f"{way}_state": d_state_matrix, f"{way}_byte": np.stack([
                np.bincount(flat, row.ravel(), 256) for row in d_given.transpose(1, 0, 2)]).astype(np.float32)}
        return loss, found

    def document_probabilities(self, texts: list[str]) -> np.ndarray:
        """Mean distribution over all byte positions of every text; zeros for an empty one."""
        raw = [t.encode() for t in texts]
        lengths = np.array([len(r) for r in raw])
        sizes = -(-lengths // WINDOW)
        data = np.frombuffer(b"".join(r.ljust(n * WINDOW, b"\0") for r, n in zip(raw, sizes.tolist(), strict=True)), np.uint8)
        data = data.reshape(-1, WINDOW)
        ends = np.cumsum(sizes)
        filled = np.full(len(data), WINDOW)
        some = sizes > 0
        filled[ends[some] - 1] = lengths[some] - (sizes[some] - 1) * WINDOW
        sums = np.zeros((len(data) + 1, len(self.languages)))
        for start in range(0, len(data), _GROUP):
            part = np.ascontiguousarray(data[start:start + _GROUP].T)
            chances = self.position_probabilities(part)
            chances *= (np.arange(WINDOW)[:, None] < filled[start:start + _GROUP])[:, None]
            sums[start + 1:start + 1 + part.shape[1]] = chances.sum(0).T
        sums = np.cumsum(sums, axis=0)
        return (sums[ends] - sums[ends - sizes]) / np.maximum(lengths, 1)[:, None]


def train_network(texts: list[str], labels: list[str], hidden: int = 8, steps: int = 250, batch: int = 256,
                  rate: float = 0.02, seed: int = 5) -> ByteNetwork:
    """Fit the network with Adam on full windows of the given texts; texts under one window are repeated to fill it."""
    languages = sorted(set(labels))
    network = ByteNetwork.initial(languages, hidden, seed)
    windows, marks = [], []
    for text, label in zip(texts, labels, strict=True):
        raw = text.encode()
        if raw:
            raw = raw * -(-WINDOW // len(raw))
            for at in range(0, len(raw) - WINDOW + 1, WINDOW):
                windows.append(np.frombuffer(raw, np.uint8, WINDOW, at))
                marks.append(languages.index(label))
    if len(languages) < 2 or not windows:
        return network
    data, label = np.stack(windows), np.array(marks)
    rng = np.random.default_rng(seed)
    mean = {k: np.zeros_like(w) for k, w in network.weights.items()}
    square = {k: np.zeros_like(w) for k, w in network.weights.items()}
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(data), batch)
        _, found = network.gradients(np.ascontiguousarray(data[chosen].T), label[chosen])
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in found.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            network.weights[k] -= pace * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
    return network


def fit(labelled: DataFrame, rows_per_language: int = 500, piece_chars: int = 256, seed: int = 5) -> ByteNetwork:
    """Train on a sample of about ``rows_per_language`` rows of every language.

    ``labelled`` needs ``doc_id``, ``text`` and ``lang``; rows without a text
    or language are ignored. The languages are the distinct values of ``lang``,
    which must be a closed label set. One piece from anywhere in the text of
    each sampled row reaches the driver. The sample depends on ids and ``seed``
    only.
    """
    rows = labelled.select("doc_id", "lang", "text").where("lang is not null and text is not null")
    counts = dict(rows.groupBy("lang").count().collect())
    if not counts:
        return ByteNetwork.initial([], 8, seed)
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, rows_per_language / n)]), F.col("lang"))
    draw = F.xxhash64("doc_id", F.lit(seed))
    start = F.pmod(draw, F.greatest(F.length("text") - piece_chars, F.lit(0)) + 1).cast("int") + 1
    pieces = (rows.where(F.pmod(draw, F.lit(1 << 30)) / float(1 << 30) < share)
              .select("doc_id", "lang", F.substring("text", start, F.lit(piece_chars)).alias("text")).collect())
    pieces.sort(key=lambda r: (str(r["doc_id"]), r["text"]))
    return train_network([r["text"] for r in pieces], [r["lang"] for r in pieces], seed=seed)


def language_of(network: ByteNetwork, text: Column | str) -> Column:
    """A struct ``lang_pred, score`` for a text column.

    ``lang_pred`` is ``und`` with score 0 for a null text, one without any
    letter, and when no language was learned; ties go to the first language in
    alphabetical order. ``score`` is the mean probability of the language over
    all positions of the whole text.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            known = np.array([t is not None and any(map(str.isalpha, t)) for t in texts], bool)
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if network.languages and known.any():
                chances = network.document_probabilities(texts[known].tolist())
                names[known] = np.array(network.languages, object)[chances.argmax(1)]
                scores[known] = chances.max(1).clip(0, 1)
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return predict(text)


def keep_identified(docs: DataFrame, network: ByteNetwork, min_score: float = 0.3) -> DataFrame:
    """Drop documents whose language cannot be told: ``und`` (its score is 0), or a score below ``min_score``."""
    return docs.where(language_of(network, docs["text"])["score"] >= min_score)
