"""Toxicity scores from gradient-boosted trees over dense text features.

A lexicon is learned from labelled texts: word beginnings that occur in toxic
texts far more often than chance allows. The features are lexicon densities,
lexicon words near a second person, capitals, punctuation and disguised
spellings. The trees' margin is calibrated by isotonic regression, so a score
of 0.7 means that about 7 of 10 such texts are toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.session import stored

STEM = 4  # letters of a word that a lexicon entry holds; endings vary
NEAR = 5  # words between a lexicon word and a second person
# Second-person words in English, German, French, Spanish, Italian and Portuguese.
SECOND_PERSON = frozenset("""
you your yours yourself u ur du dich dir dein deine deinen ihr euch euer tu te toi ton ta tes vous votre vos
tú ti tus usted ustedes vosotros vuestro tuo tua voi vostro você seu sua
""".split())
# What stands for a letter in disguised spellings.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "|": "l"})
_WORD = re.compile(r"[^\W\d_]+")
# Starts only where a word does, so a long word is read once.
_DISGUISED = re.compile(r"(?<![^\W\d_])[^\W\d_]++[0-9@$!|*][0-9@$!|*]?[^\W\d_](?:[0-9@$!|*]?[^\W\d_])*")
_CAPITALS = re.compile(r"\b[A-ZÀ-ÖØ-Þ]{2,}\b")
FEATURES = ("lexicon_density", "lexicon_words", "lexicon_weight", "near_second_person", "capital_letters",
            "capital_words", "exclamations", "punctuation", "disguised_words", "length")


def stems(text: str) -> list[str]:
    """The beginnings of all words, in order, with disguised spellings undone at the end."""
    lowered = text.lower()
    found = [w[:STEM] for w in _WORD.findall(lowered)]
    found += [w.replace("*", "").translate(DISGUISES)[:STEM] for w in _DISGUISED.findall(lowered)]
    return found


def features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The dense features of a text, in the order of ``FEATURES``; null counts as empty."""
    text = text or ""
    lowered = text.lower()
    words = _WORD.findall(lowered)
    disguised = _DISGUISED.findall(lowered)
    n = max(len(words), 1)
    hits = [i for i, w in enumerate(words) if w[:STEM] in lexicon]
    weight = sum(lexicon[words[i][:STEM]] for i in hits)
    undone = [s for w in disguised if (s := w.replace("*", "").translate(DISGUISES)[:STEM]) in lexicon]
    weight += sum(lexicon[s] for s in undone)
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    count = len(hits) + len(undone)
    letters = sum(map(len, words))
    marks = text.count("!") + text.count("?")
    return [count / n, float(np.log1p(count)), weight / n, near / n,
            sum(map(len, _CAPITALS.findall(text))) / max(letters, 1), len(_CAPITALS.findall(text)) / n,
            marks / n, (len(text) - letters - text.count(" ")) / max(len(text), 1), len(disguised) / n, float(np.log1p(len(words)))]


def isotonic(margins: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing step values for sorted margins, by pooling adjacent violators."""
    order = np.argsort(margins, kind="stable")
    blocks: list[list[float]] = []  # sum of labels, count, sum of margins
    for m, y in zip(margins[order].tolist(), labels[order].tolist(), strict=True):
        blocks.append([y, 1, m])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    return np.array([b[2] / b[1] for b in blocks]), np.array([b[0] / b[1] for b in blocks])


@dataclass
class ToxicityModel:
    """Lexicon weights, trees (feature and threshold per inner node, value per leaf) and calibration steps."""

    lexicon: dict[str, float]
    start: float
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    steps: tuple[np.ndarray, np.ndarray]

    def margin(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        for feature, threshold, value in self.trees:
            node = np.zeros(len(rows), np.int64)
            for _ in range(int(np.log2(len(value)))):
                node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return total

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Calibrated probabilities; a thousandth of the plain one keeps the order within a flat step."""
        margin = self.margin(rows)
        plain = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        steady = np.interp(margin, *self.steps) if len(self.steps[0]) else plain
        return np.clip(0.999 * steady + 0.001 * plain, 0, 1)


def boost(rows: np.ndarray, labels: np.ndarray, trees: int, depth: int, rate: float = 0.2,
          bins: int = 32, ridge: float = 1.0) -> tuple[float, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Trees fitted one after the other to the gradient of the logistic loss, over quantile bins."""
    mean = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(mean / (1 - mean)))
    width = rows.shape[1]
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for c in rows.T]
    binned = np.stack([np.searchsorted(c, x, "left") for c, x in zip(cuts, rows.T, strict=True)], 1)
    total, grown = np.full(len(rows), start), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, curvature = labels - chance, chance * (1 - chance)
        inner = 2 ** depth - 1
        feature, threshold, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            cell = (((node - first)[:, None] * width + np.arange(width)) * bins + binned).ravel()
            sums = [np.bincount(cell, np.repeat(v, width), count * width * bins).reshape(count, width, bins).cumsum(2)
                    for v in (gradient, curvature)]
            (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
            gain = g ** 2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g ** 2 / (all_h + ridge)
            best = gain.reshape(count, -1).argmax(1)
            for k, at in enumerate(best):
                f, cut = divmod(int(at), bins)
                if gain[k, f, cut] > 1e-9 and cut < len(cuts[f]):
                    feature[first + k], threshold[first + k] = f, cuts[f][cut]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, curvature, inner + 1) + ridge)
        total += value[leaf]
        grown.append((feature, threshold, value))
    return start, grown


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Word beginnings whose excess in toxic texts is beyond chance, with the logarithm of their excess.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1). An entry's log-likelihood
    ratio must exceed the logarithm of the number of candidates by 3, so about
    one entry in twenty lexicons is there by accident.
    """
    @F.pandas_udf("array<string>")
    def distinct_stems(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(set(stems(t or ""))))

    counted = (labelled.select("toxic", F.explode(distinct_stems("text")).alias("stem")).groupBy("stem")
               .agg(F.sum("toxic").cast("double").alias("bad"), F.count("*").alias("all")))
    totals = labelled.agg(F.count("*").alias("n"), F.sum("toxic").alias("bad")).first()
    if not totals["bad"] or totals["bad"] == totals["n"]:
        return {}
    usual = totals["bad"] / totals["n"]
    good = F.col("all") - F.col("bad")
    ratio = (F.col("bad") * F.log(F.col("bad") / (F.col("all") * usual))
             + F.when(good > 0, good * F.log(good / (F.col("all") * (1 - usual)))).otherwise(0.0))
    excess = F.log((F.col("bad") + 0.5) / (good + 0.5) * ((1 - usual) / usual))
    # An entry is in at least as many toxic texts as its ratio needs, which bounds the lexicon by the sample.
    scored = counted.where((F.col("bad") > 2) & (F.col("bad") > 3 * usual * F.col("all"))).select("stem", ratio.alias("ratio"), excess.alias("excess"))
    least = float(np.log(max(counted.count(), 1))) + 3
    return {r["stem"]: r["excess"] for r in scored.where(F.col("ratio") > least).collect()}


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 40_000, trees: int = 60, depth: int = 3, seed: int = 3) -> ToxicityModel:
    """Fit lexicon, trees and calibration on at most about ``max_rows`` labelled documents.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic``;
    null labels are ignored. The sample depends on ids and ``seed`` only; its
    ids and labels, at most 16 bytes each, are broadcast to the documents, whose
    texts stay where they are. Without both kinds of labels every score is the
    share of toxic ones (0.5 if there is no label).
    """
    marked = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = max_rows / max(marked.count(), 1)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(marked.where(draw < share)), "doc_id"), "labelled-sample")
    lexicon = learn_lexicon(sample)

    @F.pandas_udf("array<double>")
    def dense(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t, lexicon))

    rows = sample.select("doc_id", "toxic", dense("text").alias("x")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["x"]))
    x = np.array([r["x"] for r in rows]).reshape(-1, len(FEATURES))
    y = np.array([r["toxic"] for r in rows], float)
    if len(set(y.tolist())) < 2:
        share = min(max(float(y.mean()) if len(y) else 0.5, 1e-6), 1 - 1e-6)
        return ToxicityModel(lexicon, float(np.log(share / (1 - share))), [], (np.zeros(0), np.zeros(0)))
    held = np.random.default_rng(seed).random(len(y)) < 0.3
    if len(set(y[~held].tolist())) < 2 or len(set(y[held].tolist())) < 2:
        held[:] = False
    start, grown = boost(x[~held], y[~held], trees, depth)
    model = ToxicityModel(lexicon, start, grown, (np.zeros(0), np.zeros(0)))
    if held.any():
        model.steps = isotonic(model.margin(x[held]), y[held])
    return model


def toxicity_of(model: ToxicityModel, text: Column | str) -> Column:
    """The score (0 to 1) of a text column; null and empty texts get the score of a text without words."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = np.array([features(t, model.lexicon) for t in texts]).reshape(-1, len(FEATURES))
            yield pd.Series(model.score(rows))

    return score(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Keep the documents whose score is under ``threshold``; all columns stay."""
    return docs.where(toxicity_of(model, docs["text"]) < threshold)
