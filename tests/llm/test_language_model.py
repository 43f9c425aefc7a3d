import itertools
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktrail.llm import language_model
from clicktrail.llm.language_model import CLASSES, END, OVERLAP, SYMBOLS, WINDOW, AttentionModel, score_texts, training_windows
from clicktrail.llm.token_counts import RANKS, encoding


@pytest.fixture(scope="module")
def model():
    rng = np.random.default_rng(0)
    symbol_of = np.full(END + 1, SYMBOLS - 1, np.uint16)
    symbol_of[:SYMBOLS - 1] = np.arange(SYMBOLS - 1)
    alone = np.zeros(END + 1, np.float32)
    alone[SYMBOLS - 1:] = -math.log(END + 2 - SYMBOLS)
    class_of = np.arange(SYMBOLS) * CLASSES // SYMBOLS
    chance = rng.dirichlet(np.ones(SYMBOLS), SYMBOLS)
    by_class = np.add.reduceat(chance, np.flatnonzero(np.diff(class_of, prepend=-1)), axis=1)
    weights = AttentionModel.initial() | {"out": rng.normal(0, 0.5, (16, CLASSES)).astype(np.float32)}
    return AttentionModel(symbol_of, alone, class_of, np.log(by_class).astype(np.float32), np.log(chance / by_class[:, class_of]).astype(np.float32), weights)


def test_next_subwords_have_probability_one_in_total(model):
    text = np.arange(5, dtype=np.uint16)
    before = model.log10_probabilities([text])[0]
    window = np.full((1, WINDOW), int(model.symbol_of[END]))
    window[0, 1:6] = text
    counted = np.zeros((1, WINDOW), bool)
    counted[0, 5] = True
    after = [model.symbol_scores(window, np.full((1, WINDOW), s), counted)[0] for s in range(SYMBOLS)]
    assert np.exp(after).sum() == pytest.approx(1, abs=1e-3)
    assert np.exp(model.alone[SYMBOLS - 1:]).sum() == pytest.approx(1, abs=1e-3)
    assert before < 0


def test_every_subword_is_scored_once(model):
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, END, n).astype(np.uint16) for n in (0, 1, WINDOW - 2, WINDOW - 1, WINDOW, 55, 56, 57, 400)]
    for text, found in zip(texts, model.log10_probabilities(texts), strict=True):
        seq = np.concatenate([[END], text, [END]])
        symbols, total = model.symbol_of[seq].astype(np.int64), 0.0
        for at in range(len(seq) - 1):  # the window in which a position is scored, one position at a time
            start = 0 if at < WINDOW else (at - OVERLAP) // (WINDOW - OVERLAP) * (WINDOW - OVERLAP)
            window, wanted, counted = np.zeros((1, WINDOW), np.int64), np.zeros((1, WINDOW), np.int64), np.zeros((1, WINDOW), bool)
            window[0, :at + 1 - start] = symbols[start:at + 1]
            wanted[0, at - start], counted[0, at - start] = symbols[at + 1], True
            total += model.symbol_scores(window, wanted, counted)[0] + model.alone[seq[at + 1]]
        assert found == pytest.approx(total / math.log(10), rel=1e-4)


def test_gradients_equal_finite_differences(model):
    rng = np.random.default_rng(2)
    exact = AttentionModel(model.symbol_of, model.alone, model.class_of, model.follows.astype(float), model.within, {k: v.astype(float) for k, v in model.weights.items()})
    given, wanted = rng.integers(0, 50, (3, WINDOW)), rng.integers(0, SYMBOLS, (3, WINDOW))
    loss = lambda: -(exact.symbol_scores(given, wanted, np.ones((3, WINDOW), bool))).mean()
    for name, slope in exact.gradients(given, wanted).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        kept = exact.weights[name][at]
        exact.weights[name][at] = kept + 1e-3
        up = loss()
        exact.weights[name][at] = kept - 1e-3
        down, exact.weights[name][at] = loss(), kept
        assert slope[at] == pytest.approx((up - down) / 2e-3, rel=0.02)


def test_training_windows_grow_with_the_text():
    for places, times in ((1, 1), (10, 1), (WINDOW, 1), (WINDOW + 1, 2), (1000, 32), (1025, 33), (51200, 1600)):
        symbols = np.arange(places + 1, dtype=np.uint16) % SYMBOLS
        windows = training_windows(symbols)
        assert windows.shape == (times, WINDOW + 1) and windows.dtype == np.uint16
        # Every subword is to be predicted once, after the one before it; only the end is padded.
        assert windows[:, 1:].ravel()[:places].tolist() == symbols[1:].tolist()
        assert windows[:, :-1].ravel()[:places].tolist() == symbols[:-1].tolist()
        assert (windows[:, 1:].ravel()[places:] == SYMBOLS).all()


def test_texts_cut_together_have_the_windows_of_each():
    texts = [np.arange(n, dtype=np.uint16) for n in (2, WINDOW + 1, 3, WINDOW + 2, 1000)]
    together = training_windows(np.concatenate(texts), np.array([len(t) for t in texts]))
    assert together.tolist() == np.concatenate([training_windows(t) for t in texts]).tolist()


def test_padding_is_not_learned(model):
    given, wanted = np.random.default_rng(4).integers(0, 50, (2, 3, WINDOW))
    counted = np.broadcast_to(np.arange(WINDOW) < 9, given.shape)
    other = np.where(counted, given, 7), np.where(counted, wanted, 7)
    for a, b in zip(model.gradients(given, wanted, counted).values(), model.gradients(*other, counted).values(), strict=True):
        assert a == pytest.approx(b, abs=1e-6)


def test_base_scores_equal_plain_counts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(9000, None), (9001, " "), (9003, "THE the Éa\x0bthe unseenword")], "doc_id bigint, text string"))
    words = {r["doc_id"]: [*(r["text"] or "").encode().lower().split(), None] for r in docs.collect()}
    counts = Counter(w for i, ws in words.items() if i % 3 for w in ws)
    total = sum(counts.values())
    rows = score_texts(docs, F.col("doc_id") % 3 != 0, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).collect()
    assert len(rows) == len(words)
    for r in rows:
        own = words[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (r["doc_id"] % 3 == 0, len(own), total)
        assert r["n_known"] == sum(counts[w] > 0 for w in own)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own))
        assert r["score"] < 0


@pytest.mark.parametrize("common", [1, 10, 1_000_000])
def test_rows_that_share_an_id_are_scored_apart(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "_COMMON", common)  # from no common words to only common ones
    texts = [(1, "a b b c"), (1, "a b b c"), (1, "c d"), (None, "a a e"), (None, "b"), (None, None), (2, "a unseen")]
    docs = spark.createDataFrame([(i, t, t != "a unseen") for i, t in texts], "doc_id bigint, text string, training boolean")
    counts = Counter(w for _, t in texts[:-1] for w in [*(t or "").split(), None])
    total = sum(counts.values())
    expected = []
    for i, t in texts:
        own = [*(t or "").split(), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        expected.append((i or 0, len(own), sum(counts[w] > 0 for w in own), round(base, 6)))
    found = [(r["doc_id"] or 0, r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in score_texts(docs, F.col("training")).collect()]
    assert sorted(found) == sorted(expected)


def test_tables_without_texts(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id bigint, text string")
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
    row = score_texts(docs, F.lit(False)).first()
    assert row["train_tokens"] == row["n_known"] == 0 and row["score"] < 0


def test_words_of_unusual_spaces_have_their_own_subwords():
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    spaces = ["\u00a0", "\u00a0\u00a0", "\u2003", "\u3000", "\u0085", "\u200b", "\x1c", "the", "\u00a0the", "the\u00a0", "\u00a0a\u2028b", "!", "<|endoftext|>"]
    pairs = [w.encode() for pair in itertools.permutations(spaces, 2) for w in pair]
    ids, starts, lengths = language_model.word_subwords(pairs, ranks_file)
    alone = encoding(ranks_file)
    assert [ids[a:a + n].tolist() for a, n in zip(starts, lengths, strict=True)] == [
        alone.encode(" " + w.decode(), disallowed_special=()) for w in pairs]


def test_texts_of_unusual_spaces_are_scored(spark):
    texts = ["\u00a0 \u00a0\u00a0the", "\u00a0 " * 50, "the\u00a0 \u2003 end", "plain words"]
    docs = spark.createDataFrame(list(enumerate(texts * 3)), "doc_id int, text string")
    rows = score_texts(docs, F.col("doc_id") % 5 != 1).collect()
    assert len(rows) == 12 and all(r["score"] < 0 for r in rows)
