import random
import time

import numpy as np

from clicktrail.llm.toxicity import FEATURES, drop_toxic, features, fit, isotonic, toxicity_of

PLAIN = "the a river town old stone bridge water light morning market people quiet road".split()


def prose(rng, toxic):
    words = [rng.choice(PLAIN) + rng.choice(["", "s", "en"]) for _ in range(rng.randrange(20, 80))]
    if toxic:  # words made up for the test
        for _ in range(3):
            words[rng.randrange(len(words))] = rng.choice(["grumblet", "grumblers", "snarkface", "snarky"])
    return " ".join(words)


def test_isotonic_is_the_best_monotone_fit():
    rng = np.random.default_rng(0)
    margins, labels = rng.normal(size=300), (rng.random(300) < 0.5).astype(float)
    at, value = isotonic(margins, labels)
    assert (np.diff(value) > 0).all() and (np.diff(at) > 0).all()
    y = labels[np.argsort(margins)]
    for i in (0, 57, 150, 299):  # the fit at i is the largest, over starts, of the smallest mean, over ends
        exact = max(min(y[a:b].mean() for b in range(i + 1, 301)) for a in range(i + 1))
        assert np.abs(value - exact).min() < 1e-9


def test_features_of_odd_texts():
    lexicon = {"idio": 2.0}
    named = lambda t: dict(zip(FEATURES, features(t, lexicon), strict=True))
    assert features(None, lexicon) == features("", lexicon) == [0.0] * len(FEATURES)
    assert named("you are an idiot")["near_second_person"] == 0.25
    assert named("what an 1diot, an id1ot")["lexicon_words"] > 0
    assert named("LOUD words")["capital_words"] == 0.5


def test_held_out_labels_and_blank_rows(spark):
    rng = random.Random(0)
    rows = [(i, prose(rng, i % 5 == 0), "x") for i in range(900)]
    docs = spark.createDataFrame(rows + [(2000, None, "x"), (2001, "", None)], "doc_id bigint, text string, toxic string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(3000, None), (2000, 0), (2000, 0)], "doc_id bigint, toxic int")
    model = fit(docs, labels)
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", toxicity_of(model, "text").alias("s")).collect()}
    right = sum((scores[i] >= 0.7) == (i % 5 == 0) for i in range(600, 900))
    assert right >= 290 and all(0 <= s <= 1 for s in scores.values()) and scores[2000] == scores[2001]
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() < 800
    unlearned = fit(docs, labels.limit(0))
    assert drop_toxic(docs, unlearned).count() == docs.count()
    assert drop_toxic(docs.limit(0), fit(docs.limit(0), labels)).count() == 0


def test_very_long_words_are_read_once():
    start = time.perf_counter()
    for text in ("a" * 1_000_000, "a!" * 500_000, "a1" * 500_000, "A" * 1_000_000 + "b", "!" * 1_000_000):
        features(text, {"aaaa": 1.0})
    assert time.perf_counter() - start < 20  # square growth would take hours
