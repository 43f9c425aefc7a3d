import numpy as np
import pytest

from clicktrail.llm.language_id import WINDOW, ByteNetwork, fit, keep_identified, language_of

WORDS = {"en": ["the", "house", "with", "water", "thing"], "de": ["der", "schön", "nicht", "über", "und"],
         "es": ["año", "que", "los", "mañana", "pero"]}


def prose(language, seed, words=60):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS[language], words))


def test_gradients_equal_finite_differences():
    network = ByteNetwork.initial(["a", "b", "c"], 3, 0)
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    rng = np.random.default_rng(0)
    data, label = rng.integers(97, 105, (7, 5)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    loss = lambda: -np.log(network.position_probabilities(data)[:, label, np.arange(5)]).mean()
    _, found = network.gradients(data, label)
    for name, weight in network.weights.items():
        for at in [np.unravel_index(i, weight.shape) for i in np.argsort(-np.abs(found[name]), axis=None)[:3]]:
            kept = weight[at]
            weight[at] = kept + 1e-2
            up = loss()
            weight[at] = kept - 1e-2
            slope, weight[at] = (up - loss()) / 2e-2, kept
            assert found[name][at] == pytest.approx(slope, rel=0.05, abs=1e-4)


def test_documents_pool_all_positions():
    network = ByteNetwork.initial(["a", "b"], 4, 1)
    texts = ["", "x", "é" * WINDOW, "long text " * 3000]
    for text, chances in zip(texts, network.document_probabilities(texts), strict=True):
        raw = text.encode()
        total = np.zeros(2)
        for at in range(0, len(raw), WINDOW):
            part = np.frombuffer(raw[at:at + WINDOW].ljust(WINDOW, b"\0"), np.uint8)[:, None]
            total += network.position_probabilities(part)[:len(raw) - at, :, 0].sum(0)
        assert chances == pytest.approx(total / max(len(raw), 1), abs=1e-4)


def test_held_out_accuracy_and_blank_texts(spark):
    rows = [(i, prose(lang, i), lang, "x") for i, lang in enumerate(list(WORDS) * 40)]
    labelled = spark.createDataFrame(rows + [(900, None, "en", "x"), (901, "text", None, "x")], "doc_id bigint, text string, lang string, score string")
    network = fit(labelled)
    new = [(i, prose(lang, 1000 + i, 400), lang) for i, lang in enumerate(list(WORDS) * 10)]
    odd = [(100, None, "und"), (101, "", "und"), (102, "12 + 3 !?", "und")]
    docs = spark.createDataFrame(new + odd, "doc_id bigint, text string, score string")
    found = docs.select("doc_id", docs["score"].alias("expected"), language_of(network, "text").alias("f")).select("*", "f.*").collect()
    assert sum(r["lang_pred"] == r["expected"] for r in found) >= len(found) - 1
    assert all(r["lang_pred"] == "und" and r["score"] == 0 for r in found if r["doc_id"] >= 100)
    assert keep_identified(docs, network).count() == len(new)
    assert fit(labelled.limit(0)).languages == []
    assert keep_identified(docs, fit(labelled.limit(0))).count() == 0
