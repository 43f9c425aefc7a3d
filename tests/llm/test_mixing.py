import pytest

from clicktrail.llm.mixing import apply_mix, mix_sources


def plain_targets(sizes, weights, budget, epochs):
    """Raise a common level in small steps of exact bisection until the budget is met."""
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        total = sum(min(epochs * s, level * w) for s, w in zip(sizes, weights, strict=True))
        low, high = (level, high) if total < budget else (low, level)
    return [min(epochs * s, low * w) for s, w in zip(sizes, weights, strict=True)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "b" if i % 3 else "a", "word " * (i % 7 + 1), 0) for i in range(300)]
    rows += [(1000, None, "w " * 400, 0), (1001, "tiny", "Three  little words", 0), (1002, "tiny", None, 0), (1003, "empty", " ", 0)]
    return spark.createDataFrame(rows, "doc_id bigint, source string, text string, target int")


def test_targets_and_taken_words(docs):
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    sources = {r["source"]: r for r in rows}
    order = ["a", "b", "empty", "tiny", None]
    sizes = [sources[s]["source_size"] for s in order]
    expected = plain_targets(sizes, [3, 1, 2, 3, 1], 1.5 * sum(sizes), 2)
    for source, target in zip(order, expected, strict=True):
        assert sources[source]["target"] == pytest.approx(target, abs=1e-3)
        assert abs(sum(r["taken"] for r in rows if r["source"] == source) - target) <= 0.51
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))


def test_mixed_documents_hold_the_words_taken(docs):
    taken = {r["doc_id"]: r["taken"] for r in mix_sources(docs).collect()}
    mixed = apply_mix(docs)
    assert mixed.columns == [*docs.columns, "copy"]
    words = {}
    for row in mixed.collect():
        words[row["doc_id"]] = words.get(row["doc_id"], 0) + len(row["text"].split())
    assert words == {k: v for k, v in taken.items() if v}


def test_empty_and_blank_tables(spark, docs):
    assert mix_sources(docs.limit(0)).count() == 0
    blank = spark.createDataFrame([(1, "a", None), (2, None, "")], "doc_id bigint, source string, text string")
    assert [r["taken"] for r in mix_sources(blank).collect()] == [0, 0]
    assert apply_mix(blank).count() == 0
