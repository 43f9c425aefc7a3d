import random
import time
import tracemalloc

import pytest

from clicktrail.llm import decontamination
from clicktrail.llm.decontamination import ItemIndex, drop_contaminated, find_contamination, normalized


def fewest_edits(item, text):
    """Plain alignment of an item with any passage of a text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        after = [i]
        for j, b in enumerate(text, 1):
            after.append(min(row[j] + 1, after[-1] + 1, row[j - 1] + (a != b)))
        row = after
    return min(row)


def edited(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        chars[at:at + 1] = rng.choice([[], [rng.choice("abcdé ")], [chars[at], "x"]])
    return "".join(chars)


@pytest.mark.parametrize("rate", [0.05, 0.12])
def test_matches_equal_plain_alignment(rate):
    rng = random.Random(1)
    prose = lambda n: normalized("".join(rng.choice(["the ", "tion", "an", "er ", "ß ", "in", "of "]) for _ in range(n)))
    items = [prose(rng.randrange(15, 70)) for _ in range(12)]
    texts = ["", "short"]
    for i in range(150):
        item = items[i % len(items)]
        texts.append(normalized(prose(rng.randrange(0, 60)) + edited(rng, item, rng.randrange(0, 14)) + prose(rng.randrange(0, 60))))
    texts.append(items[0][: len(items[0]) // 2])
    texts.append(items[0][len(items[0]) // 2:])
    index = ItemIndex.of(list(range(len(items))), items, rate)
    assert index.budget.tolist() == [int(len(item) * rate) for item in items]
    caught = 0
    for text, found in zip(texts, index.matches(texts), strict=True):
        edits = {n: fewest_edits(item, text) for n, item in enumerate(items)}
        assert {f["item_id"]: f["edits"] for f in found} == {n: e for n, e in edits.items() if e <= index.budget[n]}
        caught += bool(found)
    assert 20 < caught < 140


def test_blank_rows_blocks_and_clashing_columns(spark):
    item = "Which river flows through the old town of the northern province?"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "tiny"), (4, "Name the seven colours of the rainbow in order.")], "item_id int, text string")
    rows = [(1, "Intro. " + item.upper().replace(" ", "\n ") + " End.", "x"), (2, None, "x"), (3, "", None),
            (4, "word " * 150000 + item, "x"), (5, "A tiny clean text about rivers.", "x"), (5, "A tiny clean text about rivers.", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, item_id string")
    assert sorted((r["doc_id"], r["item_id"]) for r in find_contamination(docs, benchmark).collect()) == [(1, 1), (4, 1)]
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 5, 5]
    in_blocks = find_contamination(docs, benchmark, block_chars=20)
    assert sorted((r["doc_id"], r["item_id"]) for r in in_blocks.collect()) == [(1, 1), (4, 1)]
    assert "InPandas" not in in_blocks._jdf.queryExecution().toString() and "ArrowEval" not in in_blocks._jdf.queryExecution().toString()
    kept_in_blocks = drop_contaminated(docs, benchmark, block_chars=20)
    assert sorted(map(str, kept_in_blocks.collect())) == sorted(map(str, kept.collect()))
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert find_contamination(docs.limit(0), benchmark).count() == 0


@pytest.mark.parametrize("at_once", [4096, 5])
def test_lines_of_dashes_equal_plain_alignment(monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "_ALIGNED", at_once)
    rng = random.Random(2)
    prose = lambda n: "".join(rng.choice(["the ", "tion", "an", "er ", "in", "of "]) for _ in range(n))
    items = [normalized(t) for t in ("-" * 60, prose(12) + "-" * 60 + prose(12), "=-" * 30, "| --- " * 8 + prose(10), prose(20), "-" * 25 + prose(3))]
    texts = ["-" * n for n in (20, 57, 59, 300)] + ["=-" * 100, "| --- " * 20, "-" * 30 + "x" + "-" * 30]
    for i in range(120):
        texts.append(normalized(prose(rng.randrange(20)) + "-" * rng.randrange(70) + edited(rng, items[i % len(items)], rng.randrange(8)) + "-" * rng.randrange(70)))
    index = ItemIndex.of(list(range(len(items))), items, 0.05)
    for text, found in zip(texts, index.matches(texts), strict=True):
        edits = {n: fewest_edits(item, text) for n, item in enumerate(items)}
        assert {f["item_id"]: f["edits"] for f in found} == {n: e for n, e in edits.items() if e <= index.budget[n]}


def test_long_lines_of_dashes_take_little_time_and_memory():
    items = [f"Question {n}: what follows the rule? " + "-" * 60 + f" answer {n} of the exercise" for n in range(10)]
    index = ItemIndex.of(list(range(10)), items, 0.05)
    start = time.perf_counter()
    tracemalloc.start()
    found = index.matches(["-" * 200_000 + items[3], "-" * 200_000])
    held = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [f["item_id"] for f in found[0]].count(3) == 1 and found[1] == []
    assert time.perf_counter() - start < 20 and held < 400e6


def test_too_many_edits_are_refused():
    with pytest.raises(ValueError, match="edit_rate"):
        ItemIndex.of([1], ["a text of some length"], 0.3)
