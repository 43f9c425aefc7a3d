import random
import re

import pytest
from pyspark.sql import functions as F

from clicktrail.llm.spelling_variants import count_words, near_words, spelling_forms


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_forms(counts, dominance):
    forms, found = {}, []
    for word, n in counts.items():
        near = [w for w in counts if one_edit(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= dominance * n else None
        found.append([word, n, len(near)])
    for row in found:
        root = row[0]
        while forms[root]:
            root = forms[root]
        row += [forms[row[0]], root, counts.get(forms[row[0]])]
    return sorted(found)


def test_counts_words_of_whole_texts(spark):
    texts = ["The thé THE, the-end ÉTÉ étÉ x", None, "", "42 !", "word " * 30000 + "last"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    expected = {}
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            expected[run] = expected.get(run, 0) + 1
    assert dict(count_words(docs).collect()) == expected
    assert count_words(docs.limit(0)).count() == 0


@pytest.mark.parametrize("parts", [3, 7])
def test_forms_equal_comparing_all_pairs(spark, parts):
    rng = random.Random(parts)
    counts = {"".join(rng.choices("abé", k=rng.randint(2, 7))): 5 ** rng.randint(0, 6) + rng.randint(0, 2) for _ in range(400)}
    counts |= {"letter": 900, "leter": 100, "lettter": 20, "lettér": 20, "lettters": 4, "retel": 5000, "aaaaaaaaaaaa": 3, "aaaaaaaaaaaaa": 15}
    words = spark.createDataFrame([*counts.items(), (None, 50), ("few", 1), ("a", 99)], "word string, n bigint")
    found = spelling_forms(words.withColumn("form", F.lit("x")), min_letters=2, min_count=2, dominance=5, parts=parts)
    kept = {w: n for w, n in counts.items() if n >= 2}
    assert sorted([r.word, r.n, r.n_near, r.form, r.root, r.form_n] for r in found.collect()) == plain_forms(kept, 5)
    assert spelling_forms(words.limit(0)).count() == 0


def test_near_words_come_in_both_directions(spark):
    words = spark.createDataFrame([("steps", 3), ("step", 2), ("pets", 1), ("stops", 9)], "word string, n bigint")
    assert {tuple(r) for r in near_words(words).collect()} == {
        ("steps", 3, "step", 2), ("step", 2, "steps", 3), ("steps", 3, "stops", 9), ("stops", 9, "steps", 3)}
