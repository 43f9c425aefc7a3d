"""Group words with their spelling variants.

Two words are near if one inserted, deleted or replaced character turns one
into the other. Seen as sets of numbered letters (first a, second a, first b),
such words differ in at most two elements: in two if they are equally long, in
one otherwise. PartEnum finds all such pairs. The elements are dealt to parts,
and a signature is made for every choice of the parts that may differ, over the
others. Near words share a signature, so an equality join finds them, and the
edit distance verifies them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.session import checkpoint_dir, stored

LETTERS = "[A-Za-zÀ-ÿ]+"
_MOST_COUNTED = 1 << 20


def count_words(docs: DataFrame, letters: str = LETTERS) -> DataFrame:
    """How often every word occurs: ``word, n``.

    Words are the maximal runs of ``letters`` in the whole ``text``, with A-Z
    lower-cased; a null text has none. Tasks add up their counts before the
    shuffle, and pass them on whenever they hold a million words.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, counts = re.compile(letters), Counter()

        def sums() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    counts.update(runs.findall(text.as_buffer().to_pybytes().lower().decode()))
                if len(counts) > _MOST_COUNTED:
                    yield sums()
                    counts.clear()
        yield sums()

    return docs.select("text").mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _in_parts(words: DataFrame, parts: int) -> DataFrame:
    """Add ``parts``: for every part the letters of the word that it holds."""
    letters = words.withColumn("letters", F.array_sort(F.filter(F.split("word", ""), lambda c: c != "")))

    def element(letter: Column, at: Column) -> Column:
        number = at + 1 - F.array_position("letters", letter)
        return F.struct(letter.alias("letter"), F.pmod(F.xxhash64(letter, number), F.lit(parts)).alias("part"))

    def held(part: int) -> Column:
        return F.array_join(F.transform(F.filter("elements", lambda e: e["part"] == part), lambda e: e["letter"]), "")

    return (letters.withColumn("elements", F.transform("letters", element))
            .select("word", "n", F.size("letters").alias("length"), F.array(*[held(part) for part in range(parts)]).alias("parts")))


def _signatures(parts: int, left_out: int, length: Column) -> list[Column]:
    """Hashes of the length and the other parts, for every choice of ``left_out`` parts."""
    return [F.xxhash64(F.lit(str(out)), length, *[F.col("parts")[part] for part in range(parts) if part not in out])
            for out in combinations(range(parts), left_out)]


def near_words(words: DataFrame, parts: int = 7) -> DataFrame:
    """All pairs of words that one inserted, deleted or replaced character apart.

    ``words`` has distinct, non-null ``word`` and ``n``. Returns ``word, n,
    other, other_n`` once for each of the two directions.
    """
    dealt = stored(_in_parts(words, parts), "word-parts")
    length = F.col("length")
    # Words of equal length meet on both sides; otherwise the shorter is on the left.
    sides = [dealt.select(F.explode(F.array(*_signatures(parts, 2, length), *_signatures(parts, 1, shorter))).alias("signature"),
                          F.struct("length", "word", "n").alias(side)) for side, shorter in (("left", length), ("right", length - 1))]
    pairs = (sides[0].join(sides[1], "signature").where((F.col("left") < F.col("right")) & (F.levenshtein("left.word", "right.word", 1) == 1))
             .select(F.col("left.word").alias("word"), F.col("left.n").alias("n"), F.col("right.word").alias("other"), F.col("right.n").alias("other_n"))
             .distinct())
    both = F.explode(F.array(F.struct("word", "n", "other", "other_n"),
                             F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def _last_forms(forms: DataFrame, steps: int) -> DataFrame:
    """Follow ``word, form`` to the last form, at most ``steps`` away, doubling the distance each time."""
    reached = 1
    while reached < steps:
        ahead = forms.select(F.col("word").alias("_word"), F.col("form").alias("_form"))
        forms = stored(forms.join(ahead, F.col("form") == F.col("_word"), "left").select("word", F.coalesce("_form", "form").alias("form")), "last-forms")
        reached *= 2
    return forms


def spelling_forms(counts: DataFrame, min_letters: int = 6, min_count: int = 5, dominance: int = 5, parts: int = 7) -> DataFrame:
    """The usual form of every word.

    ``counts`` has distinct ``word`` and ``n``; words that are null, shorter
    than ``min_letters`` or rarer than ``min_count`` are left out. A word's
    ``form`` is its near word with the largest count (ties: the first in code
    point order) if that is at least ``dominance`` times its own, else null;
    ``form_n`` is that word's count and ``n_near`` the number of near words.
    Following forms from the word leads to ``root``, the word itself if it has
    none. An empty table gives no rows.
    """
    if dominance < 2:
        raise ValueError("dominance must be 2 or more, or forms could lead back to the word")
    checkpoint_dir(counts.sparkSession)
    words = stored(counts.where((F.char_length("word") >= min_letters) & (F.col("n") >= min_count)).select("word", "n"), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(words, parts).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= dominance * F.col("n")
    near = stored(near.select("word", "n_near", F.when(usual, F.col("best.other")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "near-words")
    # Every step multiplies the count by the dominance at least, which bounds the steps.
    most, steps = words.agg(F.max("n")).first()[0] or 0, 0
    while dominance ** (steps + 1) * max(min_count, 1) <= most:
        steps += 1
    roots = _last_forms(near.where("form is not null").select("word", "form"), steps).withColumnRenamed("form", "root")
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n")
