"""Example checks and the flat layout look at each example's lists once, with the right verdict on broken ones."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from clicktrail.operators.examples import normalize_examples

GRAPH = "x array<bigint>, alias_inputs array<bigint>"


def _plan(df) -> list[str]:
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return text.getvalue().splitlines()


def test_contexts_are_not_built_to_find_empty_ones(spark):
    examples = spark.createDataFrame([([5, 6], [0, 1, 0])], GRAPH).withColumn("pos_items", F.lit(1))
    filters = [line for line in _plan(normalize_examples(examples)) if "Filter " in line]
    assert filters and not any("transform(" in line for line in filters)


def test_contexts_skip_aliases_outside_the_nodes(spark):
    rows = [([5, 6], [0, 1, 2]), ([5, 6], [-1, None, 1]), ([5], [1]), ([5], [None]), ([5], []), (None, [0]), ([5], None)]
    flat = normalize_examples(spark.createDataFrame(rows, GRAPH).withColumn("pos_items", F.lit(1)))
    assert sorted(r["context_items"] for r in flat.collect()) == [[5, 6], [6]]
