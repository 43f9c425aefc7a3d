"""How many tokens a corpus has under every context limit.

Documents are aggregated by their encoded length. Running sums over that
histogram answer totals, quantiles and truncated totals for any limit without
reading the corpus again.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.session import checkpoint_dir

# How byte-level vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
_SLOT = 4096  # lengths whose running sums are computed in one task


@cache
def encoding(ranks_file: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, loaded once in every process."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_count(text: Column | str, ranks_file: str) -> Column:
    """Tokens of a text column; null counts as empty. Names of special tokens are ordinary text."""
    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoding(ranks_file).encode_to_numpy
        for texts in batches:
            yield pd.Series([len(encode(t, disallowed_special=())) if t else 0 for t in texts], dtype="int64")

    return count(text)


def length_histogram(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """``n_tokens, n_docs``: how many documents have each encoded length.

    ``docs`` needs ``text``. ``ranks_file`` must be readable on every machine;
    by default it is the 50k byte vocabulary in the folder TOKENIZER_DIR.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    return docs.select(token_count("text", ranks_file).alias("n_tokens")).groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What a context limit at every occurring length keeps of the corpus.

    Returns for each length ``context_limit``: ``n_docs`` of that length,
    ``docs_within`` and their share ``quantile``, ``tokens_within`` (whole
    documents only), ``docs_beyond``, ``truncated_tokens`` (all documents, cut
    at the limit) and ``total_tokens``. Between two lengths truncated totals
    grow by ``docs_beyond`` a token. An empty histogram gives no rows.
    """
    checkpoint_dir(histogram.sparkSession)
    histogram = histogram.checkpoint()  # small, and used twice: the corpus is encoded once
    slotted = histogram.withColumn("_slot", F.floor(F.col("n_tokens") / _SLOT)).withColumn("_tokens", F.col("n_tokens") * F.col("n_docs"))
    # One row per 4096 lengths, so the sums over slots are short even for very long documents.
    slots = slotted.groupBy("_slot").agg(F.sum("n_docs").alias("_docs"), F.sum("_tokens").alias("_all"))
    after = Window.partitionBy(F.lit(0)).orderBy(F.desc("_slot")).rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy(F.lit(0))
    slots = slots.select("_slot", *[F.coalesce(F.sum(c).over(after), F.lit(0)).alias(f"{c}_after") for c in ("_docs", "_all")],
                         F.sum("_docs").over(everywhere).alias("_every_doc"), F.sum("_all").over(everywhere).alias("total_tokens"))
    longer = Window.partitionBy("_slot").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = slotted.select("*", *[F.coalesce(F.sum(c).over(longer), F.lit(0)).alias(f"{c}_longer") for c in ("n_docs", "_tokens")])
    beyond = F.col("n_docs_longer") + F.col("_docs_after")
    within = F.col("total_tokens") - F.col("_tokens_longer") - F.col("_all_after")
    return summed.join(slots, "_slot").select(
        F.col("n_tokens").alias("context_limit"), "n_docs", (F.col("_every_doc") - beyond).alias("docs_within"),
        ((F.col("_every_doc") - beyond) / F.col("_every_doc")).alias("quantile"), within.alias("tokens_within"),
        beyond.alias("docs_beyond"), (within + beyond * F.col("n_tokens")).alias("truncated_tokens"), "total_tokens")
