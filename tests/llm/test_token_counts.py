import os
from collections import Counter

from clicktrail.llm.token_counts import RANKS, context_limits, encoding, length_histogram


def test_limits_equal_plain_counts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    more = spark.createDataFrame([(1, None), (2, ""), (3, "<|endoftext|>"), (4, "a b " * 40000)], "doc_id bigint, text string")
    docs = docs.unionByName(more)
    tokens = encoding(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    assert tokens.decode(tokens.encode_ordinary("Zwölf  déjà\n vu")) == "Zwölf  déjà\n vu"
    sizes = [len(tokens.encode_ordinary(r["text"] or "")) for r in docs.collect()]
    rows = context_limits(length_histogram(docs)).collect()
    assert {r["context_limit"]: r["n_docs"] for r in rows} == Counter(sizes)
    for r in rows:
        limit = r["context_limit"]
        assert r["truncated_tokens"] == sum(min(s, limit) for s in sizes)
        assert r["docs_within"] == sum(s <= limit for s in sizes) == len(sizes) - r["docs_beyond"]
        assert r["tokens_within"] == sum(s for s in sizes if s <= limit)
        assert r["total_tokens"] == sum(sizes) and r["quantile"] == r["docs_within"] / len(sizes)
    assert context_limits(length_histogram(docs.limit(0))).count() == 0
