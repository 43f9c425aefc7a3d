"""Jobs over a folder of shop tables that build and inspect the default session dataset."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.operators import examples as ex
from clicktrail.operators import vocab as vocab_ops
from clicktrail.operators.quality import validate_examples as check_examples
from clicktrail.operators.recommend import popular_list, with_transition_lists
from clicktrail.operators.evaluate import rank_of, scores_from_rank
from clicktrail.operators.sessionize import online_views, session_events
from clicktrail.plans.cleaning import clean_log
from clicktrail.plans.dataset import EXAMPLE_COLUMNS, Recipe, SessionDataset, build_dataset, build_versions, dataset
from clicktrail.session import fresh_dir
from clicktrail.sources.tables import read_log
from clicktrail.sources.vocab_io import read_vocab, write_vocab

log = logging.getLogger(__name__)


def build_vocab(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """First-seen vocabulary of the default train split, written with its size and start id."""
    ds = dataset(spark, data_dir)
    out = out_dir or fresh_dir(spark, "vocab")
    write_vocab(ds.vocab, out)
    return read_vocab(spark, out).select("item_id", "idx")


def write_vocab_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The vocabulary written and read back: item_id, idx, size, start_id."""
    ds = dataset(spark, data_dir)
    out = out_dir or fresh_dir(spark, "vocab")
    write_vocab(ds.vocab, out)
    return read_vocab(spark, out)


def encode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split events with their dense ids; events of unknown items dropped."""
    ds = dataset(spark, data_dir)
    enc = vocab_ops.encode_items(ds.split_rows, ds.vocab, "drop")
    return enc.select("session_id", "pos", "split", "item_id", "idx")


def decode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id 0..size+5 decoded through the vocabulary; unknown ids give no row."""
    ds = dataset(spark, data_dir)
    v = ds.vocab
    size = v.count()
    ids = spark.range(0, size + 6).select(F.col("id").alias("idx"))
    return vocab_ops.decode_items(ids, v, "drop").select("idx", "item_id")


def drop_unknown_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test sessions without out-of-vocabulary events, renumbered."""
    ds = dataset(spark, data_dir)
    return ds.eval_rows.select("session_id", "split", "pos", "item_id")


def prefix_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prefix of every training session with its next item (raw ids)."""
    ds = dataset(spark, data_dir)
    p = ex.prefix_examples(ds.train_rows, 1, "item_id")
    return p.select("session_id", "seq_len", "input_items", "target_item", "target_ts")


def graph_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session graphs of every training prefix, items encoded."""
    ds = dataset(spark, data_dir)
    return ex.session_graph_examples(ds.train_encoded, 1)


def example_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity over training examples (closed form; equal to counting the expanded examples)."""
    return dataset(spark, data_dir).popularity


def transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent pairs inside training example inputs (closed form), with per-source totals."""
    return dataset(spark, data_dir).transitions


def split_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size statistics of the three splits plus the vocabulary size."""
    return dataset(spark, data_dir).stats


def build_session_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          recipe: str | Recipe = "default") -> DataFrame:
    """The whole build of one dataset version, written: examples by version and split, vocabulary, statistics."""
    return build_dataset(dataset(spark, data_dir, recipe), out_dir or fresh_dir(spark, "dataset"))


def build_dataset_versions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The alternative dataset versions, each with its own filters, split, vocabulary and examples."""
    out = out_dir or fresh_dir(spark, "dataset-versions")
    built = build_versions(clean_log(spark, data_dir, by_session=True), out)
    examples = spark.read.schema(next(iter(built.values())).examples.schema).parquet(f"{out}/examples")
    return examples.where(F.col("data_version").isin(list(built))).select(EXAMPLE_COLUMNS)


def all_sessions(clean: DataFrame, events: DataFrame) -> DataFrame:
    """Exported and online sessions as one clean log.

    ``session_id`` becomes a struct of source, key and start, so that sessions
    of the two sources never merge. Online events are numbered by time, then item.
    """
    start = F.min("event_ts").over(Window.partitionBy("session_id"))
    exported = clean.select(
        F.struct(F.lit("export").alias("source"), F.col("session_id").cast("string").alias("session_key"),
                 start.alias("session_start")).alias("session_id"),
        "pos", "item_id", "event_ts", "timeframe")
    order = Window.partitionBy("session_id").orderBy("event_ts", "item_id")
    online = session_events(online_views(events)).select(
        F.struct(F.lit("online").alias("source"), F.col("session_id").alias("session_key"),
                 "session_start").alias("session_id"), "item_id", "event_ts")
    return exported.unionByName(online.withColumn("pos", F.row_number().over(order))
                                .withColumn("timeframe", F.lit(None).cast("bigint")))


def dataset_with_online_views(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Next-item examples over the exported log and the views collected online.

    Filters, cut times and the vocabulary cover both sources. The examples are
    written partitioned by split, the training vocabulary beside them.
    """
    sessions = all_sessions(clean_log(spark, data_dir), read_log(spark, data_dir, "view_events"))
    # Session keys of two kinds have no common order, so items are numbered by id.
    ds = SessionDataset(sessions, Recipe("with_online_views", vocab_order="item"))
    out = out_dir or fresh_dir(spark, "dataset-with-online-views")
    write_vocab(ds.vocab, f"{out}/vocab")
    keyed = ds.final_rows.withColumn("session_id", F.struct("split", "session_id"))
    examples = ex.prefix_examples(keyed, ds.recipe.min_prefix).select(
        "session_id.session_id.*", "seq_len", "session_id.split", "input_items", "target_item")
    examples.write.mode("overwrite").partitionBy("split").parquet(f"{out}/examples")
    return spark.read.schema(examples.schema).parquet(f"{out}/examples")


def merge_train_val(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation examples united for the final refit; test unchanged."""
    merged = ex.merge_train_val(dataset(spark, data_dir).examples)
    return merged.select("split", "session_id", "item_seq_len", "x", "pos_items")


def validate_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structural rules of the built examples, one row per rule."""
    ds = dataset(spark, data_dir)
    return check_examples(ds.examples, ds.vocab)


def normalize_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The built graph examples in the flat context layout."""
    n = ex.normalize_examples(dataset(spark, data_dir).examples)
    return n.select("split", "session_id", "item_seq_len", "context_items", "target_item", "last_item_id",
                    "context_length")


def next_click_hit_rate(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """How often the next click is among our top k in the test week.

    Two baselines fitted on the training examples are scored on every test
    example: the popularity list, and successors of the last input item by
    transition count filled up by popularity. An example is one (last input
    item, target) step of a test session, so no prefix is expanded.
    """
    ds = dataset(spark, data_dir)
    m = ds.recipe.min_prefix
    test = ds.encoded.where(F.col("split") == "test")
    w = Window.partitionBy("session_id").orderBy("pos")
    steps = (test.select("pos", F.lag("idx").over(w).alias("last"), F.col("idx").alias("target"))
             .where(F.col("pos") >= m + 1).select("last", "target"))
    lists = with_transition_lists(steps.select("last").distinct(), "last", ds.transitions, ds.popularity, k)
    pop = popular_list(ds.popularity, k)
    scored = steps.join(lists, "last", "left").crossJoin(F.broadcast(pop))
    p = scores_from_rank(rank_of(F.col("target"), F.col("pop_ids"), k))
    t = scores_from_rank(rank_of(F.col("target"), F.coalesce(F.col("rec_ids"), F.col("pop_ids")), k))
    agg = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.avg(p["hit"]).alias("p_hr"), F.avg(p["rr"]).alias("p_mrr"),
                     F.avg(t["hit"]).alias("t_hr"), F.avg(t["rr"]).alias("t_mrr"))
    rows = F.explode(F.array(
        F.struct(F.lit("popular").alias("model"), F.col("p_hr").alias("hr"), F.col("p_mrr").alias("mrr")),
        F.struct(F.lit("transitions").alias("model"), F.col("t_hr").alias("hr"), F.col("t_mrr").alias("mrr"))))
    return agg.select("n", rows.alias("r")).select(
        "r.model", F.col("n").cast("bigint").alias("n_examples"),
        F.coalesce("r.hr", F.lit(0.0)).alias("hr_at_20"), F.coalesce("r.mrr", F.lit(0.0)).alias("mrr_at_20"))


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised in and out adjacency of every training example graph."""
    from clicktrail.operators import graphs
    return graphs.adjacency(dataset(spark, data_dir).examples_of("train"))


def adjacency_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training example adjacency weighted by global transition frequencies."""
    from clicktrail.operators import graphs
    ds = dataset(spark, data_dir)
    return graphs.adjacency_global(ds.examples_of("train"), ds.transitions)


def adjacency_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training example adjacency plus full-connection blocks."""
    from clicktrail.operators import graphs
    return graphs.adjacency_full(dataset(spark, data_dir).examples_of("train"))
