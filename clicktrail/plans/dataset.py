"""The session dataset build: clean, filter, split by session end, fit the
vocabulary on train, drop unknown items from validation and test, and expand
every split into graph examples.

The chain of session windows that filters the log shares one shuffle, and the
item-keyed steps (rare items, the vocabulary) are joins that adaptive execution
broadcasts when small. Filtered rows, the vocabulary and encoded rows are each
written once, at their first use, and read by every later step.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators import examples as ex
from clicktrail.operators import prepare, splits, vocab as vocab_ops
from clicktrail.operators.quality import validate_examples
from clicktrail.session import stored
from clicktrail.sources.tables import read_log
from clicktrail.sources.vocab_io import write_vocab

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Recipe:
    """Parameters of one dataset version."""
    name: str = "default"
    min_length: int = 2
    max_length: int | None = 20
    min_frequency: int = 5
    min_prefix: int = 1
    allow_duplicates: bool = True
    test_days: int = 7
    val_days: int = 7
    vocab_order: str = "first_seen"
    split: str = "embargo"


# The dataset versions differ only in session length, item count and prefix minima.
VERSIONS = ("base_min3", "strict_min10", "prefix_min2")
RECIPES = {
    "default": Recipe("default"),
    "base_min3": Recipe("base_min3", min_length=3),
    "strict_min10": Recipe("strict_min10", min_length=3, min_frequency=10),
    "prefix_min2": Recipe("prefix_min2", min_prefix=2),
}

SPLITTERS = {
    "embargo": splits.split_with_embargo,
    "session": splits.split_by_session,
    "days": splits.split_by_days,
}


ROW_COLUMNS = ["session_id", "pos", "item_id", "event_ts", "split"]
EXAMPLE_COLUMNS = ["data_version", "split", "session_id", "item_seq_len", "x", "alias_inputs", "edge_index",
                   "pos_items"]


@dataclass
class SessionDataset:
    """Lazily built parts of one dataset version over a clean log.

    ``long`` names the sessions that are too long for one task, if any.
    """
    clean: DataFrame
    recipe: Recipe = field(default_factory=Recipe)
    long: DataFrame | None = None

    @cached_property
    def preprocessed(self) -> DataFrame:
        """The filtered events, stored with the last event time of their session.

        The splits look for the latest time first, so the filters would
        otherwise run twice.
        """
        r = self.recipe
        rows = prepare.preprocess(self.clean, r.min_length, r.max_length, r.min_frequency, r.allow_duplicates, self.long)
        return stored(splits.with_session_end(rows.drop("timeframe")), "filtered")

    @cached_property
    def split_rows(self) -> DataFrame:
        r = self.recipe
        if r.split not in SPLITTERS:
            raise ValueError(f"unknown split strategy: {r.split}")
        latest = stored(splits.latest_event(self.preprocessed), "latest-event")
        return SPLITTERS[r.split](self.preprocessed, r.test_days, r.val_days, latest).select(ROW_COLUMNS)

    @cached_property
    def train_rows(self) -> DataFrame:
        return self.split_rows.where(F.col("split") == "train")

    @cached_property
    def vocab(self) -> DataFrame:
        return stored(vocab_ops.build_vocab(self.train_rows, self.recipe.vocab_order), "vocab")

    @cached_property
    def eval_rows(self) -> DataFrame:
        """Validation and test rows with unknown items removed and short sessions dropped."""
        rows = self.split_rows.where(F.col("split").isin("validation", "test"))
        return vocab_ops.drop_unknown_items(rows, self.vocab)

    @cached_property
    def final_rows(self) -> DataFrame:
        """Train rows plus the cleaned validation and test rows."""
        return self.train_rows.unionByName(self.eval_rows.select(ROW_COLUMNS))

    @cached_property
    def train_encoded(self) -> DataFrame:
        return stored(vocab_ops.encode_items(self.train_rows, self.vocab), "encoded-train")

    @cached_property
    def eval_encoded(self) -> DataFrame:
        rows = vocab_ops.encode_items(self.eval_rows, self.vocab)
        return stored(rows.select("item_id", *[c for c in ROW_COLUMNS if c != "item_id"], "idx"), "encoded-eval",
                      ("split",))

    @cached_property
    def encoded(self) -> DataFrame:
        return self.train_encoded.unionByName(self.eval_encoded)

    def examples_of(self, split: str) -> DataFrame:
        rows = self.train_encoded if split == "train" else self.eval_encoded.where(F.col("split") == split)
        return ex.session_graph_examples(rows, self.recipe.min_prefix)

    @cached_property
    def sequences(self) -> DataFrame:
        """The encoded items of every session in order; ``session_id`` is a struct of split and session."""
        return ex.session_sequences(self.encoded.withColumn("session_id", F.struct("split", "session_id")))

    @cached_property
    def examples(self) -> DataFrame:
        """Graph examples of all splits with data_version and split columns."""
        g = ex.sequence_graph_examples(self.sequences, self.recipe.min_prefix)
        return g.select(F.lit(self.recipe.name).alias("data_version"),
                        F.col("session_id.split").alias("split"),
                        F.col("session_id.session_id").alias("session_id"),
                        "item_seq_len", "x", "alias_inputs", "edge_index", "pos_items")

    @cached_property
    def popularity(self) -> DataFrame:
        """example_popularity of the training examples, computed without expanding them."""
        return ex.session_popularity(self.train_encoded, self.recipe.min_prefix)

    @cached_property
    def transitions(self) -> DataFrame:
        """transition_counts of the training examples, computed without expanding them."""
        return ex.session_transitions(self.train_encoded, self.recipe.min_prefix)

    @cached_property
    def stats(self) -> DataFrame:
        """Size statistics of the splits, read from the grouped sessions while these are kept."""
        kept = self.sequences if self.sequences.is_cached else None
        return ex.split_stats(self.encoded, self.vocab, self.recipe.min_prefix, kept)


def dataset(spark: SparkSession, data_dir: str, recipe: str | Recipe = "default") -> SessionDataset:
    r = RECIPES[recipe] if isinstance(recipe, str) else recipe
    raw = read_log(spark, data_dir, "view_log")
    size = raw.count()
    long = prepare.long_sessions(raw, size=size)
    return SessionDataset(prepare.clean_interactions(raw, long, prepare.session_tasks(raw, size)), r, long)


def build_dataset(ds: SessionDataset, out_dir: str) -> DataFrame:
    """Check the examples' structure, then write them partitioned by data_version
    and split, with the version's vocabulary and split statistics beside them.

    Rule violations are logged, not raised: they describe the data, and the
    training job decides whether to stop on them. Other versions already in
    ``out_dir`` stay as they are. Returns the examples of this version.
    """
    version = f"data_version={ds.recipe.name}"
    # Checking, writing and the statistics share the rows grouped to sessions. Files of them would be cut
    # into fewer tasks than their examples need; kept on disk, they stay dealt as they are.
    sequences = ds.sequences.persist(StorageLevel.DISK_ONLY)
    for row in validate_examples(ds.examples, ds.vocab).collect():
        if not row["valid"]:
            log.warning("example rule %s broken by %s examples", row["rule"], row["violations"])
    (ds.examples.drop("data_version").write.mode("overwrite").partitionBy("split")
     .parquet(f"{out_dir}/examples/{version}"))
    ds.stats.write.mode("overwrite").parquet(f"{out_dir}/split_stats/{version}")
    sequences.unpersist()
    write_vocab(ds.vocab, f"{out_dir}/vocab/{version}")
    return read_examples(ds, out_dir)


def read_examples(ds: SessionDataset, out_dir: str) -> DataFrame:
    """The examples that :func:`build_dataset` wrote for this version."""
    examples = ds.clean.sparkSession.read.schema(ds.examples.schema).parquet(f"{out_dir}/examples")
    return examples.where(F.col("data_version") == ds.recipe.name).select(EXAMPLE_COLUMNS)


def build_versions(clean: DataFrame, out_dir: str, versions: Sequence[str] = VERSIONS) -> dict[str, SessionDataset]:
    """Build several dataset versions from one clean log into ``out_dir``, each on its own rows."""
    clean = stored(clean, "clean")
    built = {name: SessionDataset(clean, RECIPES[name]) for name in versions}
    for ds in built.values():
        build_dataset(ds, out_dir)
    return built
