"""Ranking evaluation of recommendation lists.

Per example: hit = 1 when the target is among the first k recommended items,
rr = 1/rank of its first occurrence and ndcg = 1/log2(rank+1) (one relevant
item), all 0 beyond k. Metrics are averaged over examples, not sessions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEVERITY = ["unknown", "ok", "warning", "critical"]


def rank_of(target: Column, recommended: Column, k: int) -> Column:
    """1-based rank of ``target`` in the first k of ``recommended``; 0 if absent or null."""
    return F.coalesce(F.array_position(F.slice(F.coalesce(recommended, F.array().cast("array<bigint>")), 1, k),
                                       target), F.lit(0)).cast("int")


def scores_from_rank(rank: Column) -> dict[str, Column]:
    hit = F.when(rank > 0, 1).otherwise(0).cast("int")
    rr = F.when(rank > 0, 1.0 / rank).otherwise(0.0)
    ndcg = F.when(rank > 0, 1.0 / F.log2(rank + 1)).otherwise(0.0)
    return {"hit": hit, "rr": rr, "ndcg": ndcg}


def unique_predictions(predictions: DataFrame) -> DataFrame:
    """One row per prediction_id (re-exported copies repeat the whole row).

    The aggregate collapses copies map-side, so a heavily copied id costs little.
    """
    return predictions.dropDuplicates(["prediction_id"])


def ranking_scores(predictions: DataFrame, k: int = 20) -> DataFrame:
    """hit, rr and ndcg at k of every prediction."""
    rank = rank_of(F.col("target_item"), F.col("recommended"), k)
    s = scores_from_rank(rank)
    return predictions.select("*", s["hit"].alias("hit"), s["rr"].alias("rr"), s["ndcg"].alias("ndcg"))


def evaluate_ranking(predictions: DataFrame, k: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """examples, hr, mrr and ndcg per group of ``by`` (examples weigh equally)."""
    scored = ranking_scores(predictions, k)
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("examples"), F.avg("hit").alias("hr"),
        F.avg("rr").alias("mrr"), F.avg("ndcg").alias("ndcg"))


RUN_KEYS = ["data_version", "model_profile"]


def model_leaderboard(predictions: DataFrame, k: int = 20, split: str = "validation") -> DataFrame:
    """Every run ranked by (hr, mrr, data_version, model_profile), all descending.

    Rank on validation metrics; ranking on test metrics selects on the data the
    model is later reported on.
    """
    m = evaluate_ranking(predictions.where(F.col("split") == split), k, RUN_KEYS)
    m = m.select(*RUN_KEYS, F.coalesce("hr", F.lit(0.0)).alias("hr"), F.coalesce("mrr", F.lit(0.0)).alias("mrr"))
    # One row per run: a small table, so a global window is fine here.
    w = Window.orderBy(F.col("hr").desc(), F.col("mrr").desc(), F.col("data_version").desc(),
                       F.col("model_profile").desc())
    return m.withColumn("place", F.row_number().over(w)).withColumn("winner", F.col("place") == 1)


def compare_versions(predictions: DataFrame, drift_status: str | Column = "unknown", k: int = 20) -> DataFrame:
    """Validation and test hr/mrr side by side per run, with a drift status on every row."""
    m = evaluate_ranking(predictions.where(F.col("split").isin("validation", "test")), k, RUN_KEYS + ["split"])
    wide = m.groupBy(*RUN_KEYS).pivot("split", ["validation", "test"]).agg(
        F.first("hr").alias("hr"), F.first("mrr").alias("mrr"))
    status = drift_status if isinstance(drift_status, Column) else F.lit(drift_status)
    return wide.select(*RUN_KEYS, F.col("validation_hr").alias("val_hr"), F.col("validation_mrr").alias("val_mrr"),
                       F.col("test_hr").alias("test_hr"), F.col("test_mrr").alias("test_mrr"),
                       status.alias("drift_status"))


def challenger_gate(candidate: DataFrame, baseline: DataFrame | None = None, metric: str = "hr",
                    min_threshold: float = 0.0, require_improvement: bool = False, k: int = 20) -> DataFrame:
    """Whether a candidate's predictions may replace the baseline's.

    Passes when the metric reaches ``min_threshold`` and, when improvement is
    required and a baseline exists, beats the baseline strictly.
    """
    cand = evaluate_ranking(candidate, k).select(F.col(metric).alias("candidate"))
    if baseline is not None:
        base = evaluate_ranking(baseline, k).select(F.col(metric).alias("baseline"))
    else:
        base = candidate.sparkSession.createDataFrame([(None,)], "baseline double")
    both = cand.crossJoin(base)
    c, b = F.coalesce(F.col("candidate"), F.lit(0.0)), F.col("baseline")
    below = c < F.lit(min_threshold)
    not_better = F.lit(require_improvement) & b.isNotNull() & (c <= b)
    reason = F.when(below, "below_threshold").when(not_better, "not_better").otherwise("ok")
    return both.select(c.alias(f"candidate_{metric}"), b.alias(f"baseline_{metric}"),
                       (~below & ~not_better).alias("passed"), reason.alias("reason"))
