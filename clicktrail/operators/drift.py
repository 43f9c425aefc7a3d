"""Drift between a reference and a current window of the click log.

Session features, item shares and vocabulary coverage of both windows are
compared by PSI, Jensen-Shannon divergence, top-N overlap and the OOV ratio,
and each check is graded ok / warning / critical.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from clicktrail.functions.quantiles import exact_quantiles
from clicktrail.operators.evaluate import SEVERITY
from clicktrail.operators.profile import item_counts, top_items
from clicktrail.session import stored

PSI_FEATURES = ["session_length", "unique_items", "repeat_ratio", "duration_seconds"]
# Thresholds of each check: (warning, critical); for overlap, low scores are bad.
PSI_LIMITS = (0.10, 0.25)
JS_LIMITS = (0.05, 0.15)
OVERLAP_LIMITS = (0.70, 0.50)
OOV_LIMITS = (0.05, 0.20)
SHARE_FLOOR = 1e-6


def split_windows(clean: DataFrame, days: int = 7) -> tuple[DataFrame, DataFrame]:
    """(reference, current): rows before the latest time minus ``days``, and the rest.

    The cut is one value, found by one aggregate and then used as a literal,
    so the measures built on both windows do not each recompute it.
    """
    cut = clean.agg((F.max("event_ts") - F.make_dt_interval(F.lit(days))).alias("_cut")).first()["_cut"]
    if cut is None:
        return clean, clean.limit(0)
    before = F.col("event_ts") < F.lit(cut)
    return clean.where(before), clean.where(~before | F.col("event_ts").isNull())


def session_features(df: DataFrame, vocab: DataFrame | None = None) -> DataFrame:
    """Per session: length, unique items, repeat ratio, duration in seconds, hour
    of the first event, and OOV count and ratio against the vocabulary (a null
    item is OOV; without a vocabulary nothing is). Null sessions form one group."""
    rows = df.select("session_id", "item_id", "event_ts")
    if vocab is not None:
        rows = rows.join(vocab.select("item_id", F.lit(True).alias("_known")), "item_id", "left")
        oov = F.count_if(F.col("_known").isNull())
    else:
        oov = F.lit(0)
    per = rows.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("session_length"), F.count_distinct("item_id").alias("unique_items"),
        F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last"), oov.alias("oov_count"))
    dur = (F.unix_micros("_last") - F.unix_micros("_first")) / 1e6
    return per.select(
        "session_id", F.col("session_length").cast("bigint"), F.col("unique_items").cast("bigint"),
        (1.0 - F.col("unique_items") / F.col("session_length")).alias("repeat_ratio"),
        F.coalesce(dur, F.lit(0.0)).alias("duration_seconds"),
        F.coalesce(F.hour("_first"), F.lit(-1)).cast("int").alias("first_event_hour"),
        F.col("oov_count").cast("bigint"),
        (F.col("oov_count") / F.col("session_length")).alias("oov_ratio"))


def feature_cells(cols: list[str]) -> Column:
    """The columns as an array of ``feature, v`` without nulls, NaN and infinities."""
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in cols])
    return F.filter(cells, lambda x: x["v"].isNotNull() & ~F.isnan(x["v"]) & (F.abs(x["v"]) != F.lit(math.inf)))


def value_counts(ref: DataFrame, cur: DataFrame, cols: list[str] = PSI_FEATURES) -> DataFrame:
    """How often each finite value of each column occurs on both sides: ``feature, v, ref, cur``.

    Counts of separate parts of a side can be added up.
    """
    def stacked(features: DataFrame, is_ref: int) -> DataFrame:
        return features.select(F.explode(feature_cells(cols)).alias("r")).select("r.*", F.lit(is_ref).alias("is_ref"))

    vals = stacked(ref, 1).unionByName(stacked(cur, 0))
    return vals.groupBy("feature", "v").agg(F.sum("is_ref").alias("ref"), F.sum(1 - F.col("is_ref")).alias("cur"))


def psi(ref: DataFrame, cur: DataFrame, cols: list[str] = PSI_FEATURES, bins: int = 10) -> DataFrame:
    """PSI per column between two feature tables; see :func:`psi_of_counts`.

    The features are read once, into a small table of value counts.
    """
    return psi_of_counts(stored(value_counts(ref, cur, cols), "feature-counts"), cols, bins)


def _inner_edges(stats: Row | None, quantiles: list[float], spread: float) -> list[float] | float:
    """Edges between the bins of a feature, or its PSI where that needs no bins."""
    n_ref, n_cur = (stats["n_ref"], stats["n_cur"]) if stats else (0, 0)
    if n_ref == 0 or n_cur == 0:
        return 0.0 if n_ref == n_cur else 1.0
    if stats["low"] == stats["high"]:
        span = max(0.5, abs(stats["low"]) * 0.01, spread)
        return [stats["low"] - span, stats["low"] + span]
    edges = sorted(set(quantiles))
    return edges[1:-1] if len(edges) >= 3 else 0.0


def psi_of_counts(counts: DataFrame, cols: list[str] = PSI_FEATURES, bins: int = 10) -> DataFrame:
    """PSI per column from ``value_counts``.

    Edges: the baseline's bins+1 linear quantiles, deduplicated, with the ends
    replaced by -/+ infinity; a constant baseline c gets inner edges
    c -/+ max(0.5, 1% of |c|, population stddev of current). Fewer than three
    edges give PSI 0. Bins are closed on the left. Shares are floored at 1e-6
    without renormalising. Both sides empty gives 0, one side empty 1.
    """
    spark = counts.sparkSession
    on_ref = F.when(F.col("ref") > 0, F.col("v"))
    stats = {r["feature"]: r for r in counts.groupBy("feature").agg(
        F.sum("ref").alias("n_ref"), F.sum("cur").alias("n_cur"), F.min(on_ref).alias("low"), F.max(on_ref).alias("high"),
        (F.sum(F.col("cur") * F.col("v")) / F.sum("cur")).alias("mean")).collect()}
    constant = [c for c, s in stats.items() if s["n_ref"] and s["n_cur"] and s["low"] == s["high"]]
    varying = [c for c, s in stats.items() if s["n_ref"] and s["n_cur"] and s["low"] != s["high"]]
    spread = {c: counts.where(F.col("feature") == c).agg(F.sqrt(
        F.sum(F.col("cur") * F.pow(F.col("v") - stats[c]["mean"], 2)) / stats[c]["n_cur"])).first()[0] for c in constant}
    quantiles = exact_quantiles(counts.where(F.col("feature").isin(varying)), "v", [i / bins for i in range(bins + 1)],
                                "feature", "ref") if varying else {}
    edges = {c: _inner_edges(stats.get(c), quantiles.get(c, []), spread.get(c, 0.0)) for c in cols}
    scores = {c: e for c, e in edges.items() if isinstance(e, float)}
    inner = {c: e for c, e in edges.items() if isinstance(e, list)}
    if inner:
        edge_rows = F.broadcast(spark.createDataFrame(list(inner.items()), "feature string, inner array<double>"))
        binned = counts.join(edge_rows, "feature").groupBy(
            "feature", F.size(F.filter("inner", lambda e: e <= F.col("v"))).alias("bin")).agg(F.sum("ref").alias("ref"), F.sum("cur").alias("cur"))
        found = {(r["feature"], r["bin"]): r for r in binned.collect()}  # at most bins rows a feature
        for c, e in inner.items():
            rows = [found.get((c, b)) for b in range(len(e) + 1)]
            r, q = ([max((row[side] if row else 0) / stats[c][f"n_{side}"], SHARE_FLOOR) for row in rows] for side in ("ref", "cur"))
            scores[c] = max(sum((b - a) * math.log(b / a) for a, b in zip(r, q, strict=True)), 0.0)
    return spark.createDataFrame([(c, scores[c]) for c in cols], "feature string, psi double")


def js_divergence(ref_counts: DataFrame, cur_counts: DataFrame) -> DataFrame:
    """Jensen-Shannon divergence of item shares (natural log, no square root).

    Both empty gives 0; one empty gives 1.
    """
    r = ref_counts.select("item_id", F.col("n").cast("double").alias("rn"))
    c = cur_counts.select("item_id", F.col("n").cast("double").alias("cn"))
    tr = r.agg(F.sum("rn").alias("tr"))
    tc = c.agg(F.sum("cn").alias("tc"))
    j = r.join(c, "item_id", "full_outer").crossJoin(F.broadcast(tr)).crossJoin(F.broadcast(tc))
    p = F.coalesce(F.col("rn"), F.lit(0.0)) / F.greatest(F.coalesce("tr", F.lit(0.0)), F.lit(1.0))
    q = F.coalesce(F.col("cn"), F.lit(0.0)) / F.greatest(F.coalesce("tc", F.lit(0.0)), F.lit(1.0))
    m = (p + q) / 2
    terms = j.select(F.when(p > 0, p * F.ln(p / m)).otherwise(0.0).alias("a"),
                     F.when(q > 0, q * F.ln(q / m)).otherwise(0.0).alias("b"))
    flags = r.agg(F.count(F.lit(1)).alias("nr")).crossJoin(c.agg(F.count(F.lit(1)).alias("nc")))
    s = terms.agg(F.sum("a").alias("a"), F.sum("b").alias("b")).crossJoin(flags)
    js = (F.when((F.col("nr") == 0) & (F.col("nc") == 0), 0.0)
          .when((F.col("nr") == 0) | (F.col("nc") == 0), 1.0)
          .otherwise(F.greatest(0.5 * F.col("a") + 0.5 * F.col("b"), F.lit(0.0))))
    return s.select(js.alias("js"))


def top_n_overlap(ref_counts: DataFrame, cur_counts: DataFrame, n: int = 100) -> DataFrame:
    """|top-n(ref) & top-n(cur)| / max(1, min(n, sizes)); both empty gives 1."""
    if n <= 0:
        raise ValueError("n must be positive")
    a = top_items(ref_counts, n).select(F.col("item_id"), F.lit(1).alias("_a"))
    b = top_items(cur_counts, n).select(F.col("item_id"), F.lit(1).alias("_b"))
    j = a.join(b, "item_id", "full_outer")
    s = j.agg(F.count("_a").alias("na"), F.count("_b").alias("nb"),
              F.count_if(F.col("_a").isNotNull() & F.col("_b").isNotNull()).alias("common"))
    denom = F.greatest(F.lit(1), F.least(F.lit(n), F.col("na"), F.col("nb")))
    return s.select(F.when((F.col("na") == 0) & (F.col("nb") == 0), 1.0)
                    .otherwise(F.col("common") / denom).alias("overlap"),
                    F.col("common").cast("bigint").alias("common"))


def vocab_coverage(df: DataFrame, vocab: DataFrame) -> DataFrame:
    """Rows, sessions, distinct items, OOV rows and OOV ratio (0 when empty) of a window."""
    j = df.join(vocab.select("item_id", F.lit(True).alias("_known")), "item_id", "left")
    a = j.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("session_id").alias("sessions"),
              F.count_distinct("item_id").alias("items"), F.count_if(F.col("_known").isNull()).alias("oov_rows"))
    return a.select("rows", "sessions", "items", "oov_rows",
                    F.when(F.col("rows") > 0, F.col("oov_rows") / F.col("rows")).otherwise(0.0).alias("oov_ratio"))


def _grade_high(score, limits):
    return F.when(score >= limits[1], "critical").when(score >= limits[0], "warning").otherwise("ok")


def drift_report(ref: DataFrame, cur: DataFrame, vocab: DataFrame, top_n: int = 100) -> DataFrame:
    """Seven graded checks plus an 'overall' row (worst status; score = checks not ok)."""
    return graded_checks(psi(session_features(ref), session_features(cur)), item_counts(ref), item_counts(cur),
                         vocab_coverage(cur, vocab), top_n)


def graded_checks(feature_psi: DataFrame, rc: DataFrame, cc: DataFrame, coverage: DataFrame, top_n: int = 100) -> DataFrame:
    """The report's rows from the PSI per feature, the views per item (``item_id, n``)
    of both windows and the current window's ``oov_ratio``."""
    spark = rc.sparkSession
    p = feature_psi.select(F.col("feature").alias("check"), F.lit("psi").alias("method"), F.col("psi").alias("score"))
    p = p.withColumn("status", _grade_high(F.col("score"), PSI_LIMITS))
    js = js_divergence(rc, cc).select(F.lit("item_popularity").alias("check"),
                                      F.lit("js_divergence").alias("method"), F.col("js").alias("score"))
    js = js.withColumn("status", _grade_high(F.col("score"), JS_LIMITS))
    ov = top_n_overlap(rc, cc, top_n).select(F.lit(f"top_{top_n}_item_overlap").alias("check"),
                                             F.lit("top_n_overlap").alias("method"), F.col("overlap").alias("score"))
    ov = ov.withColumn("status", F.when(F.col("score") < OVERLAP_LIMITS[1], "critical")
                       .when(F.col("score") <= OVERLAP_LIMITS[0], "warning").otherwise("ok"))
    oov = coverage.select(F.lit("oov_ratio").alias("check"), F.lit("reference_vocab_coverage").alias("method"),
                          F.col("oov_ratio").alias("score"))
    oov = oov.withColumn("status", _grade_high(F.col("score"), OOV_LIMITS))
    checks = p.unionByName(js).unionByName(ov).unionByName(oov)
    checks = spark.createDataFrame(checks.collect(), checks.schema)  # seven rows
    sev = F.array_position(F.array(*[F.lit(s) for s in SEVERITY]), F.col("status"))
    overall = checks.agg(F.max(sev).alias("_s"), F.count_if(F.col("status") != "ok").alias("_bad")).select(
        F.lit("overall").alias("check"), F.lit("worst_status").alias("method"),
        F.col("_bad").cast("double").alias("score"),
        F.element_at(F.array(*[F.lit(s) for s in SEVERITY]), F.col("_s").cast("int")).alias("status"))
    return checks.unionByName(overall)
