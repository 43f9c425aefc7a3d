"""Request monitoring over the serving log: rates, cumulative histograms,
bucket-interpolated latency quantiles and sustained alert episodes.

Everything is built on one windowed aggregate per time window
(:func:`window_metrics`), so the same code runs on a batch DataFrame and on a
streaming one: the aggregate is the only stateful step, and the shaping that
follows it is stateless. Raw log rows never leave map-side partial
aggregation; only one row per window is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Upper bounds of the cumulative request histograms (a +infinity bucket follows each list).
# Latency in seconds, as the service's latency histogram is bucketed.
LATENCY_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0]
# Items per request.
INPUT_ITEM_BOUNDS = [1, 2, 3, 5, 10, 20, 50, 100]
# Requested list length k.
TOP_K_BOUNDS = [1, 5, 10, 20, 50, 100]

HISTOGRAMS = {
    "latency_s": LATENCY_BOUNDS,
    "input_items": INPUT_ITEM_BOUNDS,
    "top_k": TOP_K_BOUNDS,
}

RECOMMEND = "/recommend"
READY = "/ready"
EPSILON = 1e-9


def served_calls(log: DataFrame, endpoint: str | None = RECOMMEND) -> DataFrame:
    """Rows of one endpoint with every log_id counted once."""
    rows = log if endpoint is None else log.where(F.col("endpoint") == endpoint)
    return rows.dropDuplicates(["log_id"])


def _window_seconds(duration: str) -> int:
    amount, unit = duration.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(amount) * scale


def _cumulative_counts(value: Column, bounds: Sequence[float]) -> Column:
    return F.array(*[F.count_if(value <= F.lit(float(b))) for b in bounds])


def window_metrics(calls: DataFrame, duration: str = "5 minutes") -> DataFrame:
    """One row per tumbling window (aligned to the epoch) of the served calls.

    Columns: window_start, window_end, requests, input_sum, oov_sum, errors
    (status outside 2xx), and for each histogram metric ``<metric>_cum`` (the
    cumulative counts at its bounds) and ``<metric>_n`` (non-null values).
    """
    w = F.window("logged_at", duration)
    aggs = [F.count(F.lit(1)).alias("requests"),
            F.coalesce(F.sum("input_items"), F.lit(0)).cast("bigint").alias("input_sum"),
            F.coalesce(F.sum("oov_items"), F.lit(0)).cast("bigint").alias("oov_sum"),
            F.count_if((F.col("status") < 200) | (F.col("status") >= 300)).alias("errors")]
    for metric, bounds in HISTOGRAMS.items():
        aggs.append(_cumulative_counts(F.col(metric), bounds).alias(f"{metric}_cum"))
        aggs.append(F.count(metric).alias(f"{metric}_n"))
    out = calls.groupBy(w.alias("w")).agg(*aggs)
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *[c for c in out.columns if c != "w"])


def request_rates(metrics: DataFrame, duration: str = "5 minutes") -> DataFrame:
    """Per window: requests per second, input and unknown items per second,
    unknown-item ratio and error share (denominators floored at 1e-9)."""
    secs = float(_window_seconds(duration))
    return metrics.select(
        "window_start", "requests",
        (F.col("requests") / secs).alias("rps"),
        (F.col("input_sum") / secs).alias("items_per_s"),
        (F.col("oov_sum") / secs).alias("oov_per_s"),
        (F.col("oov_sum") / F.greatest(F.col("input_sum").cast("double"), F.lit(EPSILON))).alias("oov_ratio"),
        (F.col("errors") / F.greatest(F.col("requests").cast("double"), F.lit(EPSILON))).alias("error_ratio"))


def request_histograms(metrics: DataFrame) -> DataFrame:
    """Long form of the cumulative histograms: window_start, metric, le, count.

    The last bucket of each metric has ``le = +infinity`` and counts every
    non-null value.
    """
    entries = []
    for metric, bounds in HISTOGRAMS.items():
        for i, b in enumerate(bounds):
            entries.append(F.struct(F.lit(metric).alias("metric"), F.lit(float(b)).alias("le"),
                                    F.col(f"{metric}_cum")[i].alias("count")))
        entries.append(F.struct(F.lit(metric).alias("metric"), F.lit(float("inf")).alias("le"),
                                F.col(f"{metric}_n").alias("count")))
    return (metrics.select("window_start", F.explode(F.array(*entries)).alias("h"))
            .select("window_start", "h.metric", "h.le", F.col("h.count").cast("bigint").alias("count")))


def bucket_quantile(p: float, cumulative: Column, total: Column, bounds: Sequence[float]) -> Column:
    """Quantile ``p`` interpolated linearly inside cumulative ``<=`` buckets.

    rank = p * total; the first bucket whose cumulative count reaches the rank
    holds the value, interpolated between its lower bound (0 for the first
    bucket) and its upper bound. Beyond the last finite bound the value is that
    bound. Null when there are no values.
    """
    upper = F.array(*[F.lit(float(b)) for b in bounds])
    rank = F.lit(float(p)) * total
    # 1-based index of the first bucket reaching the rank; 0 means the +infinity bucket.
    idx = F.array_position(F.transform(cumulative, lambda c: c >= rank), True).cast("int")
    below = F.when(idx > 1, F.element_at(cumulative, F.greatest(idx - 1, F.lit(1)))).otherwise(F.lit(0))
    lower = F.when(idx > 1, F.element_at(upper, F.greatest(idx - 1, F.lit(1)))).otherwise(F.lit(0.0))
    top = F.element_at(upper, F.greatest(idx, F.lit(1)))
    in_bucket = F.element_at(cumulative, F.greatest(idx, F.lit(1))) - below
    inside = lower + (top - lower) * (rank - below) / in_bucket
    return (F.when(total <= 0, F.lit(None).cast("double"))
            .when(idx == 0, F.lit(float(bounds[-1])))
            .otherwise(inside))


def latency_quantiles(metrics: DataFrame, probs: Sequence[float] = (0.5, 0.95)) -> DataFrame:
    """Latency quantiles per window read from the cumulative latency buckets."""
    rows = F.array(*[F.struct(F.lit(float(p)).alias("p"),
                              bucket_quantile(p, F.col("latency_s_cum"), F.col("latency_s_n"),
                                              LATENCY_BOUNDS).alias("latency_s"))
                     for p in probs])
    return (metrics.where(F.col("latency_s_n") > 0)
            .select("window_start", F.explode(rows).alias("q"))
            .select("window_start", "q.p", "q.latency_s"))


# Alert rules: (rule, minutes a breach must last before the alert fires).
ALERT_RULES = {
    "high_oov": 5,
    "high_errors": 5,
    "slow": 5,
    "model_not_ready": 1,
}
OOV_RATIO_LIMIT = 0.2
ERROR_RATIO_LIMIT = 0.05
P95_LATENCY_LIMIT_S = 1.0


def minute_breaches(log: DataFrame) -> DataFrame:
    """Per rule and 1-minute window with relevant rows: whether it breaches."""
    return breaches_of(minute_counts(log))


def minute_counts(log: DataFrame) -> DataFrame:
    """What the alert rules need to know of each minute, as counts that can be added up over parts of a log."""
    calls = served_calls(log.where(F.col("endpoint").isin(RECOMMEND, READY)), None)
    rec = F.col("endpoint") == RECOMMEND
    ready = F.col("endpoint") == READY
    latency = F.when(rec, F.col("latency_s"))
    counts = calls.groupBy(F.window("logged_at", "1 minute").alias("w")).agg(
        F.count_if(rec).alias("requests"),
        F.coalesce(F.sum(F.when(rec, F.col("input_items"))), F.lit(0)).alias("input_sum"),
        F.coalesce(F.sum(F.when(rec, F.col("oov_items"))), F.lit(0)).alias("oov_sum"),
        F.count_if(rec & ((F.col("status") < 200) | (F.col("status") >= 300))).alias("errors"),
        _cumulative_counts(latency, LATENCY_BOUNDS).alias("latency_s_cum"),
        F.count(latency).alias("latency_s_n"),
        F.count_if(ready).alias("ready_calls"),
        F.count_if(ready & ~F.col("model_ready")).alias("not_ready_calls"))
    return counts.select(F.col("w.start").alias("window_start"), *[c for c in counts.columns if c != "w"])


def breaches_of(counts: DataFrame) -> DataFrame:
    """Apply the alert rules to :func:`minute_counts`.

    Recommend calls decide high_oov, high_errors and slow; '/ready' calls
    decide model_not_ready (any call served without a loaded model).
    """
    oov = F.col("oov_sum") / F.greatest(F.col("input_sum").cast("double"), F.lit(EPSILON))
    err = F.col("errors") / F.greatest(F.col("requests").cast("double"), F.lit(EPSILON))
    p95 = bucket_quantile(0.95, F.col("latency_s_cum"), F.col("latency_s_n"), LATENCY_BOUNDS)
    has_rec = F.col("requests") > 0
    rules = F.array(
        F.struct(F.lit("high_oov").alias("rule"), has_rec.alias("seen"), (oov > OOV_RATIO_LIMIT).alias("breach")),
        F.struct(F.lit("high_errors").alias("rule"), has_rec.alias("seen"), (err > ERROR_RATIO_LIMIT).alias("breach")),
        F.struct(F.lit("slow").alias("rule"), has_rec.alias("seen"),
                 F.coalesce(p95 > P95_LATENCY_LIMIT_S, F.lit(False)).alias("breach")),
        F.struct(F.lit("model_not_ready").alias("rule"), (F.col("ready_calls") > 0).alias("seen"),
                 (F.col("not_ready_calls") > 0).alias("breach")))
    return (counts.select("window_start", F.explode(rules).alias("r"))
            .where(F.col("r.seen")).select("window_start", "r.rule", "r.breach"))


def sustained_alerts(breaches: DataFrame, rules: dict[str, int] | None = None) -> DataFrame:
    """Alert episodes: runs of consecutive breached minutes that last at least
    the rule's duration.

    A minute that does not breach, or has no relevant rows, ends a run. One
    row per firing run: rule, breach_start (start of its first minute),
    fired_at (breach_start plus the duration, when the condition has held
    long enough) and breach_end (end of its last minute).

    The input is one row per rule and minute, so the per-rule window below
    orders minutes, never raw log rows.
    """
    rules = rules or ALERT_RULES
    durations = F.create_map(*[x for r, d in rules.items() for x in (F.lit(r), F.lit(d))])
    minute = F.floor(F.unix_seconds(F.col("window_start")) / 60).cast("bigint")
    hits = (breaches.where(F.col("breach") & F.col("rule").isin(list(rules)))
            .select("rule", minute.alias("m")).distinct())
    w = Window.partitionBy("rule").orderBy("m")
    runs = (hits.withColumn("grp", F.col("m") - F.row_number().over(w))
            .groupBy("rule", "grp")
            .agg(F.min("m").alias("first_m"), F.max("m").alias("last_m")))
    need = durations[F.col("rule")]
    fired = runs.where(F.col("last_m") - F.col("first_m") + 1 >= need)
    return fired.select(
        "rule",
        F.timestamp_seconds(F.col("first_m") * 60).alias("breach_start"),
        F.timestamp_seconds((F.col("first_m") + need) * 60).alias("fired_at"),
        F.timestamp_seconds((F.col("last_m") + 1) * 60).alias("breach_end"))
