"""Exploratory profiles of the click log: counts, distributions, concentration,
repeats, catalog gaps and conversions. Each returns a small result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from clicktrail.functions.parse import calendar_date_from_text
from clicktrail.functions.quantiles import exact_quantiles
from clicktrail.functions.ranking import with_global_rank

QUANTILE_PROBS = [0.25, 0.5, 0.75, 0.9, 0.95]


def log_summary(raw: DataFrame) -> DataFrame:
    """rows, sessions, distinct raw item texts, view rows and the range of real calendar dates."""
    d = calendar_date_from_text(F.col("eventdate"))
    return raw.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("item_id").alias("items"),
        F.count_if(F.col("event_type") == "view").alias("views"),
        F.min(d).alias("first_date"), F.max(d).alias("last_date"))


def session_lengths(df: DataFrame) -> DataFrame:
    return df.groupBy("session_id").agg(F.count(F.lit(1)).alias("length"))


def session_length_histogram(df: DataFrame) -> DataFrame:
    """Sessions per length with the share at and up to each length."""
    hist = session_lengths(df).groupBy("length").agg(F.count(F.lit(1)).alias("sessions"))
    # One row per distinct length: small, so an unpartitioned running sum is cheap.
    w = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("sessions").over(Window.partitionBy())
    return hist.select(F.col("length").cast("bigint"), F.col("sessions").cast("bigint"),
                       (F.col("sessions") / total).alias("share"),
                       (F.sum("sessions").over(w) / total).alias("cum_share"))


def session_length_quantiles(df: DataFrame, probs=QUANTILE_PROBS) -> DataFrame:
    """Exact, linearly interpolated quantiles of per-session lengths."""
    q = exact_quantiles(session_lengths(df), "length", probs).get(None)
    spark = df.sparkSession
    rows = [(float(p), float(v)) for p, v in zip(probs, q)] if q else [(float(p), None) for p in probs]
    return spark.createDataFrame(rows, "p double, length double")


def approx_session_length_quantiles(df: DataFrame, probs=QUANTILE_PROBS, accuracy: int = 10000) -> DataFrame:
    """Session length quantiles from a mergeable sketch; each value is an actual
    length whose rank is within n/accuracy of p*n."""
    q = session_lengths(df).agg(F.percentile_approx("length", list(probs), accuracy).alias("q"))
    arr = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("length"))
    return q.select(F.explode(arr).alias("r")).select(F.col("r.p").alias("p"),
                                                      F.col("r.length").cast("bigint").alias("length"))


def item_counts(df: DataFrame) -> DataFrame:
    """Rows per item, null items ignored."""
    return df.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))


def top_items(counts: DataFrame, n: int = 100) -> DataFrame:
    """The n largest counts, ties by item ascending, ranked 1..n (a global top-k, k rows per task)."""
    top = counts.orderBy(F.col("n").desc(), F.col("item_id").asc()).limit(n)
    w = Window.orderBy(F.col("n").desc(), F.col("item_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "item_id", "n")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: type, nulls, null percent, distinct non-null values and, for
    numeric columns, pandas-style bias-corrected sample skewness (n >= 3)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)}
    for c in df.columns:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"), F.count_distinct(c).alias(f"{c}__distinct")]
        if c in numeric:
            v = F.col(c).cast("double")
            aggs += [F.count(v).alias(f"{c}__n"), F.skewness(v).alias(f"{c}__g1"),
                     F.stddev_pop(v).alias(f"{c}__sd")]
    wide = df.agg(*aggs)
    rows = []
    for c, t in df.dtypes:
        if c in numeric:
            n = F.col(f"{c}__n").cast("double")
            skew = (F.when(n < 3, None).when(F.col(f"{c}__sd") == 0, 0.0)
                    .otherwise(F.col(f"{c}__g1") * F.sqrt(n * (n - 1)) / (n - 2)))
        else:
            skew = F.lit(None).cast("double")
        rows.append(F.struct(F.lit(c).alias("column"), F.lit(t).alias("type"),
                             F.col(f"{c}__nulls").cast("bigint").alias("null_count"),
                             F.when(F.col("_rows") > 0, 100.0 * F.col(f"{c}__nulls") / F.col("_rows"))
                             .otherwise(0.0).alias("null_pct"),
                             F.col(f"{c}__distinct").cast("bigint").alias("distinct"),
                             skew.cast("double").alias("skewness")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def numeric_distribution(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram from min to max (the max in the last bin), quartiles and box-plot outliers."""
    spark = df.sparkSession
    v = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    q = exact_quantiles(v, "v", [0.25, 0.5, 0.75]).get(None)
    if q is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, rows bigint, q1 double, "
                                         "median double, q3 double, outliers bigint")
    q1, med, q3 = q
    iqr = q3 - q1
    stats = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi"),
                  F.count_if((F.col("v") < q1 - 1.5 * iqr) | (F.col("v") > q3 + 1.5 * iqr)).alias("outliers"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.least(F.lit(bins), F.when(width > 0, F.floor((F.col("v") - F.col("lo")) / width) + 1).otherwise(1))
    counts = v.crossJoin(F.broadcast(stats)).groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = all_bins.join(counts, "bin", "left").crossJoin(F.broadcast(stats))
    return out.select(
        "bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.lit(q1).alias("q1"), F.lit(med).alias("median"), F.lit(q3).alias("q3"),
        F.col("outliers").cast("bigint").alias("outliers"))


def anonymity_cohorts(df: DataFrame) -> DataFrame:
    """Anonymous (null user) against known rows: rows, share and per-session length over the cohort's rows."""
    cohort = F.when(F.col("user_id").isNull(), "anonymous").otherwise("known")
    per = df.groupBy(cohort.alias("cohort"), "session_id").agg(F.count(F.lit(1)).alias("L"))
    agg = per.groupBy("cohort").agg(F.sum("L").alias("rows"), F.avg("L").alias("mean_length"),
                                     F.min("L").alias("min_length"), F.max("L").alias("max_length"))
    total = F.sum("rows").over(Window.partitionBy())
    return agg.select("cohort", F.col("rows").cast("bigint"), (F.col("rows") / total).alias("share"),
                      "mean_length", F.col("min_length").cast("bigint"), F.col("max_length").cast("bigint"))


def sparsity(df: DataFrame) -> DataFrame:
    """1 - rows / (sessions * items), repeats counted as rows."""
    a = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("session_id").alias("sessions"),
               F.count_distinct("item_id").alias("items"))
    denom = F.col("sessions").cast("double") * F.col("items").cast("double")
    return a.select("rows", "sessions", "items",
                    F.when(denom > 0, 1.0 - F.col("rows") / denom).alias("sparsity"))


def daily_activity(df: DataFrame) -> DataFrame:
    """Events per UTC calendar day."""
    return df.groupBy(F.to_date("event_ts").alias("day")).agg(F.count(F.lit(1)).alias("events"))


def popularity_by_day(df: DataFrame) -> DataFrame:
    """Views of every item on every UTC day, and their share of the day's views."""
    views = df.groupBy(F.to_date("event_ts").alias("day"), "item_id").agg(F.count(F.lit(1)).alias("views"))
    # Summed from the counts and joined, as a day may have too many items to order in one task.
    days = views.groupBy("day").agg(F.sum("views").alias("_all"))
    return views.join(days, "day").select("day", "item_id", "views", (F.col("views") / F.col("_all")).alias("share"))


def pareto_concentration(counts: DataFrame) -> DataFrame:
    """Share of views at the top fifth of items (index floor(0.2 n)) and the
    percent of items whose cumulative share stays within 80%."""
    ranked = with_global_rank(counts.select("item_id", F.col("n").cast("bigint").alias("n")),
                              [F.col("n").desc(), F.col("item_id").asc()], "i", running_sum_of="n")
    totals = counts.agg(F.count(F.lit(1)).alias("items"), F.sum("n").alias("total"))
    j = ranked.crossJoin(F.broadcast(totals))
    share = F.col("running") / F.col("total")
    out = j.agg(F.first("items").alias("items"),
                F.max(F.when(F.col("i") == F.floor(F.col("items") * 0.2), share)).alias("top20_share"),
                F.count_if(share <= 0.8).alias("_n80"))
    return out.select(F.col("items").cast("bigint").alias("items"), "top20_share",
                      F.when(F.col("items") > 0, 100.0 * F.col("_n80") / F.col("items")).alias("items_pct_80"))


def _triples(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("session_id").orderBy("pos")
    return df.select("session_id", "pos", "item_id", "timeframe",
                     F.lag("item_id").over(w).alias("_prev"), F.lead("item_id").over(w).alias("_next"),
                     F.lag("timeframe").over(w).alias("_tprev"), F.lead("timeframe").over(w).alias("_tnext"))


def repeat_run_sessions(df: DataFrame) -> DataFrame:
    """Sessions with one item viewed at least three times in a row, and their share."""
    t = _triples(df)
    run = (F.col("_prev") == F.col("item_id")) & (F.col("_next") == F.col("item_id"))
    per = t.groupBy("session_id").agg(F.max(F.coalesce(run, F.lit(False)).cast("int")).alias("r"))
    return per.agg(F.count(F.lit(1)).alias("sessions"), F.sum("r").cast("bigint").alias("run_sessions")).select(
        "sessions", "run_sessions",
        F.when(F.col("sessions") > 0, F.col("run_sessions") / F.col("sessions")).alias("share"))


def classify_repeats(df: DataFrame, threshold_s: float = 60.0) -> DataFrame:
    """Every same-item triple (p-1, p, p+1): a reload when both timeframe gaps
    are under the threshold, else a deliberate revisit."""
    t = _triples(df)
    run = (F.col("_prev") == F.col("item_id")) & (F.col("_next") == F.col("item_id"))
    limit_ms = threshold_s * 1000.0
    gb = (F.col("timeframe") - F.col("_tprev")).cast("bigint")
    ga = (F.col("_tnext") - F.col("timeframe")).cast("bigint")
    return t.where(run).select("session_id", F.col("pos").cast("int"), "item_id", gb.alias("gap_before_ms"),
                               ga.alias("gap_after_ms"),
                               F.when((gb < limit_ms) & (ga < limit_ms), "reload").otherwise("revisit").alias("kind"))


def orphan_items(df: DataFrame, products: DataFrame) -> DataFrame:
    """Viewed items missing from the catalog, with their view counts."""
    counts = item_counts(df).withColumnRenamed("n", "views")
    return counts.join(products.select("item_id"), "item_id", "left_anti")


def cold_start_ratio(df: DataFrame, days: int = 14) -> DataFrame:
    """Of the items active in the last ``days`` days, the share never seen before."""
    per = df.groupBy("item_id").agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
    start = df.agg((F.max("event_ts") - F.make_dt_interval(F.lit(days))).alias("_w"))
    j = per.crossJoin(F.broadcast(start))
    a = j.agg(F.count_if(F.col("last") >= F.col("_w")).alias("recent_items"),
              F.count_if(F.col("first") >= F.col("_w")).alias("new_items"))
    return a.select("recent_items", "new_items",
                    F.when(F.col("recent_items") > 0, F.col("new_items") / F.col("recent_items"))
                    .otherwise(0.0).alias("ratio"))


def conversion_rates(views: DataFrame, clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """Plain ratios in percent: buyers over viewers, purchases over views and over clicks."""
    v = views.agg(F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("viewers"))
    c = clicks.agg(F.count(F.lit(1)).alias("clicks"))
    p = purchases.agg(F.count(F.lit(1)).alias("purchases"), F.count_distinct("user_id").alias("buyers"))
    j = v.crossJoin(c).crossJoin(p)

    def pct(num: str, den: str):
        return F.when(F.col(den) > 0, 100.0 * F.col(num) / F.col(den))

    return j.select("views", "clicks", "purchases", pct("buyers", "viewers").alias("buyer_pct"),
                    pct("purchases", "views").alias("purchase_per_view_pct"),
                    pct("purchases", "clicks").alias("purchase_per_click_pct"))
