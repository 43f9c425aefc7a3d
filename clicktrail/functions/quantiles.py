"""Exact quantiles with linear interpolation, computed without gathering values.

The value at 0-based rank h = p(n-1) is interpolated between the order
statistics floor(h) and floor(h)+1, as NumPy's default method does. Only those
order statistics are fetched, through a distributed sort of the value counts, so
neither many distinct values nor one frequent value ends up in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.ranking import with_global_rank


def lerp(lo: float, hi: float, t: float) -> float:
    """Interpolate like NumPy: exact at both ends, stable for t near 1."""
    if t >= 0.5:
        return hi - (hi - lo) * (1.0 - t)
    return lo + (hi - lo) * t


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                    group_col: str | None = None, count_col: str | None = None) -> dict:
    """Quantiles of ``value_col`` (nulls and NaN ignored), per group when ``group_col`` is set.

    With ``count_col`` every row stands for that many equal values.

    Returns {group: [q for p in probs]} (group None without ``group_col``);
    a group without values is absent.
    """
    g = F.col(group_col) if group_col else F.lit(None).cast("string")
    times = F.col(count_col) if count_col else F.lit(1)
    vals = df.select(g.alias("_g"), F.col(value_col).cast("double").alias("_v"), times.cast("bigint").alias("_times")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v") & (F.col("_times") > 0))
    counts = {r["_g"]: int(r["n"]) for r in vals.groupBy("_g").agg(F.sum("_times").alias("n")).collect()}
    if not counts:
        return {}
    groups = sorted(counts, key=lambda x: (x is None, x))
    starts, acc = {}, 0
    # The sort below orders groups ascending with nulls first.
    for key in sorted(counts, key=lambda x: (x is not None, x)):
        starts[key] = acc
        acc += counts[key]
    wanted: dict[int, None] = {}
    plan = {}
    for key in groups:
        n = counts[key]
        plan[key] = []
        for p in probs:
            h = p * (n - 1)
            lo = int(math.floor(h))
            hi = min(lo + 1, n - 1)
            plan[key].append((starts[key] + lo, starts[key] + hi, h - lo))
            wanted[starts[key] + lo] = None
            wanted[starts[key] + hi] = None
    # Equal values are counted first, so one frequent value is one row and not one large task.
    ranked = with_global_rank(vals.groupBy("_g", "_v").agg(F.sum("_times").alias("_n")),
                              [F.col("_g").asc_nulls_first(), F.col("_v")], "_rank", running_sum_of="_n", running_col="_end")
    start = F.col("_end") - F.col("_n")
    here = F.filter(F.array(*[F.lit(w) for w in wanted]), lambda w: (w >= start) & (w < F.col("_end")))
    rows = ranked.select("_v", here.alias("_ranks")).where(F.size("_ranks") > 0).collect()
    found = {int(rank): r["_v"] for r in rows for rank in r["_ranks"]}
    return {key: [lerp(found[a], found[b], t) for a, b, t in plan[key]] for key in groups}
