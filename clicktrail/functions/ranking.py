"""Distributed global ranks and order statistics.

A window without PARTITION BY runs in a single task. Instead the rows are
range-partitioned on the order key, sorted inside each partition and numbered
locally; the per-partition row counts (one small row per partition) give the
offset of every partition. The numbered rows are checkpointed first so that the
counts and the numbering see the very same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.session import checkpoint_dir, stored

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_global_rank(df: DataFrame, order: Sequence[Column | str], rank_col: str = "rank",
                     running_sum_of: str | None = None, running_col: str = "running",
                     num_partitions: int | None = None) -> DataFrame:
    """Add the 0-based rank of every row in the order given by ``order``.

    ``order`` must be a total order (unique keys), so the result does not depend
    on partitioning. With ``running_sum_of`` the inclusive running sum of that
    column in the same order is added too.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = _partitions(df, num_partitions)
    numbered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.shiftleft(F.col("_part").cast("bigint"), _LOCAL_BITS)))
    if running_sum_of is not None:
        # Running sum inside each range partition; the partition already holds the
        # whole key range, so partitioning the window by it moves no data across ranges.
        from pyspark.sql import Window
        w = (Window.partitionBy("_part").orderBy("_local")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        numbered = numbered.withColumn("_local_sum", F.sum(running_sum_of).over(w))
    numbered = numbered.checkpoint(eager=True)

    aggs = [F.count(F.lit(1)).alias("n")]
    if running_sum_of is not None:
        aggs.append(F.sum(running_sum_of).alias("s"))
    # One row per partition: bounded by the partition count, not by the data.
    stats = sorted(numbered.groupBy("_part").agg(*aggs).collect(), key=lambda r: r["_part"])
    sum_type = "bigint"
    if running_sum_of is not None and dict(numbered.dtypes)[running_sum_of] in ("double", "float"):
        sum_type = "double"
    zero = 0.0 if sum_type == "double" else 0
    rows, acc_n, acc_s = [], 0, zero
    for r in stats:
        rows.append((int(r["_part"]), acc_n, acc_s))
        acc_n += int(r["n"])
        if running_sum_of is not None:
            acc_s += (float(r["s"]) if sum_type == "double" else int(r["s"])) if r["s"] is not None else zero
    offsets = spark.createDataFrame(rows or [(0, 0, zero)],
                                    f"_part int, _off_n bigint, _off_s {sum_type}")
    out = numbered.join(F.broadcast(offsets), "_part", "left")
    out = out.withColumn(rank_col, F.col("_off_n") + F.col("_local"))
    if running_sum_of is not None:
        out = out.withColumn(running_col, F.col("_off_s") + F.col("_local_sum"))
    return out.drop("_part", "_local", "_off_n", "_off_s", "_local_sum")


def with_group_rank(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], rank_col: str = "rank",
                    size_col: str = "group_size", start_col: str | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """Add the 0-based rank of every row within its group and the size of the group.

    The rank is the row's global rank less that of the group's first row, so a
    group may hold any share of the rows without being sorted in one task. Null
    is a group of its own. ``order`` must be total within a group. With
    ``start_col`` the global rank of the group's first row is added too; with
    the rank it numbers all rows.
    """
    start = start_col or "_start"
    ranked = with_global_rank(df, [*group, *order], "_at", num_partitions=num_partitions)
    # Written as a table, the groups have a known size and are broadcast only if small.
    groups = stored(ranked.groupBy(*[F.col(g).alias(f"_group{i}") for i, g in enumerate(group)])
                    .agg(F.min("_at").alias(start), F.count(F.lit(1)).alias(size_col)), "group-starts")
    same = [F.col(g).eqNullSafe(F.col(f"_group{i}")) for i, g in enumerate(group)]
    placed = ranked.join(groups, reduce(and_, same)).withColumn(rank_col, F.col("_at") - F.col(start))
    return placed.drop("_at", *[f"_group{i}" for i in range(len(group))], *([] if start_col else ["_start"]))


def rows_at_ranks(df: DataFrame, order: Sequence[str], ranks: Sequence[int],
                  num_partitions: int | None = None) -> dict[int, dict]:
    """The rows at the given 0-based ranks of ``order`` (columns in a total order), as dicts.

    Counts per value of the first column tell which value a rank falls on, so
    only the rows with these values are sorted by the other columns. Only the
    requested rows reach the driver.
    """
    wanted = sorted({int(r) for r in ranks if r is not None and r >= 0})
    if not wanted:
        return {}
    first, rest = order[0], order[1:]
    counted = with_global_rank(df.groupBy(first).agg(F.count(F.lit(1)).alias("_n")), [first], "_rank",
                               running_sum_of="_n", running_col="_end", num_partitions=num_partitions)
    start = F.col("_end") - F.col("_n")
    hit = F.filter(F.array(*[F.lit(r).cast("bigint") for r in wanted]), lambda r: (r >= start) & (r < F.col("_end")))
    found = {}
    for value in counted.select(first, start.alias("_start"), hit.alias("_hit")).where(F.size("_hit") > 0).collect():
        inside = df.where(F.col(first).eqNullSafe(F.lit(value[first])))
        offsets = {r - value["_start"]: r for r in value["_hit"]}
        ranked = with_global_rank(inside, rest or [first], "_rank", num_partitions=num_partitions)
        for row in ranked.where(F.col("_rank").isin(list(offsets))).collect():
            found[offsets[row["_rank"]]] = {k: v for k, v in row.asDict().items() if k != "_rank"}
    return found
