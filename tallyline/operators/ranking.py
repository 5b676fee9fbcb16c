"""Exact row numbers within groups that stay balanced when one group is huge.

``row_number() over (partition by key order by ...)`` sorts each group in a
single task, so a key holding a third of all rows would put a third of the
data in one task. Here the groups are split in two:

* cold groups (the vast majority) use the ordinary window, one shuffle;
* hot groups, found with a map-side-combined count, are range-partitioned on
  (key, order), so one group spreads over many tasks. Each task numbers its
  run of the group locally, and a small table of per-task counts (at most
  one row per task and hot group) gives every run its offset.

Hot groups are kept as a table and never collected. How it and the per-task
counts are joined is left to adaptive execution, which knows their sizes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.session import checkpointed

# Groups with at least this many rows are split across tasks.
DEFAULT_HOT_ROWS = 2_000_000
# Rows per task when hot groups are spread by range.
ROWS_PER_TASK = 1_000_000


def null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str) -> DataFrame:
    if not cols:
        raise ValueError("join needs at least one column")
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                           *[c for c in right.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols])
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"_r_{c}" for c in cols])


def spread_partitions(spark, rows: int) -> int:
    """Tasks to spread ``rows`` over: about ``ROWS_PER_TASK`` each, at least the shuffle partitions."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


class HotKeys:
    """The hot groups of a DataFrame (one row each) and how many rows they hold."""

    def __init__(self, keys: DataFrame, rows: int):
        self.keys = keys
        self.rows = rows

    def partitions(self, spark) -> int:
        return spread_partitions(spark, self.rows)


def hot_keys(df: DataFrame, keys: list[str], hot_rows: int) -> HotKeys | None:
    """All groups of ``df`` with at least ``hot_rows`` rows, or None when there are none."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    hot = checkpointed(counts.where(F.col("_n") >= hot_rows))
    rows = hot.agg(F.sum("_n")).first()[0]
    return HotKeys(hot.select(*keys), rows) if rows else None


def range_rank(df: DataFrame, keys: list[str], order: list[Column], rank_col: str,
               partitions: int | None = None) -> DataFrame:
    """Row numbers within ``keys`` by ``order`` using range partitioning, for groups of any size.

    ``order`` must be a total order within each group.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + order
    positioned = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    # Positions must not change if a task reruns: materialise them once.
    positioned = checkpointed(positioned)
    runs = positioned.groupBy("_pid", *keys).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    ranked = null_safe_join(positioned, offsets, ["_pid", *keys], "inner")
    return ranked.withColumn(
        rank_col, (F.col("_pos") - F.col("_first") + 1 + F.col("_before")).cast("bigint")
    ).drop("_pid", "_pos", "_first", "_before")


def rank_within(df: DataFrame, keys: list[str], order: list[Column], rank_col: str = "rank",
                hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """``df`` plus ``rank_col`` = 1, 2, ... within each group of ``keys`` in ``order`` (a total order)."""
    if not keys:
        # One group: a single ordered task is fine while it is small, else spread it by range.
        total = df.count()
        if total < hot_rows:
            return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
        return range_rank(df, [], order, rank_col, spread_partitions(df.sparkSession, total))
    window = Window.partitionBy(*keys).orderBy(*order)
    hot = hot_keys(df, keys, hot_rows)
    if hot is None:
        return df.withColumn(rank_col, F.row_number().over(window).cast("bigint"))
    cold = null_safe_join(df, hot.keys, keys, "left_anti")
    warm = null_safe_join(df, hot.keys, keys, "left_semi")
    return cold.withColumn(rank_col, F.row_number().over(window).cast("bigint")).unionByName(
        range_rank(warm, keys, order, rank_col, hot.partitions(df.sparkSession))
    )
