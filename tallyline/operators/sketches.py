"""Approximate profiles of the stores: distinct ids, amount quantiles and heavy-hitter keys.

All three run as one or two aggregations with bounded state per group, so
their cost grows with the input but their shuffles stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.ranking import null_safe_join

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Groups whose estimate is below this are counted exactly instead.
EXACT_BELOW = 2_000


def distinct_per_group(pool: DataFrame, group: str, value: str) -> DataFrame:
    """Distinct ``value`` count per ``group``: a sketch, replaced by an exact count for small groups.

    Only rows of groups estimated below ``EXACT_BELOW`` are de-duplicated
    exactly, so the exact pass moves at most a few thousand rows per group.
    """
    rows = pool.where(F.col(value).isNotNull())
    est = rows.groupBy(group).agg(F.approx_count_distinct(value, rsd=DISTINCT_RSD).alias("_est"))
    small = est.where(F.col("_est") < EXACT_BELOW).select(group)
    exact = (
        null_safe_join(rows.select(group, value), small, [group], "left_semi")
        .distinct()
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    return est.join(exact, group, "left").select(
        group, F.coalesce("_exact", "_est").cast("bigint").alias("distinct_ids")
    )


def amount_quantiles(rows: DataFrame, by: list[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ``amount`` per group, and the exact count.

    ``percentile_approx`` returns values that occur in the data; with
    ``accuracy`` 10,000 the rank error is at most 1/10,000 of the group.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = rows.where(F.col("amount").isNotNull()).groupBy(*by).agg(
        F.count("amount").alias("n"), q.alias("_q"))
    money = rows.schema["amount"].dataType
    return out.select(*by, F.col("n").cast("bigint").alias("n"),
                      *[F.col("_q")[i].cast(money).alias(name) for i, name in enumerate(["q50", "q90", "q99"])])


def heavy_hitters(rows: DataFrame, cols: list[str], share: float = 0.01) -> DataFrame:
    """Values of ``cols`` (NULL included) holding at least ``share`` of all rows, with exact counts.

    One aggregation over all rows; it combines map-side, so a frequent value
    costs one shuffled row per task.
    """
    counts = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") >= F.lit(share * rows.count())).select(*cols, F.col("rows").cast("bigint"))
