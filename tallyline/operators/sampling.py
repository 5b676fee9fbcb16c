"""Seeded exact samples: exactly n rows, chosen by a hash of (seed, id), independent of partitioning.

Ranking rows by a seeded 64-bit hash of their id and keeping the n lowest
gives a uniform sample without replacement whenever the hash behaves like
a random permutation. The same seed and ids give the same rows on any
cluster layout, and a different seed (or salt) gives an independent draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hash values are grouped in buckets by their top bits to find the cut-off.
BUCKET_SHIFT = 44


def draw(seed: int, ident: Column, salt: str = "") -> Column:
    """The seeded 64-bit draw of a row."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), ident)


def sample_exact(rows: DataFrame, n: int, seed: int, id_col: str, salt: str = "") -> DataFrame:
    """Exactly min(n, count) rows: those with the n smallest draws (ties broken by id).

    The cut-off is found from per-bucket counts (at most 2^20 small rows),
    so no task ever sorts more than one bucket: the rows below the cut-off
    bucket pass a filter, and only the cut-off bucket is ordered.
    """
    h = draw(seed, F.col(id_col), salt)
    tagged = rows.withColumn("_h", h).withColumn("_bucket", F.shiftright("_h", BUCKET_SHIFT))
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    cut = (
        counts.withColumn("_cum", F.sum("_n").over(upto))
        .where(F.col("_cum") >= n)
        .orderBy("_bucket")
        .limit(1)
        .collect()
    )
    if not cut:
        return rows
    bucket, cum, size = cut[0]["_bucket"], cut[0]["_cum"], cut[0]["_n"]
    take = n - (cum - size)
    below = tagged.where(F.col("_bucket") < bucket)
    edge = tagged.where(F.col("_bucket") == bucket).orderBy("_h", id_col).limit(int(take))
    return below.unionByName(edge).drop("_h", "_bucket")


def sample_per_group(rows: DataFrame, group: str, n: int, seed: int, id_col: str, salt: str = "") -> DataFrame:
    """Exactly min(n, group size) rows per group, by the smallest seeded draws.

    ``row_number() <= n`` is planned with a partial per-task limit before the
    shuffle, so a huge group only ships n rows per task.
    """
    order = Window.partitionBy(group).orderBy(draw(seed, F.col(id_col), salt), F.col(id_col))
    return rows.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= n).drop("_r")
