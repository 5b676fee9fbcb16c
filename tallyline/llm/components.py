"""Connected components of a graph given as a table of links, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b), the smallest node reachable from each linked node: (node, root).

    Alternates two steps until nothing changes: every node's larger neighbours, then its smaller
    ones, are linked to the smallest node it knows. Chains shorten by a factor each time, and a node
    with very many neighbours is an ordinary join key whose rows can be split between tasks. Links
    from a node to itself and repeated links change nothing.
    """
    edges = checkpointed(_pointing_down(links.select("a", "b")))
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        edges = _pointing_down(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            lowest.select("a", F.col("root").alias("b"))
        ))
        lowest = edges.groupBy("a").agg(F.min("b").alias("root"))
        edges = checkpointed(_pointing_down(
            edges.join(lowest, "a").select("b", "root").union(lowest.select("a", "root")).toDF("a", "b")
        ))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())


def _pointing_down(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
