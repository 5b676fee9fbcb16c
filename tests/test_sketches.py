"""Distinct counts, quantiles and heavy hitters against exact answers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tallyline.operators import sketches as K


def test_distinct_exact_for_small_groups_and_close_for_large(spark):
    big = spark.range(0, 60000).select(F.lit("BIG").alias("bank"), (F.col("id") % 50000).cast("string").alias("i"))
    small = spark.createDataFrame([("S", "a"), ("S", "a"), ("S", "b"), ("S", None)], "bank string, i string")
    got = {r.bank: r.distinct_ids for r in K.distinct_per_group(big.unionByName(small), "bank", "i").collect()}
    assert got["S"] == 2
    assert abs(got["BIG"] - 50000) <= 0.05 * 50000


def test_quantiles_within_rank_tolerance(spark):
    rows = spark.range(1, 1001).select(F.lit("A").alias("bank"), F.lit("CREDIT").alias("type"),
                                       F.col("id").cast("decimal(12,2)").alias("amount"))
    nulls = spark.createDataFrame([("A", "CREDIT", None)], "bank string, type string, amount decimal(12,2)")
    r = K.amount_quantiles(rows.unionByName(nulls), ["bank", "type"]).first()
    assert r.n == 1000
    for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
        assert abs(float(v) / 1000 - q) <= 0.01
    assert isinstance(r.q50, Decimal)


def test_heavy_hitters_exact_counts(spark):
    hot = spark.range(0, 300).select(F.lit("CREDIT").alias("type"), F.lit(Decimal("100000.00")).alias("amount"))
    nulls = spark.range(0, 40).select(F.lit(None).cast("string").alias("type"),
                                      F.lit(None).cast("decimal(12,2)").alias("amount"))
    rare = spark.range(0, 4000).select(F.lit("DEBIT").alias("type"), F.col("id").cast("decimal(12,2)").alias("amount"))
    rows = hot.unionByName(nulls).unionByName(rare)
    got = {(r.type, r.amount): r.rows for r in K.heavy_hitters(rows, ["type", "amount"], share=0.005).collect()}
    assert got == {("CREDIT", Decimal("100000.00")): 300, (None, None): 40}
