"""Seeded samples and generated ledgers: exact sizes, determinism and the stated laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyline.operators import generate as G
from tallyline.operators import sampling as S
from tallyline.operators.ingest import normalize_statement_amounts

END = dt.datetime(2026, 10, 31)
BANKS = ["ARKA", "BELVA", "CORAL"]


def test_sample_exact_size_and_determinism(spark):
    rows = spark.range(0, 5000).select(F.concat(F.lit("T"), F.col("id").cast("string")).alias("trx_id"))
    a = {r.trx_id for r in S.sample_exact(rows, 700, 7, "trx_id").collect()}
    b = {r.trx_id for r in S.sample_exact(rows.repartition(11), 700, 7, "trx_id").collect()}
    c = {r.trx_id for r in S.sample_exact(rows, 700, 8, "trx_id").collect()}
    assert len(a) == 700 and a == b and a != c
    assert S.sample_exact(rows, 10_000, 7, "trx_id").count() == 5000


def test_sample_is_roughly_uniform(spark):
    rows = spark.range(0, 20000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 4).alias("g"))
    picked = S.sample_exact(rows, 4000, 3, "k").groupBy("g").count().collect()
    assert all(800 < r["count"] < 1200 for r in picked)


def test_sample_per_group(spark):
    rows = spark.createDataFrame([(g, f"{g}-{i}") for g in ("A", "B") for i in range(30 if g == "A" else 4)],
                                 "bank string, statement_id string")
    got = S.sample_per_group(rows, "bank", 25, 5, "statement_id").groupBy("bank").count()
    assert {r.bank: r["count"] for r in got.collect()} == {"A": 25, "B": 4}


def test_generated_ledger_laws(spark):
    span = dt.timedelta(hours=2)
    led = G.generate_ledger(spark, END, BANKS, seed=1, span=span).cache()
    n_ticks = G.tick_count(span, dt.timedelta(seconds=1))
    assert n_ticks == 7201
    assert led.count() == led.select("transaction_time").distinct().count() == led.select("trx_id").distinct().count()
    assert 7100 < led.count() <= n_ticks
    assert led.where(F.col("amount") <= 0).count() == 0
    assert led.where((F.col("amount") % 1000) != 0).count() == 0
    bounds = led.agg(F.min("transaction_time"), F.max("transaction_time")).first()
    assert bounds[0] >= END - span and bounds[1] <= END
    same = G.generate_ledger(spark, END, BANKS, seed=1, span=span, partitions=5)
    assert led.exceptAll(same).count() == 0
    other = G.generate_ledger(spark, END, BANKS, seed=2, span=span)
    assert led.join(other, ["trx_id"]).count() == 0
    assert {r.bank for r in led.select("bank").distinct().collect()} == set(BANKS)
    assert full_week_ticks() == 604_801


def full_week_ticks() -> int:
    return G.tick_count(dt.timedelta(days=7), dt.timedelta(seconds=1))


def test_bank_view_laws(spark):
    led = G.generate_ledger(spark, END, BANKS, seed=4, span=dt.timedelta(minutes=30))
    st = G.to_bank_statements(led, seed=4).cache()
    assert st.select("statement_id").distinct().count() == st.count() == led.count()
    assert st.where(~F.col("statement_id").startswith(F.concat(F.lower("bank"), F.lit("-")))).count() == 0
    a = led.select(F.to_date("transaction_time").alias("d"), "amount", "type", "bank")
    b = st.select(F.col("date").alias("d"), F.abs("amount").alias("amount"),
                  F.when(F.col("amount") < 0, "DEBIT").otherwise("CREDIT").alias("type"), "bank")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    lines = st.select(F.lit("x_1.csv").alias("file_name"), F.lit(1).alias("line_no"), "statement_id", "bank", "amount")
    back = normalize_statement_amounts(lines)
    assert back.count() == st.count()


def test_sample_feeds(spark):
    led = G.generate_ledger(spark, END, BANKS, seed=9, span=dt.timedelta(hours=1))
    rows = G.sample_feeds(led, seed=9, stamp="1793404800", n=500).cache()
    system = rows.where(F.col("file_name") == "1793404800.csv")
    bank = rows.where(F.col("file_name") != "1793404800.csv")
    assert system.count() == 500 and bank.count() == 500
    assert rows.select("id").distinct().count() == 1000
    assert bank.where(~F.col("file_name").rlike("^[a-z]+_1793404800[.]csv$")).count() == 0
