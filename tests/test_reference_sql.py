"""Every job with reference SQL beside it returns what DuckDB computes from that SQL at sf0.01.

A job ``name`` in a ``tallyline.plans.*_jobs`` module is paired with the
constant ``NAME_SQL`` of the same module.
"""

from __future__ import annotations

import decimal
import importlib
import inspect
import math

import duckdb
import pytest

from tallyline.sources.tables import TABLES

MODULES = ["ingest_jobs", "match_jobs", "profile_jobs", "run_jobs", "stream_jobs"]


def _pairs():
    found = []
    for m in MODULES:
        module = importlib.import_module(f"tallyline.plans.{m}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if fn.__module__ == module.__name__ and not name.startswith("_") and isinstance(sql, str):
                found.append(pytest.param(fn, sql, id=name))
    return found


PAIRS = _pairs()


def test_enough_pairs():
    assert len(PAIRS) >= 58


@pytest.fixture(scope="module")
def folder(tables_root):
    return str(tables_root / "sf0.01")


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_sql(spark, folder, duck, job, sql):
    df = job(spark, folder)
    want = duck.sql(sql)
    assert df.columns == list(want.columns)
    assert _rows(df.collect()) == _rows(want.fetchall())


def test_distinct_estimates_within_tolerance(spark, folder, duck):
    from tallyline.plans import profile_jobs

    exact = dict(duck.sql(profile_jobs.EXACT_DISTINCT_IDS_BY_BANK_SQL).fetchall())
    got = {r.bank: r.distinct_ids for r in profile_jobs.approx_distinct_ids_by_bank(spark, folder).collect()}
    assert set(got) == set(exact)
    for bank, n in exact.items():
        if n < 1000:
            assert got[bank] == n
        else:
            assert abs(got[bank] - n) <= 0.05 * n


def test_quantiles_ranks_on_the_tables(spark, folder, duck):
    from tallyline.plans import profile_jobs

    got = profile_jobs.amount_quantiles_by_bank(spark, folder).collect()
    assert got
    for r in got:
        values = [v for (v,) in duck.sql(
            f"SELECT amount FROM statement_store WHERE bank = '{r.bank}' AND type = '{r.type}' "
            "AND amount IS NOT NULL ORDER BY amount").fetchall()]
        assert r.n == len(values)
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p / len(values) - q) for p in positions) <= 0.01 + 1 / len(values)


def test_samples_on_the_tables(spark, folder, duck):
    from tallyline.plans import profile_jobs

    sample = profile_jobs.sample_exact(spark, folder)
    rows = sample.collect()
    stored = duck.sql("SELECT count(*) FROM ledger_store").fetchall()[0][0]
    assert len(rows) == min(10_000, stored) == len({r.trx_id for r in rows})
    assert sorted(profile_jobs.sample_exact(spark, folder).collect()) == sorted(rows)
    audit = profile_jobs.audit_sample_per_bank(spark, folder).collect()
    from tallyline.plans.common import PAIRS_SQL

    population = dict(duck.sql(
        "SELECT bank, count(*) FROM statement_store WHERE statement_id NOT IN (SELECT statement_id FROM ("
        + PAIRS_SQL + ")) GROUP BY bank").fetchall())
    per_bank: dict[str, int] = {}
    for r in audit:
        per_bank[r.bank] = per_bank.get(r.bank, 0) + 1
    assert per_bank == {b: min(25, n) for b, n in population.items()}
    assert len({r.statement_id for r in audit}) == len(audit)


def test_generator_jobs_on_the_tables(spark, folder, duck):
    import datetime as dt

    from pyspark.sql import functions as F

    from tallyline.plans import profile_jobs

    active = {b for (b,) in duck.sql("SELECT bank_code FROM bank_directory WHERE active").fetchall()}
    led = profile_jobs.generate_ledger(spark, folder)
    stats = led.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("transaction_time").alias("times"),
                    F.countDistinct("trx_id").alias("ids"), F.min("transaction_time").alias("lo"),
                    F.max("transaction_time").alias("hi"),
                    F.sum(F.when((F.col("amount") % 1000 != 0) | (F.col("amount") <= 0), 1).otherwise(0)).alias("bad"),
                    F.collect_set("bank").alias("banks")).first()
    assert stats.n == stats.times == stats.ids
    assert 604_801 * 0.99 < stats.n <= 604_801 and stats.bad == 0
    assert stats.lo >= dt.datetime(2026, 10, 24) and stats.hi <= dt.datetime(2026, 10, 31)
    assert set(stats.banks) == active
    st = profile_jobs.to_bank_statements(spark, folder)
    a = led.select(F.to_date("transaction_time").alias("d"), "amount", "type", "bank")
    b = st.select(F.col("date").alias("d"), F.abs("amount").alias("amount"),
                  F.when(F.col("amount") < 0, "DEBIT").otherwise("CREDIT").alias("type"), "bank")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    feeds = profile_jobs.generate_sample_feeds(spark, folder)
    per_side = {r.system: r.n for r in feeds.groupBy((~F.col("file_name").contains("_")).alias("system")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert per_side == {True: 10_000, False: 10_000}
    assert feeds.select("id").distinct().count() == 20_000
