"""Random small inputs with odd rows: Spark's pairing equals the brute-force pairing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyline.operators import matching as M

from test_matching import brute_pairs

AMOUNTS = st.sampled_from([Decimal("1.00"), Decimal("2.00"), Decimal("0.00"), None])
TYPES = st.sampled_from(["DEBIT", "CREDIT", "debit", None])
DAYS = st.sampled_from([dt.date(2024, 11, 1), dt.date(2024, 11, 2), None])
BATCHES = st.sampled_from(["a.csv", "b.csv"])

ledger_rows = st.lists(st.tuples(AMOUNTS, TYPES, DAYS, BATCHES, st.integers(0, 86399)), max_size=40)
bank_rows = st.lists(st.tuples(AMOUNTS, st.sampled_from(["DEBIT", "CREDIT"]), DAYS, BATCHES,
                               st.sampled_from(["ARKA", "BELVA"])), max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ledger=ledger_rows, bank=bank_rows)
def test_pairs_equal_brute_force(spark, ledger, bank):
    # Made-up rows; ids are numbered so that text order differs from numeric order.
    led = spark.createDataFrame(
        [(f"T{i}", a, t, None if d is None else dt.datetime.combine(d, dt.time()) + dt.timedelta(seconds=s), b)
         for i, (a, t, d, b, s) in enumerate(ledger)],
        "trx_id string, amount decimal(12,2), type string, transaction_time timestamp_ntz, batch string")
    sts = spark.createDataFrame(
        [(f"B{i}", a, t, k, d, b) for i, (a, t, d, b, k) in enumerate(bank)],
        "statement_id string, amount decimal(12,2), type string, bank string, date date, batch string")
    want = brute_pairs(led.collect(), sts.collect())
    assert {(r.trx_id, r.statement_id) for r in M.match_one_to_one(led, sts).collect()} == want
    split = M.match_one_to_one(led, sts, hot_rows=2)
    assert {(r.trx_id, r.statement_id) for r in split.collect()} == want
