"""Laws of the repaired map, the month-end close and the walkthrough from generated files."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyline.operators import matchmap as MM
from tallyline.operators import reports as R
from tallyline.operators.lookup import without_stored
from tallyline.plans import match_jobs, run_jobs
from tallyline.plans import reconcile as RC
from tallyline.plans.common import PERIOD_END, PERIOD_START
from tallyline.session import output_path
from tallyline.sources.tables import tables


@pytest.fixture(scope="module")
def folder(tables_root):
    return str(tables_root / "sf0.001")


def test_repaired_map_is_complete_and_stays(spark, folder):
    t = tables(spark, folder)
    repaired = MM.repair_match_map(t.match_store, t.ledger_store, t.statement_store).cache()
    assert repaired.count() == repaired.select("statement_id").distinct().count() == repaired.select("trx_id").distinct().count()
    again = MM.repair_match_map(repaired, t.ledger_store, t.statement_store)
    assert {r.change for r in MM.map_changes(repaired, again, with_kept=True).select("change").distinct().collect()} == {"kept"}
    key = ["date", "type", "amount"]
    led = t.ledger_store.withColumn("date", F.to_date("transaction_time")).dropna(subset=key)
    n = lambda rows: Counter(tuple(r) for r in rows.select(*key).collect())
    left, right = n(led), n(t.statement_store.dropna(subset=key))
    assert n(led.join(repaired, "trx_id")) == Counter({k: min(left[k], right[k]) for k in left if right[k]})


def test_written_reports_equal_their_records(spark, folder):
    files = defaultdict(list)
    for r in match_jobs.write_reports_files(spark, folder).orderBy("report", "line_no").collect():
        files[r.report].append(r.record)
    out = output_path(spark, "reports").removeprefix("file:")
    for name, records in files.items():
        assert open(f"{out}/{name}", newline="", encoding="utf-8").read() == "".join(r + "\n" for r in records)


def test_close_counts_every_row_once(spark, folder):
    root, delivery = run_jobs._start(spark, folder)
    close = RC.close_period(delivery, RC.load_state(spark, root), PERIOD_START, PERIOD_END, root)
    totals = close.totals.collect()
    stores = RC.load_state(spark, root)
    in_scope = lambda date: F.col(date).cast("date").between(PERIOD_START, PERIOD_END)
    assert sum(r["items"] for r in totals if r.side == "ledger") == stores.ledger.where(in_scope("transaction_time")).count()
    assert sum(r["items"] for r in totals if r.side == "bank") == stores.statements.where(in_scope("date")).count()
    for status in ("matched", "other_run", "amount"):
        sides = [[(r["items"], r.difference) for r in totals if r.side == side and r.status == status] for side in ("ledger", "bank")]
        assert [tuple(map(sum, zip(*side))) for side in sides][0] == [tuple(map(sum, zip(*side))) for side in sides][1] != ()
    assert all((r.difference is None) == (r.status in ("error", "missing")) for r in totals)
    before = [sorted(df.collect(), key=str) for df in (close.totals, close.match_map, close.exceptions)]
    again = RC.close_period(delivery, stores, PERIOD_START, PERIOD_END, root)
    assert [sorted(df.collect(), key=str) for df in (again.totals, again.match_map, again.exceptions)] == before


def test_totals_of_a_close_follow_from_pairs_and_exceptions_alone(spark):
    day = dt.date(2026, 10, 31)
    pairs = spark.createDataFrame(
        [("t1", "s1", Decimal("2.00"), "ARKA", day), ("t2", "s2", Decimal("3.00"), "ARKA", day + dt.timedelta(days=1))],
        "trx_id string, statement_id string, amount decimal(12,2), bank string, date date")
    exceptions = spark.createDataFrame(
        [("ledger", "t3", None, None, None, "error", None), ("ledger", "t4", None, None, day, "error", None),
         ("bank", "s5", "BELVA", Decimal("7.00"), day, "amount", Decimal("0.50"))],
        "side string, id string, bank string, amount decimal(12,2), date date, status string, difference decimal(12,2)")
    totals = R.closing_totals(pairs, exceptions, PERIOD_START, PERIOD_END)
    assert sorted(map(tuple, totals.collect()), key=str) == sorted([
        ("ledger", None, "matched", 1, Decimal("2.00"), Decimal("0.00")), ("bank", "ARKA", "matched", 1, Decimal("2.00"), Decimal("0.00")),
        ("ledger", None, "error", 1, None, None), ("bank", "BELVA", "amount", 1, Decimal("7.00"), Decimal("0.50"))], key=str)
    assert "Join" not in totals._jdf.queryExecution().toString()


def test_large_deliveries_meet_the_store_in_one_join(spark):
    rows = spark.createDataFrame([("a",), ("b",), (None,)], "id string")
    store = spark.createDataFrame([("b",), ("b",), ("c",), (None,)], "id string")
    for limit, joins in ((10, 2), (0, 1)):
        new = without_stored(rows, store, "id", limit)
        assert sorted(new.collect(), key=str) == [("a",), (None,)]
        assert new._jdf.queryExecution().optimizedPlan().toString().count("Join") == joins


def test_walkthrough_pairs_generated_files(spark, folder):
    rows = run_jobs.sample_and_reconcile(spark, folder).collect()
    assert Counter(r.side for r in rows) == {"ledger": 10000, "bank": 10000}
    by_id = {(r.side, r.id): r for r in rows}
    groups = defaultdict(lambda: {"ledger": [], "bank": []})
    for r in rows:
        groups[r.date, r.type, r.amount][r.side].append(r.id)
        if r.paired_id is not None:
            other = by_id["bank" if r.side == "ledger" else "ledger", r.paired_id]
            assert other.paired_id == r.id and (other.date, other.type, other.amount) == (r.date, r.type, r.amount)
    for sides in groups.values():
        k = min(map(len, sides.values()))
        assert [by_id["ledger", i].paired_id for i in sorted(sides["ledger"])] == sorted(sides["bank"])[:k] + [None] * (len(sides["ledger"]) - k)
