"""Streaming loads: arrival order, whole-file rejects, and restarts that neither lose nor repeat a file."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from decimal import Decimal

from tallyline.operators import matching as M
from tallyline.operators import reports as R
from tallyline.plans import state
from tallyline.schemas import LEDGER_LINES, LEDGER_STORE, MATCH_STORE, STATEMENT_LINES, STATEMENT_STORE
from tallyline.streaming import arrivals, ingest, match


def _drop_file(spark, rows, schema, folder, name):
    """Deliver one file: its lines as one Parquet file in the landing folder."""
    staging = tempfile.mkdtemp(prefix="tallyline-drop-")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(staging + "/out")
    part = next(p for p in os.listdir(staging + "/out") if p.startswith("part-") and p.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    os.rename(f"{staging}/out/{part}", f"{folder}/{name}.parquet")
    time.sleep(0.05)


def _empty_stores(spark, root):
    for name, schema in (("ledger_store", LEDGER_STORE), ("statement_store", STATEMENT_STORE),
                         ("match_map", MATCH_STORE)):
        state.publish(spark.createDataFrame([], schema), root, name)


def test_ledger_stream_with_restart(spark, scratch):
    landing, root = str(scratch / "landing"), str(scratch / "state")
    _empty_stores(spark, root)
    t1, t2 = dt.datetime(2024, 11, 5, 1), dt.datetime(2024, 11, 5, 2)
    # Made-up deliveries: the later-named file arrives first, so it wins the repeated id.
    _drop_file(spark, [("9.csv", 2, "A", "1.00", "DEBIT", "2024-11-01 10:00:00", 4, t1)], LEDGER_LINES, landing, "a")
    _drop_file(spark, [("1.csv", 2, "A", "2.00", "DEBIT", "2024-11-01 10:00:00", 4, t2),
                       ("1.csv", 3, "B", "3.00", "DEBIT", "2024-11-01 10:00:00", 4, t2)], LEDGER_LINES, landing, "b")
    store = ingest.stream_ingest(spark, landing, "ledger", root)
    assert {r.trx_id: r.batch for r in store.collect()} == {"A": "9.csv", "B": "1.csv"}
    _drop_file(spark, [("5.csv", 2, "C", "NaN", "DEBIT", "2024-11-01 10:00:00", 4, t2),
                       ("5.csv", 3, "D", "1.00", "DEBIT", "2024-11-01 10:00:00", 4, t2)], LEDGER_LINES, landing, "c")
    _drop_file(spark, [("6.csv", 2, "E", "1.00", "CREDIT", "2024-11-01 10:00:00", 4, t2)], LEDGER_LINES, landing, "d")
    store = ingest.stream_ingest(spark, landing, "ledger", root)
    assert sorted(r.trx_id for r in store.collect()) == ["A", "B", "E"]
    rejected = state.read_table(spark, root, "rejected_ledger_files").collect()
    assert [r.file_name for r in rejected] == ["5.csv"]
    again = ingest.stream_ingest(spark, landing, "ledger", root)
    assert again.count() == 3


def test_delivery_files_spread_over_parts(spark, scratch):
    one, many = str(scratch / "one"), str(scratch / "many")
    early, late = dt.datetime(2024, 11, 5, 1), dt.datetime(2024, 11, 5, 2)
    # Made-up delivery: a file with a bad line, and an id repeated in a file that arrived earlier.
    lines = [("bca_2.csv", 2, "x", "-5.00", "2024-11-01", 3, late), ("bni_1.csv", 2, "bad", "1.00", "2024-11-01", 3, late),
             ("bca_1.csv", 2, "x", "7.00", "2024-11-02", 3, early), ("bni_1.csv", 3, "worse", "oops", "2024-11-01", 3, late)]
    _drop_file(spark, lines, STATEMENT_LINES, one, "all")
    for i, line in enumerate(lines):
        _drop_file(spark, [line], STATEMENT_LINES, many, str(i))
    stores, counts = [], []
    for source in (one, many):
        root = f"{source}-state"
        _empty_stores(spark, root)
        stores.append([tuple(r) for r in ingest.stream_ingest(spark, source, "bank", root, "1.csv").collect()])
        counts.append(sorted(tuple(r) for r in arrivals.stream_arrival_counts(spark, source, root).collect()))
    assert stores[0] == stores[1] == [("x", Decimal("7.00"), "CREDIT", "BCA", dt.date(2024, 11, 2), "1.csv")]
    assert counts[0] == counts[1] and sum(r[2] for r in counts[0]) == 2


def test_two_streams_on_one_state_lose_nothing(spark, scratch):
    first, second, bank, root = (str(scratch / x) for x in ("first", "second", "bank", "state"))
    _empty_stores(spark, root)
    at = dt.datetime(2024, 11, 5)
    # Made-up deliveries: either stream's first micro-batch has the same number.
    _drop_file(spark, [("1.csv", 2, "A", "1.00", "DEBIT", "2024-11-01 10:00:00", 4, at)], LEDGER_LINES, first, "a")
    _drop_file(spark, [("2.csv", 2, "B", "2.00", "DEBIT", "2024-11-01 10:00:00", 4, at)], LEDGER_LINES, second, "b")
    _drop_file(spark, [("bca_1.csv", 2, "b-1", "-2.00", "2024-11-01", 3, at)], STATEMENT_LINES, bank, "1")
    ingest.stream_ingest(spark, first, "ledger", root)
    match.stream_match(spark, second, bank, root, "2.csv", "2024-11-01", "2024-11-30")
    assert sorted(r.trx_id for r in state.read_table(spark, root, "ledger_store").collect()) == ["A", "B"]


def test_stream_match_revises_pairs(spark, scratch):
    led_in, st_in, root = str(scratch / "led"), str(scratch / "st"), str(scratch / "state")
    _empty_stores(spark, root)
    at = dt.datetime(2024, 11, 5)
    _drop_file(spark, [("200.csv", 2, "S5", "10.00", "DEBIT", "2024-11-01 10:00:00", 4, at)], LEDGER_LINES, led_in, "1")
    _drop_file(spark, [("bca_1.csv", 2, "b-1", "-10.00", "2024-11-01", 3, at)], STATEMENT_LINES, st_in, "1")
    pairs, log = match.stream_match(spark, led_in, st_in, root, "200.csv", "2024-11-01", "2024-11-30")
    assert [(r.trx_id, r.statement_id) for r in pairs.collect()] == [("S5", "b-1")]
    # A later file brings a smaller id for the same key: it takes the pair.
    _drop_file(spark, [("200.csv", 3, "S1", "10.00", "DEBIT", "2024-11-01 11:00:00", 4, at)], LEDGER_LINES, led_in, "2")
    pairs, log = match.stream_match(spark, led_in, st_in, root, "200.csv", "2024-11-01", "2024-11-30")
    assert [(r.trx_id, r.statement_id) for r in pairs.collect()] == [("S1", "b-1")]
    changes = sorted((scratch / "state" / "pairs").glob("t-*"), key=lambda p: p.stat().st_mtime)
    assert [r.trx_id for r in spark.read.parquet(f"{changes[-1]}/removed").collect()] == ["S5"]
    assert [r.trx_id for r in spark.read.parquet(f"{changes[-1]}/added").collect()] == ["S1"]
    final = match.final_summary(log).first()
    assert (final.total_processed, final.total_matched) == (2, 1)
    assert (final.amount_all, final.amount_matched, final.total_discrepancy) == (
        Decimal("20.00"), Decimal("10.00"), Decimal("10.00"))
    recount = R.reconciliation_summary(
        M.scope_ledger(state.read_table(spark, root, "ledger_store"), "200.csv", "2024-11-01", "2024-11-30"),
        pairs).first()
    assert tuple(recount) == tuple(final)
    # Running again with nothing new changes nothing.
    pairs_again, log_again = match.stream_match(spark, led_in, st_in, root, "200.csv", "2024-11-01", "2024-11-30")
    assert tuple(match.final_summary(log_again).first()) == tuple(final)
    assert log_again.count() == log.count()
    stores_pairs = M.match_one_to_one(state.read_table(spark, root, "ledger_store"),
                                      state.read_table(spark, root, "statement_store"))
    assert {tuple(r) for r in stores_pairs.select(*M.PAIR_COLUMNS).collect()} == {
        tuple(r) for r in pairs.select(*M.PAIR_COLUMNS).collect()}


def test_hourly_arrivals(spark, scratch):
    landing, root = str(scratch / "landing"), str(scratch / "state")
    h1, h2 = dt.datetime(2024, 11, 5, 1, 10), dt.datetime(2024, 11, 5, 2, 59)
    _drop_file(spark, [("bca_1.csv", 2, "x", "-5.00", "2024-11-01", 3, h1),
                       ("bca_1.csv", 3, "y", "7.00", "2024-11-01", 3, h1)], STATEMENT_LINES, landing, "1")
    _drop_file(spark, [("bca_2.csv", 2, "z", "1.00", "2024-11-01", 3, h2),
                       ("bri_1.csv", 2, "w", "oops", "2024-11-01", 3, h2)], STATEMENT_LINES, landing, "2")
    got = arrivals.stream_arrival_counts(spark, landing, root).orderBy("window_start").collect()
    assert [(r.window_start.hour, r.bank, r.lines, str(r.debit_amount), str(r.credit_amount)) for r in got] == [
        (1, "BCA", 2, "5.00", "7.00"), (2, "BCA", 1, "0.00", "1.00")]
