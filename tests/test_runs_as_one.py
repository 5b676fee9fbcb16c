"""Runs change all their tables together, and a withdrawn batch leaves no trace in the way of its next delivery."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from delivery_cases import BANK_FILES, END, EXPECTED_PAIRS, START, SYSTEM_FILES, write_files
from tallyline.plans import reconcile as RC
from tallyline.plans import state
from tallyline.sources import feeds

TABLES = ["ledger_store", "statement_store", "match_map", "rejected_files", "quarantine"]


class Stopped(Exception):
    pass


def _tables(spark, root):
    runs = state.finished_runs(spark, root)
    tables = {name: state.read_table(spark, root, name, runs=runs) for name in TABLES}
    return {name: None if df is None else sorted(map(str, df.collect())) for name, df in tables.items()}


@pytest.fixture()
def delivery(spark, scratch):
    return RC.Delivery(*feeds.read_delivery(spark, str(write_files(scratch / "system", SYSTEM_FILES)),
                                            str(write_files(scratch / "bank", BANK_FILES))))


def test_a_run_stopped_at_any_commit_changes_nothing(spark, scratch, delivery, monkeypatch):
    run = lambda root: RC.reconcile(delivery, RC.load_state(spark, root), START, END, root)
    whole = str(scratch / "whole")
    run(whole)
    want, create = _tables(spark, whole), state._create
    root, files = str(scratch / "stopped"), 0
    while True:
        made = []

        def stopping(spark, path, text):
            if len(made) == files:
                raise Stopped
            made.append(path)
            create(spark, path, text)

        monkeypatch.setattr(state, "_create", stopping)
        try:
            run(root)
            break
        except Stopped:
            assert set(_tables(spark, root).values()) == {None}
            files += 1
    assert files == len(TABLES) + 1
    assert _tables(spark, root) == want


def test_a_withdrawn_batch_can_load_again(spark, scratch, delivery):
    root = str(scratch / "state")
    first = RC.reconcile(delivery, RC.load_state(spark, root), START, END, root)
    before = _tables(spark, root)
    # A made-up stale claim on a bank line of the batch, by a row of an earlier one.
    state.append(spark.createDataFrame([("S00", "bca-3")], "trx_id string, statement_id string"), root, "match_map")
    gone = RC.withdraw_batch(spark, root, first.batch).collect()
    assert {(r.side, r.id) for r in gone if r.effect == "reopened"} == {("ledger", "S00")}
    left = RC.load_state(spark, root)
    assert {r.batch for r in left.ledger.collect()} == {"100.csv"}
    assert left.statements.isEmpty() and left.match_map.isEmpty()
    state_after = _tables(spark, root)
    assert RC.withdraw_batch(spark, root, first.batch).isEmpty() and _tables(spark, root) == state_after
    again = RC.reconcile(delivery, left, START, END, root)
    assert {(r.trx_id, r.statement_id) for r in again.pairs.collect()} == EXPECTED_PAIRS
    assert _tables(spark, root) == before


def test_traced_lines_keep_their_laws(spark, delivery):
    empty = RC.Stores(*[RC.empty(spark, s) for s in (RC.LEDGER_STORE, RC.STATEMENT_STORE, RC.MATCH_STORE)])
    rows = RC.trace_delivery(delivery, empty, START, END).collect()
    assert len(rows) == sum(text.count("\n") - 1 for files in (SYSTEM_FILES, BANK_FILES) for text in files.values())
    assert {(r.id, r.partner_id) for r in rows if r.side == "ledger" and r.outcome == "matched"} == EXPECTED_PAIRS
    fate = {(r.file_name, r.line_no): r.outcome for r in rows}
    assert fate["100.csv", 2] == "out_of_scope" and fate["200.csv", 13] == "superseded" and fate["mandiri_1.csv", 2] == "rejected"
