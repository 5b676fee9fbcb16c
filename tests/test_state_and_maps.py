"""Committed tables, the match map operators and first-wins loading."""

from __future__ import annotations

import datetime as dt

from tallyline.operators import ingest as I
from tallyline.operators import matchmap as MM
from tallyline.operators import validate as V
from tallyline.plans import state
from tallyline.schemas import LEDGER_LINES, LEDGER_STORE


def test_uncommitted_write_is_invisible(spark, scratch):
    root = str(scratch)
    df = spark.createDataFrame([(1,)], "x int")
    assert state.read_table(spark, root, "t") is None
    first = state.publish(df, root, "t")
    # A run that stopped after writing data but before committing it.
    df.write.parquet(state.new_version(root, "t"))
    assert state.table_parts(spark, root, "t") == [first]
    state.append(spark.createDataFrame([(2,)], "x int"), root, "t")
    assert sorted(r.x for r in state.read_table(spark, root, "t").collect()) == [1, 2]
    state.publish(spark.createDataFrame([(3,)], "x int"), root, "t")
    assert [r.x for r in state.read_table(spark, root, "t").collect()] == [3]
    part = state.append_once(df, root, "t", "7")
    assert state.append_once(df, root, "t", "7") == part
    assert sorted(r.x for r in state.read_table(spark, root, "t").collect()) == [1, 3]


def test_changes_meet_the_rows_in_one_join(spark, scratch):
    root = str(scratch)

    def table(*rows):
        return spark.createDataFrame(rows, "id string, x int")

    state.publish(table(("a", 1), ("b", 1), ("c", 1)), root, "t")
    joins = []
    for n in range(2, 6):
        # Every change replaces one row, removes one that an earlier change added, and adds a new one.
        state.append_delta(table(("a", n), (f"n{n}", n)), table(("a", 0), (f"n{n - 1}", 0)).select("id"), root, "t")
        plan = state.read_table(spark, root, "t")._jdf.queryExecution().optimizedPlan().toString()
        joins.append(plan.count("Join "))
    assert joins == [1, 1, 1, 1]
    want = {("a", 5), ("b", 1), ("c", 1), ("n5", 5)}
    assert {tuple(r) for r in state.read_table(spark, root, "t").collect()} == want
    state.compact(spark, root, "t")
    assert {tuple(r) for r in state.read_table(spark, root, "t").collect()} == want


def test_folded_parts_are_not_committed_again(spark, scratch):
    root = str(scratch)
    df = spark.createDataFrame([("a", 1)], "id string, x int")
    part = state.append_once(df, root, "t", "stream-0")
    change = state.append_delta(df, df, root, "t", "stream-1")
    state.compact(spark, root, "t")
    assert state.append_once(df, root, "t", "stream-0") == part
    assert state.append_delta(df, df, root, "t", "stream-1") == change
    assert state.read_table(spark, root, "t").count() == 1


def test_upsert_plain_and_scoped(spark):
    old = spark.createDataFrame([("S1", "b1"), ("S2", "b2"), ("S3", "b3"), ("X9", "b9")], "trx_id string, statement_id string")
    pairs = spark.createDataFrame([("S1", "b7"), ("S4", "b2")], "trx_id string, statement_id string")
    scope = spark.createDataFrame([("S1",), ("S2",), ("S4",)], "trx_id string")
    plain = dict(MM.upsert_match_map(old, pairs).collect())
    assert plain == {"S1": "b7", "S2": "b2", "S3": "b3", "X9": "b9", "S4": "b2"}
    scoped = dict(MM.upsert_match_map(old, pairs, scope=scope).collect())
    assert scoped == {"S1": "b7", "S3": "b3", "X9": "b9", "S4": "b2"}
    twice = MM.upsert_match_map(MM.upsert_match_map(old, pairs, scope=scope), pairs, scope=scope)
    assert dict(twice.collect()) == scoped
    changes = {r.trx_id: r.change for r in MM.map_changes(old, MM.upsert_match_map(old, pairs, scope=scope)).collect()}
    assert changes == {"S1": "changed", "S2": "removed", "S4": "added"}
    conflicts = MM.map_conflicts(MM.upsert_match_map(old, pairs)).collect()
    assert [(r.statement_id, r.claims, r.trx_ids) for r in conflicts] == [("b2", 2, ["S2", "S4"])]


def test_first_line_wins_and_reload_is_idempotent(spark):
    at = dt.datetime(2024, 11, 5)
    # Made-up lines: an id repeated across files with other content, one already stored, one bad file.
    lines = spark.createDataFrame([
        ("2.csv", 2, "A", "1.00", "DEBIT", "2024-11-01 10:00:00", 4, at),
        ("1.csv", 5, "A", "9.00", "CREDIT", "2024-11-01 10:00:00", 4, at),
        ("1.csv", 3, "B", "2.00", "DEBIT", "2024-11-01 10:00:00", 4, at),
        ("1.csv", 4, "B", "3.00", "DEBIT", "2024-11-01 10:00:00", 4, at),
        ("3.csv", 2, "C", "abc", "DEBIT", "2024-11-01 10:00:00", 4, at),
        ("3.csv", 3, "D", "4.00", "DEBIT", "2024-11-01 10:00:00", 4, at),
        ("2.csv", 3, "OLD", "5.00", "DEBIT", "2024-11-01 10:00:00", 4, at),
    ], LEDGER_LINES)
    store = spark.createDataFrame([("OLD", None, None, None, "0.csv")], LEDGER_STORE)
    typed = V.type_ledger_lines(lines)
    rejected = V.reject_bad_files(typed, typed.limit(0))
    loaded = I.load_ledger(typed, rejected, store)
    got = {r.trx_id: (str(r.amount), r.batch) for r in loaded.collect()}
    assert got == {"OLD": ("None", "0.csv"), "A": ("9.00", "1.csv"), "B": ("2.00", "1.csv")}
    again = I.load_ledger(typed, rejected, loaded)
    assert sorted(again.collect()) == sorted(loaded.collect())
    sup = {(r.file_name, r.line_no): (r.winner, r.same_content) for r in I.superseded_lines(
        typed, V.type_statement_lines(spark.createDataFrame([], "file_name string, line_no bigint, uniqueidentifier "
                                                             "string, amount string, date string, n_fields int, "
                                                             "received_at timestamp_ntz")),
        rejected, store, spark.createDataFrame([], "statement_id string, amount decimal(12,2), type string, "
                                                   "bank string, date date, batch string")).collect()}
    assert sup == {("2.csv", 2): ("line", False), ("1.csv", 4): ("line", False), ("2.csv", 3): ("store", False)}


def test_deltas_and_compaction(spark, scratch):
    root = str(scratch)
    schema = "trx_id string, statement_id string"
    state.publish(spark.createDataFrame([("S1", "b1"), ("S2", "b2"), ("S3", "b3")], schema), root, "m")
    state.append_delta(spark.createDataFrame([("S2", "b9"), ("S4", "b4")], schema),
                       spark.createDataFrame([("S1",), ("S2",)], "trx_id string"), root, "m")
    state.append_delta(spark.createDataFrame([("S1", "b7")], schema),
                       spark.createDataFrame([("S1",), ("S4",)], "trx_id string"), root, "m")
    want = {("S1", "b7"), ("S2", "b9"), ("S3", "b3")}
    assert {tuple(r) for r in state.read_table(spark, root, "m").collect()} == want
    state.compact(spark, root, "m")
    assert len(state.table_parts(spark, root, "m")) == 1
    assert {tuple(r) for r in state.read_table(spark, root, "m").collect()} == want
