"""End-to-end runs from CSV folders: the hand-worked case, reruns and a displaced match."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tallyline.operators import matching as M
from tallyline.plans import reconcile as RC
from tallyline.plans import state
from tallyline.sources import feeds

from delivery_cases import (
    BANK_FILES,
    END,
    EXPECTED_PAIRS,
    EXPECTED_SUMMARY,
    EXPECTED_UNMATCHED_BANK,
    EXPECTED_UNMATCHED_LEDGER,
    START,
    SYSTEM_FILES,
    write_files,
)


def _summary_tuple(row):
    return tuple(str(v) if isinstance(v, Decimal) else v for v in row)


def _run(spark, scratch, system_files=SYSTEM_FILES, start=START, end=END, state_root=None):
    system = write_files(scratch / "system", system_files)
    bank = write_files(scratch / "bank", BANK_FILES)
    root = state_root or str(scratch / "state")
    return RC.reconcile_folders(spark, str(system), str(bank), start, end, root, str(scratch / "reports")), root


def test_golden_case(spark, scratch):
    result, root = _run(spark, scratch)
    assert result.batch == "200.csv"
    assert [r.file_name for r in result.rejected.collect()] == ["mandiri_1.csv"]
    assert {(r.trx_id, r.statement_id) for r in result.pairs.collect()} == EXPECTED_PAIRS
    assert _summary_tuple(result.summary.first()) == EXPECTED_SUMMARY
    led = result.unmatched_ledger.orderBy("report_order").collect()
    assert [r.trx_id for r in led] == EXPECTED_UNMATCHED_LEDGER
    assert [r.report_order for r in led] == [1, 2, 3, 4]
    bank = result.unmatched_statements.orderBy("bank", "report_order").collect()
    by_bank: dict[str, list[str]] = {}
    for r in bank:
        by_bank.setdefault(r.bank, []).append(r.statement_id)
    assert by_bank == EXPECTED_UNMATCHED_BANK


def test_golden_candidates_and_first_wins(spark, scratch):
    _, root = _run(spark, scratch)
    stores = RC.load_state(spark, root)
    scoped_l = M.scope_ledger(stores.ledger, "200.csv", START, END)
    scoped_s = M.scope_statements(stores.statements, "200.csv", START, END)
    assert M.match_candidates(scoped_l, scoped_s).count() == 10
    s01 = stores.ledger.where(F.col("trx_id") == "S01").first()
    assert s01.amount == Decimal("100.00") and s01.type == "DEBIT"
    assert stores.ledger.where(F.col("trx_id") == "S09").first().batch == "100.csv"
    dup = stores.statements.where(F.col("statement_id") == "dup-1").first()
    assert (dup.bank, dup.amount, dup.type) == ("BCA", Decimal("0.00"), "CREDIT")
    assert stores.ledger.where(F.col("trx_id") == "S08").first().amount == Decimal("10.01")


def test_reports_written_as_csv(spark, scratch):
    result, _ = _run(spark, scratch)
    assert result.reports_path == str(scratch / "reports")
    ledger_report = feeds.read_csv_file(spark, f"{result.reports_path}/missing_system_trx.csv")
    assert ledger_report.columns == ["trx_id", "amount", "type", "transaction_time", "batch"]
    rows = ledger_report.collect()
    assert [r.trx_id for r in rows] == EXPECTED_UNMATCHED_LEDGER
    assert rows[0].transaction_time == "2024-11-01 00:00:00.000000"
    assert rows[-1].amount is None
    bri = feeds.read_csv_file(spark, f"{result.reports_path}/missing_bank_trx_bri.csv").collect()
    assert [r.statement_id for r in bri] == ["bri-3", "bri-2"]
    for bank in ("bca", "bni", "bri"):
        text = (scratch / "reports" / f"missing_bank_trx_{bank}.csv").read_text()
        assert text.startswith("statement_id,amount,type,bank,date,batch\n") and text.count("statement_id") == 1


def test_rerun_changes_nothing(spark, scratch):
    first, root = _run(spark, scratch)
    before = sorted(RC.load_state(spark, root).ledger.collect())
    map_before = sorted(first.match_map.collect())
    others = ("statement_store", "rejected_files", "quarantine")
    others_before = {name: sorted(state.read_table(spark, root, name).collect(), key=str) for name in others}
    again, _ = _run(spark, scratch, state_root=root)
    for name in others:
        assert sorted(state.read_table(spark, root, name).collect(), key=str) == others_before[name], name
    assert _summary_tuple(again.summary.first()) == EXPECTED_SUMMARY
    assert sorted(RC.load_state(spark, root).ledger.collect()) == before
    assert sorted(again.match_map.collect()) == map_before


def test_displaced_match_is_dropped_with_scope(spark, scratch):
    _, root = _run(spark, scratch)
    files = dict(SYSTEM_FILES)
    # A later delivery re-sends 200.csv with one more line that takes bri-1 from S02.
    files["200.csv"] = files["200.csv"] + "S015,100.00,DEBIT,2024-11-01 12:00:00\n"
    result, _ = _run(spark, scratch, system_files=files, state_root=root)
    summary = result.summary.first()
    assert (summary.total_processed, summary.total_matched) == (10, 5)
    assert result.match_map.count() == 5
    assert "S02" in {r.trx_id for r in result.unmatched_ledger.collect()}


def test_empty_range_gives_null_amounts(spark, scratch):
    result, root = _run(spark, scratch, start="2024-12-01", end="2024/12/02")
    row = result.summary.first()
    assert (row.total_processed, row.total_matched, row.total_unmatched) == (0, 0, 0)
    assert row.amount_all is None and row.amount_matched is None and row.total_discrepancy is None
    assert result.unmatched_ledger.count() == 0


def test_header_only_last_file_is_still_the_batch(spark, scratch):
    files = dict(SYSTEM_FILES)
    files["300.csv"] = "trxid,amount,type,transactiontime\n"
    result, _ = _run(spark, scratch, system_files=files)
    assert result.batch == "300.csv"
    assert result.summary.first().total_processed == 0


def test_crlf_and_blank_lines_load(spark, scratch):
    files = {"500.csv": "trxid,amount,type,transactiontime\r\nA1,5.00,DEBIT,2024-11-01 10:00:00\r\n\r\n"
                        "A2,6.00,CREDIT,2024-11-01 11:00:00+07\r\n"}
    system = write_files(scratch / "sys", files)
    lines, files_df = feeds.read_feed_folder(spark, str(system), "system_trx")
    rows = sorted(lines.collect(), key=lambda r: r.line_no)
    assert [(r.line_no, r.trxid, r.transactiontime, r.n_fields) for r in rows] == [
        (2, "A1", "2024-11-01 10:00:00", 4), (4, "A2", "2024-11-01 11:00:00+07", 4)]
    assert files_df.first().header_line == "trxid,amount,type,transactiontime"


def test_named_folder_readers(spark, scratch):
    system = write_files(scratch / "system", SYSTEM_FILES)
    bank = write_files(scratch / "bank", BANK_FILES)
    led = feeds.read_system_csv(spark, str(system))
    st = feeds.read_bank_csv(spark, str(bank))
    assert led.count() == 14 and st.count() == 14
    assert {r.file_name for r in st.select("file_name").distinct().collect()} == set(BANK_FILES)
    s08 = led.where(F.col("trxid") == "S08").first()
    assert (s08.file_name, s08.line_no, s08.amount, s08.n_fields) == ("200.csv", 10, "10.005", 4)


def test_quoted_fields(spark, scratch):
    # Made-up ids with a comma and a quote inside quoted fields.
    files = {"700.csv": 'trxid,amount,type,transactiontime\n'
                        '"T,1",5.00,DEBIT,2024-11-01 10:00:00\n'
                        '"T""2",6.00,"CREDIT",2024-11-01 11:00:00\n'
                        'T3,7.00,DEBIT\n'}
    folder = write_files(scratch / "quoted", files)
    rows = sorted(feeds.read_system_csv(spark, str(folder)).collect(), key=lambda r: r.line_no)
    assert [(r.trxid, r.type, r.n_fields) for r in rows] == [("T,1", "DEBIT", 4), ('T"2', "CREDIT", 4),
                                                             ("T3", "DEBIT", 3)]
