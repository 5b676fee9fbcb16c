"""Written feed files read back unchanged, with every line accepted."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyline.operators import generate as G
from tallyline.operators import validate as V
from tallyline.plans.profile_jobs import write_feeds
from tallyline.schemas import LEDGER_STORE, STATEMENT_STORE
from tallyline.sources import feeds


def test_export_round_trip(spark, scratch):
    # Made-up stored rows, including awkward values: microseconds, NULLs, a leading space, a negative amount.
    ledger = spark.createDataFrame([
        ("T1", Decimal("10.00"), "DEBIT", dt.datetime(2026, 10, 30, 1, 2, 3, 456789), "b.csv"),
        ("T2", None, " CREDIT", dt.datetime(2026, 10, 30, 4, 5, 6), "b.csv"),
        ("T3", Decimal("-5.25"), None, None, "b.csv"),
    ], LEDGER_STORE)
    statements = spark.createDataFrame([
        ("arka-1", Decimal("10.00"), "DEBIT", "ARKA", dt.date(2026, 10, 30), "b.csv"),
        ("arka-2", Decimal("0.00"), "CREDIT", "ARKA", None, "b.csv"),
        ("BLV-3", None, "CREDIT", "BELVA", dt.date(2026, 10, 29), "b.csv"),
    ], STATEMENT_STORE)
    rows = G.export_rows(ledger, statements, "1793404800").cache()
    target = write_feeds(rows, str(scratch / "out"))
    assert target == str(scratch / "out")

    led_lines, led_files = feeds.read_feed_folder(spark, f"{target}/system_trx", "system_trx")
    st_lines, st_files = feeds.read_feed_folder(spark, f"{target}/bank_trx", "bank_trx")
    assert {r.file_name for r in led_files.collect()} == {"1793404800.csv"}
    assert {r.file_name for r in st_files.collect()} == {"arka_1793404800.csv", "belva_1793404800.csv"}
    assert {r.header_line for r in st_files.collect()} == {"uniqueidentifier,amount,date"}

    led = V.read_ledger_csv(led_lines)
    st = V.read_statement_csv(st_lines)
    assert led.where(~F.col("line_ok")).count() == 0 and st.where(~F.col("line_ok")).count() == 0
    back_led = {(r.trx_id, r.amount, r.type, r.transaction_time) for r in led.collect()}
    want_led = {(r.id, r.amount, r.type, r.transaction_time) for r in rows.where(~F.col("file_name").contains("_")).collect()}
    assert back_led == want_led
    back_st = {(r.file_name, r.statement_id, r.amount, r.date) for r in st.collect()}
    want_st = {(r.file_name, r.id, r.amount, r.date) for r in rows.where(F.col("file_name").contains("_")).collect()}
    assert back_st == want_st
    assert sorted(r.line_no for r in led.collect()) == [2, 3, 4]


def test_written_files_replace_earlier_ones_and_suit_plain_readers(spark, scratch):
    out = str(scratch / "reports")

    def write(names, n):
        name = F.when(F.col("id") % 2 == 0, names[0]).otherwise(names[1])
        rows = spark.range(n).select(name.alias("f"), F.format_string("%04d", "id").alias("id"),
                                     F.lit(None).cast("string").alias("note"))
        feeds.write_csv_files(rows.repartition(4), "f", ["id", "note"], "id", out, ["empty.csv"])

    (scratch / "reports").mkdir()
    (scratch / "reports" / "own.csv").write_text("id,note\nkept,\n")
    write(["a.csv", "b.csv"], 600)
    write(["a.csv", "c.csv"], 400)
    assert sorted(p.name for p in (scratch / "reports").glob("*.csv")) == ["a.csv", "c.csv", "empty.csv", "own.csv"]
    assert (scratch / "reports" / "a.csv").read_text() == "id,note\n" + "".join(f"{i:04d},\n" for i in range(0, 400, 2))
    assert (scratch / "reports" / "empty.csv").read_text() == "id,note\n"
    plain = spark.read.option("header", "true").csv(f"{out}/a.csv")
    assert sorted(r.id for r in plain.collect()) == [f"{i:04d}" for i in range(0, 400, 2)]
    assert spark.read.option("header", "true").csv(f"{out}/empty.csv").count() == 0
    raw = feeds.read_raw_lines(spark, out).where("file_name = 'a.csv'").orderBy("line_no").collect()
    assert [(r.line_no, r.text) for r in raw[:3]] == [(1, "id,note"), (2, "0000,"), (3, "0002,")]
    assert len(raw) == 201


def test_records_are_quoted_only_where_needed(spark, scratch):
    # Made-up values that need care in CSV.
    values = [None, "", " a ", 'say "x"', "a,b", "two\nlines", "cr\r", "é'"]
    rows = spark.createDataFrame([("q.csv", i, v, "z") for i, v in enumerate(values)], "f string, n int, a string, b string")
    feeds.write_csv_files(rows, "f", ["a", "b"], "n", str(scratch / "quoted"))
    want = ["a,b", ",z", '"",z', " a ,z", '"say ""x""",z', '"a,b",z', '"two\nlines",z', '"cr\r",z', "é',z"]
    assert (scratch / "quoted" / "q.csv").read_bytes().decode() == "".join(r + "\n" for r in want)


def test_line_with_very_many_quoted_fields_only_rejects_its_file(spark, scratch):
    # A made-up broken line; the file beside it is fine.
    folder = scratch / "many"
    folder.mkdir()
    (folder / "1.csv").write_text("h\n" + ",".join(['"a,b"'] * 100_000) + "\n")
    (folder / "2.csv").write_text('h\n"T,1",5.00,DEBIT,2024-11-01 10:00:00\n')
    typed = V.type_ledger_lines(feeds.read_system_csv(spark, str(folder))).collect()
    assert {(r.file_name, r.trx_id, r.reason) for r in typed} == {("1.csv", "a,b", "field_count"), ("2.csv", "T,1", None)}
