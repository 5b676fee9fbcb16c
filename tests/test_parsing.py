"""Typing of raw CSV fields: amounts, times, dates, bank codes and bad-line reasons."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyline.functions import parsing as P
from tallyline.operators import validate as V
from tallyline.schemas import LEDGER_LINES, STATEMENT_LINES

ARRIVAL = dt.datetime(2024, 11, 5, 9, 0)


@pytest.mark.parametrize("text,value,bad", [
    ("10.005", Decimal("10.01"), False),
    ("-10.005", Decimal("-10.01"), False),
    ("-0.004", Decimal("0.00"), False),
    ("100000", Decimal("100000.00"), False),
    ("", None, False),
    (None, None, False),
    ("NaN", None, True),
    ("1,000.50", None, True),
    ("12.500,00", None, True),
    ("abc", None, True),
    (" 12", None, True),
    ("1e5", None, True),
    ("10000000000", None, True),
    ("9999999999.995", None, True),
    ("9999999999.994", Decimal("9999999999.99"), False),
])
def test_amounts(spark, text, value, bad):
    row = spark.createDataFrame([(text,)], "t string").select(
        P.amount_value(F.col("t")).alias("v"), P.amount_is_bad(F.col("t")).alias("bad")).first()
    assert (row.v, row.bad) == (value, bad)


@pytest.mark.parametrize("text,value", [
    ("2024-11-01 23:00:00", dt.datetime(2024, 11, 1, 23)),
    ("2024/11/01 23:00:00", dt.datetime(2024, 11, 1, 23)),
    ("2024-11-01 23:00:00+07", dt.datetime(2024, 11, 1, 23)),
    ("2024-11-01 23:59:59.999999", dt.datetime(2024, 11, 1, 23, 59, 59, 999999)),
    ("2024-11-01 23:59:59.1234567", None),
    ("2024-02-30 00:00:00", None),
    ("2024-11-01", None),
    ("2024-11/01 10:00:00", None),
    ("yesterday", None),
])
def test_times(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(P.timestamp_value(F.col("t"))).first()[0] == value


@pytest.mark.parametrize("text,value", [
    ("2024-11-02", dt.date(2024, 11, 2)),
    ("2024/11/02", dt.date(2024, 11, 2)),
    ("2024-02-30", None),
    ("02/11/2024", None),
    ("2024-11/02", None),
])
def test_dates(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(P.date_value(F.col("t"))).first()[0] == value


@pytest.mark.parametrize("name,code", [
    ("bca_1.csv", "BCA"), ("ARKA_2.csv", "ARKA"), ("Belva_3.csv", "BELVA"), ("bca.csv", "BCA.CSV"),
    ("estra9.csv", "ESTRA9.CSV"),
])
def test_bank_codes(spark, name, code):
    assert spark.createDataFrame([(name,)], "f string").select(P.bank_code(F.col("f"))).first()[0] == code


def test_ledger_line_reasons(spark):
    # Made-up delivery lines, one per reason, in the order the reasons are checked.
    rows = [
        ("9.csv", 2, "A", "1.00", "DEBIT", "2024-11-01 10:00:00", 4, ARRIVAL),
        ("9.csv", 3, "B", "1.00", "DEBIT", None, 3, ARRIVAL),
        ("9.csv", 4, "", "1.00", "DEBIT", "2024-11-01 10:00:00", 4, ARRIVAL),
        ("9.csv", 5, "C", "NaN", "DEBIT", "bad", 4, ARRIVAL),
        ("9.csv", 6, "D", "10000000000", "DEBIT", "2024-11-01 10:00:00", 4, ARRIVAL),
        ("9.csv", 7, "E", "1.00", "DEBIT", "2024-13-01 10:00:00", 4, ARRIVAL),
        ("9.csv", 8, "F", None, None, None, 4, ARRIVAL),
    ]
    typed = V.type_ledger_lines(spark.createDataFrame(rows, LEDGER_LINES))
    got = {r.line_no: r.reason for r in typed.collect()}
    assert got == {2: None, 3: "field_count", 4: "missing_id", 5: "bad_amount", 6: "amount_overflow",
                   7: "bad_time", 8: None}
    rejects = V.reject_bad_files(typed, typed.limit(0)).first()
    assert (rejects.file_name, rejects.bad_lines, rejects.first_bad_line) == ("9.csv", 5, 3)


def test_statement_lines_and_normalisation(spark):
    # Made-up bank lines.
    rows = [
        ("arka_1.csv", 2, "x-1", "-0.004", "2024-11-01", 3, ARRIVAL),
        ("arka_1.csv", 3, "x-2", "-12.50", "2024/11/02", 3, ARRIVAL),
        ("arka_1.csv", 4, "x-3", None, "2024-11-02", 3, ARRIVAL),
        ("belva_1.csv", 2, "y-1", "5.00", "2024-11-31", 3, ARRIVAL),
    ]
    typed = V.type_statement_lines(spark.createDataFrame(rows, STATEMENT_LINES))
    reasons = {(r.file_name, r.line_no): r.reason for r in typed.collect()}
    assert reasons[("belva_1.csv", 2)] == "bad_date"
    from tallyline.operators.ingest import normalize_statement_amounts

    norm = {r.statement_id: (r.amount, r.type) for r in normalize_statement_amounts(typed).collect()}
    assert norm["x-1"] == (Decimal("0.00"), "CREDIT")
    assert norm["x-2"] == (Decimal("12.50"), "DEBIT")
    assert norm["x-3"] == (None, "CREDIT")
