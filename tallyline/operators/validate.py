"""Type the delivered CSV lines by position and decide which lines and files may load.

A file loads whole or not at all: one bad line rejects the whole file, and
the rejected files are returned to the caller with a reason per bad line
instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions import parsing as P
from tallyline.schemas import (
    BANK_FIELDS,
    BANK_FOLDER,
    BANK_HEADER,
    SYSTEM_FIELDS,
    SYSTEM_FOLDER,
    SYSTEM_HEADER,
)

LEDGER_TYPED = ["file_name", "line_no", "trx_id", "amount", "type", "transaction_time", "line_ok"]
STATEMENT_TYPED = ["file_name", "line_no", "statement_id", "amount", "date", "line_ok"]


def _reason(n_fields: Column, expected: int, ident: Column, amount: Column, when_bad: tuple[Column, str]) -> Column:
    bad_value, label = when_bad
    return (
        F.when(n_fields != F.lit(expected), F.lit("field_count"))
        .when(P.id_is_missing(ident), F.lit("missing_id"))
        .when(P.amount_reason(amount).isNotNull(), P.amount_reason(amount))
        .when(bad_value, F.lit(label))
    )


def type_ledger_lines(lines: DataFrame) -> DataFrame:
    """System lines typed by position, with the first reason a line is bad (NULL when it is fine)."""
    reason = _reason(
        F.col("n_fields"), SYSTEM_FIELDS, F.col("trxid"), F.col("amount"),
        (P.timestamp_is_bad(F.col("transactiontime")), "bad_time"),
    )
    return lines.select(
        "file_name",
        "line_no",
        F.col("trxid").alias("trx_id"),
        P.amount_value(F.col("amount")).alias("amount"),
        "type",
        P.timestamp_value(F.col("transactiontime")).alias("transaction_time"),
        reason.alias("reason"),
        F.col("amount").alias("raw_amount"),
        "received_at",
    ).withColumn("line_ok", F.col("reason").isNull())


def type_statement_lines(lines: DataFrame) -> DataFrame:
    """Bank lines of all banks typed by position, with their bank code and first bad reason."""
    reason = _reason(
        F.col("n_fields"), BANK_FIELDS, F.col("uniqueidentifier"), F.col("amount"),
        (P.date_is_bad(F.col("date")), "bad_date"),
    )
    return lines.select(
        "file_name",
        "line_no",
        F.col("uniqueidentifier").alias("statement_id"),
        P.amount_value(F.col("amount")).alias("amount"),
        P.date_value(F.col("date")).alias("date"),
        P.bank_code(F.col("file_name")).alias("bank"),
        reason.alias("reason"),
        F.col("amount").alias("raw_amount"),
        "received_at",
    ).withColumn("line_ok", F.col("reason").isNull())


def read_ledger_csv(lines: DataFrame) -> DataFrame:
    """One typed row per delivered system line, flagged ``line_ok`` when the loader may accept it."""
    return type_ledger_lines(lines).select(*LEDGER_TYPED)


def read_statement_csv(lines: DataFrame) -> DataFrame:
    """One typed row per delivered bank line (signed amount), flagged ``line_ok``."""
    return type_statement_lines(lines).select(*STATEMENT_TYPED)


def _bad_files(typed: DataFrame, folder: str) -> DataFrame:
    return (
        typed.where(~F.col("line_ok"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("bad_lines"), F.min("line_no").alias("first_bad_line"))
        .select("file_name", F.lit(folder).alias("folder"), "bad_lines", "first_bad_line")
    )


def reject_bad_files(ledger_typed: DataFrame, statement_typed: DataFrame) -> DataFrame:
    """Files with at least one bad line: how many and where the first one is.

    The aggregation combines map-side, so only one row per file is shuffled.
    """
    return _bad_files(ledger_typed, SYSTEM_FOLDER).unionByName(_bad_files(statement_typed, BANK_FOLDER))


def accepted(typed: DataFrame, rejected: DataFrame) -> DataFrame:
    """Lines of files without a bad line.

    The reject list has one row per bad file; adaptive execution broadcasts
    it while it is small.
    """
    return typed.join(rejected.select("file_name"), "file_name", "left_anti")


def quarantine_bad_lines(ledger_typed: DataFrame, statement_typed: DataFrame) -> DataFrame:
    """Every bad line with its first reason and its amount text unchanged."""
    cols = ["folder", "file_name", "line_no", "reason", "raw_amount"]
    return (
        ledger_typed.where(~F.col("line_ok")).withColumn("folder", F.lit(SYSTEM_FOLDER)).select(*cols)
        .unionByName(
            statement_typed.where(~F.col("line_ok")).withColumn("folder", F.lit(BANK_FOLDER)).select(*cols)
        )
    )


def rounding_changes(ledger_lines: DataFrame, statement_lines: DataFrame) -> DataFrame:
    """Delivered amounts with more than two decimals whose value changes when rounded on load."""
    changes = r"^[+-]?[0-9]+\.[0-9]{2}[0-9]*[1-9][0-9]*$"

    def side(lines: DataFrame, name: str) -> DataFrame:
        raw = F.col("amount")
        return lines.where(raw.rlike(P.LONG_FRACTION) & raw.rlike(changes)).select(
            F.lit(name).alias("side"),
            "file_name",
            "line_no",
            raw.alias("raw_amount"),
            P.amount_value(raw).alias("amount"),
        )

    return side(ledger_lines, "ledger").unionByName(side(statement_lines, "bank"))


def expected_header(folder: Column) -> Column:
    return F.when(folder == F.lit(SYSTEM_FOLDER), F.lit(SYSTEM_HEADER)).when(
        folder == F.lit(BANK_FOLDER), F.lit(BANK_HEADER)
    )


def header_mismatches(feed_files: DataFrame) -> DataFrame:
    """Files whose first line is not the expected header; they still load, binding by position."""
    expected = expected_header(F.col("folder"))
    return feed_files.where(~F.col("header_line").eqNullSafe(expected)).select(
        "file_name", "folder", "header_line"
    )
