"""Shared parameters and SQL fragments of the jobs over a folder of stored tables.

The jobs run one month-end close: the stores cover October 2026, the run
reconciles the whole month, and the narrow scope jobs look at its second
week for one bank. Every job reads the tables of the folder it is given.

The ``*_SQL`` fragments restate the parsing rules in plain SQL (DuckDB
dialect) for the SQL restatements beside each job, which the tests compare with the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import validate as V
from tallyline.session import checkpointed
from tallyline.sources.tables import Tables, tables

# Close period of the stored tables, both ends inclusive.
PERIOD_START = "2026-10-01"
PERIOD_END = "2026-10-31"
# Narrow scope used by the scope jobs: the second week, one bank.
WEEK_START = "2026-10-08"
WEEK_END = "2026-10-14"
WEEK_BANK = "ARKA"
# Lines arriving more than this many days after their date are late.
LATE_DAYS = 7


def open_tables(spark: SparkSession, folder: str) -> Tables:
    return tables(spark, folder)


def typed_lines(t: Tables) -> tuple[DataFrame, DataFrame]:
    return V.type_ledger_lines(t.ledger_lines), V.type_statement_lines(t.statement_lines)


def rejected_files(led: DataFrame, st: DataFrame) -> DataFrame:
    """The reject list (one row per bad file), materialised once so every branch of a job reuses it."""
    return checkpointed(V.reject_bad_files(led, st))


PLAIN_DECIMAL_RE = r"[+-]?[0-9]+(\.[0-9]+)?"
TIMESTAMP_RE = (r"([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}) "
                r"([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)([+-][0-9]{2}(:?[0-9]{2})?)?")
DATE_RE = r"([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})"

AMOUNT_SQL = (
    "CASE WHEN regexp_full_match(NULLIF({c}, ''), '" + PLAIN_DECIMAL_RE + "') "
    "THEN TRY_CAST({c} AS DECIMAL(12,2)) END"
)
TIME_SQL = (
    "CASE WHEN regexp_full_match(NULLIF({c}, ''), '" + TIMESTAMP_RE + "') "
    "THEN TRY_CAST(replace(regexp_replace({c}, '[+-][0-9]{2}(:?[0-9]{2})?$', ''), '/', '-') AS TIMESTAMP) END"
)
DATE_SQL = (
    "CASE WHEN regexp_full_match(NULLIF({c}, ''), '" + DATE_RE + "') "
    "THEN TRY_CAST(replace({c}, '/', '-') AS DATE) END"
)


def _amount(c: str) -> str:
    return AMOUNT_SQL.replace("{c}", c)


def _reason(n: int, ident: str, amount: str, last: str) -> str:
    return (
        f"CASE WHEN n_fields <> {n} THEN 'field_count' "
        f"WHEN {ident} IS NULL OR {ident} = '' THEN 'missing_id' "
        f"WHEN NULLIF({amount}, '') IS NOT NULL AND NOT regexp_full_match({amount}, '{PLAIN_DECIMAL_RE}') "
        "THEN 'bad_amount' "
        f"WHEN NULLIF({amount}, '') IS NOT NULL AND TRY_CAST({amount} AS DECIMAL(12,2)) IS NULL "
        "THEN 'amount_overflow' "
        f"{last} END"
    )


# Typed system lines: one row per ledger_lines row with its first bad reason.
LEDGER_TYPED_SQL = (
    "SELECT file_name, line_no, trxid AS trx_id, " + _amount("amount") + " AS amount, type, "
    + TIME_SQL.replace("{c}", "transactiontime") + " AS transaction_time, received_at, amount AS raw_amount, "
    + _reason(4, "trxid", "amount",
              "WHEN NULLIF(transactiontime, '') IS NOT NULL AND "
              + TIME_SQL.replace("{c}", "transactiontime") + " IS NULL THEN 'bad_time'")
    + " AS reason FROM ledger_lines"
)

# Typed bank lines: signed amount, parsed date, bank code of the file, first bad reason.
STATEMENT_TYPED_SQL = (
    "SELECT file_name, line_no, uniqueidentifier AS statement_id, " + _amount("amount") + " AS amount, "
    + DATE_SQL.replace("{c}", "date") + " AS date, upper(split_part(file_name, '_', 1)) AS bank, received_at, "
    "amount AS raw_amount, "
    + _reason(3, "uniqueidentifier", "amount",
              "WHEN NULLIF(date, '') IS NOT NULL AND " + DATE_SQL.replace("{c}", "date") + " IS NULL THEN 'bad_date'")
    + " AS reason FROM statement_lines"
)

# Files with at least one bad line.
REJECTED_SQL = (
    "SELECT DISTINCT file_name FROM (SELECT file_name, reason FROM (" + LEDGER_TYPED_SQL + ") "
    "UNION ALL SELECT file_name, reason FROM (" + STATEMENT_TYPED_SQL + ")) WHERE reason IS NOT NULL"
)

# The run batch: greatest system file name of the delivery.
RUN_BATCH_SQL = "SELECT max(file_name) FROM feed_files WHERE folder = 'system_trx'"
# The latest stored batch.
LATEST_BATCH_SQL = "SELECT max(batch) FROM ledger_store"

def pairs_sql(ledger: str = "ledger_store", statements: str = "statement_store") -> str:
    """One-to-one pairs over all batches of two relations: number each side within its key by id
    and join equal numbers."""
    return f"""
SELECT l.trx_id, b.statement_id, l.amount, l.type, b.bank, l.date, l.transaction_time, l.batch
FROM (
    SELECT trx_id, amount, type, transaction_time, batch, CAST(transaction_time AS DATE) AS date,
           row_number() OVER (PARTITION BY batch, CAST(transaction_time AS DATE), type, amount ORDER BY trx_id) AS r
    FROM {ledger}
    WHERE amount IS NOT NULL AND type IS NOT NULL AND transaction_time IS NOT NULL AND batch IS NOT NULL
) l
JOIN (
    SELECT statement_id, amount, type, bank, date, batch,
           row_number() OVER (PARTITION BY batch, date, type, amount ORDER BY statement_id) AS r
    FROM {statements}
    WHERE amount IS NOT NULL AND type IS NOT NULL AND date IS NOT NULL AND batch IS NOT NULL
) b
ON l.batch = b.batch AND l.date = b.date AND l.type = b.type AND l.amount = b.amount AND l.r = b.r
"""


# One-to-one pairs of the stored tables.
PAIRS_SQL = pairs_sql()
