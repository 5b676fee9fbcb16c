"""Streaming jobs over a folder of tables: the line tables are read as streams of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import ingest as I
from tallyline.plans import reconcile as RC
from tallyline.plans.common import PERIOD_END, PERIOD_START, open_tables
from tallyline.session import work_path
from tallyline.streaming import arrivals, ingest, match


def _source(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def _state(spark: SparkSession, folder: str) -> str:
    root = work_path(spark, "streams")
    RC.adopt_stores(spark, root, folder)
    return root


def streaming_ledger_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger store after streaming every delivered system file into it."""
    return ingest.stream_ingest(spark, _source(folder, "ledger_lines"), "ledger", _state(spark, folder))


def streaming_statement_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The statement store after streaming every delivered bank file into it, in arrival order."""
    batch = I.run_batch(open_tables(spark, folder).feed_files)
    return ingest.stream_ingest(spark, _source(folder, "statement_lines"), "bank", _state(spark, folder), batch)


def _match(spark: SparkSession, folder: str):
    batch = I.run_batch(open_tables(spark, folder).feed_files)
    return match.stream_match(spark, _source(folder, "ledger_lines"), _source(folder, "statement_lines"),
                              _state(spark, folder), batch, PERIOD_START, PERIOD_END)


def streaming_match(spark: SparkSession, folder: str) -> DataFrame:
    """The run batch's pairs after every file streamed in."""
    pairs, _ = _match(spark, folder)
    return pairs


def streaming_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The last running totals of the run batch after every file streamed in."""
    _, log = _match(spark, folder)
    return match.final_summary(log)


def windowed_arrival_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bank lines and money per arrival hour and bank over the whole stream."""
    return arrivals.stream_arrival_counts(spark, _source(folder, "statement_lines"), work_path(spark, "arrivals"))


def _arrival_sql() -> dict[str, str]:
    from tallyline.plans.common import (
        LEDGER_TYPED_SQL,
        REJECTED_SQL,
        RUN_BATCH_SQL,
        STATEMENT_TYPED_SQL,
        pairs_sql,
    )

    ledger = (
        "SELECT trx_id, amount, type, transaction_time, batch FROM ledger_store UNION ALL "
        "SELECT trx_id, amount, type, transaction_time, file_name FROM ("
        "  SELECT *, row_number() OVER (PARTITION BY trx_id ORDER BY received_at, file_name, line_no) AS r FROM ("
        + LEDGER_TYPED_SQL + ") WHERE file_name NOT IN (" + REJECTED_SQL + ")"
        ") WHERE r = 1 AND trx_id NOT IN (SELECT trx_id FROM ledger_store)"
    )
    statements = (
        "SELECT statement_id, amount, type, bank, date, batch FROM statement_store UNION ALL "
        "SELECT statement_id, abs(amount), CASE WHEN amount < 0 THEN 'DEBIT' ELSE 'CREDIT' END, bank, date, ("
        + RUN_BATCH_SQL + ") FROM ("
        "  SELECT *, row_number() OVER (PARTITION BY statement_id ORDER BY received_at, file_name, line_no) AS r "
        "  FROM (" + STATEMENT_TYPED_SQL + ") WHERE file_name NOT IN (" + REJECTED_SQL + ")"
        ") WHERE r = 1 AND statement_id NOT IN (SELECT statement_id FROM statement_store)"
    )
    pairs = (
        "WITH nl AS (" + ledger + "), ns AS (" + statements + "), "
        "bl AS (SELECT * FROM nl WHERE batch = (" + RUN_BATCH_SQL + ")), "
        "bs AS (SELECT * FROM ns WHERE batch = (" + RUN_BATCH_SQL + ")), "
        "p AS (" + pairs_sql("bl", "bs") + ") "
    )
    summary = (
        pairs + ", sl AS (SELECT * FROM bl WHERE CAST(transaction_time AS DATE) BETWEEN DATE '2026-10-01' "
        "AND DATE '2026-10-31'), sp AS (SELECT * FROM p WHERE date BETWEEN DATE '2026-10-01' AND DATE '2026-10-31') "
        "SELECT (SELECT count(*) FROM sl) AS total_processed, (SELECT count(*) FROM sp) AS total_matched, "
        "(SELECT count(*) FROM sl) - (SELECT count(*) FROM sp) AS total_unmatched, "
        "(SELECT CAST(sum(amount) AS DECIMAL(22,2)) FROM sl) AS amount_all, "
        "(SELECT CAST(sum(amount) AS DECIMAL(22,2)) FROM sp) AS amount_matched, "
        "CAST((SELECT sum(amount) FROM sl) - (SELECT sum(amount) FROM sp) AS DECIMAL(22,2)) AS total_discrepancy"
    )
    windows = (
        "SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS window_start, bank, count(*) AS lines, "
        "CAST(coalesce(sum(CASE WHEN amount < 0 THEN abs(amount) END), 0) AS DECIMAL(22,2)) AS debit_amount, "
        "CAST(coalesce(sum(CASE WHEN amount < 0 THEN NULL ELSE abs(amount) END), 0) AS DECIMAL(22,2)) "
        "AS credit_amount FROM (" + STATEMENT_TYPED_SQL + ") WHERE file_name NOT IN (" + REJECTED_SQL + ") "
        "GROUP BY ALL"
    )
    return {
        "ledger": ledger,
        "statements": statements,
        "pairs": pairs + "SELECT trx_id, statement_id, amount, type, bank, date, transaction_time, batch FROM p",
        "summary": summary,
        "windows": windows,
    }


# Stores after streaming, first arrival wins; pairs and totals of the run batch over them.
STREAMING_LEDGER_INGEST_SQL = _arrival_sql()["ledger"]
STREAMING_STATEMENT_INGEST_SQL = _arrival_sql()["statements"]
STREAMING_MATCH_SQL = _arrival_sql()["pairs"]
STREAMING_SUMMARY_SQL = _arrival_sql()["summary"]
# Accepted bank lines and money per arrival hour and bank.
WINDOWED_ARRIVAL_COUNTS_SQL = _arrival_sql()["windows"]
