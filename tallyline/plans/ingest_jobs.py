"""Jobs over the newest delivery: typing, rejects, first-wins loads and delivery audits.

Each job takes a Spark session and the folder holding the tables and
returns a DataFrame. Jobs that publish a table write a new version under
the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import audits as A
from tallyline.operators import ingest as I
from tallyline.operators import validate as V
from tallyline.plans.common import (
    LATE_DAYS,
    LEDGER_TYPED_SQL,
    REJECTED_SQL,
    RUN_BATCH_SQL,
    STATEMENT_TYPED_SQL,
    open_tables,
    rejected_files,
    typed_lines,
)
from tallyline.plans import state
from tallyline.plans.state import publish
from tallyline.session import work_path


def read_ledger_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered system line typed by position (amount, direction, zone-less time), flagged when the loader must not accept it."""
    return V.read_ledger_csv(open_tables(spark, folder).ledger_lines)


READ_LEDGER_CSV_SQL = (
    "SELECT file_name, line_no, trx_id, amount, type, transaction_time, reason IS NULL AS line_ok FROM ("
    + LEDGER_TYPED_SQL + ")"
)


def read_statement_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered bank line of all banks typed by position (signed amount, date), flagged when the loader must not accept it."""
    return V.read_statement_csv(open_tables(spark, folder).statement_lines)


READ_STATEMENT_CSV_SQL = (
    "SELECT file_name, line_no, statement_id, amount, date, reason IS NULL AS line_ok FROM ("
    + STATEMENT_TYPED_SQL + ")"
)


def reject_bad_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered files that must not load at all: how many bad lines each has and where the first one is."""
    led, st = typed_lines(open_tables(spark, folder))
    return V.reject_bad_files(led, st)


REJECT_BAD_FILES_SQL = (
    "SELECT file_name, 'system_trx' AS folder, count(*) AS bad_lines, min(line_no) AS first_bad_line FROM ("
    + LEDGER_TYPED_SQL + ") WHERE reason IS NOT NULL GROUP BY file_name "
    "UNION ALL SELECT file_name, 'bank_trx', count(*), min(line_no) FROM ("
    + STATEMENT_TYPED_SQL + ") WHERE reason IS NOT NULL GROUP BY file_name"
)


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Bad lines with a reason, published as their own table apart from loaded data."""
    led, st = typed_lines(open_tables(spark, folder))
    path = publish(V.quarantine_bad_lines(led, st), work_path(spark, "quarantine"), "quarantine")
    return spark.read.parquet(path)


QUARANTINE_BAD_LINES_SQL = (
    "SELECT 'system_trx' AS folder, file_name, line_no, reason, raw_amount FROM (" + LEDGER_TYPED_SQL
    + ") WHERE reason IS NOT NULL UNION ALL SELECT 'bank_trx', file_name, line_no, reason, raw_amount FROM ("
    + STATEMENT_TYPED_SQL + ") WHERE reason IS NOT NULL"
)


def assign_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The run batch linking both sides (the last system file by name) and the number of files per side."""
    return I.assign_batch(open_tables(spark, folder).feed_files)


ASSIGN_BATCH_SQL = """
SELECT max(CASE WHEN folder = 'system_trx' THEN file_name END) AS batch,
       count(CASE WHEN folder = 'system_trx' THEN 1 END) AS system_files,
       count(CASE WHEN folder = 'bank_trx' THEN 1 END) AS bank_files
FROM feed_files
"""


def derive_bank_code(spark: SparkSession, folder: str) -> DataFrame:
    """Bank code of every bank file from its name, and whether the bank directory knows it."""
    t = open_tables(spark, folder)
    return I.derive_bank_code(t.feed_files, t.bank_directory)


DERIVE_BANK_CODE_SQL = """
SELECT f.file_name, upper(split_part(f.file_name, '_', 1)) AS bank,
       EXISTS (SELECT 1 FROM bank_directory d WHERE d.bank_code = upper(split_part(f.file_name, '_', 1))) AS known
FROM feed_files f WHERE f.folder = 'bank_trx'
"""


def normalize_statement_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted bank lines with their signed amount split into a magnitude and a direction."""
    t = open_tables(spark, folder)
    led, st = typed_lines(t)
    acc = V.accepted(st, rejected_files(led, st))
    return I.normalize_statement_amounts(acc).select(
        "file_name", "line_no", "statement_id", "bank", "amount_signed", "amount", "type")


NORMALIZE_STATEMENT_AMOUNTS_SQL = (
    "SELECT file_name, line_no, statement_id, bank, amount AS amount_signed, abs(amount) AS amount, "
    "CASE WHEN amount < 0 THEN 'DEBIT' ELSE 'CREDIT' END AS type FROM (" + STATEMENT_TYPED_SQL + ") "
    "WHERE file_name NOT IN (" + REJECTED_SQL + ")"
)


def _store_root(spark: SparkSession, folder: str, name: str) -> str:
    """A fresh state folder whose table ``name`` starts as the folder's stored table (referenced, not copied)."""
    root = work_path(spark, "stores")
    state.adopt(spark, root, name, f"{folder.rstrip('/')}/{name}.parquet")
    return root


def load_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The new ledger store: the stored rows plus the first accepted line of every new id.

    Only the new rows are written, as a committed addition beside the store
    that was read; the result is read back from the committed table.
    """
    t = open_tables(spark, folder)
    led, st = typed_lines(t)
    root = _store_root(spark, folder, "ledger_store")
    new = I.new_ledger_rows(led, rejected_files(led, st), t.ledger_store).select(*I.LEDGER_COLUMNS)
    state.append(new, root, "ledger_store")
    return state.read_table(spark, root, "ledger_store")


LOAD_LEDGER_SQL = (
    "SELECT trx_id, amount, type, transaction_time, batch FROM ledger_store UNION ALL "
    "SELECT trx_id, amount, type, transaction_time, file_name FROM ("
    "  SELECT *, row_number() OVER (PARTITION BY trx_id ORDER BY file_name, line_no) AS r FROM ("
    + LEDGER_TYPED_SQL + ") WHERE file_name NOT IN (" + REJECTED_SQL + ")"
    ") WHERE r = 1 AND trx_id NOT IN (SELECT trx_id FROM ledger_store)"
)


def load_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The new statement store; every newly loaded line takes the run batch. Only new rows are written."""
    t = open_tables(spark, folder)
    led, st = typed_lines(t)
    batch = I.run_batch(t.feed_files)
    root = _store_root(spark, folder, "statement_store")
    new = I.new_statement_rows(st, rejected_files(led, st), t.statement_store, batch).select(*I.STATEMENT_COLUMNS)
    state.append(new, root, "statement_store")
    return state.read_table(spark, root, "statement_store")


LOAD_STATEMENTS_SQL = (
    "SELECT statement_id, amount, type, bank, date, batch FROM statement_store UNION ALL "
    "SELECT statement_id, abs(amount), CASE WHEN amount < 0 THEN 'DEBIT' ELSE 'CREDIT' END, bank, date, ("
    + RUN_BATCH_SQL + ") FROM ("
    "  SELECT *, row_number() OVER (PARTITION BY statement_id ORDER BY file_name, line_no) AS r FROM ("
    + STATEMENT_TYPED_SQL + ") WHERE file_name NOT IN (" + REJECTED_SQL + ")"
    ") WHERE r = 1 AND statement_id NOT IN (SELECT statement_id FROM statement_store)"
)


def superseded_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines that first-wins loading drops, who won (the store or an earlier line) and whether contents agree."""
    t = open_tables(spark, folder)
    led, st = typed_lines(t)
    return I.superseded_lines(led, st, rejected_files(led, st), t.ledger_store, t.statement_store)


SUPERSEDED_LINES_SQL = (
    "WITH led AS (SELECT * FROM (" + LEDGER_TYPED_SQL + ") WHERE file_name NOT IN (" + REJECTED_SQL + ")), "
    "led_first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trx_id ORDER BY file_name, line_no) r "
    "  FROM led) WHERE r = 1), "
    "st AS (SELECT file_name, line_no, statement_id, abs(amount) AS amount, "
    "  CASE WHEN amount < 0 THEN 'DEBIT' ELSE 'CREDIT' END AS type, bank, date FROM ("
    + STATEMENT_TYPED_SQL + ") WHERE file_name NOT IN (" + REJECTED_SQL + ")), "
    "st_first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY statement_id ORDER BY file_name, line_no) r "
    "  FROM st) WHERE r = 1) "
    "SELECT 'ledger' AS side, l.file_name, l.line_no, l.trx_id AS id, "
    "  CASE WHEN s.trx_id IS NOT NULL THEN 'store' ELSE 'line' END AS winner, "
    "  CASE WHEN s.trx_id IS NOT NULL THEN "
    "    l.amount IS NOT DISTINCT FROM s.amount AND l.type IS NOT DISTINCT FROM s.type "
    "    AND l.transaction_time IS NOT DISTINCT FROM s.transaction_time "
    "  ELSE l.amount IS NOT DISTINCT FROM f.amount AND l.type IS NOT DISTINCT FROM f.type "
    "    AND l.transaction_time IS NOT DISTINCT FROM f.transaction_time END AS same_content "
    "FROM led l LEFT JOIN ledger_store s ON s.trx_id = l.trx_id JOIN led_first f ON f.trx_id = l.trx_id "
    "WHERE s.trx_id IS NOT NULL OR NOT (l.file_name = f.file_name AND l.line_no = f.line_no) "
    "UNION ALL "
    "SELECT 'bank', l.file_name, l.line_no, l.statement_id, "
    "  CASE WHEN s.statement_id IS NOT NULL THEN 'store' ELSE 'line' END, "
    "  CASE WHEN s.statement_id IS NOT NULL THEN "
    "    l.amount IS NOT DISTINCT FROM s.amount AND l.type IS NOT DISTINCT FROM s.type "
    "    AND l.bank IS NOT DISTINCT FROM s.bank AND l.date IS NOT DISTINCT FROM s.date "
    "  ELSE l.amount IS NOT DISTINCT FROM f.amount AND l.type IS NOT DISTINCT FROM f.type "
    "    AND l.bank IS NOT DISTINCT FROM f.bank AND l.date IS NOT DISTINCT FROM f.date END "
    "FROM st l LEFT JOIN statement_store s ON s.statement_id = l.statement_id "
    "JOIN st_first f ON f.statement_id = l.statement_id "
    "WHERE s.statement_id IS NOT NULL OR NOT (l.file_name = f.file_name AND l.line_no = f.line_no)"
)


def missing_bank_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Active banks of the directory that sent no accepted statement file in the delivery."""
    t = open_tables(spark, folder)
    led, st = typed_lines(t)
    return I.missing_bank_feeds(t.bank_directory, t.feed_files, rejected_files(led, st))


MISSING_BANK_FEEDS_SQL = (
    "SELECT bank_code, bank_name FROM bank_directory WHERE active AND bank_code NOT IN ("
    "  SELECT upper(split_part(file_name, '_', 1)) FROM feed_files WHERE folder = 'bank_trx' "
    "  AND file_name NOT IN (" + REJECTED_SQL + "))"
)


def feed_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """One line per delivered file: side, bank, lines, distinct ids, date span and whether it loads."""
    t = open_tables(spark, folder)
    led, st = typed_lines(t)
    return I.feed_file_inventory(t.feed_files, led, st, rejected_files(led, st))


FEED_FILE_INVENTORY_SQL = (
    "WITH lines AS (SELECT file_name, trx_id AS id, CAST(transaction_time AS DATE) AS d FROM ("
    + LEDGER_TYPED_SQL + ") UNION ALL SELECT file_name, statement_id, date FROM (" + STATEMENT_TYPED_SQL + ")), "
    "per AS (SELECT file_name, count(*) n, count(DISTINCT id) ids, min(d) lo, max(d) hi FROM lines GROUP BY 1) "
    "SELECT f.file_name, f.folder, CASE WHEN f.folder = 'bank_trx' THEN upper(split_part(f.file_name, '_', 1)) END "
    "  AS bank, f.received_at, coalesce(p.n, 0) AS data_lines, coalesce(p.ids, 0) AS distinct_ids, "
    "  p.lo AS min_date, p.hi AS max_date, f.file_name NOT IN (" + REJECTED_SQL + ") AS accepted "
    "FROM feed_files f LEFT JOIN per p USING (file_name)"
)


def header_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered files whose header line differs from the expected one (a warning; fields bind by position)."""
    return V.header_mismatches(open_tables(spark, folder).feed_files)


HEADER_MISMATCHES_SQL = """
SELECT file_name, folder, header_line FROM feed_files
WHERE header_line IS DISTINCT FROM CASE folder WHEN 'system_trx' THEN 'trxid,amount,type,transactiontime'
                                              WHEN 'bank_trx' THEN 'uniqueidentifier,amount,date' END
"""


def rounding_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered amounts with more than two decimals whose value changes when rounded on load."""
    t = open_tables(spark, folder)
    return V.rounding_changes(t.ledger_lines, t.statement_lines)


ROUNDING_CHANGES_SQL = """
SELECT 'ledger' AS side, file_name, line_no, amount AS raw_amount, TRY_CAST(amount AS DECIMAL(12,2)) AS amount
FROM ledger_lines
WHERE regexp_full_match(amount, '[+-]?[0-9]+\\.[0-9]{3,}')
  AND TRY_CAST(amount AS DECIMAL(38,20)) <> TRY_CAST(TRY_CAST(amount AS DECIMAL(12,2)) AS DECIMAL(38,20))
UNION ALL
SELECT 'bank', file_name, line_no, amount, TRY_CAST(amount AS DECIMAL(12,2))
FROM statement_lines
WHERE regexp_full_match(amount, '[+-]?[0-9]+\\.[0-9]{3,}')
  AND TRY_CAST(amount AS DECIMAL(38,20)) <> TRY_CAST(TRY_CAST(amount AS DECIMAL(12,2)) AS DECIMAL(38,20))
"""


def type_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct direction text on the ledger side, its count, and whether it can ever match."""
    t = open_tables(spark, folder)
    return A.type_value_counts(t.ledger_lines, t.ledger_store)


TYPE_VALUE_COUNTS_SQL = """
SELECT source, type, count(*) AS rows, coalesce(type IN ('DEBIT', 'CREDIT'), false) AS canonical FROM (
    SELECT 'lines' AS source, type FROM ledger_lines UNION ALL SELECT 'store', type FROM ledger_store
) GROUP BY source, type
"""


def duplicate_ledger_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids on two or more delivered system lines, with how far their contents disagree."""
    t = open_tables(spark, folder)
    led, _ = typed_lines(t)
    return A.duplicate_ledger_ids(led, t.ledger_store)


DUPLICATE_LEDGER_IDS_SQL = (
    "SELECT trx_id, count(*) AS lines, count(DISTINCT file_name) AS files, "
    "  count(DISTINCT (amount, type, transaction_time)) AS variants, "
    "  trx_id IN (SELECT trx_id FROM ledger_store) AS in_store "
    "FROM (" + LEDGER_TYPED_SQL + ") WHERE trx_id IS NOT NULL GROUP BY trx_id HAVING count(*) > 1"
)


def duplicate_statement_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Bank references on two or more delivered bank lines, within or across banks."""
    t = open_tables(spark, folder)
    _, st = typed_lines(t)
    return A.duplicate_statement_ids(st, t.statement_store)


DUPLICATE_STATEMENT_IDS_SQL = (
    "SELECT statement_id, count(*) AS lines, count(DISTINCT bank) AS banks, "
    "  count(DISTINCT (amount, date)) AS variants, "
    "  statement_id IN (SELECT statement_id FROM statement_store) AS in_store "
    "FROM (" + STATEMENT_TYPED_SQL + ") WHERE statement_id IS NOT NULL GROUP BY statement_id HAVING count(*) > 1"
)


def cross_bank_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Bank references used by two or more banks, which the global key merges so one bank loses its line."""
    t = open_tables(spark, folder)
    _, st = typed_lines(t)
    return A.cross_bank_id_collisions(st, t.statement_store)


CROSS_BANK_ID_COLLISIONS_SQL = (
    "SELECT statement_id, list_sort(list(DISTINCT bank)) AS banks FROM ("
    "  SELECT statement_id, bank FROM statement_store UNION ALL "
    "  SELECT uniqueidentifier, upper(split_part(file_name, '_', 1)) FROM statement_lines"
    ") WHERE statement_id IS NOT NULL GROUP BY statement_id HAVING count(DISTINCT bank) > 1"
)


def late_ledger_lines(spark: SparkSession, folder: str) -> DataFrame:
    """System lines whose file arrived more than a week after the transaction date."""
    led, _ = typed_lines(open_tables(spark, folder))
    return A.late_ledger_lines(led, LATE_DAYS)


LATE_LEDGER_LINES_SQL = (
    "SELECT file_name, line_no, trx_id, transaction_time, "
    "  CAST(CAST(received_at AS DATE) - CAST(transaction_time AS DATE) AS INTEGER) AS days_late "
    "FROM (" + LEDGER_TYPED_SQL + ") WHERE transaction_time IS NOT NULL "
    "AND CAST(received_at AS DATE) - CAST(transaction_time AS DATE) > 7"
)


def late_statement_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Bank lines whose file arrived more than a week after the statement date."""
    _, st = typed_lines(open_tables(spark, folder))
    return A.late_statement_lines(st, LATE_DAYS)


LATE_STATEMENT_LINES_SQL = (
    "SELECT file_name, line_no, statement_id, date, CAST(CAST(received_at AS DATE) - date AS INTEGER) AS days_late "
    "FROM (" + STATEMENT_TYPED_SQL + ") WHERE date IS NOT NULL AND CAST(received_at AS DATE) - date > 7"
)


