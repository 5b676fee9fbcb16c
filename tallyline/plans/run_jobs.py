"""The end-to-end runs over a folder of tables: full run, ingest only, matching only, restart, month-end close.

Each job starts a fresh state folder under the session's checkpoint folder
whose stores begin as the folder's stored tables (referenced, not copied),
and commits everything it writes there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import ingest as I
from tallyline.operators import matching as M
from tallyline.operators import validate as V
from tallyline.plans import profile_jobs as PJ
from tallyline.plans import reconcile as RC
from tallyline.plans.common import PERIOD_END, PERIOD_START, open_tables
from tallyline.session import output_path, work_path
from tallyline.sources import feeds


def _start(spark: SparkSession, folder: str) -> tuple[str, RC.Delivery]:
    root = work_path(spark, "state")
    RC.adopt_stores(spark, root, folder)
    t = open_tables(spark, folder)
    return root, RC.Delivery(t.ledger_lines, t.statement_lines, t.feed_files)


def run_reconciliation(spark: SparkSession, folder: str) -> RC.RunResult:
    root, delivery = _start(spark, folder)
    return RC.reconcile(delivery, RC.load_state(spark, root), PERIOD_START, PERIOD_END, root,
                        reports_root=root + "/reports")


def reconcile_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load the newest delivery, match the run batch over the month, keep the map, report; the totals."""
    return run_reconciliation(spark, folder).summary


def import_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest alone: the outcome of every delivered file after loading accepted lines first-wins."""
    root, delivery = _start(spark, folder)
    return RC.import_delivery(delivery, RC.load_state(spark, root), root).outcomes


def match_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """Matching alone on the stored tables for the latest stored batch; the totals."""
    root, _ = _start(spark, folder)
    stores = RC.load_state(spark, root)
    batch = M.latest_batch(stores.ledger)
    return RC.match_and_report(stores, batch, PERIOD_START, PERIOD_END, root, root + "/reports").summary


def reconcile_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The map after a run that stopped after its ingest phase and was then started again from its inputs."""
    root, delivery = _start(spark, folder)
    RC.import_delivery(delivery, RC.load_state(spark, root), root)
    rerun = RC.reconcile(delivery, RC.load_state(spark, root), PERIOD_START, PERIOD_END, root,
                         reports_root=root + "/reports")
    return rerun.match_map


def close_period(spark: SparkSession, folder: str) -> DataFrame:
    """Load the newest delivery, match everything stored, and total October's rows by what became of them.

    Stores, rejects, the match map and a table of all exceptions are committed under one state folder.
    """
    root, delivery = _start(spark, folder)
    return RC.close_period(delivery, RC.load_state(spark, root), PERIOD_START, PERIOD_END, root).totals


def trace_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """What the month-end run makes of every delivered line: rejected, superseded, out of scope, matched or unmatched."""
    t = open_tables(spark, folder)
    return RC.trace_delivery(RC.Delivery(t.ledger_lines, t.statement_lines, t.feed_files),
                             RC.Stores(t.ledger_store, t.statement_store, t.match_store), PERIOD_START, PERIOD_END)


def withdraw_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Take the latest stored batch back out of the stores and the match map; the rows removed and reopened."""
    root, _ = _start(spark, folder)
    return RC.withdraw_batch(spark, root, M.latest_batch(open_tables(spark, folder).ledger_store))


def sample_and_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Generate sample feeds, write them as CSV files and reconcile from those; every line with its partner.

    The run starts from empty stores, covers the generated week, and writes its reports.
    """
    rows = PJ.sample_rows(spark, folder)
    feeds_root = PJ.write_feeds(rows, output_path(spark, "walkthrough"))
    folders = f"{feeds_root}/system_trx", f"{feeds_root}/bank_trx"
    result = RC.reconcile_folders(spark, *folders, PJ.GENERATOR_END.date() - dt.timedelta(days=7), PJ.GENERATOR_END.date(),
                                  work_path(spark, "walkthrough-state"), output_path(spark, "walkthrough-reports"))
    ledger_lines, statement_lines, _ = feeds.read_delivery(spark, *folders)
    ledger = V.type_ledger_lines(ledger_lines).select(
        F.lit("ledger").alias("side"), "file_name", F.col("trx_id").alias("id"), F.lit(None).cast("string").alias("bank"), "amount", "type",
        F.to_date("transaction_time").alias("date"))
    bank = I.normalize_statement_amounts(V.type_statement_lines(statement_lines)).select(
        F.lit("bank").alias("side"), "file_name", F.col("statement_id").alias("id"), "bank", "amount", "type", "date")
    partner = lambda side, key, other: result.pairs.select(F.lit(side).alias("side"), F.col(key).alias("id"), F.col(other).alias("paired_id"))
    partners = partner("ledger", "trx_id", "statement_id").unionByName(partner("bank", "statement_id", "trx_id"))
    return ledger.unionByName(bank).join(partners, ["side", "id"], "left").select(
        "side", "file_name", "id", "bank", "amount", "type", "date", "paired_id")


def _load_sql() -> tuple[str, str]:
    from tallyline.plans.ingest_jobs import LOAD_LEDGER_SQL, LOAD_STATEMENTS_SQL

    return LOAD_LEDGER_SQL, LOAD_STATEMENTS_SQL


def _run_cte() -> str:
    from tallyline.plans.common import RUN_BATCH_SQL, pairs_sql

    new_ledger, new_statements = _load_sql()
    return (
        "WITH nl AS (" + new_ledger + "), ns AS (" + new_statements + "), "
        "sl AS (SELECT * FROM nl WHERE batch = (" + RUN_BATCH_SQL + ") AND CAST(transaction_time AS DATE) "
        "  BETWEEN DATE '2026-10-01' AND DATE '2026-10-31'), "
        "ss AS (SELECT * FROM ns WHERE batch = (" + RUN_BATCH_SQL + ") AND date "
        "  BETWEEN DATE '2026-10-01' AND DATE '2026-10-31'), "
        "p AS (" + pairs_sql("sl", "ss") + ") "
    )


def _trace_sql() -> str:
    from tallyline.plans.common import REJECTED_SQL
    from tallyline.plans.ingest_jobs import SUPERSEDED_LINES_SQL

    return (
        _run_cte() + ", late AS (" + SUPERSEDED_LINES_SQL + "), bad AS (" + REJECTED_SQL + "), "
        "d AS (SELECT 'ledger' AS side, file_name, line_no, trxid AS id, trxid IN (SELECT trx_id FROM sl) AS taken FROM ledger_lines "
        "  UNION ALL SELECT 'bank', file_name, line_no, uniqueidentifier, uniqueidentifier IN (SELECT statement_id FROM ss) FROM statement_lines), "
        "m AS (SELECT 'ledger' AS side, trx_id AS id, statement_id AS partner FROM p UNION ALL SELECT 'bank', statement_id, trx_id FROM p), "
        "o AS (SELECT d.*, partner, CASE WHEN file_name IN (FROM bad) THEN 'rejected' "
        "  WHEN (side, file_name, line_no) IN (SELECT (side, file_name, line_no) FROM late) THEN 'superseded' "
        "  WHEN NOT taken THEN 'out_of_scope' WHEN partner IS NOT NULL THEN 'matched' ELSE 'unmatched' END AS outcome "
        "  FROM d LEFT JOIN m USING (side, id)) "
        "SELECT side, file_name, line_no, id, outcome, CASE outcome WHEN 'matched' THEN partner END AS partner_id FROM o"
    )


# What the full run makes of every delivered line.
TRACE_DELIVERY_SQL = _trace_sql()

# Rows of the latest batch, and rows of others whose only pairs were with them.
WITHDRAW_BATCH_SQL = """
WITH x AS (SELECT max(batch) AS b FROM ledger_store),
r AS (SELECT 'ledger' AS side, trx_id AS id, batch FROM ledger_store UNION ALL SELECT 'bank', statement_id, batch FROM statement_store),
gone AS (SELECT side, id FROM r, x WHERE batch = b),
kept AS (SELECT * FROM match_store m WHERE NOT EXISTS (FROM gone WHERE side = 'ledger' AND id = m.trx_id)
         AND NOT EXISTS (FROM gone WHERE side = 'bank' AND id = m.statement_id)),
was AS (SELECT 'ledger' AS side, trx_id AS id FROM match_store UNION SELECT 'bank', statement_id FROM match_store),
still AS (SELECT 'ledger' AS side, trx_id AS id FROM kept UNION SELECT 'bank', statement_id FROM kept)
SELECT side, id, batch, 'removed' AS effect FROM r JOIN gone USING (side, id)
UNION ALL SELECT side, id, batch, 'reopened' FROM r JOIN was USING (side, id) ANTI JOIN still USING (side, id) ANTI JOIN gone USING (side, id)
"""

# Totals of the full run over the stores after loading the delivery.
RECONCILE_RUN_SQL = (
    _run_cte()
    + "SELECT (SELECT count(*) FROM sl) AS total_processed, (SELECT count(*) FROM p) AS total_matched, "
    "(SELECT count(*) FROM sl) - (SELECT count(*) FROM p) AS total_unmatched, "
    "(SELECT CAST(sum(amount) AS DECIMAL(22,2)) FROM sl) AS amount_all, "
    "(SELECT CAST(sum(amount) AS DECIMAL(22,2)) FROM p) AS amount_matched, "
    "CAST((SELECT sum(amount) FROM sl) - (SELECT sum(amount) FROM p) AS DECIMAL(22,2)) AS total_discrepancy"
)

# The map after the run: stored pairs minus in-scope ids, plus this run's pairs.
RECONCILE_RESTART_SQL = (
    _run_cte()
    + "SELECT trx_id, statement_id FROM match_store WHERE trx_id NOT IN (SELECT trx_id FROM sl) "
    "AND trx_id NOT IN (SELECT trx_id FROM p) UNION ALL SELECT trx_id, statement_id FROM p"
)


def _import_sql() -> str:
    from tallyline.plans.common import LEDGER_TYPED_SQL, REJECTED_SQL, STATEMENT_TYPED_SQL

    return (
        "WITH lines AS (SELECT file_name, line_no, trx_id AS id, 'l' AS side FROM (" + LEDGER_TYPED_SQL + ") "
        "  UNION ALL SELECT file_name, line_no, statement_id, 'b' FROM (" + STATEMENT_TYPED_SQL + ")), "
        "acc AS (SELECT * FROM lines WHERE file_name NOT IN (" + REJECTED_SQL + ")), "
        "firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY side, id ORDER BY file_name, line_no) r "
        "  FROM acc) WHERE r = 1), "
        "loaded AS (SELECT file_name, count(*) AS n FROM firsts WHERE "
        "  (side = 'l' AND id NOT IN (SELECT trx_id FROM ledger_store)) OR "
        "  (side = 'b' AND id NOT IN (SELECT statement_id FROM statement_store)) GROUP BY file_name), "
        "per AS (SELECT file_name, count(*) AS n FROM lines GROUP BY file_name) "
        "SELECT f.file_name, f.folder, CASE WHEN f.folder = 'bank_trx' THEN upper(split_part(f.file_name, '_', 1)) END "
        "  AS bank, CASE WHEN f.file_name IN (" + REJECTED_SQL + ") THEN 'rejected' ELSE 'accepted' END AS status, "
        "  coalesce(per.n, 0) AS data_lines, coalesce(loaded.n, 0) AS rows_loaded "
        "FROM feed_files f LEFT JOIN per USING (file_name) LEFT JOIN loaded USING (file_name)"
    )


# Outcome of every delivered file.
IMPORT_FEEDS_SQL = _import_sql()


def _match_and_report_sql() -> str:
    from tallyline.plans.match_jobs import RECONCILIATION_SUMMARY_SQL

    return RECONCILIATION_SUMMARY_SQL


# Matching alone gives the same totals as the summary of the latest stored batch.
MATCH_AND_REPORT_SQL = _match_and_report_sql()
