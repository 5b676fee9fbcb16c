"""Jobs over the stored tables: scoping, matching, totals, exception reports and the match map.

The run batch of these jobs is the latest stored batch (the greatest batch
of the ledger store); the close period is the whole month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import matching as M
from tallyline.operators import matchmap as MM
from tallyline.operators import reports as R
from tallyline.operators.lookup import rows_with_keys
from tallyline.plans.common import (
    LATEST_BATCH_SQL,
    PAIRS_SQL,
    PERIOD_END,
    PERIOD_START,
    WEEK_BANK,
    WEEK_END,
    WEEK_START,
    open_tables,
    pairs_sql,
)
from tallyline.plans import state
from tallyline.session import checkpointed, output_path, work_path
from tallyline.sources.feeds import write_reports as write_report_files


def _latest(t) -> str:
    return M.latest_batch(t.ledger_store)


def scope_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The latest batch's ledger rows transacted in the second week of the close, both ends inclusive."""
    t = open_tables(spark, folder)
    return M.scope_ledger(t.ledger_store, _latest(t), WEEK_START, WEEK_END)


SCOPE_LEDGER_SQL = (
    "SELECT * FROM ledger_store WHERE batch = (" + LATEST_BATCH_SQL + ") "
    "AND CAST(transaction_time AS DATE) BETWEEN DATE '2026-10-08' AND DATE '2026-10-14'"
)


def scope_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The latest batch's bank lines of one bank dated in the second week of the close."""
    t = open_tables(spark, folder)
    return M.scope_statements(t.statement_store, _latest(t), WEEK_START, WEEK_END, WEEK_BANK)


SCOPE_STATEMENTS_SQL = (
    "SELECT * FROM statement_store WHERE batch = (" + LATEST_BATCH_SQL + ") "
    "AND date BETWEEN DATE '2026-10-08' AND DATE '2026-10-14' AND bank = 'ARKA'"
)


def match_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every (ledger row, bank line) pair that shares a match key: the full candidate set, for audits."""
    t = open_tables(spark, folder)
    return M.match_candidates(t.ledger_store, t.statement_store)


MATCH_CANDIDATES_SQL = """
SELECT l.trx_id, b.statement_id, l.amount, l.type, b.bank, b.date, l.transaction_time, l.batch
FROM ledger_store l JOIN statement_store b
  ON b.batch = l.batch AND b.date = CAST(l.transaction_time AS DATE) AND b.type = l.type AND b.amount = l.amount
"""


def candidate_counts_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per match key on each side, the candidate pairs m x n and the one-to-one pairs min(m, n)."""
    t = open_tables(spark, folder)
    return M.candidate_counts_per_key(t.ledger_store, t.statement_store)


CANDIDATE_COUNTS_SQL = """
WITH m AS (SELECT batch, CAST(transaction_time AS DATE) AS date, type, amount, count(*) AS n FROM ledger_store
           WHERE batch IS NOT NULL AND transaction_time IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
           GROUP BY ALL),
     s AS (SELECT batch, date, type, amount, count(*) AS n FROM statement_store
           WHERE batch IS NOT NULL AND date IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
SELECT coalesce(m.batch, s.batch) AS batch, coalesce(m.date, s.date) AS date, coalesce(m.type, s.type) AS type,
       coalesce(m.amount, s.amount) AS amount, coalesce(m.n, 0) AS ledger_rows, coalesce(s.n, 0) AS statement_rows,
       coalesce(m.n, 0) * coalesce(s.n, 0) AS candidates, least(coalesce(m.n, 0), coalesce(s.n, 0)) AS pairs,
       least(coalesce(m.n, 0), coalesce(s.n, 0)) > 0 AND (coalesce(m.n, 0) > 1 OR coalesce(s.n, 0) > 1) AS tied
FROM m FULL JOIN s ON m.batch = s.batch AND m.date = s.date AND m.type = s.type AND m.amount = s.amount
"""
CANDIDATE_COUNTS_PER_KEY_SQL = CANDIDATE_COUNTS_SQL


def rank_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Every keyed row numbered within its side and key by id: the tie-break that decides who pairs with whom."""
    t = open_tables(spark, folder)
    return M.rank_ties(t.ledger_store, t.statement_store)


RANK_TIES_SQL = """
SELECT 'ledger' AS side, trx_id AS id, batch, CAST(transaction_time AS DATE) AS date, type, amount,
       CAST(row_number() OVER (PARTITION BY batch, CAST(transaction_time AS DATE), type, amount ORDER BY trx_id) AS INTEGER) AS rank
FROM ledger_store WHERE batch IS NOT NULL AND transaction_time IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
UNION ALL
SELECT 'bank', statement_id, batch, date, type, amount,
       CAST(row_number() OVER (PARTITION BY batch, date, type, amount ORDER BY statement_id) AS INTEGER)
FROM statement_store WHERE batch IS NOT NULL AND date IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
"""


def match_one_to_one(spark: SparkSession, folder: str) -> DataFrame:
    """One-to-one pairs of stored ledger rows and bank lines over all batches, ties broken by id."""
    t = open_tables(spark, folder)
    return M.match_one_to_one(t.ledger_store, t.statement_store)


MATCH_ONE_TO_ONE_SQL = PAIRS_SQL


def hot_match_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty match keys with the most candidate pairs, which dominate the cost of naive matching."""
    t = open_tables(spark, folder)
    return M.hot_match_keys(M.candidate_counts_per_key(t.ledger_store, t.statement_store))


HOT_MATCH_KEYS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY candidates DESC, batch, date, type, amount) AS INTEGER) AS position, "
    "batch, date, type, amount, ledger_rows, statement_rows, candidates FROM (" + CANDIDATE_COUNTS_SQL + ") "
    "WHERE candidates > 0 ORDER BY candidates DESC, batch, date, type, amount LIMIT 20"
)


def unmatchable_ledger_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ledger rows no bank line can ever match, with the first reason that applies."""
    return M.unmatchable_ledger_rows(open_tables(spark, folder).ledger_store)


UNMATCHABLE_LEDGER_ROWS_SQL = """
SELECT trx_id, batch, reason FROM (
  SELECT trx_id, batch, CASE
    WHEN amount IS NULL THEN 'null_amount'
    WHEN type IS NULL THEN 'null_type'
    WHEN type NOT IN ('DEBIT', 'CREDIT') THEN 'noncanonical_type'
    WHEN amount < 0 THEN 'negative_amount'
    WHEN amount = 0 AND type = 'DEBIT' THEN 'zero_debit'
    WHEN transaction_time IS NULL THEN 'null_time' END AS reason
  FROM ledger_store) WHERE reason IS NOT NULL
"""


def amount_discrepancy_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Unpaired ledger rows and bank lines that look like one transaction with another amount, one-to-one."""
    t = open_tables(spark, folder)
    _, ledger_left, bank_left = M.match_with_leftovers(t.ledger_store, t.statement_store)
    return M.near_miss_pairs(ledger_left, bank_left)


def amount_discrepancy_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored batch: near-miss pairs of unpaired rows and the sum of their absolute differences."""
    t = open_tables(spark, folder)
    _, ledger_left, bank_left = M.match_with_leftovers(t.ledger_store, t.statement_store)
    return M.discrepancy_totals(M.near_miss_pairs(ledger_left, bank_left))


def _period_run(t):
    batch = _latest(t)
    led = M.scope_ledger(t.ledger_store, batch, PERIOD_START, PERIOD_END)
    st = M.scope_statements(t.statement_store, batch, PERIOD_START, PERIOD_END)
    return batch, led, st


def reconciliation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The six headline totals of the month-end reconciliation of the latest stored batch."""
    t = open_tables(spark, folder)
    _, led, st = _period_run(t)
    return R.reconciliation_summary(led, M.match_one_to_one(led, st))


SCOPED_LEDGER_SQL = (
    "SELECT * FROM ledger_store WHERE batch = (" + LATEST_BATCH_SQL + ") "
    "AND CAST(transaction_time AS DATE) BETWEEN DATE '2026-10-01' AND DATE '2026-10-31'"
)
SCOPED_STATEMENTS_SQL = (
    "SELECT * FROM statement_store WHERE batch = (" + LATEST_BATCH_SQL + ") "
    "AND date BETWEEN DATE '2026-10-01' AND DATE '2026-10-31'"
)
SCOPED_PAIRS_SQL = (
    "SELECT * FROM (" + PAIRS_SQL + ") WHERE batch = (" + LATEST_BATCH_SQL + ") "
    "AND date BETWEEN DATE '2026-10-01' AND DATE '2026-10-31'"
)
RECONCILIATION_SUMMARY_SQL = (
    "WITH s AS (SELECT count(*) AS processed, CAST(sum(amount) AS DECIMAL(22,2)) AS amount_all FROM ("
    + SCOPED_LEDGER_SQL + ")), "
    "p AS (SELECT count(*) AS matched, CAST(sum(amount) AS DECIMAL(22,2)) AS amount_matched FROM ("
    + SCOPED_PAIRS_SQL + ")) "
    "SELECT processed AS total_processed, matched AS total_matched, processed - matched AS total_unmatched, "
    "amount_all, amount_matched, CAST(amount_all - amount_matched AS DECIMAL(22,2)) AS total_discrepancy FROM s, p"
)


def unmatched_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """In-scope ledger rows of the latest batch that the stored map does not pair, in report order."""
    t = open_tables(spark, folder)
    _, led, _ = _period_run(t)
    return R.unmatched_ledger(led, t.match_store)


UNMATCHED_LEDGER_SQL = (
    "SELECT row_number() OVER (ORDER BY transaction_time, amount NULLS LAST, trx_id) AS report_order, "
    "trx_id, amount, type, transaction_time, batch FROM (" + SCOPED_LEDGER_SQL + ") "
    "WHERE trx_id NOT IN (SELECT trx_id FROM match_store WHERE trx_id IS NOT NULL)"
)


def unmatched_statements(spark: SparkSession, folder: str) -> DataFrame:
    """In-scope bank lines of the latest batch that no stored pair claims, per bank in report order."""
    t = open_tables(spark, folder)
    _, _, st = _period_run(t)
    return R.unmatched_statements(st, t.match_store)


UNMATCHED_STATEMENTS_SQL = (
    "SELECT bank, row_number() OVER (PARTITION BY bank ORDER BY date, amount NULLS LAST, statement_id) "
    "AS report_order, statement_id, amount, type, date, batch FROM (" + SCOPED_STATEMENTS_SQL + ") "
    "WHERE statement_id NOT IN (SELECT statement_id FROM match_store WHERE statement_id IS NOT NULL)"
)


def _reports(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Write the unmatched reports; returns their ledger rows, bank rows and the names of the bank files."""
    t = open_tables(spark, folder)
    _, led, st = _period_run(t)
    led_rows = checkpointed(R.unmatched_ledger(led, t.match_store))
    bank_rows = checkpointed(R.unmatched_statements(st, t.match_store))
    banks = [r[0] for r in st.select(R.bank_report_name(F.col("bank"))).distinct().collect()]
    write_report_files(R.ledger_report_text(led_rows), R.bank_report_text(bank_rows), banks, output_path(spark, "reports"))
    return led_rows, bank_rows, banks


def write_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the unmatched reports as CSV and return the data lines written."""
    led_rows, bank_rows, _ = _reports(spark, folder)
    return R.report_lines(led_rows, bank_rows)


def write_reports_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the unmatched reports as CSV and return every record as its file holds it, header included."""
    return R.report_records(*_reports(spark, folder))


def summary_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per batch and transaction date over every stored batch, for daily sign-off."""
    t = open_tables(spark, folder)
    return R.summary_by_day(t.ledger_store, M.match_one_to_one(t.ledger_store, t.statement_store))


SUMMARY_BY_DAY_SQL = (
    "WITH l AS (SELECT batch, CAST(transaction_time AS DATE) AS date, count(*) AS processed, "
    "  CAST(sum(amount) AS DECIMAL(22,2)) AS amount_all FROM ledger_store WHERE transaction_time IS NOT NULL "
    "  GROUP BY ALL), "
    "p AS (SELECT batch, date, count(*) AS matched, CAST(sum(amount) AS DECIMAL(22,2)) AS amount_matched FROM ("
    + PAIRS_SQL + ") GROUP BY ALL) "
    "SELECT l.batch, l.date, l.processed, coalesce(p.matched, 0) AS matched, l.amount_all, p.amount_matched, "
    "CAST(l.amount_all - p.amount_matched AS DECIMAL(22,2)) AS unmatched_amount "
    "FROM l LEFT JOIN p ON p.batch = l.batch AND p.date = l.date"
)


def summary_by_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Matched and unmatched bank lines and amounts per batch and bank."""
    t = open_tables(spark, folder)
    return R.summary_by_bank(t.statement_store, M.match_one_to_one(t.ledger_store, t.statement_store))


SUMMARY_BY_BANK_SQL = (
    "WITH p AS (SELECT statement_id FROM (" + PAIRS_SQL + ")) "
    "SELECT batch, bank, count(*) AS lines, count(p.statement_id) AS matched_lines, "
    "count(*) - count(p.statement_id) AS unmatched_lines, CAST(sum(amount) AS DECIMAL(22,2)) AS amount_lines, "
    "CAST(sum(CASE WHEN p.statement_id IS NULL THEN amount END) AS DECIMAL(22,2)) AS amount_unmatched "
    "FROM statement_store s LEFT JOIN p USING (statement_id) GROUP BY batch, bank"
)


def unmatched_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Unpaired rows on both sides grouped by age in days at the close of the month."""
    t = open_tables(spark, folder)
    pairs = M.match_one_to_one(t.ledger_store, t.statement_store)
    return R.unmatched_aging(t.ledger_store, t.statement_store, pairs, PERIOD_END)


UNMATCHED_AGING_SQL = (
    "WITH p AS (" + PAIRS_SQL + "), u AS ("
    "  SELECT 'ledger' AS side, CAST(NULL AS VARCHAR) AS bank, CAST(transaction_time AS DATE) AS d, amount "
    "  FROM ledger_store WHERE trx_id NOT IN (SELECT trx_id FROM p) "
    "  UNION ALL SELECT 'bank', bank, date, amount FROM statement_store "
    "  WHERE statement_id NOT IN (SELECT statement_id FROM p)) "
    "SELECT side, bank, CASE WHEN d IS NULL THEN 'unknown' WHEN DATE '2026-10-31' - d <= 2 THEN '0-2' "
    "  WHEN DATE '2026-10-31' - d <= 7 THEN '3-7' WHEN DATE '2026-10-31' - d <= 14 THEN '8-14' ELSE '15+' END "
    "  AS bucket, count(*) AS items, CAST(sum(amount) AS DECIMAL(22,2)) AS amount FROM u GROUP BY ALL"
)


def daily_flow_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger and bank money per day and direction, a cross-check independent of pairing."""
    t = open_tables(spark, folder)
    return R.daily_flow_comparison(t.ledger_store, t.statement_store)


DAILY_FLOW_COMPARISON_SQL = """
WITH l AS (SELECT CAST(transaction_time AS DATE) AS date, type, count(*) AS n, sum(amount) AS a FROM ledger_store
           WHERE transaction_time IS NOT NULL AND type IN ('DEBIT', 'CREDIT') GROUP BY ALL),
     b AS (SELECT date, type, count(*) AS n, sum(amount) AS a FROM statement_store
           WHERE date IS NOT NULL AND type IN ('DEBIT', 'CREDIT') GROUP BY ALL)
SELECT coalesce(l.date, b.date) AS date, coalesce(l.type, b.type) AS type,
       coalesce(l.n, 0) AS ledger_rows, CAST(coalesce(l.a, 0) AS DECIMAL(22,2)) AS ledger_amount,
       coalesce(b.n, 0) AS bank_rows, CAST(coalesce(b.a, 0) AS DECIMAL(22,2)) AS bank_amount,
       CAST(coalesce(l.a, 0) - coalesce(b.a, 0) AS DECIMAL(22,2)) AS difference
FROM l FULL JOIN b ON l.date = b.date AND l.type = b.type
"""


def batch_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Rows on each side and the dates they cover, per stored batch."""
    t = open_tables(spark, folder)
    return R.batch_inventory(t.ledger_store, t.statement_store)


BATCH_INVENTORY_SQL = """
SELECT batch, count(CASE WHEN s = 'l' THEN 1 END) AS ledger_rows, count(CASE WHEN s = 'b' THEN 1 END) AS statement_rows,
       min(d) AS first_date, max(d) AS last_date
FROM (SELECT batch, 'l' AS s, CAST(transaction_time AS DATE) AS d FROM ledger_store
      UNION ALL SELECT batch, 'b', date FROM statement_store) GROUP BY batch
"""


def _map_root(spark: SparkSession, folder: str) -> str:
    """A fresh state folder whose map starts as the folder's stored map (referenced, not copied)."""
    root = work_path(spark, "maps")
    state.adopt(spark, root, "match_map", f"{folder.rstrip('/')}/match_store.parquet")
    return root


def _commit_map_change(spark: SparkSession, folder: str, pairs: DataFrame, dropped: DataFrame) -> DataFrame:
    root = _map_root(spark, folder)
    state.append_delta(pairs.select(*MM.MAP_COLUMNS), dropped.select("trx_id").distinct(), root, "match_map")
    return state.read_table(spark, root, "match_map")


def _batch_pairs(t, batch: str) -> DataFrame:
    """One-to-one pairs of a batch; both stores are filtered before they are matched."""
    own = F.col("batch") == batch
    return checkpointed(M.match_one_to_one(t.ledger_store.where(own), t.statement_store.where(own)))


def upsert_match_map(spark: SparkSession, folder: str) -> DataFrame:
    """Plain upsert of the latest batch's pairs: new ids added, known ids take the new bank id, the rest kept.

    The change is committed beside the stored map (never over it) and the
    new map is read back.
    """
    t = open_tables(spark, folder)
    pairs = _batch_pairs(t, _latest(t))
    return _commit_map_change(spark, folder, pairs, pairs)


BATCH_PAIRS_SQL = "SELECT * FROM (" + PAIRS_SQL + ") WHERE batch = (" + LATEST_BATCH_SQL + ")"
UPSERT_MATCH_MAP_SQL = (
    "SELECT trx_id, statement_id FROM match_store WHERE trx_id NOT IN (SELECT trx_id FROM (" + BATCH_PAIRS_SQL
    + ")) UNION ALL SELECT trx_id, statement_id FROM (" + BATCH_PAIRS_SQL + ")"
)


def upsert_match_map_scoped(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert after dropping the stored pairs of in-scope ledger rows, so displaced matches do not linger.

    Only the change (dropped ids and new pairs) is committed beside the stored map.
    """
    t = open_tables(spark, folder)
    batch = _latest(t)
    scope = M.scope_ledger(t.ledger_store, batch, PERIOD_START, PERIOD_END)
    pairs = _batch_pairs(t, batch)
    return _commit_map_change(spark, folder, pairs, scope.select("trx_id").unionByName(pairs.select("trx_id")))


UPSERT_MATCH_MAP_SCOPED_SQL = (
    "SELECT trx_id, statement_id FROM match_store WHERE trx_id NOT IN (SELECT trx_id FROM (" + BATCH_PAIRS_SQL
    + ")) AND trx_id NOT IN (SELECT trx_id FROM (" + SCOPED_LEDGER_SQL + ")) "
    "UNION ALL SELECT trx_id, statement_id FROM (" + BATCH_PAIRS_SQL + ")"
)


def carry_over_match(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows left open by their own run, paired with bank lines that another run loaded.

    The pairs also enter the stored match map, in place of stored pairs of the same trx_id.
    """
    t = open_tables(spark, folder)
    _, ledger_left, bank_left = M.match_with_leftovers(t.ledger_store, t.statement_store)
    pairs = checkpointed(M.carry_over_pairs(ledger_left, bank_left))
    _commit_map_change(spark, folder, pairs, pairs)
    return pairs


CARRY_OVER_MATCH_SQL = (
    "WITH p AS (" + PAIRS_SQL + "), "
    "l AS (SELECT trx_id, amount, type, transaction_time, '' AS batch FROM ledger_store "
    "  WHERE trx_id NOT IN (SELECT trx_id FROM p)), "
    "b AS (SELECT statement_id, amount, type, bank, date, '' AS batch FROM statement_store "
    "  WHERE statement_id NOT IN (SELECT statement_id FROM p)), "
    "c AS (" + pairs_sql("l", "b") + ") "
    "SELECT c.trx_id, c.statement_id, c.date, c.type, c.amount, c.bank, ls.batch AS ledger_batch, "
    "ss.batch AS statement_batch FROM c JOIN ledger_store ls USING (trx_id) JOIN statement_store ss USING (statement_id)"
)


def match_next_day_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows open after all runs, paired with bank lines posted a day later, so that nobody chases them as missing.

    The pairs also enter the stored match map, in place of stored pairs of the same trx_id.
    """
    t = open_tables(spark, folder)
    _, ledger_left, bank_left = M.match_with_leftovers(t.ledger_store, t.statement_store)
    any_batch = F.lit("")
    _, ledger_open, bank_open = M.match_with_leftovers(ledger_left.withColumn("batch", any_batch), bank_left.withColumn("batch", any_batch))
    pairs = checkpointed(M.next_day_pairs(ledger_open, bank_open))
    _commit_map_change(spark, folder, pairs, pairs)
    return pairs


MATCH_NEXT_DAY_POSTINGS_SQL = (
    "WITH p AS (" + PAIRS_SQL + "), "
    "l AS (SELECT * REPLACE ('' AS batch) FROM ledger_store WHERE trx_id NOT IN (SELECT trx_id FROM p)), "
    "b AS (SELECT * REPLACE ('' AS batch) FROM statement_store WHERE statement_id NOT IN (SELECT statement_id FROM p)), "
    "c AS (" + pairs_sql("l", "b") + "), "
    "l2 AS (SELECT * FROM l WHERE trx_id NOT IN (SELECT trx_id FROM c)), "
    "b2 AS (SELECT * REPLACE (date - 1 AS date) FROM b WHERE statement_id NOT IN (SELECT statement_id FROM c)) "
    "SELECT trx_id, statement_id, date AS ledger_date, date + 1 AS statement_date, type, amount, bank FROM (" + pairs_sql("l2", "b2") + ")"
)


def roll_forward_open_items(spark: SparkSession, folder: str) -> DataFrame:
    """What each run inherited, loaded, cleared and left open on either side, rolled forward from run to run."""
    t = open_tables(spark, folder)
    return R.roll_forward_open_items(t.ledger_store, t.statement_store)


ROLL_FORWARD_OPEN_ITEMS_SQL = """
WITH r AS (SELECT batch, CAST(transaction_time AS DATE) AS d, type, amount, 1 AS l, 0 AS b FROM ledger_store
           UNION ALL SELECT batch, date, type, amount, 0, 1 FROM statement_store),
x AS (SELECT DISTINCT batch FROM r),
k AS (SELECT x.batch, d, type, amount, sum(l) AS l, sum(b) AS b,
             CASE WHEN d IS NULL OR type IS NULL OR amount IS NULL THEN 0 ELSE least(sum(l), sum(b)) END AS p
      FROM x JOIN r ON r.batch <= x.batch GROUP BY x.batch, d, type, amount),
s AS (SELECT batch, 'ledger' AS side, sum(l - p) AS closing, sum(amount * (l - p)) FILTER (l > p) AS money FROM k GROUP BY batch
      UNION ALL SELECT batch, 'bank', sum(b - p), sum(amount * (b - p)) FILTER (b > p) FROM k GROUP BY batch),
n AS (SELECT batch, sum(l) AS l, sum(b) AS b FROM r GROUP BY batch),
o AS (SELECT s.*, coalesce(lag(closing) OVER (PARTITION BY side ORDER BY batch), 0) AS opening,
             CASE side WHEN 'ledger' THEN l ELSE b END AS loaded FROM s JOIN n USING (batch))
SELECT batch, side, CAST(opening AS BIGINT) AS opening, CAST(loaded AS BIGINT) AS loaded, CAST(opening + loaded - closing AS BIGINT) AS cleared,
       CAST(closing AS BIGINT) AS closing, CAST(money AS DECIMAL(22,2)) AS closing_amount FROM o
"""


def explain_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Why every unpaired stored row is open: another run, another amount, an error, or truly missing."""
    t = open_tables(spark, folder)
    _, ledger_left, bank_left = M.match_with_leftovers(t.ledger_store, t.statement_store)
    return M.explain_exceptions(ledger_left, bank_left).drop("date")


def map_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What a scoped upsert of the latest batch's pairs changes in the stored map, per trx_id.

    Only the run's in-scope and newly paired trx_ids can change, so just
    their stored pairs are looked up (probing the map, not shuffling it).
    """
    t = open_tables(spark, folder)
    batch = _latest(t)
    scope = M.scope_ledger(t.ledger_store, batch, PERIOD_START, PERIOD_END)
    pairs = _batch_pairs(t, batch)
    touched = scope.select("trx_id").unionByName(pairs.select("trx_id"))
    old = rows_with_keys(t.match_store, touched, "trx_id")
    return MM.map_changes(old, MM.upsert_match_map(old, pairs, scope=scope))


MAP_CHANGES_SQL = (
    "WITH n AS (" + UPSERT_MATCH_MAP_SCOPED_SQL + ") "
    "SELECT coalesce(o.trx_id, n.trx_id) AS trx_id, CASE WHEN o.trx_id IS NULL THEN 'added' "
    "WHEN n.trx_id IS NULL THEN 'removed' ELSE 'changed' END AS change, "
    "o.statement_id AS old_statement_id, n.statement_id AS new_statement_id "
    "FROM match_store o FULL JOIN n ON o.trx_id = n.trx_id "
    "WHERE o.trx_id IS NULL OR n.trx_id IS NULL OR o.statement_id IS DISTINCT FROM n.statement_id"
)


def repair_match_map(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the stored pairs that still hold, drop the rest, pair the rows this frees; what became of every trx_id.

    Only the change is committed beside the stored map, under one marker.
    """
    t = open_tables(spark, folder)
    repaired = MM.repair_match_map(t.match_store, t.ledger_store, t.statement_store)
    changes = checkpointed(MM.map_changes(t.match_store, repaired, with_kept=True))
    changed = changes.where(F.col("change") != "kept")
    new = changed.where(F.col("change") != "removed").select("trx_id", F.col("new_statement_id").alias("statement_id"))
    _commit_map_change(spark, folder, new, changed)
    return changes


REPAIR_MATCH_MAP_SQL = (
    "WITH v AS (SELECT m.trx_id, m.statement_id, row_number() OVER (PARTITION BY m.statement_id ORDER BY m.trx_id) AS r "
    "  FROM match_store m JOIN ledger_store l ON l.trx_id = m.trx_id JOIN statement_store s ON s.statement_id = m.statement_id "
    "  AND s.date = CAST(l.transaction_time AS DATE) AND s.type = l.type AND s.amount = l.amount), "
    "k AS (SELECT trx_id, statement_id FROM v WHERE r = 1), "
    "l1 AS (SELECT * FROM ledger_store WHERE trx_id NOT IN (SELECT trx_id FROM k)), "
    "s1 AS (SELECT * FROM statement_store WHERE statement_id NOT IN (SELECT statement_id FROM k)), "
    "p1 AS (" + pairs_sql("l1", "s1") + "), "
    "l2 AS (SELECT * REPLACE ('' AS batch) FROM l1 WHERE trx_id NOT IN (SELECT trx_id FROM p1)), "
    "s2 AS (SELECT * REPLACE ('' AS batch) FROM s1 WHERE statement_id NOT IN (SELECT statement_id FROM p1)), "
    "p2 AS (" + pairs_sql("l2", "s2") + "), "
    "n AS (FROM k UNION ALL SELECT trx_id, statement_id FROM p1 UNION ALL SELECT trx_id, statement_id FROM p2) "
    "SELECT coalesce(o.trx_id, n.trx_id) AS trx_id, CASE WHEN o.trx_id IS NULL THEN 'added' WHEN n.trx_id IS NULL THEN 'removed' "
    "  WHEN o.statement_id = n.statement_id THEN 'kept' ELSE 'changed' END AS change, "
    "  o.statement_id AS old_statement_id, n.statement_id AS new_statement_id FROM match_store o FULL JOIN n ON o.trx_id = n.trx_id"
)


def map_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Bank lines claimed by more than one ledger row in the stored map, the trace of stale pairs."""
    return MM.map_conflicts(open_tables(spark, folder).match_store)


MAP_CONFLICTS_SQL = """
SELECT statement_id, count(*) AS claims, list_sort(list(trx_id)) AS trx_ids FROM match_store
WHERE statement_id IS NOT NULL GROUP BY statement_id HAVING count(*) > 1
"""


def orphan_map_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pairs that point at a ledger row or bank line which no store holds."""
    t = open_tables(spark, folder)
    return MM.orphan_map_pairs(t.match_store, t.ledger_store, t.statement_store)


ORPHAN_MAP_PAIRS_SQL = """
SELECT trx_id, statement_id, CASE WHEN l AND s THEN 'both' WHEN l THEN 'ledger' ELSE 'bank' END AS missing FROM (
  SELECT trx_id, statement_id, trx_id NOT IN (SELECT trx_id FROM ledger_store) AS l,
         statement_id IS NULL OR statement_id NOT IN (SELECT statement_id FROM statement_store) AS s
  FROM match_store) WHERE l OR s
"""


def map_key_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pairs whose two sides no longer agree on batch, date, direction or amount."""
    t = open_tables(spark, folder)
    return MM.map_key_mismatches(t.match_store, t.ledger_store, t.statement_store)


MAP_KEY_MISMATCHES_SQL = """
SELECT trx_id, statement_id, differs FROM (
  SELECT m.trx_id, m.statement_id, list_filter([
      CASE WHEN l.batch IS NULL OR s.batch IS NULL OR l.batch <> s.batch THEN 'batch' END,
      CASE WHEN l.transaction_time IS NULL OR s.date IS NULL OR CAST(l.transaction_time AS DATE) <> s.date THEN 'date' END,
      CASE WHEN l.type IS NULL OR s.type IS NULL OR l.type <> s.type THEN 'type' END,
      CASE WHEN l.amount IS NULL OR s.amount IS NULL OR l.amount <> s.amount THEN 'amount' END], lambda x: x IS NOT NULL) AS differs
  FROM match_store m JOIN ledger_store l ON l.trx_id = m.trx_id JOIN statement_store s ON s.statement_id = m.statement_id
) WHERE len(differs) > 0
"""


def map_coverage_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each stored batch's ledger rows that the stored map pairs."""
    t = open_tables(spark, folder)
    return MM.map_coverage_by_batch(t.ledger_store, t.match_store)


MAP_COVERAGE_BY_BATCH_SQL = """
SELECT batch, count(*) AS ledger_rows, count(m.trx_id) AS mapped_rows, count(m.trx_id) / count(*) AS mapped_share
FROM ledger_store l LEFT JOIN (SELECT DISTINCT trx_id FROM match_store) m USING (trx_id) GROUP BY batch
"""


def reconcile_every_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Summary totals for every stored batch, each matched on its own over the close period."""
    t = open_tables(spark, folder)
    lo, hi = PERIOD_START, PERIOD_END
    led = M.scope_ledger(t.ledger_store, None, lo, hi)
    st = M.scope_statements(t.statement_store, None, lo, hi)
    return R.reconciliation_summary(led, M.match_one_to_one(led, st), by=["batch"],
                                    groups=t.ledger_store.select("batch"))


RECONCILE_EVERY_BATCH_SQL = (
    "WITH l AS (SELECT * FROM ledger_store WHERE CAST(transaction_time AS DATE) BETWEEN DATE '2026-10-01' "
    "AND DATE '2026-10-31'), "
    "s AS (SELECT b.batch, count(l.batch) AS processed, CAST(sum(l.amount) AS DECIMAL(22,2)) AS amount_all "
    "FROM (SELECT DISTINCT batch FROM ledger_store) b LEFT JOIN l ON l.batch = b.batch GROUP BY b.batch), "
    "p AS (SELECT batch, count(*) AS matched, CAST(sum(amount) AS DECIMAL(22,2)) AS amount_matched FROM ("
    + PAIRS_SQL + ") WHERE date BETWEEN DATE '2026-10-01' AND DATE '2026-10-31' GROUP BY batch) "
    "SELECT s.batch, processed AS total_processed, coalesce(matched, 0) AS total_matched, "
    "processed - coalesce(matched, 0) AS total_unmatched, amount_all, amount_matched, "
    "CAST(amount_all - amount_matched AS DECIMAL(22,2)) AS total_discrepancy FROM s LEFT JOIN p USING (batch)"
)


def _write_reports_sql() -> str:
    fmt_ts = "coalesce(strftime(transaction_time, '%Y-%m-%d %H:%M:%S.%f'), '')"
    return (
        "SELECT 'missing_system_trx.csv' AS report, report_order + 1 AS line_no, "
        "[coalesce(trx_id, ''), coalesce(CAST(amount AS VARCHAR), ''), coalesce(type, ''), " + fmt_ts + ", "
        "coalesce(batch, '')] AS fields FROM (" + UNMATCHED_LEDGER_SQL + ") "
        "UNION ALL SELECT 'missing_bank_trx_' || lower(bank) || '.csv', report_order + 1, "
        "[coalesce(statement_id, ''), coalesce(CAST(amount AS VARCHAR), ''), coalesce(type, ''), "
        "coalesce(bank, ''), coalesce(strftime(date, '%Y-%m-%d'), ''), coalesce(batch, '')] FROM ("
        + UNMATCHED_STATEMENTS_SQL + ")"
    )


# Data lines of the written reports, fields as text.
WRITE_REPORTS_SQL = _write_reports_sql()


def _write_reports_files_sql() -> str:
    """Records of the written reports: a header for the ledger and for every bank in scope, then the data."""
    def record(fields: list[str]) -> str:
        quoted = "'\"' || replace({0}, '\"', '\"\"') || '\"'"
        one = "CASE WHEN {0} IS NULL THEN '' WHEN {0} = '' OR regexp_matches({0}, '[,\"\\r\\n]') THEN " + quoted + " ELSE {0} END"
        return " || ',' || ".join(one.format(f) for f in fields)

    money = "CAST(amount AS VARCHAR)"
    ledger = record(["trx_id", money, "type", "strftime(transaction_time, '%Y-%m-%d %H:%M:%S.%f')", "batch"])
    bank = record(["statement_id", money, "type", "bank", "strftime(date, '%Y-%m-%d')", "batch"])
    name = "'missing_bank_trx_' || lower(bank) || '.csv'"
    return (
        "SELECT 'missing_system_trx.csv' AS report, CAST(1 AS BIGINT) AS line_no, 'trx_id,amount,type,transaction_time,batch' AS record "
        "UNION ALL SELECT 'missing_system_trx.csv', report_order + 1, " + ledger + " FROM (" + UNMATCHED_LEDGER_SQL + ") "
        "UNION ALL SELECT DISTINCT " + name + ", 1, 'statement_id,amount,type,bank,date,batch' FROM (" + SCOPED_STATEMENTS_SQL + ") "
        "UNION ALL SELECT " + name + ", 1 + row_number() OVER (PARTITION BY lower(bank) ORDER BY date, amount NULLS LAST, statement_id), "
        + bank + " FROM (" + UNMATCHED_STATEMENTS_SQL + ")"
    )


WRITE_REPORTS_FILES_SQL = _write_reports_files_sql()


def unmatched_by_bank_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per bank and statement date: bank lines of the latest batch that this month's matching leaves unpaired."""
    t = open_tables(spark, folder)
    _, led, st = _period_run(t)
    _, _, bank_left = M.match_with_leftovers(led, st)
    return R.unmatched_by_bank_day(bank_left)


UNMATCHED_BY_BANK_DAY_SQL = (
    "SELECT bank, date, count(*) AS unmatched_lines, count(CASE WHEN type = 'DEBIT' THEN 1 END) AS debit_lines, "
    "count(CASE WHEN type = 'CREDIT' THEN 1 END) AS credit_lines, "
    "CAST(sum(amount) AS DECIMAL(22,2)) AS unmatched_amount FROM (" + SCOPED_STATEMENTS_SQL + ") "
    "WHERE statement_id NOT IN (SELECT statement_id FROM (" + SCOPED_PAIRS_SQL + ")) GROUP BY bank, date"
)
