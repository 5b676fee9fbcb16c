"""Profiling, sampling and generator jobs over a folder of stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions import parsing as P
from tallyline.operators import generate as G
from tallyline.operators import matching as M
from tallyline.operators import sampling as S
from tallyline.operators import sketches as K
from tallyline.operators import validate as V
from tallyline.plans.common import open_tables, rejected_files, typed_lines
from tallyline.session import checkpointed, output_path
from tallyline.sources.feeds import write_csv_files

# Seed of the sampling and generator jobs.
SEED = 20261031
# Number of rows drawn by the exact samples, and per bank by the audit sample.
SAMPLE_ROWS = 10_000
AUDIT_ROWS_PER_BANK = 25
# The generated ledger ends at the close of the period; feed files carry this stamp.
GENERATOR_END = dt.datetime(2026, 10, 31)
FEED_STAMP = "1793404800"
# A statement date more than this many days behind the latest date seen is late.
WATERMARK_DELAY_DAYS = 3


def approx_distinct_ids_by_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct bank references per bank over stored and delivered lines."""
    t = open_tables(spark, folder)
    pool = t.statement_store.select("statement_id", "bank").unionByName(
        t.statement_lines.select(F.col("uniqueidentifier").alias("statement_id"),
                                 P.bank_code(F.col("file_name")).alias("bank")))
    return K.distinct_per_group(pool, "bank", "statement_id")


# Exact distinct references per bank, which the estimate must approach.
EXACT_DISTINCT_IDS_BY_BANK_SQL = """
SELECT bank, count(DISTINCT statement_id) AS distinct_ids FROM (
    SELECT statement_id, bank FROM statement_store
    UNION ALL SELECT uniqueidentifier, upper(split_part(file_name, '_', 1)) FROM statement_lines
) WHERE statement_id IS NOT NULL GROUP BY bank
"""


def amount_quantiles_by_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stored bank amounts per bank and direction."""
    return K.amount_quantiles(open_tables(spark, folder).statement_store, ["bank", "type"])


def approx_hot_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """The (type, amount) values holding at least 1% of the ledger store, with exact counts."""
    return K.heavy_hitters(open_tables(spark, folder).ledger_store, ["type", "amount"], share=0.01)


APPROX_HOT_AMOUNTS_SQL = """
SELECT type, amount, count(*) AS rows FROM ledger_store GROUP BY ALL
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ledger_store)
"""


def sample_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded uniform sample of exactly 10,000 stored ledger rows."""
    return S.sample_exact(open_tables(spark, folder).ledger_store, SAMPLE_ROWS, SEED, "trx_id")


def audit_sample_per_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded sample of 25 unpaired bank lines per bank, over all batches."""
    t = open_tables(spark, folder)
    _, _, unpaired = M.match_with_leftovers(t.ledger_store, t.statement_store)
    picked = S.sample_per_group(unpaired, "bank", AUDIT_ROWS_PER_BANK, SEED, "statement_id")
    return picked.select("bank", "statement_id", "amount", "type", "date", "batch")


def _active_banks(t) -> list[str]:
    rows = t.bank_directory.where(F.col("active")).select("bank_code").orderBy("bank_code").collect()
    return [r[0] for r in rows]


def generate_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded one-second ledger over the week before the close, over the active banks."""
    t = open_tables(spark, folder)
    return G.generate_ledger(spark, GENERATOR_END, _active_banks(t), SEED)


def to_bank_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The banks' view of the generated ledger."""
    t = open_tables(spark, folder)
    return G.to_bank_statements(G.generate_ledger(spark, GENERATOR_END, _active_banks(t), SEED), SEED)


def write_feeds(rows: DataFrame, out_root: str) -> str:
    """Write feed rows as CSV files: one in ``system_trx`` and one per bank in ``bank_trx`` below ``out_root``.

    They replace the files written there before. Returns the folder, from which a reconciliation can start.
    """
    system, bank = G.feed_text(rows)
    target = out_root.rstrip("/")
    names = [r[0] for r in rows.select("file_name").distinct().collect()]
    write_csv_files(system, "file_name", ["trxid", "amount", "type", "transactiontime"], "id",
                    f"{target}/system_trx", [n for n in names if "_" not in n])
    write_csv_files(bank, "file_name", ["uniqueidentifier", "amount", "date"], "id",
                    f"{target}/bank_trx", [n for n in names if "_" in n])
    return target


def export_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The latest stored batch written back out as delivery files; returns the rows written."""
    t = open_tables(spark, folder)
    batch = M.latest_batch(t.ledger_store)
    rows = checkpointed(G.export_rows(t.ledger_store.where(F.col("batch") == batch),
                                      t.statement_store.where(F.col("batch") == batch), FEED_STAMP))
    write_feeds(rows, output_path(spark, "exports"))
    return rows


EXPORT_FEEDS_SQL = """
SELECT '1793404800.csv' AS file_name, trx_id AS id, amount, type, transaction_time, CAST(NULL AS DATE) AS date
FROM ledger_store WHERE batch = (SELECT max(batch) FROM ledger_store)
UNION ALL
SELECT lower(bank) || '_1793404800.csv', statement_id, CASE WHEN type = 'DEBIT' THEN -amount ELSE amount END,
       CAST(NULL AS VARCHAR), CAST(NULL AS TIMESTAMP), date
FROM statement_store WHERE batch = (SELECT max(batch) FROM ledger_store)
"""


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows of two independent samples of the generated ledger, one for the system and one for the banks."""
    ledger = G.generate_ledger(spark, GENERATOR_END, _active_banks(open_tables(spark, folder)), SEED)
    return checkpointed(G.sample_feeds(ledger, SEED, FEED_STAMP, SAMPLE_ROWS))


def generate_sample_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded sample feeds: 10,000 ledger ticks as a system file and 10,000 independent ticks as bank files."""
    rows = sample_rows(spark, folder)
    write_feeds(rows, output_path(spark, "samples"))
    return rows


def late_arrival_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Bank lines dated behind the watermark of earlier arrivals (latest date seen minus 3 days).

    Files are taken in arrival order (ties by name); one row per file feeds
    a running maximum, so only the per-file table is ordered globally.
    """
    t = open_tables(spark, folder)
    led, st = typed_lines(t)
    acc = V.accepted(st, rejected_files(led, st))
    files = acc.groupBy("file_name").agg(F.max("received_at").alias("received_at"), F.max("date").alias("_max"))
    earlier = Window.orderBy("received_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    marks = files.select("file_name", F.date_sub(F.max("_max").over(earlier), WATERMARK_DELAY_DAYS).alias("watermark"))
    late = acc.join(marks, "file_name").where(F.col("date") < F.col("watermark"))
    return late.select("file_name", "line_no", "statement_id", "date", "watermark",
                       F.datediff("watermark", "date").cast("int").alias("lag_days"))



def _watermark_sql() -> str:
    from tallyline.plans.common import REJECTED_SQL, STATEMENT_TYPED_SQL

    return (
        "WITH acc AS (SELECT * FROM (" + STATEMENT_TYPED_SQL + ") WHERE file_name NOT IN (" + REJECTED_SQL + ")), "
        "files AS (SELECT file_name, max(received_at) AS r, max(date) AS m FROM acc GROUP BY file_name), "
        "marks AS (SELECT file_name, max(m) OVER (ORDER BY r, file_name ROWS BETWEEN UNBOUNDED PRECEDING "
        "  AND 1 PRECEDING) - 3 AS watermark FROM files) "
        "SELECT a.file_name, a.line_no, a.statement_id, a.date, k.watermark, "
        "  CAST(k.watermark - a.date AS INTEGER) AS lag_days "
        "FROM acc a JOIN marks k USING (file_name) WHERE a.date < k.watermark"
    )


# Lines behind the watermark of earlier arrivals.
LATE_ARRIVAL_WATERMARK_SQL = _watermark_sql()
