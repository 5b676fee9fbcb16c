"""Audits of a delivery and the stores: repeated ids, id collisions, late lines, direction texts.

Each audit is one or two aggregations keyed on an id or a file; aggregation
combines map-side, so a repeated id costs one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.lookup import rows_with_keys
from tallyline.schemas import CREDIT, DEBIT


def _in_store(rows: DataFrame, store: DataFrame, key: str, store_key: str) -> DataFrame:
    hits = rows_with_keys(store.select(F.col(store_key).alias(key)), rows, key)
    stored = hits.select(key, F.lit(True).alias("_in"))
    return rows.join(stored, key, "left").withColumn("in_store", F.coalesce("_in", F.lit(False))).drop("_in")


def duplicate_ledger_ids(ledger_typed: DataFrame, ledger_store: DataFrame) -> DataFrame:
    """Ids on two or more delivered system lines (rejected files included) and how their contents differ."""
    rows = ledger_typed.where(F.col("trx_id").isNotNull())
    dup = rows.groupBy("trx_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("file_name").alias("files"),
        F.countDistinct(F.struct("amount", "type", "transaction_time")).alias("variants"),
    ).where(F.col("lines") > 1)
    return _in_store(dup, ledger_store, "trx_id", "trx_id").select("trx_id", "lines", "files", "variants", "in_store")


def duplicate_statement_ids(statement_typed: DataFrame, statement_store: DataFrame) -> DataFrame:
    """References on two or more delivered bank lines, within or across banks."""
    rows = statement_typed.where(F.col("statement_id").isNotNull())
    dup = rows.groupBy("statement_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("bank").alias("banks"),
        F.countDistinct(F.struct("amount", "date")).alias("variants"),
    ).where(F.col("lines") > 1)
    return _in_store(dup, statement_store, "statement_id", "statement_id").select(
        "statement_id", "lines", "banks", "variants", "in_store")


def id_bank_pool(statement_typed: DataFrame, statement_store: DataFrame) -> DataFrame:
    """(statement_id, bank) from the store and from every delivered line."""
    return statement_store.select("statement_id", "bank").unionByName(
        statement_typed.select("statement_id", "bank")
    ).where(F.col("statement_id").isNotNull())


def cross_bank_id_collisions(statement_typed: DataFrame, statement_store: DataFrame) -> DataFrame:
    """References used by two or more banks, with the bank codes sorted.

    One aggregation on the id: the set of banks combines map-side and holds
    at most one entry per bank, so a reference repeated on millions of lines
    still ships one small set per task.
    """
    pool = id_bank_pool(statement_typed, statement_store).where(F.col("bank").isNotNull())
    return (
        pool.groupBy("statement_id")
        .agg(F.collect_set("bank").alias("_banks"))
        .where(F.size("_banks") > 1)
        .select("statement_id", F.sort_array("_banks").alias("banks"))
    )


def late_ledger_lines(ledger_typed_full: DataFrame, days: int = 7) -> DataFrame:
    """System lines whose file arrived more than ``days`` days after the transaction date."""
    late = F.datediff(F.to_date("received_at"), F.to_date("transaction_time"))
    return ledger_typed_full.where(F.col("transaction_time").isNotNull()).select(
        "file_name", "line_no", "trx_id", "transaction_time", late.cast("int").alias("days_late")
    ).where(F.col("days_late") > days)


def late_statement_lines(statement_typed_full: DataFrame, days: int = 7) -> DataFrame:
    """Bank lines whose file arrived more than ``days`` days after the statement date."""
    late = F.datediff(F.to_date("received_at"), F.col("date"))
    return statement_typed_full.where(F.col("date").isNotNull()).select(
        "file_name", "line_no", "statement_id", "date", late.cast("int").alias("days_late")
    ).where(F.col("days_late") > days)


def type_value_counts(ledger_lines: DataFrame, ledger_store: DataFrame) -> DataFrame:
    """Every distinct direction text on the ledger side, its count, and whether it can ever match."""
    texts = ledger_lines.select(F.lit("lines").alias("source"), "type").unionByName(
        ledger_store.select(F.lit("store").alias("source"), "type"))
    return texts.groupBy("source", "type").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "canonical", F.coalesce(F.col("type").isin(DEBIT, CREDIT), F.lit(False)))
