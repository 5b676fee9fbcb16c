"""Seeded synthetic ledgers and bank statements of any size, for load tests and replays.

A ledger has one transaction per ``step`` from ``end - span`` to ``end``, both
included. Every random draw is a hash of (seed, tick, field), so the rows do
not depend on partitioning and the same seed always gives the same ledger.
Ticks come from ``spark.range``, which is split over all tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.parsing import timestamp_ntz_literal
from tallyline.operators.sampling import sample_exact
from tallyline.schemas import MONEY


def _u64(seed: int, tick: Column, field: str) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(field), tick)


def uuid_text(seed: int, key: Column, field: str) -> Column:
    """A UUID-formatted text (8-4-4-4-12 hex digits) drawn from md5 of (seed, field, key)."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(field), key.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def tick_count(span: dt.timedelta, step: dt.timedelta) -> int:
    return span // step + 1


def generate_ledger(spark: SparkSession, end: dt.datetime, banks: list[str], seed: int,
                    span: dt.timedelta = dt.timedelta(days=7), step: dt.timedelta = dt.timedelta(seconds=1),
                    partitions: int | None = None) -> DataFrame:
    """(trx_id, amount, type, bank, transaction_time): one row per tick whose drawn amount is not zero.

    amount = 1,000 x a whole number from 0 to 999; type DEBIT or CREDIT with
    even odds; bank uniform over ``banks``.
    """
    if not banks:
        raise ValueError("at least one bank is needed")
    n = tick_count(span, step)
    start = end - span
    step_us = step // dt.timedelta(microseconds=1)
    ticks = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    tick = F.col("id")
    time = F.timestamp_add("MICROSECOND", tick * F.lit(step_us), timestamp_ntz_literal(start))
    bank_list = F.array(*[F.lit(b) for b in banks])
    rows = ticks.select(
        uuid_text(seed, tick, "trx").alias("trx_id"),
        (F.pmod(_u64(seed, tick, "amount"), F.lit(1000)) * 1000).cast(MONEY).alias("amount"),
        F.when(F.pmod(_u64(seed, tick, "type"), F.lit(2)) == 0, F.lit("DEBIT")).otherwise(F.lit("CREDIT"))
        .alias("type"),
        F.element_at(bank_list, (F.pmod(_u64(seed, tick, "bank"), F.lit(len(banks))) + 1).cast("int")).alias("bank"),
        time.alias("transaction_time"),
    )
    return rows.where(F.col("amount") > 0)


def signed(amount: Column, kind: Column) -> Column:
    return F.when(kind == F.lit("DEBIT"), -amount).otherwise(amount)


def to_bank_statements(ledger: DataFrame, seed: int) -> DataFrame:
    """The banks' view of a ledger: (statement_id, amount, date, bank).

    The id is the lower-case bank, '-', then a fresh UUID text drawn from the
    ledger id with its own field, so it is unrelated to trx_id and unique.
    """
    return ledger.select(
        F.concat(F.lower("bank"), F.lit("-"), uuid_text(seed, F.col("trx_id"), "statement")).alias("statement_id"),
        signed(F.col("amount"), F.col("type")).cast(MONEY).alias("amount"),
        F.to_date("transaction_time").alias("date"),
        "bank",
    )


def sample_feeds(ledger: DataFrame, seed: int, stamp: str, n: int = 10_000) -> DataFrame:
    """Two independent exact samples of a ledger as feed rows.

    Rows: (file_name, id, amount, type, transaction_time, date). The system
    sample goes to '<stamp>.csv'; the bank sample, drawn independently, goes
    to '<bank>_<stamp>.csv' with fresh ids and signed amounts.
    """
    system = sample_exact(ledger, n, seed, "trx_id", salt="system").select(
        F.lit(f"{stamp}.csv").alias("file_name"), F.col("trx_id").alias("id"), "amount", "type",
        "transaction_time", F.lit(None).cast("date").alias("date"))
    bank_rows = sample_exact(ledger, n, seed, "trx_id", salt="bank")
    bank = to_bank_statements(bank_rows, seed).select(
        F.concat(F.lower("bank"), F.lit(f"_{stamp}.csv")).alias("file_name"), F.col("statement_id").alias("id"),
        "amount", F.lit(None).cast("string").alias("type"), F.lit(None).cast("timestamp_ntz").alias("transaction_time"),
        "date")
    return system.unionByName(bank)


def export_rows(ledger_rows: DataFrame, statement_rows: DataFrame, stamp: str) -> DataFrame:
    """Stored rows as feed rows: one system file '<stamp>.csv', one '<bank>_<stamp>.csv' per bank."""
    system = ledger_rows.select(
        F.lit(f"{stamp}.csv").alias("file_name"), F.col("trx_id").alias("id"), "amount", "type",
        "transaction_time", F.lit(None).cast("date").alias("date"))
    bank = statement_rows.select(
        F.concat(F.lower("bank"), F.lit(f"_{stamp}.csv")).alias("file_name"), F.col("statement_id").alias("id"),
        signed(F.col("amount"), F.col("type")).cast(MONEY).alias("amount"),
        F.lit(None).cast("string").alias("type"), F.lit(None).cast("timestamp_ntz").alias("transaction_time"), "date")
    return system.unionByName(bank)


def feed_text(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Feed rows as the text fields of the system and bank CSV formats, with the file name."""
    is_system = ~F.col("file_name").contains("_")
    amount = F.col("amount").cast("string")
    system = rows.where(is_system).select(
        "file_name", F.col("id").alias("trxid"), amount.alias("amount"), "type",
        F.date_format("transaction_time", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("transactiontime"), "id")
    bank = rows.where(~is_system).select(
        "file_name", F.col("id").alias("uniqueidentifier"), amount.alias("amount"),
        F.date_format("date", "yyyy-MM-dd").alias("date"), "id")
    return system, bank
