"""Load accepted delivery lines into the stores, first row wins.

Loading is an idempotent insert keyed on the id: a stored row always wins,
else the id's first accepted line by (file name, line number). The first
line per id is found with a map-side-combined ``min(struct(...))``
aggregation rather than a window, so an id repeated on millions of lines
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions import parsing as P
from tallyline.operators.lookup import rows_with_keys, without_stored
from tallyline.operators.validate import accepted
from tallyline.schemas import BANK_FOLDER, SYSTEM_FOLDER

LEDGER_COLUMNS = ["trx_id", "amount", "type", "transaction_time", "batch"]
STATEMENT_COLUMNS = ["statement_id", "amount", "type", "bank", "date", "batch"]


def run_batch(feed_files: DataFrame) -> str | None:
    """The run batch: the greatest system file name of the delivery, in binary string order.

    It does not matter whether that file has lines or was rejected. A single
    value is returned to the caller.
    """
    row = feed_files.where(F.col("folder") == SYSTEM_FOLDER).agg(F.max("file_name")).first()
    return row[0] if row else None


def assign_batch(feed_files: DataFrame) -> DataFrame:
    """One row: the run batch and the number of system and bank files delivered."""
    return feed_files.agg(
        F.max(F.when(F.col("folder") == SYSTEM_FOLDER, F.col("file_name"))).alias("batch"),
        F.count(F.when(F.col("folder") == SYSTEM_FOLDER, F.lit(1))).alias("system_files"),
        F.count(F.when(F.col("folder") == BANK_FOLDER, F.lit(1))).alias("bank_files"),
    )


def derive_bank_code(feed_files: DataFrame, bank_directory: DataFrame) -> DataFrame:
    """Bank code of every bank file, and whether the bank directory knows it."""
    known = bank_directory.select(F.col("bank_code").alias("bank"), F.lit(True).alias("known"))
    return (
        feed_files.where(F.col("folder") == BANK_FOLDER)
        .select("file_name", P.bank_code(F.col("file_name")).alias("bank"))
        .join(F.broadcast(known), "bank", "left")
        .select("file_name", "bank", F.coalesce("known", F.lit(False)).alias("known"))
    )


def normalize_statement_amounts(statement_typed: DataFrame) -> DataFrame:
    """Signed amount → magnitude and direction. Rounding happens first, so -0.004 is a 0.00 CREDIT."""
    return statement_typed.select(
        "file_name",
        "line_no",
        "statement_id",
        "bank",
        F.col("amount").alias("amount_signed"),
        F.abs("amount").alias("amount"),
        P.direction(F.col("amount")).alias("type"),
        *[c for c in ("date", "received_at") if c in statement_typed.columns],
    )


def first_ledger_lines(ledger_accepted: DataFrame) -> DataFrame:
    """The first accepted line of every id, by file name then line number."""
    first = ledger_accepted.groupBy("trx_id").agg(
        F.min(F.struct("file_name", "line_no", "amount", "type", "transaction_time")).alias("w")
    )
    return first.select(
        "trx_id",
        F.col("w.amount").alias("amount"),
        F.col("w.type").alias("type"),
        F.col("w.transaction_time").alias("transaction_time"),
        F.col("w.file_name").alias("batch"),
        F.col("w.line_no").alias("line_no"),
    )


def new_ledger_rows(ledger_typed: DataFrame, rejected: DataFrame, store: DataFrame) -> DataFrame:
    """Rows to append to the ledger store: first accepted line of every id not yet stored.

    Each row keeps its own file name as its batch; ``line_no`` tells which line won.
    """
    acc = accepted(ledger_typed.where(F.col("line_ok")), rejected)
    first = first_ledger_lines(acc)
    return without_stored(first, store, "trx_id")


def load_ledger(ledger_typed: DataFrame, rejected: DataFrame, store: DataFrame) -> DataFrame:
    """The new ledger store: every stored row unchanged plus the new rows. Reloading changes nothing."""
    new = new_ledger_rows(ledger_typed, rejected, store).select(*LEDGER_COLUMNS)
    return store.select(*LEDGER_COLUMNS).unionByName(new)


def first_statement_lines(normalized_accepted: DataFrame) -> DataFrame:
    """The first accepted line of every bank reference, across all banks."""
    first = normalized_accepted.groupBy("statement_id").agg(
        F.min(F.struct("file_name", "line_no", "amount", "type", "bank", "date")).alias("w")
    )
    return first.select(
        "statement_id",
        F.col("w.amount").alias("amount"),
        F.col("w.type").alias("type"),
        F.col("w.bank").alias("bank"),
        F.col("w.date").alias("date"),
        F.col("w.file_name").alias("file_name"),
        F.col("w.line_no").alias("line_no"),
    )


def new_statement_rows(statement_typed: DataFrame, rejected: DataFrame, store: DataFrame, batch: str) -> DataFrame:
    """Rows to append to the statement store; every new line takes the run batch."""
    acc = normalize_statement_amounts(accepted(statement_typed.where(F.col("line_ok")), rejected))
    first = first_statement_lines(acc)
    return without_stored(first, store, "statement_id").withColumn("batch", F.lit(batch))


def load_statements(statement_typed: DataFrame, rejected: DataFrame, store: DataFrame, batch: str) -> DataFrame:
    """The new statement store. The key is global across banks: a second bank reusing an id loses its line."""
    new = new_statement_rows(statement_typed, rejected, store, batch).select(*STATEMENT_COLUMNS)
    return store.select(*STATEMENT_COLUMNS).unionByName(new)


def superseded_lines(
    ledger_typed: DataFrame,
    statement_typed: DataFrame,
    rejected: DataFrame,
    ledger_store: DataFrame,
    statement_store: DataFrame,
) -> DataFrame:
    """Accepted lines that first-wins loading drops, with who won and whether the content agrees."""

    def side(acc: DataFrame, first: DataFrame, store: DataFrame, key: str, values: list[str], name: str) -> DataFrame:
        hits = rows_with_keys(store.select(key, *values), acc, key)
        stored = hits.select(key, *[F.col(v).alias(f"s_{v}") for v in values]).withColumn("_stored", F.lit(True))
        firsts = first.select(key, F.col("file_name").alias("w_file"), F.col("line_no").alias("w_line"),
                              *[F.col(v).alias(f"w_{v}") for v in values])
        joined = acc.join(firsts, key, "left").join(stored, key, "left")
        is_stored = F.coalesce(F.col("_stored"), F.lit(False))
        is_winner = (F.col("file_name") == F.col("w_file")) & (F.col("line_no") == F.col("w_line"))
        same = F.lit(True)
        for v in values:
            won = F.when(is_stored, F.col(f"s_{v}")).otherwise(F.col(f"w_{v}"))
            same = same & F.col(v).eqNullSafe(won)
        return joined.where(is_stored | ~is_winner).select(
            F.lit(name).alias("side"),
            "file_name",
            "line_no",
            F.col(key).alias("id"),
            F.when(is_stored, F.lit("store")).otherwise(F.lit("line")).alias("winner"),
            same.alias("same_content"),
        )

    led_acc = accepted(ledger_typed.where(F.col("line_ok")), rejected)
    led_first = first_ledger_lines(led_acc).withColumnRenamed("batch", "file_name")
    ledger_side = side(led_acc, led_first, ledger_store, "trx_id", ["amount", "type", "transaction_time"], "ledger")

    st_acc = normalize_statement_amounts(accepted(statement_typed.where(F.col("line_ok")), rejected))
    st_first = first_statement_lines(st_acc)
    bank_side = side(st_acc, st_first, statement_store, "statement_id", ["amount", "type", "bank", "date"], "bank")
    return ledger_side.unionByName(bank_side)


def accepted_bank_files(feed_files: DataFrame, rejected: DataFrame) -> DataFrame:
    return feed_files.where(F.col("folder") == BANK_FOLDER).join(
        rejected.select("file_name"), "file_name", "left_anti"
    )


def missing_bank_feeds(bank_directory: DataFrame, feed_files: DataFrame, rejected: DataFrame) -> DataFrame:
    """Active banks that sent no accepted statement file; an empty file counts as sent."""
    sent = accepted_bank_files(feed_files, rejected).select(P.bank_code(F.col("file_name")).alias("bank_code"))
    return (
        bank_directory.where(F.col("active"))
        .join(sent, "bank_code", "left_anti")
        .select("bank_code", "bank_name")
    )


def feed_file_inventory(
    feed_files: DataFrame, ledger_typed: DataFrame, statement_typed: DataFrame, rejected: DataFrame
) -> DataFrame:
    """One line per delivered file: side, bank, lines, distinct ids, date span and whether it loads."""
    lines = ledger_typed.select(
        "file_name", F.col("trx_id").alias("id"), F.to_date("transaction_time").alias("d")
    ).unionByName(statement_typed.select("file_name", F.col("statement_id").alias("id"), F.col("date").alias("d")))
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.countDistinct("id").alias("distinct_ids"),
        F.min("d").alias("min_date"),
        F.max("d").alias("max_date"),
    )
    rejects = rejected.select("file_name", F.lit(False).alias("_ok"))
    return (
        feed_files.join(per_file, "file_name", "left")
        .join(rejects, "file_name", "left")
        .select(
            "file_name",
            "folder",
            F.when(F.col("folder") == BANK_FOLDER, P.bank_code(F.col("file_name"))).alias("bank"),
            "received_at",
            F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
            F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
            "min_date",
            "max_date",
            F.coalesce("_ok", F.lit(True)).alias("accepted"),
        )
    )


def file_outcomes(
    feed_files: DataFrame,
    ledger_typed: DataFrame,
    statement_typed: DataFrame,
    rejected: DataFrame,
    new_ledger: DataFrame,
    new_statements: DataFrame,
) -> DataFrame:
    """Outcome of every delivered file: accepted or rejected, data lines and rows it added to a store."""
    lines = ledger_typed.select("file_name").unionByName(statement_typed.select("file_name"))
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines"))
    loaded = (
        new_ledger.select(F.col("batch").alias("file_name"))
        .unionByName(new_statements.select("file_name"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("rows_loaded"))
    )
    rejects = rejected.select("file_name", F.lit("rejected").alias("_status"))
    return (
        feed_files.join(per_file, "file_name", "left")
        .join(loaded, "file_name", "left")
        .join(rejects, "file_name", "left")
        .select(
            "file_name",
            "folder",
            F.when(F.col("folder") == BANK_FOLDER, P.bank_code(F.col("file_name"))).alias("bank"),
            F.coalesce("_status", F.lit("accepted")).alias("status"),
            F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
            F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
        )
    )
