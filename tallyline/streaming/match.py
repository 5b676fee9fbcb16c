"""Keep the run's one-to-one pairs and totals current while system and bank files stream in.

Both line streams feed one query. Each micro-batch is loaded first-wins
into the stores (see :mod:`tallyline.streaming.ingest`); then only the
match keys touched by the rows it added are paired again, so earlier pairs
of those keys may be revised (a later line with a smaller id takes a pair)
while all other pairs stay as they are. Every micro-batch commits only the
pairs it removed and added, and appends one row of running totals to the
summary log; the last row equals the batch summary over the final stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import matching as M
from tallyline.plans import state
from tallyline.schemas import SUMMARY
from tallyline.streaming.ingest import batch_token, held, ingest_batch, line_stream, run_stream

# Changes after which the pairs table is folded into one version, so reading it stays cheap.
FOLD_AFTER = 50

COMMON = ["file_name", "line_no", "f1", "f2", "f3", "f4", "n_fields", "received_at"]


def _common(stream: DataFrame, side: str) -> DataFrame:
    if side == "ledger":
        fields = [F.col("trxid"), F.col("amount"), F.col("type"), F.col("transactiontime")]
    else:
        fields = [F.col("uniqueidentifier"), F.col("amount"), F.col("date"), F.lit(None).cast("string")]
    return stream.select(F.lit(side).alias("side"), "file_name", "line_no",
                         *[f.alias(f"f{i + 1}") for i, f in enumerate(fields)], "n_fields", "received_at")


def _split(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    led = batch.where(F.col("side") == "ledger").select(
        "file_name", "line_no", F.col("f1").alias("trxid"), F.col("f2").alias("amount"), F.col("f3").alias("type"),
        F.col("f4").alias("transactiontime"), "n_fields", "received_at")
    st = batch.where(F.col("side") == "bank").select(
        "file_name", "line_no", F.col("f1").alias("uniqueidentifier"), F.col("f2").alias("amount"),
        F.col("f3").alias("date"), "n_fields", "received_at")
    return led, st


def current_pairs(spark: SparkSession, state_root: str, batch: str) -> DataFrame:
    """The committed pairs of the run batch, pairing the stores from scratch the first time."""
    pairs = state.read_table(spark, state_root, "pairs")
    if pairs is not None:
        return pairs
    led = state.read_table(spark, state_root, "ledger_store").where(F.col("batch") == batch)
    st = state.read_table(spark, state_root, "statement_store").where(F.col("batch") == batch)
    return spark.read.parquet(state.publish(M.match_one_to_one(led, st).select(*M.PAIR_COLUMNS), state_root,
                                            "pairs"))


def refresh_pairs(spark: SparkSession, state_root: str, batch: str, new_ledger: DataFrame,
                  new_statements: DataFrame, token: str) -> tuple[DataFrame, DataFrame]:
    """Re-pair the keys touched by newly stored rows and keep every other pair.

    Returns (pairs added for the touched keys, pairs they replaced). Both are
    one commit under ``token``, reused when the micro-batch is replayed, so a
    restart never applies a change twice.
    """
    change = state.committed_part(spark, state_root, "pairs", token)
    if change is None:
        touched = (
            M.ledger_keyed(new_ledger).where(F.col("batch") == batch).select(*M.MATCH_KEY)
            .unionByName(M.bank_keyed(new_statements).where(F.col("batch") == batch).select(*M.MATCH_KEY))
            .distinct()
        )
        old = current_pairs(spark, state_root, batch)
        led = M.ledger_keyed(state.read_table(spark, state_root, "ledger_store").where(F.col("batch") == batch))
        st = M.bank_keyed(state.read_table(spark, state_root, "statement_store").where(F.col("batch") == batch))
        fresh = M.match_one_to_one(led.join(touched, M.MATCH_KEY, "left_semi").drop("date"),
                                   st.join(touched, M.MATCH_KEY, "left_semi")).select(*M.PAIR_COLUMNS)
        replaced = old.join(touched, M.MATCH_KEY, "left_semi").select(*M.PAIR_COLUMNS)
        change = state.append_delta(fresh, replaced, state_root, "pairs", token)
        if len(state.table_parts(spark, state_root, "pairs")) > FOLD_AFTER:
            state.compact(spark, state_root, "pairs")
    return spark.read.parquet(f"{change}/added"), spark.read.parquet(f"{change}/removed")


# Running totals carry how many in-scope ledger amounts are non-NULL, so a sum can stay NULL.
LOG_COLUMNS = ["batch_id", "total_processed", "total_matched", "amount_all", "amount_matched", "_amounts"]


def full_totals(spark: SparkSession, state_root: str, batch: str, start, end, pairs: DataFrame) -> DataFrame:
    """Totals from scratch over the committed stores: (processed, matched, amounts, non-NULL amount count)."""
    led = M.scope_ledger(state.read_table(spark, state_root, "ledger_store"), batch, start, end)
    in_range = pairs.where(F.col("date").between(F.lit(M.as_date(start)), F.lit(M.as_date(end))))
    return _totals(led, in_range, in_range.limit(0))


def _totals(ledger_rows: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    money = "decimal(22,2)"
    rows = ledger_rows.select(F.lit(1).alias("_p"), F.col("amount").cast(money).alias("_a"),
                              F.lit(0).alias("_m"), F.lit(None).cast(money).alias("_am"))
    plus = added.select(F.lit(0).alias("_p"), F.lit(None).cast(money).alias("_a"),
                        F.lit(1).alias("_m"), F.col("amount").cast(money).alias("_am"))
    minus = removed.select(F.lit(0).alias("_p"), F.lit(None).cast(money).alias("_a"),
                           F.lit(-1).alias("_m"), (-F.col("amount")).cast(money).alias("_am"))
    return rows.unionByName(plus).unionByName(minus).agg(
        F.coalesce(F.sum("_p"), F.lit(0)).cast("bigint").alias("total_processed"),
        F.coalesce(F.sum("_m"), F.lit(0)).cast("bigint").alias("total_matched"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast(money).alias("amount_all"),
        F.coalesce(F.sum("_am"), F.lit(0)).cast(money).alias("amount_matched"),
        F.count("_a").cast("bigint").alias("_amounts"),
    )


def _last_row(spark: SparkSession, state_root: str, before: int):
    log = state.read_table(spark, state_root, "summary_log")
    if log is None:
        return None
    rows = log.where(F.col("batch_id") < before).orderBy(F.desc("batch_id")).limit(1).collect()
    return rows[0] if rows else None


def _log_row(spark: SparkSession, batch_id: int, base, delta: DataFrame) -> DataFrame:
    d = delta.first()
    values = [d[c] if base is None else base[c] + d[c] for c in LOG_COLUMNS[1:]]
    return spark.createDataFrame([(batch_id, *values)], "batch_id bigint, total_processed bigint, total_matched bigint, "
                                 "amount_all decimal(22,2), amount_matched decimal(22,2), _amounts bigint")


def summary_from_log(log: DataFrame) -> DataFrame:
    """The six totals of every logged row; sums over no values are NULL."""
    money = "decimal(22,2)"
    amount_all = F.when(F.col("_amounts") > 0, F.col("amount_all")).cast(money)
    amount_matched = F.when(F.col("total_matched") > 0, F.col("amount_matched")).cast(money)
    return log.select(
        "batch_id", "total_processed", "total_matched",
        (F.col("total_processed") - F.col("total_matched")).alias("total_unmatched"),
        amount_all.alias("amount_all"), amount_matched.alias("amount_matched"),
        (amount_all - amount_matched).cast(money).alias("total_discrepancy"),
    )


def stream_match(spark: SparkSession, ledger_source: str, bank_source: str, state_root: str, batch: str,
                 start, end, files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Stream both sides into the stores under ``state_root``; returns (pairs, summary log).

    The stores must exist under ``state_root`` before the first run. The
    summary log has one row per micro-batch (``batch_id`` plus the six
    totals). Totals are carried forward: each micro-batch adds its newly
    stored in-scope ledger rows and the change in pairs of the keys it
    touched, so no micro-batch rescans the stores for them.
    """
    stream = _common(line_stream(spark, ledger_source, "ledger", files_per_batch), "ledger").unionByName(
        _common(line_stream(spark, bank_source, "bank", files_per_batch), "bank"))
    pairs = current_pairs(spark, state_root, batch)
    if state.read_table(spark, state_root, "summary_log") is None:
        start_row = full_totals(spark, state_root, batch, start, end, pairs).select(
            F.lit(-1).cast("bigint").alias("batch_id"), "*")
        state.append_once(start_row, state_root, "summary_log", "start")
    lo, hi = F.lit(M.as_date(start)), F.lit(M.as_date(end))

    def handle(micro: DataFrame, batch_id: int) -> None:
        with held(micro) as lines:
            led_lines, st_lines = _split(lines)
            token = batch_token(spark, batch_id)
            new_led = ingest_batch(led_lines, "ledger", state_root, token, batch)
            new_st = ingest_batch(st_lines, "bank", state_root, token, batch)
        added, removed = refresh_pairs(spark, state_root, batch, new_led, new_st, token)
        in_scope = M.scope_ledger(new_led, batch, start, end)
        delta = _totals(in_scope, added.where(F.col("date").between(lo, hi)),
                        removed.where(F.col("date").between(lo, hi)))
        base = _last_row(spark, state_root, batch_id)
        state.append_once(_log_row(spark, batch_id, base, delta), state_root, "summary_log", token)

    run_stream(stream, handle, f"{state_root.rstrip('/')}/_streams/match", "match")
    return current_pairs(spark, state_root, batch), summary_from_log(state.read_table(spark, state_root,
                                                                                          "summary_log"))


def final_summary(log: DataFrame) -> DataFrame:
    """The last row of a summary log: the totals after every file arrived."""
    last = log.agg(F.max("batch_id")).first()[0]
    return log.where(F.col("batch_id") == last).select(*[f.name for f in SUMMARY.fields])

