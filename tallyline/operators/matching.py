"""Scope the stores and pair ledger rows with bank lines one-to-one.

The match key K is (batch, date, type, amount); a ledger row's date is the
calendar date of its zone-less transaction time. Rows with a NULL in K
never pair. Within a key with ledger ids s1 < ... < sm and bank ids
b1 < ... < bn (binary string order) the pairs are (s1, b1) ... (sk, bk),
k = min(m, n). All banks compete in one pool.

The naive form joins all m x n candidates and keeps equal row numbers; it
is quadratic in the size of a key group. Here both sides are unioned with a
side flag, hash-partitioned once on K, numbered within (K, side) and grouped
on (K, number): one shuffle, linear in the input. Hot keys take the
range-partitioned path of :mod:`tallyline.operators.ranking`.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.parsing import timestamp_ntz_literal
from tallyline.operators.ranking import (
    DEFAULT_HOT_ROWS,
    null_safe_join,
    hot_keys,
    range_rank,
    rank_within,
)
from tallyline.schemas import CREDIT, DEBIT
from tallyline.session import checkpointed

MATCH_KEY = ["batch", "date", "type", "amount"]
PAIR_COLUMNS = ["trx_id", "statement_id", "amount", "type", "bank", "date", "transaction_time", "batch"]
# The batch that a row came with, where rows of different batches may pair.
OWN_BATCH = "_own_batch"
LEDGER_SIDE = 0
BANK_SIDE = 1
# When all candidates are listed: rows of a key that one part holds on either side, and pairs that one task makes.
CANDIDATE_ROWS = 1_000
CANDIDATES_PER_TASK = 20_000_000


def as_date(value: str | dt.date) -> dt.date:
    """A date parameter given as a date, 'YYYY-MM-DD' or 'YYYY/MM/DD'."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip().replace("/", "-"))


def latest_batch(ledger_store: DataFrame) -> str | None:
    """The greatest batch value of the ledger store (binary string order)."""
    return ledger_store.agg(F.max("batch")).first()[0]


def scope_ledger(ledger_store: DataFrame, batch: str | None, start, end) -> DataFrame:
    """One batch's ledger rows whose transaction date is in [start, end]; a NULL time is out.

    With ``batch=None`` every batch is kept.

    The date filter is written on the timestamp itself (start 00:00 <= t <
    day after end) so it reaches the Parquet scan as a range.
    """
    lo = dt.datetime.combine(as_date(start), dt.time())
    hi = dt.datetime.combine(as_date(end) + dt.timedelta(days=1), dt.time())
    t = F.col("transaction_time")
    cond = (t >= timestamp_ntz_literal(lo)) & (t < timestamp_ntz_literal(hi))
    if batch is not None:
        cond = (F.col("batch") == F.lit(batch)) & cond
    return ledger_store.where(cond)


def scope_statements(statement_store: DataFrame, batch: str | None, start, end, bank: str | None = None) -> DataFrame:
    """One batch's bank lines dated in [start, end], optionally for one bank; a NULL date is out.

    With ``batch=None`` every batch is kept.
    """
    cond = F.col("date").between(F.lit(as_date(start)), F.lit(as_date(end)))
    if batch is not None:
        cond = (F.col("batch") == F.lit(batch)) & cond
    if bank is not None:
        cond = cond & (F.col("bank") == F.lit(bank))
    return statement_store.where(cond)


def ledger_keyed(ledger: DataFrame) -> DataFrame:
    """Ledger rows with their match date; rows with a NULL key part are dropped."""
    out = ledger.select("trx_id", "amount", "type", "transaction_time", "batch",
                        F.to_date("transaction_time").alias("date"), *_own_batch(ledger))
    return out.where(F.col("amount").isNotNull() & F.col("type").isNotNull() & F.col("transaction_time").isNotNull()
                     & F.col("batch").isNotNull())


def _own_batch(rows: DataFrame) -> list[str]:
    return [OWN_BATCH] if OWN_BATCH in rows.columns else []


def bank_keyed(statements: DataFrame) -> DataFrame:
    out = statements.select("statement_id", "amount", "type", "bank", "date", "batch", *_own_batch(statements))
    return out.where(F.col("amount").isNotNull() & F.col("type").isNotNull() & F.col("date").isNotNull()
                     & F.col("batch").isNotNull())


def _sides(ledger: DataFrame, statements: DataFrame) -> DataFrame:
    lk = ledger_keyed(ledger).select(
        *MATCH_KEY, F.lit(LEDGER_SIDE).alias("_side"), F.col("trx_id").alias("_id"),
        F.col("transaction_time").alias("_ts"), F.lit(None).cast("string").alias("_bank"), *_own_batch(ledger),
    )
    bk = bank_keyed(statements).select(
        *MATCH_KEY, F.lit(BANK_SIDE).alias("_side"), F.col("statement_id").alias("_id"),
        F.lit(None).cast("timestamp_ntz").alias("_ts"), F.col("bank").alias("_bank"), *_own_batch(statements),
    )
    return lk.unionByName(bk)


def _pair_ranked(ranked: DataFrame) -> DataFrame:
    """One row per (key, position): the ledger and bank row at that position, either may be missing."""
    led = F.col("_side") == LEDGER_SIDE
    return ranked.groupBy(*MATCH_KEY, "_rank").agg(
        F.max(F.when(led, F.col("_id"))).alias("trx_id"),
        F.max(F.when(~led, F.col("_id"))).alias("statement_id"),
        F.max(F.when(led, F.col("_ts"))).alias("transaction_time"),
        F.max(F.when(~led, F.col("_bank"))).alias("bank"),
        *[F.max(F.when(side, F.col(own))).alias(name) for own in _own_batch(ranked)
          for side, name in ((led, "ledger_batch"), (~led, "statement_batch"))],
    )


def _positions(ledger: DataFrame, statements: DataFrame, hot_rows: int) -> DataFrame:
    both = _sides(ledger, statements)
    hot = hot_keys(both, MATCH_KEY, hot_rows)
    by_id = Window.partitionBy(*MATCH_KEY, "_side").orderBy("_id")

    def cold_positions(rows: DataFrame) -> DataFrame:
        # Hash-partition once on K; the window (K, side) and the grouping (K, rank)
        # both accept that partitioning, so no further exchange is planned.
        ranked = rows.repartition(*MATCH_KEY).withColumn("_rank", F.row_number().over(by_id))
        return _pair_ranked(ranked)

    if hot is None:
        return cold_positions(both)
    cold = null_safe_join(both, hot.keys, MATCH_KEY, "left_anti")
    warm = null_safe_join(both, hot.keys, MATCH_KEY, "left_semi")
    warm_ranked = range_rank(warm, [*MATCH_KEY, "_side"], [F.col("_id").asc()], "_rank",
                             hot.partitions(both.sparkSession))
    return cold_positions(cold).unionByName(_pair_ranked(warm_ranked))


def _paired(positions: DataFrame) -> DataFrame:
    return positions.where(F.col("trx_id").isNotNull() & F.col("statement_id").isNotNull()).select(*PAIR_COLUMNS)


def match_one_to_one(ledger: DataFrame, statements: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """One row per pair (trx_id, statement_id, amount, type, bank, date, transaction_time, batch)."""
    return _paired(_positions(ledger, statements, hot_rows))


def match_with_leftovers(ledger: DataFrame, statements: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(pairs, unpaired ledger rows, unpaired bank lines) from one matching pass.

    The positions that hold only one side are the leftovers, so no store is
    anti-joined against the pairs; rows with a NULL key part are leftovers
    too. The positions are materialised once and feed all three results.
    Leftovers keep the store columns.
    """
    positions = checkpointed(_positions(ledger, statements, hot_rows))
    pairs = _paired(positions)
    ledger_left = positions.where(F.col("statement_id").isNull()).select(
        "trx_id", "amount", "type", "transaction_time", "batch").unionByName(
        ledger.select("trx_id", "amount", "type", "transaction_time", "batch").where(
            F.col("amount").isNull() | F.col("type").isNull() | F.col("transaction_time").isNull()
            | F.col("batch").isNull()))
    bank_left = positions.where(F.col("trx_id").isNull()).select(
        "statement_id", "amount", "type", "bank", "date", "batch").unionByName(
        statements.select("statement_id", "amount", "type", "bank", "date", "batch").where(
            F.col("amount").isNull() | F.col("type").isNull() | F.col("date").isNull() | F.col("batch").isNull()))
    return pairs, ledger_left, bank_left


def rank_ties(ledger: DataFrame, statements: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Every keyed row numbered within its side and key by id: the tie-break that decides pairs."""
    both = _sides(ledger, statements)
    ranked = rank_within(both, [*MATCH_KEY, "_side"], [F.col("_id").asc()], "_rank", hot_rows=hot_rows)
    return ranked.select(
        F.when(F.col("_side") == LEDGER_SIDE, F.lit("ledger")).otherwise(F.lit("bank")).alias("side"),
        F.col("_id").alias("id"),
        *MATCH_KEY,
        F.col("_rank").cast("int").alias("rank"),
    )


def match_candidates(ledger: DataFrame, statements: DataFrame, hot_rows: int = CANDIDATE_ROWS, pieces: int = 2,
                     task_pairs: int = CANDIDATES_PER_TASK) -> DataFrame:
    """Every (ledger row, bank line) pair with equal K: m x n rows per key, for audits.

    A side with ``hot_rows`` or more rows of a key is dealt over at least
    ``pieces`` parts of about ``hot_rows`` each, and every part of one side meets
    every part of the other by itself. So no task buffers or makes all pairs of
    a large key. The pairs, not the far smaller input, decide the number of
    tasks: about ``task_pairs`` pairs each.
    """
    lk = ledger_keyed(ledger).select("trx_id", "transaction_time", *MATCH_KEY)
    bk = bank_keyed(statements).select("statement_id", "bank", *MATCH_KEY)
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    counts = checkpointed(
        lk.select(*MATCH_KEY, one.alias("_m"), none.alias("_n")).unionByName(bk.select(*MATCH_KEY, none.alias("_m"), one.alias("_n")))
        .groupBy(*MATCH_KEY).agg(F.sum("_m").alias("_m"), F.sum("_n").alias("_n")).where((F.col("_m") > 0) & (F.col("_n") > 0)))
    large = F.greatest("_m", "_n") >= hot_rows
    # As doubles, since the pairs of very large keys may exceed a bigint.
    total, any_large = counts.agg(F.sum(F.col("_m").cast("double") * F.col("_n")), F.max(large)).first()
    cell = []
    if any_large:
        cell = ["_row", "_column"]
        parts = lambda n: F.when(F.col(n) >= hot_rows, F.greatest(F.lit(pieces), F.ceil(F.col(n) / hot_rows))).otherwise(1).cast("int")
        known = counts.where(large).select(*MATCH_KEY, parts("_m").alias("_rows"), parts("_n").alias("_columns"))

        # There is at most one large key in every ``hot_rows`` rows, so their table is small enough to broadcast.
        def deal(rows: DataFrame, key: str, own: str, owns: str, other: str, others: str) -> DataFrame:
            dealt = rows.join(F.broadcast(known), MATCH_KEY, "left").fillna(1, ["_rows", "_columns"])
            return dealt.withColumn(own, F.pmod(F.xxhash64(key), F.col(owns)).cast("int")).withColumn(
                other, F.explode(F.sequence(F.lit(0), F.col(others) - 1))).drop("_rows", "_columns")

        lk = deal(lk, "trx_id", "_row", "_rows", "_column", "_columns")
        bk = deal(bk, "statement_id", "_column", "_columns", "_row", "_rows")
    on = [*MATCH_KEY, *cell]
    tasks = max(int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil((total or 0) / task_pairs))
    return lk.repartition(tasks, *on).join(bk.repartition(tasks, *on), on, "inner").select(*PAIR_COLUMNS)


def candidate_counts_per_key(ledger: DataFrame, statements: DataFrame) -> DataFrame:
    """Rows per key on each side, candidate pairs m*n and resulting pairs min(m, n)."""
    m = ledger_keyed(ledger).groupBy(*MATCH_KEY).agg(F.count(F.lit(1)).alias("ledger_rows"))
    n = bank_keyed(statements).groupBy(*MATCH_KEY).agg(F.count(F.lit(1)).alias("statement_rows"))
    counts = m.join(n, MATCH_KEY, "full_outer").select(
        *MATCH_KEY,
        F.coalesce("ledger_rows", F.lit(0)).cast("bigint").alias("ledger_rows"),
        F.coalesce("statement_rows", F.lit(0)).cast("bigint").alias("statement_rows"),
    )
    pairs = F.least("ledger_rows", "statement_rows")
    return counts.select(
        *MATCH_KEY,
        "ledger_rows",
        "statement_rows",
        (F.col("ledger_rows") * F.col("statement_rows")).alias("candidates"),
        pairs.alias("pairs"),
        ((pairs > 0) & ((F.col("ledger_rows") > 1) | (F.col("statement_rows") > 1))).alias("tied"),
    )


def hot_match_keys(counts: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` keys with the most candidate pairs (a top-k, planned as TakeOrderedAndProject)."""
    order = [F.desc("candidates"), *[F.asc(c) for c in MATCH_KEY]]
    best = counts.where(F.col("candidates") > 0).orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        *MATCH_KEY, "ledger_rows", "statement_rows", "candidates",
    )


def unmatchable_reason() -> Column:
    """The first reason why no bank line can ever match a ledger row, or NULL."""
    amount, kind, t = F.col("amount"), F.col("type"), F.col("transaction_time")
    return (
        F.when(amount.isNull(), F.lit("null_amount"))
        .when(kind.isNull(), F.lit("null_type"))
        .when(~kind.isin(DEBIT, CREDIT), F.lit("noncanonical_type"))
        .when(amount < 0, F.lit("negative_amount"))
        .when((amount == 0) & (kind == DEBIT), F.lit("zero_debit"))
        .when(t.isNull(), F.lit("null_time"))
    )


def unmatchable_ledger_rows(ledger_store: DataFrame) -> DataFrame:
    """Ledger rows no bank line can ever match, with the first reason that applies."""
    return ledger_store.select("trx_id", "batch", unmatchable_reason().alias("reason")).where(F.col("reason").isNotNull())


def _positions_across(ledger_left: DataFrame, bank_left: DataFrame, hot_rows: int) -> DataFrame:
    any_batch = lambda rows: rows.withColumn(OWN_BATCH, F.col("batch")).withColumn("batch", F.lit(""))
    return _positions(any_batch(ledger_left), any_batch(bank_left), hot_rows)


def _carried(positions: DataFrame) -> DataFrame:
    return positions.where(F.col("trx_id").isNotNull() & F.col("statement_id").isNotNull()).select(
        "trx_id", "statement_id", "date", "type", "amount", "bank", "ledger_batch", "statement_batch")


def carry_over_pairs(ledger_left: DataFrame, bank_left: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Pairs among rows that their own batches left open, whichever batches they came with.

    The rule is that of :func:`match_one_to_one` on date, direction and amount
    alone. Columns: trx_id, statement_id, date, type, amount, bank,
    ledger_batch, statement_batch.
    """
    return _carried(_positions_across(ledger_left, bank_left, hot_rows))


def carry_over_with_leftovers(ledger_left: DataFrame, bank_left: DataFrame,
                              hot_rows: int = DEFAULT_HOT_ROWS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(:func:`carry_over_pairs`, ledger rows still open, bank lines still open) from one matching pass."""
    positions = checkpointed(_positions_across(ledger_left, bank_left, hot_rows))
    ledger_open = positions.where(F.col("statement_id").isNull()).select(
        "trx_id", "amount", "type", "transaction_time", F.col("ledger_batch").alias("batch")).unionByName(
        ledger_left.select("trx_id", "amount", "type", "transaction_time", "batch").where(
            F.col("amount").isNull() | F.col("type").isNull() | F.col("transaction_time").isNull()))
    bank_open = positions.where(F.col("trx_id").isNull()).select(
        "statement_id", "amount", "type", "bank", "date", F.col("statement_batch").alias("batch")).unionByName(
        bank_left.select("statement_id", "amount", "type", "bank", "date", "batch").where(
            F.col("amount").isNull() | F.col("type").isNull() | F.col("date").isNull()))
    return _carried(positions), ledger_open, bank_open


def next_day_pairs(ledger_left: DataFrame, bank_left: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Pairs of open ledger rows with open bank lines posted one day later, whichever batches they came with.

    Otherwise the rule is that of :func:`match_one_to_one`. Columns: trx_id,
    statement_id, ledger_date, statement_date, type, amount, bank.
    """
    any_batch = F.lit("")
    earlier = bank_left.withColumn("date", F.date_sub("date", 1)).withColumn("batch", any_batch)
    return match_one_to_one(ledger_left.withColumn("batch", any_batch), earlier, hot_rows).select(
        "trx_id", "statement_id", F.col("date").alias("ledger_date"), F.date_add("date", 1).alias("statement_date"), "type", "amount", "bank")


def explain_exceptions(ledger_left: DataFrame, bank_left: DataFrame) -> DataFrame:
    """Why every unpaired row is open: one row each, with the first status that applies.

    ``other_run``: it pairs with a row of another batch. ``amount``: it pairs
    with a near miss among what is then left. ``error``: it can never match.
    ``missing``: none of these. The first two name the partner and the absolute
    difference of the amounts. Columns: side, id, batch, bank, amount, date,
    status, counterpart_id, difference.
    """
    carried, ledger_open, bank_open = carry_over_with_leftovers(ledger_left, bank_left)
    near = near_miss_pairs(ledger_open, bank_open).select("trx_id", "statement_id", F.col("abs_difference").alias("difference"))
    no_bank = F.lit(None).cast("string")

    def paired(side: str, key: str, partner: str, batch: str, bank: Column) -> DataFrame:
        return carried.select(
            F.lit(side).alias("side"), F.col(key).alias("id"), F.col(batch).alias("batch"), bank.alias("bank"), "amount", "date",
            F.lit("other_run").alias("status"), F.col(partner).alias("counterpart_id"), F.lit(0).cast("decimal(12,2)").alias("difference"))

    def explained(rows: DataFrame, side: str, key: str, partner: str, bank: Column, date: Column, error: Column) -> DataFrame:
        return rows.join(near, key, "left").select(
            F.lit(side).alias("side"), F.col(key).alias("id"), "batch", bank.alias("bank"), "amount", date.alias("date"),
            F.when(F.col(partner).isNotNull(), "amount").when(error, "error").otherwise("missing").alias("status"),
            F.col(partner).alias("counterpart_id"), "difference")

    return reduce_union([
        paired("ledger", "trx_id", "statement_id", "ledger_batch", no_bank),
        paired("bank", "statement_id", "trx_id", "statement_batch", F.col("bank")),
        explained(ledger_open, "ledger", "trx_id", "statement_id", no_bank, F.to_date("transaction_time"), unmatchable_reason().isNotNull()),
        explained(bank_open, "bank", "statement_id", "trx_id", F.col("bank"), F.col("date"), F.col("amount").isNull() | F.col("date").isNull()),
    ])


def unpaired(ledger: DataFrame, statements: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ledger rows and bank lines that are in no pair."""
    return (
        ledger.join(pairs.select("trx_id"), "trx_id", "left_anti"),
        statements.join(pairs.select("statement_id"), "statement_id", "left_anti"),
    )


def amount_discrepancy_pairs(ledger: DataFrame, statements: DataFrame, pairs: DataFrame,
                             max_difference: str = "1000.00", max_lag_days: int = 1,
                             hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Unpaired ledger rows and bank lines that look like the same transaction with another amount.

    Candidates share batch and direction, and their amounts differ by at most
    ``max_difference``. Lines dated like the ledger row go first, then those of
    each later day up to ``max_lag_days``. :func:`nearest_amounts` pairs a day's
    rows with the least total difference. A later line with the very same
    amount is a late posting, not a discrepancy; both rows are then left out.

    Columns: trx_id, statement_id, batch, type, ledger_date, bank_date,
    ledger_amount, bank_amount, abs_difference.
    """
    led, bank = map(checkpointed, unpaired(ledger, statements, pairs))
    return near_miss_pairs(led, bank, max_difference, max_lag_days, hot_rows)


def near_miss_pairs(ledger_left: DataFrame, bank_left: DataFrame, max_difference: str = "1000.00",
                    max_lag_days: int = 1, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """The near-miss rule of :func:`amount_discrepancy_pairs` over rows already known to be unpaired.

    They are read several times, so they should be stored, as those of :func:`match_with_leftovers` are.
    """
    led, bank = ledger_keyed(ledger_left).select(*MATCH_KEY, "trx_id"), bank_keyed(bank_left).select(*MATCH_KEY, "statement_id")
    found = []
    for lag in range(max_lag_days + 1):
        found.append(checkpointed(nearest_amounts(led, bank.withColumn("date", F.date_sub("date", lag)), max_difference, hot_rows)
                                  .withColumn("bank_date", F.date_add("ledger_date", lag))))
        led, bank = unpaired(led, bank, found[-1])
    return reduce_union(found).where(F.col("abs_difference") > 0).select(
        "trx_id", "statement_id", "batch", "type", "ledger_date", "bank_date", "ledger_amount", "bank_amount", "abs_difference")


def nearest_amounts(led: DataFrame, bank: DataFrame, max_difference: str, hot_rows: int) -> DataFrame:
    """Pair ledger rows and bank lines of the same batch, direction and date with the least total difference.

    All rows of a day are sorted by amount and read like brackets. A balance
    rises by one at a ledger row and falls by one at a bank line. The rows that
    cross the same level come from alternating sides, and only they need to be
    compared: everything between two of them evens out. Runs of neighbours on a
    level that are at most ``max_difference`` apart are paired off two by two; a
    run of odd length leaves out the row whose absence costs least. No two rows
    left over could still pair. The balance follows from row numbers, and a
    level has at most one row per amount, so no step grows with a large group.
    """
    day = ["batch", "type", "date"]
    text = F.lit(None).cast("string")
    both = led.select(*day, "amount", F.lit(LEDGER_SIDE).alias("_side"), F.col("trx_id").alias("_led"), text.alias("_bank")).unionByName(
        bank.select(*day, "amount", F.lit(BANK_SIDE).alias("_side"), text.alias("_led"), F.col("statement_id").alias("_bank")))
    # With equal amounts the smallest ids lie innermost, so they pair first.
    order = [F.asc("amount"), F.asc("_side"), F.desc("_led"), F.asc("_bank")]
    placed = rank_within(rank_within(both, day, order, "_place", hot_rows=hot_rows), [*day, "_side"], order, "_nth", hot_rows=hot_rows)
    balance = 2 * F.col("_nth") - F.col("_place")
    level = [*day, "_level"]
    placed = placed.withColumn("_level", F.when(F.col("_side") == LEDGER_SIDE, balance).otherwise(1 - balance))

    on_level = Window.partitionBy(*level).orderBy("_place")
    gap = F.col("amount") - F.lag("amount").over(on_level)
    far = F.coalesce(gap > F.lit(max_difference).cast("decimal(12,2)"), F.lit(True))
    runs = placed.withColumns({"_gap": gap, "_far": far}).withColumn(
        "_run", F.count(F.when(F.col("_far"), 1)).over(on_level.rowsBetween(Window.unboundedPreceding, 0)))

    run = Window.partitionBy(*level, "_run")
    in_run, even = run.orderBy("_place"), F.col("_i") % 2 == 0
    runs = runs.withColumn("_i", F.row_number().over(in_run)).withColumn("_n", F.count("*").over(run))
    # Leaving out row i keeps the gaps 1-2, 3-4, ... before it, in place of 2-3, 4-5, ...
    cost = F.sum(F.when(F.col("_i") == 1, 0).when(even, F.col("_gap")).otherwise(-F.col("_gap"))).over(
        in_run.rowsBetween(Window.unboundedPreceding, 0))
    left_out = F.min(F.when(~even & (F.col("_n") % 2 == 1), F.struct("_cost", "_i"))).over(run)["_i"]
    runs = runs.withColumn("_cost", cost).withColumn("_out", left_out).where(~F.col("_i").eqNullSafe(F.col("_out")))
    couple = F.floor((F.col("_i") - F.when(F.col("_i") > F.col("_out"), 0).otherwise(1)) / 2)
    of = lambda side, c: F.max(F.when(F.col("_side") == side, F.col(c)))
    return runs.groupBy(*level, "_run", couple.alias("_couple")).agg(
        F.max("_led").alias("trx_id"), F.max("_bank").alias("statement_id"),
        of(LEDGER_SIDE, "amount").alias("ledger_amount"), of(BANK_SIDE, "amount").alias("bank_amount")).select(
        "trx_id", "statement_id", "batch", "type", F.col("date").alias("ledger_date"), "ledger_amount", "bank_amount",
        F.abs(F.col("ledger_amount") - F.col("bank_amount")).cast("decimal(12,2)").alias("abs_difference"))


def reduce_union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def discrepancy_totals(near_miss: DataFrame) -> DataFrame:
    """Per batch: near-miss pairs and the sum of their absolute amount differences."""
    return near_miss.groupBy("batch").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum(F.col("abs_difference").cast("decimal(22,2)")).cast("decimal(22,2)").alias("abs_difference"),
    )
