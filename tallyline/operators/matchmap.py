"""The stored match map (trx_id -> statement_id) and its audits.

The map is keyed on trx_id; a statement_id may appear on several rows when
an old pair went stale. All operators are joins keyed on one id, so each
side is shuffled at most once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.matching import carry_over_pairs, match_with_leftovers, unpaired
from tallyline.session import checkpointed

MAP_COLUMNS = ["trx_id", "statement_id"]


def upsert_match_map(existing: DataFrame, pairs: DataFrame, scope: DataFrame | None = None) -> DataFrame:
    """Insert new pairs and overwrite the bank id of known trx_ids; keep all other rows.

    With ``scope`` (the run's in-scope ledger rows) stored pairs of those rows
    are dropped first, so a displaced match does not linger and the reports
    agree with the summary. Applying the same pairs twice gives the same map.
    """
    new = pairs.select(*MAP_COLUMNS)
    old = existing.select(*MAP_COLUMNS).join(new.select("trx_id"), "trx_id", "left_anti")
    if scope is not None:
        old = old.join(scope.select("trx_id"), "trx_id", "left_anti")
    return old.unionByName(new)


def holding_pairs(match_map: DataFrame, ledger_store: DataFrame, statement_store: DataFrame) -> DataFrame:
    """Stored pairs whose rows both exist and agree on date, direction and amount, one per bank line.

    Where several ledger rows claim a line, the smallest trx_id keeps it. Batches may differ.
    """
    led = ledger_store.select("trx_id", F.to_date("transaction_time").alias("date"), "type", "amount")
    bank = statement_store.select("statement_id", F.col("date").alias("_date"), F.col("type").alias("_type"), F.col("amount").alias("_amount"))
    agree = (F.col("date") == F.col("_date")) & (F.col("type") == F.col("_type")) & (F.col("amount") == F.col("_amount"))
    valid = match_map.select(*MAP_COLUMNS).join(led, "trx_id").join(bank, "statement_id").where(agree)
    return valid.groupBy("statement_id").agg(F.min("trx_id").alias("trx_id")).select(*MAP_COLUMNS)


def repair_match_map(match_map: DataFrame, ledger_store: DataFrame, statement_store: DataFrame) -> DataFrame:
    """The map with its holding pairs, and new pairs among all other rows: within batches first, then across them.

    Repairing the result again gives the same map.
    """
    kept = checkpointed(holding_pairs(match_map, ledger_store, statement_store))
    pairs, ledger_left, bank_left = match_with_leftovers(*unpaired(ledger_store, statement_store, kept))
    carried = carry_over_pairs(ledger_left, bank_left)
    return kept.unionByName(pairs.select(*MAP_COLUMNS)).unionByName(carried.select(*MAP_COLUMNS))


def pairs_of(match_map: DataFrame, ledger: DataFrame, statements: DataFrame) -> DataFrame:
    """The stored pairs with a ledger row of ``ledger`` or a bank line of ``statements``, each once."""
    hits = [match_map.select(*MAP_COLUMNS).join(side.select(key), key, "left_semi").select(*MAP_COLUMNS)
            for side, key in ((ledger, "trx_id"), (statements, "statement_id"))]
    return hits[0].unionByName(hits[1]).distinct()


def map_changes(old: DataFrame, new: DataFrame, with_kept: bool = False) -> DataFrame:
    """What changed between two maps: 'added', 'removed' or 'changed' per trx_id, and 'kept' if asked for."""
    o = old.select("trx_id", F.col("statement_id").alias("old_statement_id"), F.lit(True).alias("_o"))
    n = new.select("trx_id", F.col("statement_id").alias("new_statement_id"), F.lit(True).alias("_n"))
    both = o.join(n, "trx_id", "full_outer")
    change = (
        F.when(F.col("_o").isNull(), F.lit("added"))
        .when(F.col("_n").isNull(), F.lit("removed"))
        .when(~F.col("old_statement_id").eqNullSafe(F.col("new_statement_id")), F.lit("changed"))
        .when(F.lit(with_kept), F.lit("kept"))
    )
    return both.select("trx_id", change.alias("change"), "old_statement_id", "new_statement_id").where(
        F.col("change").isNotNull()
    )


def map_conflicts(match_map: DataFrame) -> DataFrame:
    """Bank lines claimed by two or more ledger rows, with the claiming ids sorted.

    Only statement ids with a conflict collect their claimants, so the lists
    stay as small as the conflicts themselves.
    """
    claimed = match_map.where(F.col("statement_id").isNotNull())
    counts = claimed.groupBy("statement_id").agg(F.count(F.lit(1)).alias("claims")).where(F.col("claims") > 1)
    return (
        claimed.join(counts, "statement_id", "left_semi")
        .groupBy("statement_id")
        .agg(F.count(F.lit(1)).alias("claims"), F.sort_array(F.collect_list("trx_id")).alias("trx_ids"))
    )


def orphan_map_pairs(match_map: DataFrame, ledger_store: DataFrame, statement_store: DataFrame) -> DataFrame:
    """Pairs that point at a ledger row or bank line no store holds."""
    led = ledger_store.select("trx_id", F.lit(True).alias("_l"))
    st = statement_store.select("statement_id", F.lit(True).alias("_s"))
    joined = match_map.join(led, "trx_id", "left").join(st, "statement_id", "left")
    no_ledger = F.col("_l").isNull()
    no_bank = F.col("_s").isNull()
    missing = (
        F.when(no_ledger & no_bank, F.lit("both"))
        .when(no_ledger, F.lit("ledger"))
        .when(no_bank, F.lit("bank"))
    )
    return joined.select("trx_id", "statement_id", missing.alias("missing")).where(F.col("missing").isNotNull())


def map_key_mismatches(match_map: DataFrame, ledger_store: DataFrame, statement_store: DataFrame) -> DataFrame:
    """Stored pairs whose two sides disagree on batch, date, type or amount (NULL counts as a difference)."""
    led = ledger_store.select("trx_id", F.col("batch").alias("l_batch"),
                              F.to_date("transaction_time").alias("l_date"),
                              F.col("type").alias("l_type"), F.col("amount").alias("l_amount"))
    st = statement_store.select("statement_id", F.col("batch").alias("s_batch"), F.col("date").alias("s_date"),
                                F.col("type").alias("s_type"), F.col("amount").alias("s_amount"))
    joined = match_map.join(led, "trx_id", "inner").join(st, "statement_id", "inner")
    parts = []
    for name in ("batch", "date", "type", "amount"):
        l, s = F.col(f"l_{name}"), F.col(f"s_{name}")
        differs = l.isNull() | s.isNull() | (l != s)
        parts.append(F.when(differs, F.lit(name)))
    differs = F.filter(F.array(*parts), lambda x: x.isNotNull())
    return joined.select("trx_id", "statement_id", differs.alias("differs")).where(F.size("differs") > 0)


def map_coverage_by_batch(ledger_store: DataFrame, match_map: DataFrame) -> DataFrame:
    """Share of each batch's ledger rows that the map pairs."""
    mapped = match_map.select("trx_id", F.lit(True).alias("_m"))
    rows = ledger_store.select("trx_id", "batch").join(mapped, "trx_id", "left")
    out = rows.groupBy("batch").agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.count(F.when(F.col("_m"), F.lit(1))).alias("mapped_rows"),
    )
    return out.withColumn("mapped_share", F.col("mapped_rows") / F.col("ledger_rows"))

