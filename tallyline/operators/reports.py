"""Totals and exception reports of a reconciliation.

Money totals are ``decimal(22,2)`` so they never overflow; a sum over no
values is NULL, so with no pairs the matched amount and the discrepancy are
NULL. Report order is made total by the id as the last sort key, and
numbered with the skew-tolerant ranking helper rather than a single-task
global window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.lookup import without_stored
from tallyline.operators.matching import as_date
from tallyline.operators.ranking import DEFAULT_HOT_ROWS, rank_within
from tallyline.schemas import CREDIT, DEBIT, TOTAL
from tallyline.sources.feeds import csv_records


def _total(col: Column) -> Column:
    return F.sum(col.cast(TOTAL)).cast(TOTAL)


def reconciliation_summary(scoped_ledger: DataFrame, pairs: DataFrame, by: list[str] | None = None,
                           groups: DataFrame | None = None) -> DataFrame:
    """The six headline totals, optionally per group ``by`` (for example per batch).

    ``groups`` lists group values that get a row even with nothing in scope.

    Both inputs are tagged and unioned, then aggregated once: no join between
    the in-scope rows and the pairs is needed. Bank lines are never counted.
    """
    by = by or []
    rows = scoped_ledger.select(*by, F.lit(1).alias("_p"), F.col("amount").alias("_a"),
                                F.lit(0).alias("_m"), F.lit(None).cast("decimal(12,2)").alias("_am"))
    matched = pairs.select(*by, F.lit(0).alias("_p"), F.lit(None).cast("decimal(12,2)").alias("_a"),
                           F.lit(1).alias("_m"), F.col("amount").alias("_am"))
    both = rows.unionByName(matched)
    if groups is not None and by:
        both = both.unionByName(groups.select(*by, F.lit(0).alias("_p"), F.lit(None).cast("decimal(12,2)").alias("_a"),
                                              F.lit(0).alias("_m"), F.lit(None).cast("decimal(12,2)").alias("_am")))
    aggs = [
        F.sum("_p").cast("bigint").alias("total_processed"),
        F.sum("_m").cast("bigint").alias("total_matched"),
        _total(F.col("_a")).alias("amount_all"),
        _total(F.col("_am")).alias("amount_matched"),
    ]
    out = both.groupBy(*by).agg(*aggs) if by else both.agg(*aggs)
    out = out.select(
        *by,
        F.coalesce("total_processed", F.lit(0)).cast("bigint").alias("total_processed"),
        F.coalesce("total_matched", F.lit(0)).cast("bigint").alias("total_matched"),
        "amount_all",
        "amount_matched",
    )
    return out.select(
        *by,
        "total_processed",
        "total_matched",
        (F.col("total_processed") - F.col("total_matched")).alias("total_unmatched"),
        "amount_all",
        "amount_matched",
        (F.col("amount_all") - F.col("amount_matched")).cast(TOTAL).alias("total_discrepancy"),
    )


def unmatched_ledger(scoped_ledger: DataFrame, match_map: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """In-scope ledger rows absent from the map, numbered by time, amount (NULLs last), id."""
    return ledger_report(without_stored(scoped_ledger, match_map, "trx_id"), hot_rows)


def ledger_report(unmatched_rows: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Unmatched ledger rows numbered in report order: time, amount (NULLs last), id."""
    order = [F.col("transaction_time").asc_nulls_first(), F.col("amount").asc_nulls_last(), F.col("trx_id").asc()]
    ranked = rank_within(unmatched_rows, [], order, "report_order", hot_rows=hot_rows)
    return ranked.select("report_order", "trx_id", "amount", "type", "transaction_time", "batch")


def unmatched_statements(scoped_statements: DataFrame, match_map: DataFrame,
                         hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """In-scope bank lines no map row points at, numbered per bank by date, amount (NULLs last), id."""
    rows = without_stored(scoped_statements, match_map, "statement_id")
    order = [F.col("date").asc_nulls_first(), F.col("amount").asc_nulls_last(), F.col("statement_id").asc()]
    ranked = rank_within(rows, ["bank"], order, "report_order", hot_rows=hot_rows)
    return ranked.select("bank", "report_order", "statement_id", "amount", "type", "date", "batch")


def summary_by_day(ledger_store: DataFrame, pairs: DataFrame) -> DataFrame:
    """Totals per (batch, transaction date) over every stored batch; days add up to the batch totals."""
    rows = ledger_store.where(F.col("transaction_time").isNotNull()).select(
        "batch", F.to_date("transaction_time").alias("date"), F.lit(1).alias("_p"), F.col("amount").alias("_a"),
        F.lit(0).alias("_m"), F.lit(None).cast("decimal(12,2)").alias("_am"))
    matched = pairs.select("batch", "date", F.lit(0).alias("_p"), F.lit(None).cast("decimal(12,2)").alias("_a"),
                           F.lit(1).alias("_m"), F.col("amount").alias("_am"))
    out = rows.unionByName(matched).groupBy("batch", "date").agg(
        F.sum("_p").cast("bigint").alias("processed"),
        F.sum("_m").cast("bigint").alias("matched"),
        _total(F.col("_a")).alias("amount_all"),
        _total(F.col("_am")).alias("amount_matched"),
    )
    return out.where(F.col("processed") > 0).select(
        "batch", "date", "processed", "matched", "amount_all", "amount_matched",
        (F.col("amount_all") - F.col("amount_matched")).cast(TOTAL).alias("unmatched_amount"),
    )


def summary_by_bank(statement_store: DataFrame, pairs: DataFrame) -> DataFrame:
    """Matched and unmatched bank lines and amounts per (batch, bank).

    No join: every pair carries its line's batch, bank and amount, so the
    stored lines and the pairs are tagged, unioned and aggregated once; the
    unpaired figures are the differences. Paired lines always have an
    amount, so the count of unpaired amounts tells when that sum is NULL.
    """
    money = "decimal(12,2)"
    lines = statement_store.select("batch", "bank", F.lit(1).alias("_l"), F.col("amount").alias("_a"),
                                   F.lit(0).alias("_m"), F.lit(None).cast(money).alias("_am"))
    paired = pairs.select("batch", "bank", F.lit(0).alias("_l"), F.lit(None).cast(money).alias("_a"),
                          F.lit(1).alias("_m"), F.col("amount").alias("_am"))
    out = lines.unionByName(paired).groupBy("batch", "bank").agg(
        F.sum("_l").cast("bigint").alias("lines"),
        F.sum("_m").cast("bigint").alias("matched_lines"),
        F.count("_a").alias("_amounts"),
        _total(F.col("_a")).alias("amount_lines"),
        F.coalesce(_total(F.col("_am")), F.lit(0).cast(TOTAL)).alias("_matched_amount"),
    )
    unpaired_amounts = F.col("_amounts") - F.col("matched_lines")
    return out.where(F.col("lines") > 0).select(
        "batch", "bank", "lines", "matched_lines",
        (F.col("lines") - F.col("matched_lines")).alias("unmatched_lines"),
        "amount_lines",
        F.when(unpaired_amounts > 0, F.col("amount_lines") - F.col("_matched_amount")).cast(TOTAL)
        .alias("amount_unmatched"),
    )


def _bucket(age: Column) -> Column:
    return (
        F.when(age.isNull(), F.lit("unknown"))
        .when(age <= 2, F.lit("0-2"))
        .when(age <= 7, F.lit("3-7"))
        .when(age <= 14, F.lit("8-14"))
        .otherwise(F.lit("15+"))
    )


def unmatched_aging(ledger_store: DataFrame, statement_store: DataFrame, pairs: DataFrame, as_of) -> DataFrame:
    """Unpaired rows on both sides grouped by age in days at ``as_of``.

    No join: stored rows count +1 and pairs count -1 on each side in the
    bucket of their date (a pair's date is both sides' date), so each
    bucket's remainder is what is left unpaired.
    """
    money = "decimal(12,2)"
    no_bank = F.lit(None).cast("string")
    rows = [
        ledger_store.select(F.lit("ledger").alias("side"), no_bank.alias("bank"),
                            F.to_date("transaction_time").alias("d"), "amount", F.lit(1).alias("_s")),
        statement_store.select(F.lit("bank").alias("side"), "bank", F.col("date").alias("d"), "amount",
                               F.lit(1).alias("_s")),
        pairs.select(F.lit("ledger").alias("side"), no_bank.alias("bank"), F.col("date").alias("d"), "amount",
                     F.lit(-1).alias("_s")),
        pairs.select(F.lit("bank").alias("side"), "bank", F.col("date").alias("d"), "amount", F.lit(-1).alias("_s")),
    ]
    both = rows[0]
    for r in rows[1:]:
        both = both.unionByName(r)
    both = both.withColumn("bucket", _bucket(F.datediff(F.lit(as_date(as_of)), F.col("d"))))
    signed = (F.col("amount").cast(TOTAL) * F.col("_s")).cast(TOTAL)
    out = both.groupBy("side", "bank", "bucket").agg(
        F.sum("_s").cast("bigint").alias("items"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("_s"))).alias("_amounts"),
        F.sum(signed).cast(TOTAL).alias("_amount"),
    )
    return out.where(F.col("items") > 0).select(
        "side", "bank", "bucket", "items",
        F.when(F.col("_amounts") > 0, F.col("_amount")).cast(TOTAL).alias("amount"),
    )


def daily_flow_comparison(ledger_store: DataFrame, statement_store: DataFrame) -> DataFrame:
    """Ledger and bank money per (date, direction), independent of pairing."""
    zero = F.lit(0).cast(TOTAL)
    led = ledger_store.select(F.to_date("transaction_time").alias("date"), "type",
                              F.lit(1).alias("_l"), F.col("amount").alias("_la"),
                              F.lit(0).alias("_b"), F.lit(None).cast("decimal(12,2)").alias("_ba"))
    bank = statement_store.select("date", "type", F.lit(0).alias("_l"), F.lit(None).cast("decimal(12,2)").alias("_la"),
                                  F.lit(1).alias("_b"), F.col("amount").alias("_ba"))
    both = led.unionByName(bank).where(F.col("date").isNotNull() & F.col("type").isin(DEBIT, CREDIT))
    out = both.groupBy("date", "type").agg(
        F.sum("_l").cast("bigint").alias("ledger_rows"),
        F.coalesce(_total(F.col("_la")), zero).alias("ledger_amount"),
        F.sum("_b").cast("bigint").alias("bank_rows"),
        F.coalesce(_total(F.col("_ba")), zero).alias("bank_amount"),
    )
    return out.withColumn("difference", (F.col("ledger_amount") - F.col("bank_amount")).cast(TOTAL))


def batch_inventory(ledger_store: DataFrame, statement_store: DataFrame) -> DataFrame:
    """Rows on each side and the dates covered, per stored batch."""
    led = ledger_store.select("batch", F.lit(1).alias("_l"), F.lit(0).alias("_s"),
                              F.to_date("transaction_time").alias("d"))
    st = statement_store.select("batch", F.lit(0).alias("_l"), F.lit(1).alias("_s"), F.col("date").alias("d"))
    return led.unionByName(st).groupBy("batch").agg(
        F.sum("_l").cast("bigint").alias("ledger_rows"),
        F.sum("_s").cast("bigint").alias("statement_rows"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
    )


def _text(col: Column, kind: str) -> Column:
    """A report field as text; NULL stays NULL and is written as an empty field."""
    if kind == "money":
        return col.cast("string")
    if kind == "time":
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if kind == "date":
        return F.date_format(col, "yyyy-MM-dd")
    return col


LEDGER_REPORT_FIELDS = [("trx_id", "text"), ("amount", "money"), ("type", "text"),
                        ("transaction_time", "time"), ("batch", "text")]
BANK_REPORT_FIELDS = [("statement_id", "text"), ("amount", "money"), ("type", "text"), ("bank", "text"),
                      ("date", "date"), ("batch", "text")]
LEDGER_REPORT = "missing_system_trx.csv"


def bank_report_name(bank: Column) -> Column:
    return F.concat(F.lit("missing_bank_trx_"), F.lower(bank), F.lit(".csv"))


def ledger_report_text(unmatched_ledger_rows: DataFrame) -> DataFrame:
    """(report, report_order, text fields...) of the unmatched-ledger report."""
    return unmatched_ledger_rows.select(
        F.lit(LEDGER_REPORT).alias("report"), "report_order",
        *[_text(F.col(c), k).alias(c) for c, k in LEDGER_REPORT_FIELDS])


def bank_report_text(unmatched_bank_rows: DataFrame) -> DataFrame:
    """(report, report_order, text fields...) of the per-bank unmatched reports.

    Banks whose codes differ only in case share a file, so the order is that of the whole file.
    """
    place = F.struct("date", F.col("amount").isNull(), "amount", "statement_id")
    return unmatched_bank_rows.select(
        bank_report_name(F.col("bank")).alias("report"), place.alias("report_order"),
        *[_text(F.col(c), k).alias(c) for c, k in BANK_REPORT_FIELDS])


def report_lines(unmatched_ledger_rows: DataFrame, unmatched_bank_rows: DataFrame) -> DataFrame:
    """Data lines of every report as text fields: (report, line_no, fields).

    Amounts keep two decimals, times 'YYYY-MM-DD HH:MM:SS.ffffff', dates
    'YYYY-MM-DD' and NULL is empty text. Line 1 of every file is the header.
    """
    def lines(text: DataFrame, fields) -> DataFrame:
        return text.select(
            "report", F.col("line_no").cast("bigint"),
            F.array(*[F.coalesce(F.col(c), F.lit("")) for c, _ in fields]).alias("fields"))

    bank = rank_within(bank_report_text(unmatched_bank_rows), ["report"], [F.asc("report_order")], "_place")
    return lines(ledger_report_text(unmatched_ledger_rows).withColumn("line_no", F.col("report_order") + 1), LEDGER_REPORT_FIELDS).unionByName(
        lines(bank.withColumn("line_no", F.col("_place") + 1), BANK_REPORT_FIELDS))


def report_records(unmatched_ledger_rows: DataFrame, unmatched_bank_rows: DataFrame, bank_reports: list[str]) -> DataFrame:
    """Every record of every report file as it is written: (report, line_no, record); record 1 is the header."""
    def records(text: DataFrame, fields, names: list[str]) -> DataFrame:
        rows = csv_records(text, "report", [c for c, _ in fields], "report_order", names)
        return rank_within(rows, ["report"], [F.asc("is_data"), F.asc("_order")], "line_no").select("report", "line_no", "record")

    return records(ledger_report_text(unmatched_ledger_rows), LEDGER_REPORT_FIELDS, [LEDGER_REPORT]).unionByName(
        records(bank_report_text(unmatched_bank_rows), BANK_REPORT_FIELDS, bank_reports))


def roll_forward_open_items(ledger: DataFrame, statements: DataFrame) -> DataFrame:
    """Open items after each batch, when all rows loaded so far pair one-to-one on date, direction and amount.

    The pairs of a key number the smaller of its two running row counts, so each
    key adds its new pairs to the batch that brings them and no row is paired. Columns:
    batch, side, opening, loaded, cleared, closing, closing_amount (NULL when no open row has an amount).
    """
    key = ["date", "type", "amount"]
    led = ledger.select("batch", F.to_date("transaction_time").alias("date"), "type", "amount", F.lit(1).alias("_l"), F.lit(0).alias("_b"))
    bank = statements.select("batch", "date", "type", "amount", F.lit(0).alias("_l"), F.lit(1).alias("_b"))
    counts = led.unionByName(bank).groupBy(*key, "batch").agg(F.sum("_l").alias("_l"), F.sum("_b").alias("_b"))
    by_batch = Window.partitionBy(*key).orderBy("batch")
    so_far = by_batch.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pairable = F.col("date").isNotNull() & F.col("type").isNotNull() & F.col("amount").isNotNull()
    paired = F.when(pairable, F.least(F.sum("_l").over(so_far), F.sum("_b").over(so_far))).otherwise(0)
    new = counts.withColumn("_paired", paired).withColumn("_new", F.col("_paired") - F.lag("_paired", 1, 0).over(by_batch))
    money = lambda n: F.coalesce(F.sum(F.col("amount") * F.col(n)), F.lit(0)).cast("decimal(38,2)")
    valued = lambda n: F.sum(F.when(F.col("amount").isNotNull(), F.col(n)).otherwise(0))
    per_batch = new.groupBy("batch").agg(
        F.sum("_new").alias("cleared"), money("_new").alias("_cleared_money"),
        F.array(*[F.struct(F.lit(side).alias("side"), F.sum(n).alias("loaded"), money(n).alias("money"), valued(n).alias("valued"))
                  for side, n in (("ledger", "_l"), ("bank", "_b"))]).alias("_sides"))
    # One row per batch and side from here on.
    runs = Window.partitionBy("side").orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda expr: F.sum(expr).over(runs)
    return (
        per_batch.select("batch", "cleared", "_cleared_money", F.inline("_sides"))
        .withColumn("closing", total(F.col("loaded") - F.col("cleared")))
        .withColumn("closing_amount", F.when(total(F.col("valued") - F.col("cleared")) > 0, total(F.col("money") - F.col("_cleared_money"))))
        .select("batch", "side", (F.col("closing") - F.col("loaded") + F.col("cleared")).alias("opening"), "loaded", "cleared", "closing",
                F.col("closing_amount").cast("decimal(22,2)").alias("closing_amount"))
    )


def unmatched_by_bank_day(unpaired_statements: DataFrame) -> DataFrame:
    """Bank lines left unpaired by a run, counted and summed per bank and statement date."""
    return unpaired_statements.groupBy("bank", "date").agg(
        F.count(F.lit(1)).alias("unmatched_lines"),
        F.count(F.when(F.col("type") == DEBIT, F.lit(1))).alias("debit_lines"),
        F.count(F.when(F.col("type") == CREDIT, F.lit(1))).alias("credit_lines"),
        _total(F.col("amount")).alias("unmatched_amount"),
    )


def closing_totals(pairs: DataFrame, exceptions: DataFrame, start, end) -> DataFrame:
    """Rows dated in [start, end], money and differences per (side, bank, status): 'matched', or the status of the exception.

    ``pairs`` and ``exceptions`` (from :func:`tallyline.operators.matching.explain_exceptions`)
    hold every stored row once, with all that is totalled, so no store is read or joined.
    """
    def matched(side: str, bank: Column) -> DataFrame:
        return pairs.select(F.lit(side).alias("side"), bank.alias("bank"), F.lit("matched").alias("status"), "amount", "date",
                            F.lit(0).cast("decimal(12,2)").alias("difference"))

    rows = matched("ledger", F.lit(None).cast("string")).unionByName(matched("bank", F.col("bank"))).unionByName(
        exceptions.select("side", "bank", "status", "amount", "date", "difference"))
    return rows.where(F.col("date").between(F.lit(as_date(start)), F.lit(as_date(end)))).groupBy("side", "bank", "status").agg(
        F.count(F.lit(1)).alias("items"), _total(F.col("amount")).alias("amount"), _total(F.col("difference")).alias("difference"))
