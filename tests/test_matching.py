"""One-to-one matching against a brute-force pairing, its laws, the hot-key path and its plan."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyline.operators import matching as M
from tallyline.operators import ranking
from tallyline.schemas import LEDGER_STORE, STATEMENT_STORE
from tallyline.sources.tables import tables


def brute_pairs(ledger_rows, statement_rows):
    """Zip each key's sorted id lists: the rule stated without Spark."""
    left, right = defaultdict(list), defaultdict(list)
    for r in ledger_rows:
        if None in (r.batch, r.transaction_time, r.type, r.amount):
            continue
        left[(r.batch, r.transaction_time.date(), r.type, r.amount)].append(r.trx_id)
    for r in statement_rows:
        if None in (r.batch, r.date, r.type, r.amount):
            continue
        right[(r.batch, r.date, r.type, r.amount)].append(r.statement_id)
    pairs = set()
    for key, ids in left.items():
        pairs |= set(zip(sorted(ids), sorted(right.get(key, []))))
    return pairs


@pytest.fixture(scope="module")
def stores(spark, tables_root):
    t = tables(spark, str(tables_root / "sf0.01"))
    return t.ledger_store.cache(), t.statement_store.cache()


def test_matches_brute_force(stores):
    led, st = stores
    got = {(r.trx_id, r.statement_id) for r in M.match_one_to_one(led, st).collect()}
    assert got == brute_pairs(led.collect(), st.collect())


def test_hot_key_path_gives_the_same_pairs(stores):
    led, st = stores
    plain = {tuple(r) for r in M.match_one_to_one(led, st).collect()}
    split = {tuple(r) for r in M.match_one_to_one(led, st, hot_rows=3).collect()}
    assert split == plain


def test_laws(stores):
    led, st = stores
    pairs = M.match_one_to_one(led, st).cache()
    assert pairs.count() == pairs.select("trx_id").distinct().count()
    assert pairs.count() == pairs.select("statement_id").distinct().count()
    counts = M.candidate_counts_per_key(led, st)
    per_key = pairs.groupBy(*M.MATCH_KEY).count()
    bad = counts.where(F.col("pairs") > 0).join(per_key, M.MATCH_KEY, "left").where(
        F.coalesce(F.col("count"), F.lit(0)) != F.col("pairs"))
    assert bad.count() == 0


def test_independent_of_partitions_and_time_zone(spark, stores):
    led, st = stores
    base = {tuple(r) for r in M.match_one_to_one(led, st).collect()}
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        other = {tuple(r) for r in M.match_one_to_one(led.repartition(7), st.repartition(3)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
    assert other == base


def test_rank_within_hot_and_cold_agree(spark):
    rows = [("k", f"id{i:03d}") for i in range(40)] + [("small", "b"), ("small", "a"), (None, "z")]
    df = spark.createDataFrame(rows, "g string, id string")
    plain = {tuple(r) for r in ranking.rank_within(df, ["g"], [F.col("id").asc()]).collect()}
    split = {tuple(r) for r in ranking.rank_within(df, ["g"], [F.col("id").asc()], hot_rows=5).collect()}
    assert split == plain
    assert ("small", "a", 1) in plain and ("k", "id039", 40) in plain
    glob = ranking.rank_within(df.where(F.col("g") == "k"), [], [F.col("id").desc()], "n").collect()
    assert sorted((r.n, r.id) for r in glob)[0] == (1, "id039")
    spread = ranking.rank_within(df.where(F.col("g") == "k"), [], [F.col("id").desc()], "n", hot_rows=5).collect()
    assert sorted((r.n, r.id) for r in spread) == sorted((r.n, r.id) for r in glob)


def test_plan_has_one_exchange_and_no_python(spark, tables_root):
    spark.catalog.clearCache()
    t = tables(spark, str(tables_root / "sf0.01"))
    led, st = t.ledger_store, t.statement_store
    plan = M.match_one_to_one(led, st)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_null_key_rows_never_pair(spark):
    led = spark.createDataFrame(
        [("T1", None, "DEBIT", None, "b")],
        "trx_id string, amount decimal(12,2), type string, transaction_time timestamp_ntz, batch string")
    st = spark.createDataFrame(
        [("B1", None, "DEBIT", "X", None, "b")],
        "statement_id string, amount decimal(12,2), type string, bank string, date date, batch string")
    assert M.match_one_to_one(led, st).count() == 0


def brute_discrepancy_pairs(ledger_rows, statement_rows, paired, tol=Decimal("1000.00"), lag=1):
    """The near-miss rule in plain Python: walk up the amounts of a day and keep the rows of every level."""
    led = [r for r in ledger_rows if r.trx_id not in paired[0] and None not in (r.transaction_time, r.amount, r.type, r.batch)]
    bank = [r for r in statement_rows if r.statement_id not in paired[1] and None not in (r.date, r.amount, r.type, r.batch)]
    out = set()
    for days in range(lag + 1):
        groups = {}
        for r in sorted(led, key=lambda r: r.trx_id, reverse=True):
            groups.setdefault((r.batch, r.type, r.transaction_time.date()), []).append((r.amount, 0, r.trx_id))
        for r in sorted(bank, key=lambda r: r.statement_id):
            groups.setdefault((r.batch, r.type, r.date - dt.timedelta(days=days)), []).append((r.amount, 1, r.statement_id))
        found = []
        for rows in groups.values():
            levels, balance = {}, 0
            for row in sorted(rows, key=lambda r: r[:2]):
                balance += row[1] == 0
                levels.setdefault(balance, []).append(row)
                balance -= row[1] == 1
            for level in levels.values():
                while level:
                    n = next((i for i in range(1, len(level)) if level[i][0] - level[i - 1][0] > tol), len(level))
                    run, level = level[:n], level[n:]
                    if n % 2:
                        total = lambda rows: sum(b[0] - a[0] for a, b in zip(rows[::2], rows[1::2]))
                        run = min((run[:i] + run[i + 1:] for i in range(0, n, 2)), key=total)
                    found += [sorted(two, key=lambda r: r[1]) for two in zip(run[::2], run[1::2])]
        out |= {(a[2], b[2]) for a, b in found if a[0] != b[0]}
        led = [r for r in led if r.trx_id not in {a[2] for a, _ in found}]
        bank = [r for r in bank if r.statement_id not in {b[2] for _, b in found}]
    return out


def amount_rows(spark, ledger, bank):
    """Made-up unpaired rows of one day: ids and amounts of either side."""
    led = spark.createDataFrame(
        [(i, Decimal(a), "CREDIT", dt.datetime(2024, 11, 1, 9), "b") for i, a in ledger],
        "trx_id string, amount decimal(12,2), type string, transaction_time timestamp_ntz, batch string")
    st = spark.createDataFrame(
        [(i, Decimal(a), "CREDIT", "X", dt.date(2024, 11, 1), "b") for i, a in bank],
        "statement_id string, amount decimal(12,2), type string, bank string, date date, batch string")
    return led, st


def near_miss_case(spark, ledger, bank):
    return {(r.trx_id, r.statement_id) for r in M.near_miss_pairs(*amount_rows(spark, ledger, bank)).collect()}


def test_tied_near_misses_all_pair(spark):
    ledger = [(f"T{i}", "100000.00") for i in range(5)]
    assert near_miss_case(spark, ledger, [(f"B{i}", "100000.01") for i in range(5)]) == {
        ("T0", "B0"), ("T1", "B1"), ("T2", "B2"), ("T3", "B3"), ("T4", "B4")}


def test_left_over_near_misses_take_the_next_amount(spark):
    # Made-up amounts: two lines one cent off, one line five off, and one too far away.
    ledger = [(f"T{i}", "500.00") for i in range(4)]
    bank = [("B0", "500.01"), ("B1", "500.01"), ("B2", "505.00"), ("B3", "9000.00")]
    assert near_miss_case(spark, ledger, bank) == {("T0", "B0"), ("T1", "B1"), ("T2", "B2")}


def least_total_difference(ledger, bank):
    """Least sum of differences when the shorter of two amount lists is paired whole, by trying all splits."""
    few, many = sorted([sorted(ledger), sorted(bank)], key=len)
    best = [0] * (len(many) + 1)
    for i, a in enumerate(few):
        row = [float("inf")] * (len(many) + 1)
        for j in range(i, len(many)):
            row[j + 1] = min(row[j], best[j] + abs(a - many[j]))
        best = row
    return best[-1]


def test_near_misses_have_the_least_total_difference(spark):
    """Made-up amounts; a thousand rows a side that do not overlap are paired as fast as any others."""
    pick = random.Random(4)
    some = lambda n: [Decimal(pick.randrange(50000)) / 100 for _ in range(n)]
    for ledger, bank in [(some(60), some(25)), (some(10), some(90)), (some(40), some(40)),
                         ([Decimal(100) + Decimal(i) / 10 for i in range(1000)], [Decimal(500) + Decimal(i) / 10 for i in range(1000)])]:
        bank = [b for b in bank if b not in set(ledger)]
        led, st = amount_rows(spark, [(f"T{i}", a) for i, a in enumerate(ledger)], [(f"B{i}", b) for i, b in enumerate(bank)])
        found = M.near_miss_pairs(led, st).collect()
        assert len({r.trx_id for r in found}) == len({r.statement_id for r in found}) == len(found) == min(len(ledger), len(bank))
        assert sum(r.abs_difference for r in found) == least_total_difference(ledger, bank)


def test_no_two_rows_left_over_could_pair(stores):
    led, st = stores
    _, led_left, bank_left = M.match_with_leftovers(led, st)
    pairs = M.near_miss_pairs(led_left, bank_left, max_lag_days=0).cache()
    led_left, bank_left = M.unpaired(led_left, bank_left, pairs)
    near = led_left.alias("l").join(bank_left.alias("b"), F.expr(
        "l.batch = b.batch AND l.type = b.type AND to_date(l.transaction_time) = b.date AND abs(l.amount - b.amount) <= 1000"))
    assert near.isEmpty()


def test_candidates_of_hot_keys_are_dealt_out(stores):
    led, st = stores
    plain, dealt = M.match_candidates(led, st), M.match_candidates(led, st, hot_rows=20, pieces=3)
    assert plain.exceptAll(dealt).isEmpty() and dealt.exceptAll(plain).isEmpty()


def test_candidates_of_one_large_key_are_made_by_several_tasks(spark):
    rows = lambda key: spark.range(2500).selectExpr(
        f"concat('{key}', id) {key}", "CAST(1 AS DECIMAL(12,2)) amount", "'CREDIT' type", "DATE '2026-10-01' date", "'b' batch", "'ARKA' bank",
        "TIMESTAMP_NTZ '2026-10-01 09:00:00' transaction_time").localCheckpoint()
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        made = M.match_candidates(rows("trx_id"), rows("statement_id")).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(limit, before)
    assert sum(r["count"] for r in made) == 2500 * 2500
    assert max(r["count"] for r in made) < 0.7 * 2500 * 2500


def test_discrepancy_pairs_match_brute_force(stores):
    led, st = stores
    pairs = M.match_one_to_one(led, st).cache()
    paired = ({r.trx_id for r in pairs.collect()}, {r.statement_id for r in pairs.collect()})
    want = brute_discrepancy_pairs(led.collect(), st.collect(), paired)
    got = M.amount_discrepancy_pairs(led, st, pairs)
    assert {(r.trx_id, r.statement_id) for r in got.collect()} == want
    split = M.amount_discrepancy_pairs(led, st, pairs, hot_rows=50)
    assert {(r.trx_id, r.statement_id) for r in split.collect()} == want
    assert len(want) > 0


def test_totals_do_not_overflow_and_stay_null_without_pairs(spark):
    from tallyline.operators.reports import reconciliation_summary

    # Made-up ledger rows whose sum does not fit decimal(12,2).
    led = spark.createDataFrame(
        [("T1", Decimal("6000000000.00"), "CREDIT", dt.datetime(2024, 11, 1, 9), "b"),
         ("T2", Decimal("6000000000.00"), "CREDIT", dt.datetime(2024, 11, 1, 10), "b")],
        "trx_id string, amount decimal(12,2), type string, transaction_time timestamp_ntz, batch string")
    st = spark.createDataFrame(
        [("B1", Decimal("1.00"), "CREDIT", "X", dt.date(2024, 11, 1), "b")],
        "statement_id string, amount decimal(12,2), type string, bank string, date date, batch string")
    row = reconciliation_summary(led, M.match_one_to_one(led, st)).first()
    assert (row.total_processed, row.total_matched, row.total_unmatched) == (2, 0, 2)
    assert row.amount_all == Decimal("12000000000.00")
    assert row.amount_matched is None and row.total_discrepancy is None


def test_scope_and_generator_ignore_the_session_zone(spark):
    from tallyline.operators import generate as G

    # Made-up rows at the edges of a one-day range.
    led = spark.createDataFrame(
        [("T1", Decimal("1.00"), "DEBIT", dt.datetime(2024, 11, 1, 0, 0), "b"),
         ("T2", Decimal("1.00"), "DEBIT", dt.datetime(2024, 11, 1, 23, 59, 59, 999999), "b"),
         ("T3", Decimal("1.00"), "DEBIT", dt.datetime(2024, 11, 2, 0, 0), "b"),
         ("T4", Decimal("1.00"), "DEBIT", dt.datetime(2024, 10, 31, 23, 59, 59), "b")],
        "trx_id string, amount decimal(12,2), type string, transaction_time timestamp_ntz, batch string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Jakarta", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = sorted(r.trx_id for r in M.scope_ledger(led, "b", "2024-11-01", "2024/11/01").collect())
            assert got == ["T1", "T2"], zone
            first = G.generate_ledger(spark, dt.datetime(2026, 10, 31), ["A"], 1, span=dt.timedelta(seconds=3)).agg(
                F.min("transaction_time")).first()[0]
            assert first is None or first >= dt.datetime(2026, 10, 30, 23, 59, 57), zone
            times = {r[0] for r in G.generate_ledger(spark, dt.datetime(2026, 10, 31), ["A"], 1,
                                                     span=dt.timedelta(seconds=3)).select("transaction_time").collect()}
            assert times <= {dt.datetime(2026, 10, 30, 23, 59, 57 + i) for i in range(3)} | {dt.datetime(2026, 10, 31)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_leftovers_equal_anti_joins(stores):
    led, st = stores
    pairs, led_left, bank_left = M.match_with_leftovers(led, st)
    plain_pairs = M.match_one_to_one(led, st)
    assert {tuple(r) for r in pairs.collect()} == {tuple(r) for r in plain_pairs.collect()}
    want_led, want_bank = M.unpaired(led, st, plain_pairs)
    assert sorted(led_left.collect()) == sorted(want_led.select(*led_left.columns).collect())
    assert sorted(bank_left.collect(), key=str) == sorted(want_bank.select(*bank_left.columns).collect(), key=str)
    near = {(r.trx_id, r.statement_id) for r in M.near_miss_pairs(led_left, bank_left).collect()}
    assert near == {(r.trx_id, r.statement_id) for r in M.amount_discrepancy_pairs(led, st, plain_pairs).collect()}


def test_discrepancy_totals_match_brute_force(stores):
    led, st = stores
    pairs = M.match_one_to_one(led, st).cache()
    paired = ({r.trx_id for r in pairs.collect()}, {r.statement_id for r in pairs.collect()})
    brute = brute_discrepancy_pairs(led.collect(), st.collect(), paired)
    near = M.amount_discrepancy_pairs(led, st, pairs).cache()
    assert {(r.trx_id, r.statement_id) for r in near.collect()} == brute
    totals = {r.batch: (r.pairs, r.abs_difference) for r in M.discrepancy_totals(near).collect()}
    want: dict[str, tuple[int, Decimal]] = {}
    for r in near.collect():
        n, s = want.get(r.batch, (0, Decimal("0")))
        want[r.batch] = (n + 1, s + r.abs_difference)
    assert totals == want


def test_open_rows_are_explained(spark):
    day = dt.date(2026, 10, 5)
    noon = dt.datetime(2026, 10, 5, 12)
    # Made-up leftovers of two runs; every id says what becomes of the row.
    ledger = spark.createDataFrame([
        ("late", Decimal("10.00"), "DEBIT", noon, "1.csv"), ("near", Decimal("50.00"), "CREDIT", noon, "1.csv"),
        ("odd", Decimal("-1.00"), "CREDIT", noon, "1.csv"), ("lone", Decimal("7000.00"), "DEBIT", noon, "2.csv"),
    ], LEDGER_STORE)
    bank = spark.createDataFrame([
        ("b-late", Decimal("10.00"), "DEBIT", "ARKA", day, "2.csv"),
        ("b-near", Decimal("50.01"), "CREDIT", "ARKA", day, "1.csv"),
        ("b-odd", None, "CREDIT", "ARKA", day, "1.csv"), ("b-lone", Decimal("3.00"), "DEBIT", "ARKA", day, "2.csv"),
    ], STATEMENT_STORE)
    carried = M.carry_over_pairs(ledger, bank).collect()
    assert [(r.trx_id, r.statement_id, r.ledger_batch, r.statement_batch) for r in carried] == [
        ("late", "b-late", "1.csv", "2.csv")]
    got = {r.id: (r.status, r.counterpart_id, r.difference) for r in M.explain_exceptions(ledger, bank).collect()}
    zero, cent = Decimal("0.00"), Decimal("0.01")
    assert got == {
        "late": ("other_run", "b-late", zero), "b-late": ("other_run", "late", zero),
        "near": ("amount", "b-near", cent), "b-near": ("amount", "near", cent),
        "odd": ("error", None, None), "b-odd": ("error", None, None),
        "lone": ("missing", None, None), "b-lone": ("missing", None, None),
    }
