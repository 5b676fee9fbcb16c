"""The reconciliation run: ingest a delivery, match one batch, keep the map, report.

State lives in committed tables under a state folder (see
:mod:`tallyline.plans.state`): ``ledger_store`` and ``statement_store`` grow
by appended deltas of new rows only, ``match_map`` receives one change per
run (the trx_ids it drops and the pairs it adds), and ``rejected_files`` /
``quarantine`` get one delta per run. No run rewrites what earlier runs
stored; :func:`tallyline.plans.state.compact` folds deltas when wanted. Reports are
written under their names in the reports folder and replace earlier ones.

Every step is idempotent: loading a delivery again adds no rows, matching
is recomputed from the stores, and the map upsert drops the in-scope pairs
before adding this run's. All tables change together when the run ends: one
that stops anywhere leaves them as they were, and can simply be started again
with the same inputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import ingest as I
from tallyline.operators import matching as M
from tallyline.operators import matchmap as MM
from tallyline.operators import reports as R
from tallyline.operators import validate as V
from tallyline.operators.lookup import rows_with_keys
from tallyline.plans import state
from tallyline.schemas import LEDGER_STORE, MATCH_STORE, STATEMENT_STORE
from tallyline.session import checkpointed
from tallyline.sources import feeds


@dataclass(frozen=True)
class Delivery:
    """The newest delivery: one row per physical CSV data line, and one row per file."""

    ledger_lines: DataFrame
    statement_lines: DataFrame
    feed_files: DataFrame


@dataclass(frozen=True)
class Stores:
    ledger: DataFrame
    statements: DataFrame
    match_map: DataFrame


@dataclass(frozen=True)
class ImportResult:
    stores: Stores
    outcomes: DataFrame
    rejected: DataFrame
    quarantine: DataFrame
    batch: str | None


@dataclass(frozen=True)
class RunResult:
    summary: DataFrame
    match_map: DataFrame
    pairs: DataFrame
    unmatched_ledger: DataFrame
    unmatched_statements: DataFrame
    rejected: DataFrame
    quarantine: DataFrame
    outcomes: DataFrame
    batch: str | None
    reports_path: str | None


def empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def load_state(spark: SparkSession, state_root: str, seed: Stores | None = None, run: str | None = None) -> Stores:
    """The committed stores under ``state_root``, all as of one moment; ``seed`` supplies stores not yet committed there.

    Within a ``run`` its own changes are seen too.
    """
    runs = state.finished_runs(spark, state_root) | {run}

    def get(name, schema, fallback):
        df = state.read_table(spark, state_root, name, runs=runs)
        if df is not None:
            return df
        return fallback if fallback is not None else empty(spark, schema)

    return Stores(
        get("ledger_store", LEDGER_STORE, seed.ledger if seed else None),
        get("statement_store", STATEMENT_STORE, seed.statements if seed else None),
        get("match_map", MATCH_STORE, seed.match_map if seed else None),
    )


def adopt_stores(spark: SparkSession, state_root: str, tables_folder: str) -> None:
    """Start the state of ``state_root`` from the stores of a folder of tables, without copying them."""
    for name in ("ledger_store", "statement_store", "match_store"):
        target = "match_map" if name == "match_store" else name
        state.adopt(spark, state_root, target, f"{tables_folder.rstrip('/')}/{name}.parquet")


def import_delivery(delivery: Delivery, stores: Stores, state_root: str, run: str | None = None) -> ImportResult:
    """Validate every file, append accepted first-seen rows to the stores, record rejects.

    Only the new rows are written; the stores read before stay untouched. The
    tables change together, with those of ``run`` if it is given.
    """
    with state.one_run(delivery.feed_files.sparkSession, state_root, run) as current:
        return _import_delivery(delivery, stores, state_root, current)


def _import_delivery(delivery: Delivery, stores: Stores, state_root: str, run: str) -> ImportResult:
    spark = delivery.feed_files.sparkSession
    # Typed lines feed the rejects, the loads, the outcomes and the quarantine:
    # parse them once per run.
    led = V.type_ledger_lines(delivery.ledger_lines).persist(StorageLevel.MEMORY_AND_DISK)
    st = V.type_statement_lines(delivery.statement_lines).persist(StorageLevel.MEMORY_AND_DISK)
    rejected = V.reject_bad_files(led, st)
    quarantine = V.quarantine_bad_lines(led, st)
    batch = I.run_batch(delivery.feed_files)

    new_led = checkpointed(I.new_ledger_rows(led, rejected, stores.ledger))
    new_st = checkpointed(I.new_statement_rows(st, rejected, stores.statements, batch or ""))

    state.append(new_led.select(*I.LEDGER_COLUMNS), state_root, "ledger_store", run=run)
    state.append(new_st.select(*I.STATEMENT_COLUMNS), state_root, "statement_store", run=run)
    # A delivery that is imported again replaces what was recorded of its files.
    files = delivery.feed_files.select("file_name").distinct()
    rejected_part = state.append_delta(rejected, files, state_root, "rejected_files", run=run)
    quarantine_part = state.append_delta(quarantine, files, state_root, "quarantine", run=run)
    outcomes = checkpointed(I.file_outcomes(delivery.feed_files, led, st, rejected, new_led, new_st))
    # This run's rejects, read back from what was committed, so the typed lines can be released.
    rejected = spark.read.parquet(f"{rejected_part}/added")
    quarantine = spark.read.parquet(f"{quarantine_part}/added")
    led.unpersist()
    st.unpersist()
    loaded = load_state(spark, state_root, run=run)
    return ImportResult(Stores(loaded.ledger, loaded.statements, stores.match_map), outcomes, rejected, quarantine, batch)


def match_and_report(stores: Stores, batch: str, start, end, state_root: str,
                     reports_root: str | None = None, run: str | None = None) -> RunResult:
    """Pair one batch over [start, end], upsert the map, write the reports and total the run.

    The pairs are materialised once and feed the summary, the map and the
    reports. The reports are taken from the new map, which counts once they
    are written, or with ``run`` if it is given.
    """
    with state.one_run(stores.ledger.sparkSession, state_root, run) as current:
        return _match_and_report(stores, batch, start, end, state_root, reports_root, current)


def _match_and_report(stores: Stores, batch: str, start, end, state_root: str, reports_root: str | None, run: str) -> RunResult:
    spark = stores.ledger.sparkSession
    led = M.scope_ledger(stores.ledger, batch, start, end)
    st = M.scope_statements(stores.statements, batch, start, end)
    pairs, led_left, _ = M.match_with_leftovers(led, st)
    # Only the change is committed: the in-scope and newly paired trx_ids leave the map, the pairs enter.
    dropped = led.select("trx_id").unionByName(pairs.select("trx_id")).distinct()
    state.append_delta(pairs.select(*MM.MAP_COLUMNS), dropped, state_root, "match_map", run=run)
    committed_map = load_state(spark, state_root, run=run).match_map

    # After the scoped upsert an in-scope ledger row is in the map exactly when this run paired it,
    # so its report is this run's ledger leftovers. Bank lines still need the map: stale pairs of
    # other batches may claim them.
    unmatched_led = checkpointed(R.ledger_report(led_left))
    unmatched_st = checkpointed(R.unmatched_statements(st, committed_map))
    reports_path = None
    if reports_root is not None:
        banks = [r[0] for r in st.select(R.bank_report_name(F.col("bank"))).distinct().collect()]
        reports_path = reports_root.rstrip("/")
        feeds.write_reports(R.ledger_report_text(unmatched_led), R.bank_report_text(unmatched_st), banks,
                            reports_path)
    summary = R.reconciliation_summary(led, pairs)
    empty_rejects = spark.createDataFrame([], "file_name string, folder string, bad_lines bigint, first_bad_line bigint")
    return RunResult(summary, committed_map, pairs, unmatched_led, unmatched_st, empty_rejects,
                     empty_rejects, empty_rejects, batch, reports_path)


@dataclass(frozen=True)
class Close:
    totals: DataFrame
    exceptions: DataFrame
    match_map: DataFrame
    rejected: DataFrame


def close_period(delivery: Delivery, stores: Stores, start, end, state_root: str) -> Close:
    """Close a period over all runs: import the delivery, match all that is stored, explain what stays open.

    Rows pair within their batch first, then with rows that another run loaded.
    Both kinds of pairs become the match map, and ``exceptions`` is committed as
    a table with the status and counterpart of every row that its own run left
    open. The totals count the rows dated in [start, end]. Another close with
    the same delivery leaves the same tables.
    """
    spark = delivery.feed_files.sparkSession
    with state.one_run(spark, state_root) as run:
        imported = import_delivery(delivery, stores, state_root, run)
        pairs, ledger_left, bank_left = M.match_with_leftovers(imported.stores.ledger, imported.stores.statements)
        exceptions = spark.read.parquet(
            state.publish(M.explain_exceptions(ledger_left, bank_left), state_root, "exceptions", run=run))
        carried = exceptions.where((F.col("side") == "ledger") & (F.col("status") == "other_run"))
        state.publish(pairs.select(*MM.MAP_COLUMNS).unionByName(
            carried.select(F.col("id").alias("trx_id"), F.col("counterpart_id").alias("statement_id"))), state_root, "match_map", run=run)
    totals = R.closing_totals(pairs, exceptions, start, end)
    return Close(totals, exceptions, state.read_table(spark, state_root, "match_map"), imported.rejected)


def reconcile(delivery: Delivery, stores: Stores, start, end, state_root: str,
              reports_root: str | None = None, batch: str | None = None) -> RunResult:
    """The whole run: import the delivery, then match and report the run batch.

    The run batch is the greatest system file name of the delivery unless
    ``batch`` names another.
    """
    with state.one_run(delivery.feed_files.sparkSession, state_root) as run:
        imported = import_delivery(delivery, stores, state_root, run)
        run_batch = batch or imported.batch
        if run_batch is None:
            raise ValueError("the delivery has no system file, so it names no batch")
        result = match_and_report(imported.stores, run_batch, start, end, state_root, reports_root, run)
    return RunResult(result.summary, result.match_map, result.pairs, result.unmatched_ledger,
                     result.unmatched_statements, imported.rejected, imported.quarantine, imported.outcomes,
                     run_batch, result.reports_path)


def trace_delivery(delivery: Delivery, stores: Stores, start, end) -> DataFrame:
    """What a run over [start, end] makes of every delivered line, without changing any table.

    A line is ``rejected`` with its file, ``superseded`` by a stored row or an earlier line of its
    id, ``out_of_scope`` when its new row has another batch or date than the run takes, ``matched``
    or ``unmatched``. Columns: side, file_name, line_no, id, outcome, partner_id.
    """
    led, st = V.type_ledger_lines(delivery.ledger_lines), V.type_statement_lines(delivery.statement_lines)
    rejected = checkpointed(V.reject_bad_files(led, st))
    batch = I.run_batch(delivery.feed_files) or ""
    new_led = checkpointed(I.new_ledger_rows(led, rejected, stores.ledger))
    new_st = checkpointed(I.new_statement_rows(st, rejected, stores.statements, batch))
    scope_led = M.scope_ledger(stores.ledger.select(*I.LEDGER_COLUMNS).unionByName(new_led.select(*I.LEDGER_COLUMNS)), batch, start, end)
    scope_st = M.scope_statements(
        stores.statements.select(*I.STATEMENT_COLUMNS).unionByName(new_st.select(*I.STATEMENT_COLUMNS)), batch, start, end)
    pairs = checkpointed(M.match_one_to_one(scope_led, scope_st).select(*MM.MAP_COLUMNS))

    def side(name: str, lines: DataFrame, new: DataFrame, in_scope: DataFrame, file: str, key: str, other: str) -> DataFrame:
        taken = in_scope.select(key, F.lit(True).alias("_taken"))
        fates = new.select(F.col(file).alias("file_name"), "line_no", key, F.lit(True).alias("_new")).join(taken, key, "left").join(
            pairs.select(key, F.col(other).alias("partner_id")), key, "left").drop(key)
        bad = rejected.select("file_name", F.lit(True).alias("_bad"))
        outcome = (F.when(F.col("_bad"), "rejected").when(F.col("_new").isNull(), "superseded")
                   .when(F.col("_taken").isNull(), "out_of_scope").when(F.col("partner_id").isNotNull(), "matched").otherwise("unmatched"))
        return lines.select("file_name", "line_no", F.col(key).alias("id")).join(fates, ["file_name", "line_no"], "left").join(
            bad, "file_name", "left").select(F.lit(name).alias("side"), "file_name", "line_no", "id", outcome.alias("outcome"), "partner_id")

    return side("ledger", led, new_led, M.scope_ledger(new_led, batch, start, end), "batch", "trx_id", "statement_id").unionByName(
        side("bank", st, new_st, M.scope_statements(new_st, batch, start, end), "file_name", "statement_id", "trx_id"))


def withdraw_batch(spark: SparkSession, state_root: str, batch: str | None) -> DataFrame:
    """Take a batch out of both stores and the match map, so that its ids can load again.

    The three tables change together, and only the withdrawn keys are written.
    Returns every stored row concerned (side, id, batch, effect): ``removed``, or
    ``reopened`` when a row of another batch loses its last pair. Withdrawing the
    batch again changes nothing.
    """
    before = load_state(spark, state_root)
    own = F.col("batch") == F.lit(batch)
    ledger_gone = before.ledger.where(own).select("trx_id", "batch")
    bank_gone = before.statements.where(own).select("statement_id", "batch")
    broken = checkpointed(MM.pairs_of(before.match_map, ledger_gone, bank_gone))
    with state.one_run(spark, state_root) as run:
        for name, table, gone in (("ledger_store", before.ledger, ledger_gone), ("statement_store", before.statements, bank_gone),
                                  ("match_map", before.match_map, broken)):
            state.append_delta(table.where(F.lit(False)), gone.select(gone.columns[0]), state_root, name, run=run)
    after = load_state(spark, state_root)
    open_again = lambda key: broken.select(key).distinct().join(after.match_map.select(key), key, "left_anti")
    rows = lambda df, side, effect: df.select(F.lit(side).alias("side"), F.col(df.columns[0]).alias("id"), "batch", F.lit(effect).alias("effect"))
    return (
        rows(ledger_gone, "ledger", "removed").unionByName(rows(bank_gone, "bank", "removed"))
        .unionByName(rows(rows_with_keys(after.ledger.select("trx_id", "batch"), open_again("trx_id"), "trx_id"), "ledger", "reopened"))
        .unionByName(rows(rows_with_keys(after.statements.select("statement_id", "batch"), open_again("statement_id"), "statement_id"),
                          "bank", "reopened"))
    )


def reconcile_folders(spark: SparkSession, system_dir: str, bank_dir: str, start, end, state_root: str,
                      reports_root: str, batch: str | None = None) -> RunResult:
    """Run a reconciliation from CSV delivery folders against the stores under ``state_root``."""
    ledger_lines, statement_lines, feed_files = feeds.read_delivery(spark, system_dir, bank_dir, materialize=True)
    delivery = Delivery(ledger_lines, statement_lines, feed_files)
    return reconcile(delivery, load_state(spark, state_root), start, end, state_root, reports_root, batch)
