"""Continuous loading of delivered lines with Structured Streaming.

Lines are read from a folder of Parquet files with a file stream source.
A delivery file is judged as a whole, and its lines may lie in any number
of Parquet files, so a run takes everything that has arrived as one
micro-batch: all lines of a delivery file must be in the folder when the run
starts. Where every Parquet file holds whole delivery files, a run may take
a few at a time (``files_per_batch``). The ``foreachBatch`` sink applies the batch operators to the
micro-batch:

* files with a bad line are rejected whole and quarantined as they arrive;
* the first line of every id in arrival order (received_at, file name,
  line number) is appended to the store unless the id is already stored.

Every append is tagged with the micro-batch id and committed once, so a
restart from the stream checkpoint neither loses nor repeats a file.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import ingest as I
from tallyline.operators import validate as V
from tallyline.operators.lookup import without_stored
from tallyline.plans import state
from tallyline.schemas import LEDGER_LINES, STATEMENT_LINES

SIDES = {
    "ledger": {"schema": LEDGER_LINES, "store": "ledger_store", "key": "trx_id"},
    "bank": {"schema": STATEMENT_LINES, "store": "statement_store", "key": "statement_id"},
}


def stream_path(spark: SparkSession, path: str) -> str:
    """A file stream source needs a folder or a glob: a single file becomes a glob naming just it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def line_stream(spark: SparkSession, path: str, side: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of delivered lines from Parquet files at ``path`` (a folder, a glob or a single file)."""
    reader = spark.readStream.schema(SIDES[side]["schema"])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, path))


def new_ledger_rows(lines: DataFrame, store: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(new store rows, rejected files, quarantined lines) of a batch of system lines."""
    typed = V.type_ledger_lines(lines)
    rejected = V.reject_bad_files(typed, typed.limit(0))
    acc = V.accepted(typed.where(F.col("line_ok")), rejected)
    first = acc.groupBy("trx_id").agg(F.min(F.struct(
        "received_at", "file_name", "line_no", "amount", "type", "transaction_time")).alias("w"))
    rows = first.select("trx_id", "w.amount", "w.type", "w.transaction_time", F.col("w.file_name").alias("batch"))
    new = without_stored(rows, store, "trx_id")
    return new.select(*I.LEDGER_COLUMNS), rejected, V.quarantine_bad_lines(typed, typed.limit(0))


def new_statement_rows(lines: DataFrame, store: DataFrame, batch: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(new store rows, rejected files, quarantined lines) of a batch of bank lines."""
    typed = V.type_statement_lines(lines)
    rejected = V.reject_bad_files(typed.limit(0), typed)
    acc = I.normalize_statement_amounts(V.accepted(typed.where(F.col("line_ok")), rejected))
    first = acc.groupBy("statement_id").agg(F.min(F.struct(
        "received_at", "file_name", "line_no", "amount", "type", "bank", "date")).alias("w"))
    rows = first.select("statement_id", "w.amount", "w.type", "w.bank", "w.date", F.lit(batch).alias("batch"))
    new = without_stored(rows, store, "statement_id")
    return new.select(*I.STATEMENT_COLUMNS), rejected, V.quarantine_bad_lines(typed.limit(0), typed)


def ingest_batch(lines: DataFrame, side: str, state_root: str, token: str, run_batch: str | None) -> DataFrame:
    """Load one micro-batch of one side into the committed store; returns the rows it added."""
    spark = lines.sparkSession
    store_name = SIDES[side]["store"]
    store = state.read_table(spark, state_root, store_name)
    if side == "ledger":
        new, rejected, quarantine = new_ledger_rows(lines, store)
    else:
        new, rejected, quarantine = new_statement_rows(lines, store, run_batch or "")
    part = state.append_once(new, state_root, store_name, token)
    state.append_once(rejected, state_root, f"rejected_{side}_files", token)
    state.append_once(quarantine, state_root, f"quarantine_{side}", token)
    return spark.read.parquet(part)


@contextmanager
def held(df: DataFrame):
    """Keep a micro-batch in memory (spilling to disk) while a handler acts on it several times."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               name: str) -> None:
    """Run ``handler`` over every micro-batch now available, then stop."""
    query = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def batch_token(spark: SparkSession, batch_id: int) -> str:
    """A name for a micro-batch that no other stream on the same state uses.

    Spark keeps a stream's id in its checkpoint, so a replayed micro-batch has the same name.
    """
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def stream_ingest(spark: SparkSession, source: str, side: str, state_root: str, run_batch: str | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """Load every file available at ``source`` into the store of ``side``; returns the committed store.

    The store must already exist under ``state_root`` (see
    :func:`tallyline.plans.reconcile.adopt_stores`).
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        with held(batch) as lines:
            ingest_batch(lines, side, state_root, batch_token(spark, batch_id), run_batch)

    run_stream(line_stream(spark, source, side, files_per_batch), handle,
               f"{state_root.rstrip('/')}/_streams/ingest_{side}", f"ingest_{side}")
    return state.read_table(spark, state_root, SIDES[side]["store"])
