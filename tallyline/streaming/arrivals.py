"""Bank lines and money arriving per hour and bank, from a stream of delivered bank lines.

Event time is the arrival time of the file. Each micro-batch (whole delivery files)
drops rejected files, normalises amounts and aggregates into tumbling
one-hour windows; the per-batch partial sums are committed once per batch
id and the result is their sum, so a replayed batch is never counted twice
and state stays one row per (window, bank) and batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import ingest as I
from tallyline.operators import validate as V
from tallyline.plans import state
from tallyline.schemas import TOTAL
from tallyline.streaming.ingest import batch_token, held, line_stream, run_stream

WINDOW = "1 hour"


def hourly_partials(lines: DataFrame, window: str = WINDOW) -> DataFrame:
    """Accepted bank lines of a batch of whole files, summed per (window start, bank)."""
    typed = V.type_statement_lines(lines)
    rejected = V.reject_bad_files(typed.limit(0), typed)
    acc = I.normalize_statement_amounts(V.accepted(typed, rejected))
    def money(kind: str):
        return F.sum(F.when(F.col("type") == kind, F.col("amount").cast(TOTAL)))

    return acc.groupBy(F.window("received_at", window).start.alias("window_start"), "bank").agg(
        F.count(F.lit(1)).alias("lines"), money("DEBIT").alias("debit_amount"), money("CREDIT").alias("credit_amount"))


def combine(partials: DataFrame) -> DataFrame:
    zero = F.lit(0).cast(TOTAL)
    return partials.groupBy("window_start", "bank").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum("debit_amount").cast(TOTAL), zero).alias("debit_amount"),
        F.coalesce(F.sum("credit_amount").cast(TOTAL), zero).alias("credit_amount"),
    )


def stream_arrival_counts(spark: SparkSession, source: str, state_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over every file available at ``source``; returns the counts so far."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        with held(batch) as lines:
            state.append_once(hourly_partials(lines), state_root, "arrival_partials", batch_token(spark, batch_id))

    run_stream(line_stream(spark, source, "bank", files_per_batch), handle,
               f"{state_root.rstrip('/')}/_streams/arrivals", "arrivals")
    partials = state.read_table(spark, state_root, "arrival_partials")
    if partials is None:
        return hourly_partials(spark.read.schema(line_stream(spark, source, "bank").schema).parquet(source).limit(0))
    return combine(partials)
