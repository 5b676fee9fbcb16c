"""Readers for the text tables and small column helpers shared by the jobs of this subpackage."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tallyline
from tallyline.session import release_shuffles, work_path


ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 1000
COMPRESSION = "zstd"


def prepare_tasks(spark: SparkSession) -> None:
    """Put this package's folder on the Python path of the session's tasks, and keep batches of texts small.

    Sessions on one machine then work from any working folder. A cluster needs the package
    installed on its executors, where the added path does no harm. Spark hands Python 10,000 rows at
    a time unless told otherwise, which for long texts fills the memory on both sides.
    """
    if int(spark.conf.get(ARROW_ROWS)) > TEXTS_PER_BATCH:
        spark.conf.set(ARROW_ROWS, str(TEXTS_PER_BATCH))
    root = str(Path(tallyline.__file__).resolve().parent.parent)
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder; any path Spark can read will do."""
    prepare_tasks(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """The text, with a missing text read as an empty one."""
    return F.coalesce(F.col(column), F.lit(""))


def unused_name(df: DataFrame) -> str:
    """A column name that ``df`` does not have."""
    return "_" * (1 + max(map(len, df.columns)))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of documents kept out of training: crc32 of the id as text leaves 1 modulo 3."""
    as_text = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.crc32(as_text.cast("binary")) % 3 == 1


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    Later steps read only the columns they need, and a lost executor costs no recomputation. The table
    is packed more tightly than Spark's default, since whole texts may lie there for the rest of a job.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_in_turn(spark: SparkSession, parts: Iterable[DataFrame], name: str) -> DataFrame:
    """Store DataFrames with the same columns as one table, each after the shuffle files of the one before are gone."""
    path = work_path(spark, name)
    for part in parts:
        part.write.parquet(path, mode="append", compression=COMPRESSION)
        schema = part.schema
        release_shuffles(spark)
    return spark.read.schema(schema).parquet(path)
