"""Read the stored tables and the delivered line tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<table>.parquet`` under the folder.
Reads are lazy: filters and projections applied later reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "ledger_store",
    "statement_store",
    "match_store",
    "ledger_lines",
    "statement_lines",
    "feed_files",
    "bank_directory",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """Lazy handles on every table of one folder."""

    spark: SparkSession
    folder: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Register every table of ``folder`` as a temporary view, so it can be queried with ``spark.sql``."""
    for name in TABLES:
        read_table(spark, folder, name).createOrReplaceTempView(name)
    return list(TABLES)
