"""Fixed schemas and format constants of the feeds and stores.

Schemas are declared, never inferred. CSV fields bind by position; the
header line is not checked against these names.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)
TOTAL = DecimalType(22, 2)

SYSTEM_FOLDER = "system_trx"
BANK_FOLDER = "bank_trx"

# Header lines the two feed formats are expected to carry (not enforced).
SYSTEM_HEADER = "trxid,amount,type,transactiontime"
BANK_HEADER = "uniqueidentifier,amount,date"
SYSTEM_FIELDS = 4
BANK_FIELDS = 3

# The two direction labels that can ever match.
DEBIT = "DEBIT"
CREDIT = "CREDIT"

LEDGER_STORE = StructType([
    StructField("trx_id", StringType(), False),
    StructField("amount", MONEY),
    StructField("type", StringType()),
    StructField("transaction_time", TimestampNTZType()),
    StructField("batch", StringType(), False),
])

STATEMENT_STORE = StructType([
    StructField("statement_id", StringType(), False),
    StructField("amount", MONEY),
    StructField("type", StringType(), False),
    StructField("bank", StringType(), False),
    StructField("date", DateType()),
    StructField("batch", StringType(), False),
])

MATCH_STORE = StructType([
    StructField("trx_id", StringType(), False),
    StructField("statement_id", StringType()),
])

LEDGER_LINES = StructType([
    StructField("file_name", StringType(), False),
    StructField("line_no", LongType(), False),
    StructField("trxid", StringType()),
    StructField("amount", StringType()),
    StructField("type", StringType()),
    StructField("transactiontime", StringType()),
    StructField("n_fields", IntegerType(), False),
    StructField("received_at", TimestampNTZType(), False),
])

STATEMENT_LINES = StructType([
    StructField("file_name", StringType(), False),
    StructField("line_no", LongType(), False),
    StructField("uniqueidentifier", StringType()),
    StructField("amount", StringType()),
    StructField("date", StringType()),
    StructField("n_fields", IntegerType(), False),
    StructField("received_at", TimestampNTZType(), False),
])

FEED_FILES = StructType([
    StructField("file_name", StringType(), False),
    StructField("folder", StringType(), False),
    StructField("received_at", TimestampNTZType(), False),
    StructField("header_line", StringType(), False),
])

BANK_DIRECTORY = StructType([
    StructField("bank_code", StringType(), False),
    StructField("bank_name", StringType(), False),
    StructField("file_prefix", StringType(), False),
    StructField("active", BooleanType(), False),
    StructField("onboarded_on", DateType(), False),
])

SUMMARY = StructType([
    StructField("total_processed", LongType()),
    StructField("total_matched", LongType()),
    StructField("total_unmatched", LongType()),
    StructField("amount_all", TOTAL),
    StructField("amount_matched", TOTAL),
    StructField("total_discrepancy", TOTAL),
])
