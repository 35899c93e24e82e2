"""Reading the raw tables the jobs start from.

Every table is one Parquet dataset named ``<name>.parquet`` under a folder the caller passes.
Ledgers are read with a declared schema, so a delivery whose columns drift fails loudly
instead of being silently re-typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("gstin", T.StringType()),
    T.StructField("supplier_gstin", T.StringType()),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("gst", T.DecimalType(18, 2)),
])

CASES_SCHEMA = T.StructType([
    T.StructField("Date", T.DateType()),
    T.StructField("Time", T.StringType()),
    T.StructField("State", T.StringType()),
    T.StructField("ConfirmedIndianNational", T.LongType()),
    T.StructField("ConfirmedForeignNational", T.LongType()),
    T.StructField("Cured", T.LongType()),
    T.StructField("Deaths", T.LongType()),
    T.StructField("Confirmed", T.LongType()),
])

TESTING_SCHEMA = T.StructType([
    T.StructField("Date", T.DateType()),
    T.StructField("State", T.StringType()),
    T.StructField("TotalSamples", T.LongType()),
    T.StructField("Negative", T.StringType()),
    T.StructField("Positive", T.LongType()),
])

STAFF_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("dept", T.StringType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("emp_id", T.LongType()),
    T.StructField("flagged", T.BooleanType()),
    T.StructField("received_at", T.TimestampType()),
])

LEAVE_SCHEMA = T.StructType([
    T.StructField("emp_id", T.LongType()),
    T.StructField("leave_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("seq", T.LongType()),
])

DECLARED = {
    "ledger_x": LEDGER_SCHEMA,
    "ledger_y": LEDGER_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a raw table inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table; ledgers use their declared schema."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(tables_dir, name))


def read_ledgers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The buyer's purchase register (X) and the supplier-filed returns (Y)."""
    return read_table(spark, tables_dir, "ledger_x"), read_table(spark, tables_dir, "ledger_y")
