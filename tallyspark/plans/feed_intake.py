"""Loading delivered CSV files by header name, whatever the order of their columns.

A file that lacks a required column is rejected whole and reported with the columns it lacks; all
other files load.  Rejected files stay where they are and every later run tries them again, so a
corrected file loads without further steps.  The loaded rows and the report of a run appear together
(see :mod:`tallyspark.sources.run_tables`), so a stopped run is simply repeated.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.scalar import read_path
from tallyspark.session import new_run_dir, quick_listing
from tallyspark.sources.files import csv_scan, list_data_files, literal_path, path_batches
from tallyspark.sources.run_tables import RunTables
from tallyspark.sources.sinks import write_parquet
from tallyspark.sources.tables import TESTING_SCHEMA

# Columns a testing file cannot do without.
REQUIRED_COLUMNS = ["Date", "State", "TotalSamples", "Positive"]
# Most columns that a delivered file is read with.
MAX_COLUMNS = 64
REPORT = "path string, status string, missing array<string>, row_count bigint"


def read_records(spark: SparkSession, paths: Sequence[str], max_columns: int = MAX_COLUMNS) -> DataFrame:
    """Every record of some CSV files, header lines included: ``path``, ``line`` and ``fields``.

    ``line`` grows through a file.  Fields may span lines, so a file is read by one task.
    """
    schema = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(max_columns)])
    with quick_listing(spark):
        raw = csv_scan(spark, [literal_path(path) for path in paths], schema, header=False, multi_line=True)
    return raw.select(read_path().alias("path"), F.monotonically_increasing_id().alias("line"), F.array(*raw.columns).alias("fields"))


def column_name(field: Column) -> Column:
    """A header field as it is compared: without a byte-order mark and outer spaces, in lower case."""
    return F.lower(F.regexp_replace(field, r"^[\s\ufeff]+|\s+$", ""))


def with_header(records: DataFrame, required: Sequence[str]) -> DataFrame:
    """One row per file: its ``path``, ``header_line``, ``names`` and ``missing`` required columns."""
    headers = records.groupBy("path").agg(F.min(F.struct("line", "fields")).alias("first"))
    return headers.select("path", F.col("first.line").alias("header_line"),
                          F.transform("first.fields", column_name).alias("names")).withColumn(
        "missing", F.filter(F.array(*[F.lit(c) for c in required]), lambda c: ~F.coalesce(F.array_contains("names", F.lower(c)), F.lit(False))))


def load_by_header(spark: SparkSession, source_root: str, store: RunTables, schema: T.StructType = TESTING_SCHEMA,
                   required: Sequence[str] = tuple(REQUIRED_COLUMNS), files_per_batch: int = 10_000) -> None:
    """Load every CSV file under ``source_root`` that no earlier run has loaded.

    The store's table ``rows`` gets the columns of ``schema`` and ``path``; a column that a file lacks
    is null, and so is a value that does not fit its type.  Columns of other names are ignored; of two
    with one name the first counts.  ``report`` gets one row per file tried.
    """
    listing = list_data_files(spark, source_root, ".csv").select("path")
    earlier = store.all("report")
    if earlier is not None:
        listing = listing.join(earlier.where("status = 'loaded'").select("path").distinct(), "path", "left_anti")
    for paths in path_batches(listing, files_per_batch):
        work = new_run_dir(spark, "feed_intake")
        write_parquet(read_records(spark, paths), f"{work}/records")
        records = spark.read.parquet(f"{work}/records")
        write_parquet(with_header(records, required), f"{work}/headers")
        headers = spark.read.parquet(f"{work}/headers")

        def value(column: T.StructField) -> Column:
            place = F.array_position("names", F.lit(column.name.lower())).cast("int")
            return F.when(place > 0, F.get("fields", place - 1)).try_cast(column.dataType).alias(column.name)

        loaded = (records.join(headers.where(F.size("missing") == 0), "path").where("line > header_line")
                  .select("path", *[value(column) for column in schema]))
        counts = loaded.groupBy("path").agg(F.count(F.lit(1)).alias("row_count"))
        report = headers.join(counts, "path", "left").select(
            "path", F.when(F.size("missing") == 0, "loaded").otherwise("rejected").alias("status"), "missing",
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
        store.add({"rows": loaded, "report": report})


def latest_report(store: RunTables) -> DataFrame:
    """The last outcome of every file tried: a loaded file is never tried again, so loaded wins."""
    tried = store.all("report")
    if tried is None:
        return store.spark.createDataFrame([], REPORT)
    order = Window.partitionBy("path").orderBy("status")
    return tried.withColumn("_n", F.row_number().over(order)).where("_n = 1").drop("_n")


def testing_totals(store: RunTables) -> DataFrame:
    """Every file with its outcome, loaded rows and the sums of its samples and positives."""
    rows = store.all("rows")
    report = latest_report(store).select("path", "status", "row_count")
    if rows is None:
        return report.withColumn("total_samples", F.lit(None).cast("bigint")).withColumn("positive", F.lit(None).cast("bigint"))
    sums = rows.groupBy("path").agg(F.sum("TotalSamples").alias("total_samples"), F.sum("Positive").alias("positive"))
    return report.join(sums, "path", "left")
