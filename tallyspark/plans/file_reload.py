"""Reloading files that are delivered again under a known name with other content.

The cleaned table is stored load by load (see :mod:`tallyspark.sources.run_tables`).  A file's newest
load counts and its earlier ones are left out when the table is read, so a correction replaces a
file's rows without touching the data of any other file, and a stopped run is simply repeated.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.scalar import read_path
from tallyspark.operators.cleaning import fill_numeric_nulls
from tallyspark.plans.covid_ingest import count_columns
from tallyspark.session import quick_listing
from tallyspark.sources.files import csv_scan, list_data_files, literal_path, path_batches
from tallyspark.sources.run_tables import RunTables
from tallyspark.sources.tables import TESTING_SCHEMA

STATE = ["path", "length", "modificationTime"]
FILES = "path string, length bigint, modificationTime timestamp, digest string, load bigint"


def loaded_files(store: RunTables) -> DataFrame:
    """Every load of every file, with ``newer``: the file's next load, null for the one that counts."""
    files = store.all("files")
    if files is None:
        files = store.spark.createDataFrame([], FILES)
    return files.withColumn("newer", F.lead("load").over(Window.partitionBy("path").orderBy("load")))


def with_digest(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Some files with the SHA-256 digest of their content."""
    with quick_listing(spark):
        files = spark.read.format("binaryFile").load([literal_path(path) for path in paths])
    return files.select(*STATE, F.sha2("content", 256).alias("digest"))


def load_changed_files(spark: SparkSession, source_root: str, store: RunTables, schema: T.StructType = TESTING_SCHEMA,
                       files_per_batch: int = 10_000) -> int:
    """Load the CSV files that are new or differ from what was last loaded under their name.

    A file with the size and time of its last load is not opened.  Others are compared by digest, so a
    file that was only sent again is not loaded again.  Numeric nulls become 0.  Returns the number of
    files loaded.
    """
    loaded = 0
    known = loaded_files(store).where("newer IS NULL")
    candidates = list_data_files(spark, source_root, ".csv").join(known.select(*STATE), STATE, "left_anti")
    for paths in path_batches(candidates, files_per_batch):
        changed = with_digest(spark, paths).join(known.select("path", "digest"), ["path", "digest"], "left_anti").select(*STATE, "digest").collect()
        if not changed:
            continue
        load = len(store.log()) + 1
        files = spark.createDataFrame([(*file, load) for file in changed], FILES)
        with quick_listing(spark):
            raw = csv_scan(spark, [literal_path(file.path) for file in changed], schema, header=True, multi_line=True)
        rows = fill_numeric_nulls(raw, 0, only=count_columns(schema)).select(read_path().alias("path"), F.lit(load).cast("bigint").alias("load"), *schema.names)
        store.add({"rows": rows, "files": files})
        loaded += len(changed)
    return loaded


def current_rows(store: RunTables, schema: T.StructType = TESTING_SCHEMA) -> DataFrame:
    """The cleaned table: the rows of each file's newest load.

    Only replaced loads are looked up, and there are as many as there were corrections.
    """
    rows = store.all("rows")
    if rows is None:
        return store.spark.createDataFrame([], T.StructType([T.StructField("path", T.StringType()), *schema.fields]))
    replaced = loaded_files(store).where("newer IS NOT NULL").select("path", "load")
    return rows.join(replaced, ["path", "load"], "left_anti").drop("load")


def reload_summary(store: RunTables) -> DataFrame:
    """Per file how often it was loaded, its rows in the cleaned table and the sum of their positives."""
    sums = current_rows(store).groupBy("path").agg(F.count(F.lit(1)).alias("row_count"), F.sum("Positive").alias("positive"))
    return (loaded_files(store).groupBy("path").agg(F.count(F.lit(1)).alias("loads")).join(sums, "path", "left")
            .select("path", "loads", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "positive")]))
