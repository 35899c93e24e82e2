"""Publishing cleaned files as Parquet tables that only ever grow.

Each run converts the files that no run has seen and appends them to the published table of their
dataset.  The table itself knows which files it holds, and the files of a batch become visible at once
as a folder of their own, so a run that stops midway is repeated without loss or doubled rows.  Files
of earlier runs are neither read again nor rewritten, and only the names of new ones reach the driver.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.plans.covid_ingest import DATASET_SCHEMAS, catalog_register
from tallyspark.session import quick_listing
from tallyspark.sources.files import csv_scan, list_partitions, literal_path, path_batches, path_exists
from tallyspark.sources.run_tables import RunTables
from tallyspark.sources.sinks import replace_partitions

# Catalog table that each dataset is published as.
PUBLISHED_TABLES = {"dataset1": "covid_cases_published", "dataset2": "covid_testing_published"}
LOG = "run_month date, dataset string, new_files bigint, new_rows bigint, total_rows bigint"


def append_new_files(spark: SparkSession, silver_root: str, published_root: str, dataset: str, run_month: dt.date,
                     files_per_batch: int = 10_000) -> str:
    """Convert one dataset's unseen cleaned files and append them under ``run_month``; returns the table's folder."""
    source, target = f"{silver_root.rstrip('/')}/{dataset}", f"{published_root.rstrip('/')}/tables/batches/{dataset}"
    if path_exists(spark, source):
        files = list_partitions(spark, source, "file_name")
        if path_exists(spark, target):
            files = files.join(spark.read.schema("file_name string").parquet(target).distinct(), "file_name", "left_anti")
        schema = T.StructType([*DATASET_SCHEMAS[dataset].fields, T.StructField("file_name", T.StringType())])
        for paths in path_batches(files, files_per_batch):
            with quick_listing(spark):
                rows = csv_scan(spark, [literal_path(p) for p in paths], schema, basePath=source)
            added = rows.withColumn("run_month", F.lit(run_month)).withColumn("batch", F.lit(f"batch-{uuid.uuid4().hex[:12]}"))
            replace_partitions(added, target, ["run_month", "batch"])
    return target


def publish_run(spark: SparkSession, silver_root: str, published_root: str, run_month: dt.date,
                tables: Mapping[str, str] = PUBLISHED_TABLES) -> None:
    """One run: append what is new, refresh the catalog tables and log what each dataset gained.

    The log is counted from the published tables themselves.  It gets its entry last and once, so
    repeating a run adds nothing to it.
    """
    entries = None
    for dataset, table in tables.items():
        path = append_new_files(spark, silver_root, published_root, dataset, run_month)
        if path_exists(spark, path):
            catalog_register(spark, table, path)
            spark.catalog.recoverPartitions(table)
            own = F.col("run_month") == F.lit(run_month)
            counts = spark.table(table).agg(F.countDistinct(F.when(own, F.col("file_name"))).alias("new_files"),
                                            F.count(F.when(own, 1)).alias("new_rows"), F.count(F.lit(1)).alias("total_rows"))
        else:
            counts = spark.range(1).select(*[F.lit(0).cast("bigint").alias(name) for name in ("new_files", "new_rows", "total_rows")])
        entry = counts.select(F.lit(run_month).alias("run_month"), F.lit(dataset).alias("dataset"), "new_files", "new_rows", "total_rows")
        entries = entry if entries is None else entries.unionByName(entry)
    publish_log(spark, published_root).add({"log": entries.coalesce(1)}, run_month.isoformat())


def publish_log(spark: SparkSession, published_root: str) -> RunTables:
    """The stored log of all runs; its table ``log`` has a row per run and dataset."""
    return RunTables(spark, f"{published_root.rstrip('/')}/log")


def read_publish_log(spark: SparkSession, published_root: str) -> DataFrame:
    """What every run added to each published table."""
    rows = publish_log(spark, published_root).all("log")
    return spark.createDataFrame([], LOG) if rows is None else rows
