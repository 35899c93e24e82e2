"""Tables that a job keeps from run to run.

A run writes its tables to a folder of its own and then adds one entry to a log.  Readers open only
the folders that the log names, so all tables of a run appear at once, a run stopped midway changes
nothing that is readable, and nothing stored is ever overwritten.  A run that is repeated under its
name after it was logged adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = "number long, run string, folder string"


class RunTables:
    """Named tables under ``root``, written run by run by one job at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def log(self) -> list:
        """Entries of the runs that ended, oldest first; there is one for each run, whatever its size."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log").orderBy("number").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def add(self, tables: dict[str, DataFrame], run: str | None = None) -> bool:
        """Store the tables of one run; returns False, without writing, if that run has ended before."""
        entries = self.log()
        if run is not None and any(entry.run == run for entry in entries):
            return False
        number = entries[-1].number + 1 if entries else 1
        folder = f"run-{number}-{uuid.uuid4().hex[:12]}"
        for name, rows in tables.items():
            rows.write.parquet(f"{self.root}/data/{folder}/{name}")
        entry = self.spark.createDataFrame([(number, run or str(number), folder)], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        return True

    def all(self, name: str) -> DataFrame | None:
        """The rows of every run that stored ``name``; None before the first one."""
        return self._read([entry.folder for entry in self.log()], name)

    def latest(self, name: str) -> DataFrame | None:
        """The table as the last run left it, for tables that each run stores whole."""
        return self._read([entry.folder for entry in self.log()[-1:]], name)

    def _read(self, folders: list[str], name: str) -> DataFrame | None:
        return self.spark.read.parquet(*[f"{self.root}/data/{folder}/{name}" for folder in folders]) if folders else None
