"""Corrected files replace their earlier rows, and only theirs."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import file_reload as R
from tallyspark.sources.run_tables import RunTables


def test_corrections_replace_a_files_rows(spark, scratch):
    """The reports are made up for the test."""
    def deliver(name: str, *rows: str) -> None:
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8") as out:
            out.write("\n".join(["Date,State,TotalSamples,Negative,Positive", *rows]) + "\n")

    def summary() -> dict:
        return {os.path.basename(r.path): (r.loads, r.row_count, r.positive) for r in R.reload_summary(store).collect()}

    os.makedirs(f"{scratch}/in")
    store = RunTables(spark, f"{scratch}/store")
    assert R.load_changed_files(spark, f"{scratch}/in", store) == 0 and summary() == {} and R.current_rows(store).count() == 0
    deliver("a 1.csv", "2020-05-01,Goa,10,-,1", "2020-05-01,Goa,10,-,1")
    deliver("b.csv", "2020-05-01,Goa,,NA,")
    deliver("c[1].csv")
    assert R.load_changed_files(spark, f"{scratch}/in", store, files_per_batch=2) == 3
    assert summary() == {"a 1.csv": (1, 2, 2), "b.csv": (1, 1, 0), "c[1].csv": (1, 0, 0)}
    first = {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{scratch}/store/data/**/*.parquet", recursive=True)}

    deliver("a 1.csv", "2020-05-01,Goa,10,-,1", "2020-05-01,Goa,10,-,1")
    os.utime(f"{scratch}/in/a 1.csv", (1, 1))
    deliver("b.csv", "2020-05-01,Goa,5,NA,4", "2020-05-02,,5,NA,5")
    # A run that stops between its two tables leaves everything as it was.
    rows = R.current_rows(store).withColumn("load", F.lit(3).cast("bigint"))
    with pytest.raises(Exception, match="stopped midway"):
        store.add({"rows": rows, "files": spark.range(1).select(F.raise_error(F.lit("stopped midway")).alias("path"))})
    assert summary()["b.csv"] == (1, 1, 0)
    for loaded in (1, 0):
        assert R.load_changed_files(spark, f"{scratch}/in", store) == loaded
        assert summary() == {"a 1.csv": (1, 2, 2), "b.csv": (2, 2, 9), "c[1].csv": (1, 0, 0)}
    deliver("b.csv", "2020-05-01,Goa,,NA,")
    assert R.load_changed_files(spark, f"{scratch}/in", store) == 1 and summary()["b.csv"] == (3, 1, 0)
    assert [tuple(r)[1:] for r in R.current_rows(store).where("Negative = 'NA'").select("path", "TotalSamples", "Positive").collect()] == [(0, 0)]
    assert first == {path: os.stat(path).st_mtime_ns for path in first}
