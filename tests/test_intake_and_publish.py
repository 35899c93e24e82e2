"""Files with changing layouts, and published tables that only grow."""

from __future__ import annotations

import datetime as dt
import glob
import os

from tallyspark.plans import feed_intake as FI
from tallyspark.sources.run_tables import RunTables
from tallyspark.streaming import publish as P


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_values_follow_their_header_and_bad_files_wait(spark, scratch):
    """The files, broken ones included, are made up for the test."""
    folder = f"{scratch}/in"
    write(f"{folder}/a 1.csv", 'Date,State,TotalSamples,Negative,Positive\n2020-05-01,"Goa, ""North""\nand South",10,-,1\n2020-05-01,B,,NA,\n')
    write(f"{folder}/b[2].csv", "\ufeffpositive, totalsamples ,remarks,STATE,date,state\n2,20,x,C,2020-05-02,second\n2,20,x,C,2020-05-02,second\n")
    write(f"{folder}/c.csv", "Date,State,Negative,Positive\n2020-05-01,D,1,1\n")
    write(f"{folder}/d.csv", "\x00\x01 no table at all")
    write(f"{folder}/e.csv", "Date,State,TotalSamples,Negative,Positive\n")
    store = RunTables(spark, f"{scratch}/store")
    assert FI.testing_totals(store).collect() == []
    for _ in range(2):
        FI.load_by_header(spark, folder, store, files_per_batch=2)
        report = {os.path.basename(r.path): (r.status, r.row_count, r.total_samples, r.positive) for r in FI.testing_totals(store).collect()}
        assert report == {"a 1.csv": ("loaded", 2, 10, 1), "b[2].csv": ("loaded", 2, 40, 4), "c.csv": ("rejected", 0, None, None),
                          "d.csv": ("rejected", 0, None, None), "e.csv": ("loaded", 0, None, None)}
    missing = {os.path.basename(r.path): r.missing for r in FI.latest_report(store).collect()}
    assert missing["c.csv"] == ["TotalSamples"] and missing["d.csv"] == FI.REQUIRED_COLUMNS
    rows = store.all("rows")
    assert rows.columns == ["path", "Date", "State", "TotalSamples", "Negative", "Positive"]
    assert sorted((str(r.Date), r.State, r.Negative) for r in rows.where("TotalSamples is not null").collect()) == [
        ("2020-05-01", 'Goa, "North"\nand South', "-"), ("2020-05-02", "C", None), ("2020-05-02", "C", None)]
    write(f"{folder}/c.csv", "Date,State,TotalSamples,Positive\n2020-05-01,D,7,1\n")
    FI.load_by_header(spark, folder, store)
    assert store.all("rows").where("State = 'D'").count() == 1 and store.all("rows").count() == 5


def test_runs_append_without_touching_earlier_files(spark, scratch):
    def clean(name: str, rows: int) -> None:
        write(f"{scratch}/silver/dataset2/file_name={name}/part-0.csv",
              "Date,State,TotalSamples,Negative,Positive\n" + "2020-05-01,A,10,-,1\n" * rows)

    def log() -> list[tuple]:
        return sorted((str(r.run_month), r.dataset, r.new_files, r.new_rows, r.total_rows) for r in P.read_publish_log(spark, out).collect())

    out, tables = f"{scratch}/published", {"dataset1": "cases_growing", "dataset2": "testing_growing"}
    clean("a.csv", 2)
    clean("b.csv", 3)
    P.publish_run(spark, f"{scratch}/silver", out, dt.date(2020, 5, 1), tables)
    first = {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{out}/tables/**/*.parquet", recursive=True)}
    assert first and spark.table("testing_growing").count() == 5
    clean("c.csv", 4)
    # This run stops before its log entry; it is repeated, and then repeated once more.
    P.append_new_files(spark, f"{scratch}/silver", out, "dataset2", dt.date(2020, 6, 1))
    for _ in range(2):
        P.publish_run(spark, f"{scratch}/silver", out, dt.date(2020, 6, 1), tables)
        assert log() == [("2020-05-01", "dataset1", 0, 0, 0), ("2020-05-01", "dataset2", 2, 5, 5),
                         ("2020-06-01", "dataset1", 0, 0, 0), ("2020-06-01", "dataset2", 1, 4, 9)]
        assert spark.table("testing_growing").count() == 9
    assert first == {path: os.stat(path).st_mtime_ns for path in first}


def test_file_cleaned_again_is_published_once(spark, scratch):
    """Cleaning a file again gives its folder a new part file; names may hold characters that paths escape."""
    folder = f"{scratch}/silver/dataset2/file_name=a%3A[1] b.csv"
    text = "Date,State,TotalSamples,Negative,Positive\n2020-05-01,A,10,-,1\n"
    tables = {"dataset2": "testing_cleaned_again"}
    write(f"{folder}/part-0.csv", text)
    P.publish_run(spark, f"{scratch}/silver", f"{scratch}/published", dt.date(2020, 5, 1), tables)
    os.replace(f"{folder}/part-0.csv", f"{folder}/part-1.csv")
    write(f"{scratch}/silver/dataset2/file_name=c.csv/part-0.csv", text)
    P.publish_run(spark, f"{scratch}/silver", f"{scratch}/published", dt.date(2020, 6, 1), tables)
    assert sorted((r.file_name, str(r.run_month)) for r in spark.table("testing_cleaned_again").collect()) == [
        ("a:[1] b.csv", "2020-05-01"), ("c.csv", "2020-06-01")]
