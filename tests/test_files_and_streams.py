"""File ingest, catalog, JDBC, CSV readers and streaming jobs on small inputs built here."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import covid as C
from tallyspark.plans import department as DP
from tallyspark.plans import workforce as W
from tallyspark.session import session_settings
from tallyspark.sources.files import arrow_uri
from tallyspark.sources.sql_scripts import run_sql_scripts
from tallyspark.streaming import messages as M

TESTING_HEADER = "Date,State,TotalSamples,Negative,Positive\n"


def _write(path: str, text: str, mtime: float | None = None) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


# ---------------------------------------------------------------- landing -> bronze -> silver


# ---------------------------------------------------------------- streams


def _messages(spark, rows):
    return spark.createDataFrame(
        [(m, dt.datetime.fromisoformat(ts), e, f, dt.datetime.fromisoformat(rc)) for m, ts, e, f, rc in rows],
        "message_id long, ts timestamp, emp_id long, flagged boolean, received_at timestamp")


def test_object_store_paths_for_pyarrow():
    for path, want in {"s3a://b/k": "s3://b/k", "s3n://b/k": "s3://b/k", "s3://b/s3a://k": "s3://b/s3a://k", "file:///t/s3a": "file:///t/s3a", "/t": "/t"}.items():
        assert arrow_uri(path) == want


def test_copies_of_messages_dated_ahead_count_once(spark, scratch):
    """Made-up events: a message dated ten days ahead comes again after three days, and others are sent in between."""
    ahead = "2024-01-11 08:20:00"
    parts = [[(1, ahead, 7, True, "2024-01-01 08:20:00"), (2, "2024-01-01 08:30:00", 7, True, "2024-01-01 08:30:00")],
             [(3, "2024-01-03 08:00:00", 7, True, "2024-01-03 10:00:00"), (4, "2024-01-03 08:00:00", 7, True, "2024-01-03 10:00:01")],
             [(1, ahead, 7, True, "2024-01-04 08:20:00"), (2, "2024-01-01 08:30:00", 7, True, "2024-01-01 10:30:00")],
             [(1, ahead, 7, True, "2024-01-11 10:20:00"), (5, ahead, 7, True, "2024-01-11 10:20:01"), (6, ahead, 7, None, ahead)]]
    want = [("2024-01-01 08:00:00", 1), ("2024-01-03 08:00:00", 1), ("2024-01-11 08:00:00", 1)]
    for name, groups in {"each": parts, "once": [sum(parts, [])]}.items():
        root = f"{scratch}/{name}"
        assert M.read_flagged_windows(spark, f"{root}/table").count() == 0
        for part in groups:
            _messages(spark, part).coalesce(1).write.mode("append").parquet(f"{root}/in")
            M.flagged_windows_stream(spark, f"{root}/in", f"{root}/table", f"{root}/state")
        M.count_flagged(_messages(spark, groups[0]), f"{root}/table")
        assert sorted((str(r.window_start), r.flagged_count) for r in M.read_flagged_windows(spark, f"{root}/table").collect()) == want


def test_strike_and_window_streams(spark, scratch):
    # Made-up message events: a redelivered copy, a message received too late, an unknown
    # employee, a null flag and an unflagged message.
    part1 = [(1, "2024-01-01 10:05:00", 7, True, "2024-01-01 10:05:01"),
             (2, "2024-01-01 10:30:00", 7, True, "2024-01-01 10:30:02"),
             (3, "2024-01-01 11:10:00", 8, None, "2024-01-01 11:10:01")]
    part2 = [(2, "2024-01-01 10:30:00", 7, True, "2024-01-01 13:00:00"),
             (4, "2024-01-01 09:00:00", 8, True, "2024-01-01 13:30:00"),
             (5, "2024-01-01 13:40:00", 99, True, "2024-01-01 13:40:01"),
             (6, "2024-01-01 13:45:00", 8, False, "2024-01-01 13:45:01")]
    src = f"{scratch}/messages"
    employees = spark.createDataFrame([(7, "a", 1), (8, "b", 1)], "emp_id long, name string, seq long")
    for i, part in enumerate((part1, part2)):
        _messages(spark, part).coalesce(1).write.mode("append").parquet(src)
        M.strike_stream(spark, src, employees, f"{scratch}/strikes", f"{scratch}/s_state", files_per_batch=1)
        M.flagged_windows_stream(spark, src, f"{scratch}/windows", f"{scratch}/w_state", files_per_batch=1)
    strikes = _rows(spark.read.parquet(f"{scratch}/strikes"))
    assert strikes == [(7, 2), (8, 1)]
    windows = {(r.window_start.hour, r.flagged_count) for r in M.read_flagged_windows(spark, f"{scratch}/windows").collect()}
    assert windows == {(10, 2), (13, 1)}
    seed = spark.createDataFrame([(7, 0), (9, 0)], "emp_id long, strike_count long")
    assert _rows(M.merge_strike_counts(seed, spark.read.parquet(f"{scratch}/strikes"))) == [(7, 2), (8, 1), (9, 0)]


def test_leave_merge_is_order_independent(spark, scratch, sf01):
    leaves = W.read_table(spark, sf01, "leaves")
    want = _rows(W.latest_leaves(leaves))
    for name, order in (("asc", F.col("seq").asc()), ("desc", F.col("seq").desc())):
        src = f"{scratch}/{name}/src"
        leaves.orderBy(order).repartition(4).write.parquet(src)
        M.leave_status_stream(spark, src, f"{scratch}/{name}/table", f"{scratch}/{name}/state", files_per_batch=1)
        assert _rows(M.read_leave_table(spark, f"{scratch}/{name}/table")) == want


# ---------------------------------------------------------------- JDBC, CSV and SQL scripts


def test_unquoted_export_flags_fused_and_unparseable_lines(spark, scratch):
    # The second line fuses two records the way an unquoted export can; the third has a
    # 'None' id and the fourth a comma inside a name.
    _write(f"{scratch}/tt/part.csv", "1,Ann,IT\n2,Bo,Finance3,Cy,IT\nNone,Dee,HR\n4,Lee, Jr,IT\n5,Eve,None\n")
    got = [(r.id, r.name, r.dept, r.malformed) for r in DP.flag_malformed_lines(spark, f"{scratch}/tt").collect()]
    assert sorted(got, key=str) == sorted([(1, "Ann", "IT", False), (None, None, None, True), (None, None, None, True),
                                           (None, None, None, True), (5, "Eve", "None", False)], key=str)


def test_sql_scripts_run_in_order_with_parameters(spark, scratch):
    staff = spark.createDataFrame([(1, "a", "IT"), (2, "b", "Finance"), (3, "c", "finance")], "id long, name string, dept string")
    out = run_sql_scripts(spark, {"staff_directory": staff},
                          [os.path.join(DP.SCRIPTS_DIR, s) for s in DP.DEFAULT_SCRIPTS], {"dept": "Finance"})
    assert [r.id for r in out[1].collect()] == [2]
    assert out[0].count() == 3 and out[2].count() == 3


# ---------------------------------------------------------------- plans


def test_top_states_limit_rows_before_the_shuffle(spark, sf01):
    plan = C.top_positivity_states(C.read_table(spark, sf01, "covid_testing"))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_ledger_scan_pushes_null_key_filters(spark, sf01):
    from tallyspark.plans import reconcile as R
    plan = R.reconcile_category_totals(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(invoice_no), IsNotNull(gstin), IsNotNull(supplier_gstin), IsNotNull(invoice_date)]" in plan


def test_export_is_standard_csv(spark, scratch):
    import csv as pycsv
    import glob
    staff = spark.createDataFrame([(1, 'O"Neil, Jr', "IT"), (2, "", None), (3, " pad ", "Fin")],
                                  "id long, name string, dept string")
    assert DP.export_staff_csv(staff, f"{scratch}/out") == 3
    lines = []
    for f in glob.glob(f"{scratch}/out/*.csv"):
        with open(f, newline="", encoding="utf-8") as fh:
            lines += list(pycsv.reader(fh))
    assert sorted(lines) == sorted([["1", 'O"Neil, Jr', "IT"], ["2", "", ""], ["3", " pad ", "Fin"]])
    assert _rows(DP.read_staff_export(spark, f"{scratch}/out")) == _rows(staff)


def test_strike_state_has_few_partitions(spark, scratch):
    most = max(8, 2 * spark.sparkContext.defaultParallelism)
    # A made-up message.
    _messages(spark, [(1, "2024-01-01 10:05:00", 7, True, "2024-01-01 10:05:01")]).coalesce(1).write.parquet(f"{scratch}/messages")
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(most + 30)}):
        M.strike_stream(spark, f"{scratch}/messages", spark.createDataFrame([(7,)], "emp_id long"), f"{scratch}/strikes", f"{scratch}/state")
    assert len([name for name in os.listdir(f"{scratch}/state/state/0") if name.isdigit()]) == most
    assert _rows(spark.read.parquet(f"{scratch}/strikes")) == [(7, 1)]
