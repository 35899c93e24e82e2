"""Employee, leave and holiday loads and reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import workforce as W
from tallyspark.plans.employee_refresh import refresh_employees
from tallyspark.sources.run_tables import RunTables
from tests.oracle import assert_same_rows, duck

CASES = [
    (W.employee_load, W.EMPLOYEE_LOAD_SQL),
    (W.employee_seq_conflicts, W.EMPLOYEE_SEQ_CONFLICTS_SQL),
    (W.employee_timeframes, W.EMPLOYEE_TIMEFRAMES_SQL),
    (W.leave_load, W.LEAVE_LOAD_SQL),
    (W.leave_quota_load, W.LEAVE_QUOTA_LOAD_SQL),
    (W.holiday_calendar_load, W.HOLIDAY_CALENDAR_LOAD_SQL),
    (W.department_headcount, W.DEPARTMENT_HEADCOUNT_SQL),
    (W.employee_current_department, W.EMPLOYEE_CURRENT_DEPARTMENT_SQL),
    (W.working_day_calendar, W.WORKING_DAY_CALENDAR_SQL),
    (W.upcoming_leave_alerts, W.UPCOMING_LEAVE_ALERTS_SQL),
    (W.leave_quota_alerts, W.LEAVE_QUOTA_ALERTS_SQL),
    (W.leave_balance_report, W.LEAVE_BALANCE_REPORT_SQL),
    (W.monthly_leave_by_department, W.MONTHLY_LEAVE_BY_DEPARTMENT_SQL),
    (W.message_dedupe, W.MESSAGE_DEDUPE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, query, sql):
    tables = f"{data_root}/{folder}"
    assert_same_rows(query(spark, tables), duck(tables), sql)


def test_daily_active_senders_within_bound(spark, sf01):
    got = {r.day: r.senders for r in W.approx_daily_active_senders(spark, sf01).collect()}
    exact = dict(duck(sf01).execute(W.DAILY_ACTIVE_SENDERS_EXACT_SQL).fetchall())
    assert got.keys() == exact.keys()
    for d, v in exact.items():
        assert abs(got[d] - v) <= max(2, 0.05 * v)


def test_loads_are_idempotent_and_order_free(spark, sf01, scratch):
    leaves = W.read_table(spark, sf01, "leaves")
    ref = sorted(map(tuple, W.load_leaves(leaves, f"{scratch}/a").collect()), key=str)
    W.load_leaves(leaves, f"{scratch}/a")
    again = spark.read.parquet(f"{scratch}/a").select("emp_id", "leave_date", "status", "seq")
    a, b = leaves.randomSplit([0.5, 0.5], seed=7)
    W.load_leaves(b, f"{scratch}/b")
    sliced = W.load_leaves(a, f"{scratch}/b")
    assert sorted(map(tuple, again.collect()), key=str) == ref
    assert sorted(map(tuple, sliced.collect()), key=str) == ref


def test_quota_load_rewrites_only_years_present(spark, scratch):
    first = spark.createDataFrame([(1, 2024, 20, 1), (1, 2025, 22, 1)], "emp_id long, year int, quota_days int, seq long")
    W.load_quotas(first, f"{scratch}/q")
    later = spark.createDataFrame([(1, 2025, 30, 2), (2, 2025, 10, 1)], "emp_id long, year int, quota_days int, seq long")
    out = sorted(tuple(r) for r in W.load_quotas(later, f"{scratch}/q").collect())
    assert out == [(1, 2024, 20, 1), (1, 2025, 30, 2), (2, 2025, 10, 1)]


def test_as_of_lookup_handles_null_departments_and_gaps(spark):
    periods = spark.createDataFrame(
        [(1, "IT", dt.date(2024, 1, 1), 1), (1, None, dt.date(2024, 3, 1), 1), (1, "HR", dt.date(2024, 5, 1), 1)],
        "emp_id long, dept string, start_date date, seq long")
    leaves = spark.createDataFrame(
        [(1, dt.date(2023, 12, 31), "ACTIVE", 1), (1, dt.date(2024, 1, 1), "ACTIVE", 1),
         (1, dt.date(2024, 3, 15), "ACTIVE", 1), (1, dt.date(2024, 5, 2), "ACTIVE", 1),
         (1, dt.date(2024, 5, 3), "CANCELLED", 1), (2, dt.date(2024, 5, 3), "ACTIVE", 1)],
        "emp_id long, leave_date date, status string, seq long")
    got = sorted(((str(r.leave_month), r.dept, r.leave_days) for r in W.monthly_leave_by_dept(leaves, periods).collect()),
                 key=str)
    assert got == sorted([("2023-12-01", None, 1), ("2024-01-01", "IT", 1), ("2024-03-01", None, 1),
                          ("2024-05-01", "HR", 1), ("2024-05-01", None, 1)], key=str)


def test_seed_keeps_existing_counts(spark):
    existing = spark.createDataFrame([(1, 3), (2, 0)], "emp_id long, strike_count long")
    active = spark.createDataFrame([(1,), (3,), (3,)], "emp_id long")
    assert sorted(tuple(r) for r in W.seed_strikes(existing, active).collect()) == [(1, 3), (2, 0), (3, 0)]


def test_monthly_leave_plan_has_no_range_join(spark, sf01):
    plan = W.monthly_leave_by_department(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_daily_refresh_keeps_strikes_between_runs(spark, sf01, scratch):
    rows = [{r.table_name: r.rows for r in refresh_employees(spark, sf01, f"{scratch}/daily").collect()} for _ in range(2)]
    assert rows[0] == rows[1] and set(rows[0]) == {"department_headcount", "upcoming_leave_alerts", "leave_quota_alerts", "strikes"}
    employees = W.latest_employees(W.read_table(spark, sf01, "employees")).select("emp_id")
    active = W.active_employees(W.latest_timeframes(W.read_table(spark, sf01, "timeframes"))).join(employees, "emp_id", "left_semi")
    flagged = W.read_table(spark, sf01, "messages").where("flagged").select("emp_id").join(employees, "emp_id", "left_semi")
    assert rows[0]["strikes"] == active.union(flagged).distinct().count()
    assert rows[0]["leave_quota_alerts"] == W.leave_quota_alerts(spark, sf01).count()
    one, other = (sum(r.strike_count for r in spark.read.parquet(f"{scratch}/daily/strikes/data/{entry.folder}/strikes").collect())
                  for entry in RunTables(spark, f"{scratch}/daily/strikes").log())
    assert one == other > 0
