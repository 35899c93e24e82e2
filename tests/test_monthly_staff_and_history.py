"""Monthly staff reports and the history of testing figures against SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from tallyspark.plans import monthly_staff as M
from tallyspark.plans import report_history as H
from tallyspark.plans import workforce as W
from tallyspark.sources.run_tables import RunTables
from tests.oracle import assert_same_rows, duck

CASES = [
    (M.employee_monthly_attendance, M.EMPLOYEE_MONTHLY_ATTENDANCE_SQL),
    (M.department_monthly_movements, M.DEPARTMENT_MONTHLY_MOVEMENTS_SQL),
    (H.covid_report_history, H.REPORT_HISTORY_SQL),
]
REPORTS = "Date date, State string, TotalSamples long, Positive long, arrived_at timestamp"


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, query, sql):
    tables = f"{data_root}/{folder}"
    assert_same_rows(query(spark, tables), duck(tables), sql)


def test_attendance_starts_with_the_first_period(spark):
    """Someone hired on Wednesday, 29 May 2024, with leave before that day, on it and on a Saturday."""
    day = dt.date
    periods = spark.createDataFrame([(1, None, day(2024, 5, 29), None), (2, "A", day(2026, 1, 1), None)], "emp_id long, dept string, start_date date, end_date date")
    leaves = spark.createDataFrame([(1, d, "ACTIVE", 1) for d in (day(2024, 5, 28), day(2024, 5, 29), day(2024, 6, 1), day(2024, 6, 3))], "emp_id long, leave_date date, status string, seq long")
    quotas = spark.createDataFrame([(1, 2024, 1)], "emp_id long, year int, quota_days int")
    free = spark.createDataFrame([(day(2024, 5, 30), "day off")], "holiday_date date, reason string")
    found = sorted(map(tuple, M.monthly_attendance(leaves, quotas, periods, free).collect()))
    assert found[:3] == [(1, day(2024, 5, 1), 2, 1, 0), (1, day(2024, 6, 1), 20, 1, -1), (1, day(2024, 7, 1), 23, 0, -1)]
    assert len(found) == 20 and found[-1] == (1, day(2025, 12, 1), 23, 0, None)


def test_movements_balance(spark, sf01):
    rows = M.department_monthly_movements(spark, sf01).collect()
    moved, before = defaultdict(int), defaultdict(int)
    for r in sorted(rows, key=lambda r: r.month):
        moved[r.month] += r.moved_in - r.moved_out
        before[r.department] += r.joined + r.moved_in - r.moved_out
        assert r.headcount == before[r.department] >= 0
    assert not any(moved.values())
    assert sum(before.values()) == W.latest_timeframes(W.read_table(spark, sf01, "timeframes")).select("emp_id").distinct().count()


def plain_history(rows: list[tuple]) -> list[tuple]:
    """Versions of each date and region by a walk over its reports in order of arrival."""
    best: dict = {}
    for date, state, total, positive, at in rows:
        rank = (positive is not None, positive or 0, total is not None, total or 0)
        key = (date, state.strip().lower(), at)
        best[key] = max(best.get(key, (rank, total, positive)), (rank, total, positive), key=lambda b: b[0])
    found: list[list] = []
    for (date, region, at), (_, total, positive) in sorted(best.items(), key=lambda item: item[0]):
        if found and found[-1][:2] == [date, region]:
            if found[-1][2:4] == [total, positive]:
                continue
            found[-1][5] = at
        found.append([date, region, total, positive, at, None])
    return sorted(map(str, found))


def test_history_is_the_same_in_one_load_or_many(spark, scratch):
    """Reports that arrive together fall into different loads; every load is repeated."""
    rng = random.Random(4)
    start = dt.datetime(2021, 1, 1)
    rows = [(dt.date(2021, 1, rng.randrange(1, 4)), rng.choice(["Goa", " goa ", "Delhi"]), rng.choice([None, 5, 6]), rng.choice([None, 1, 2]),
             start + dt.timedelta(hours=rng.randrange(25))) for _ in range(150)]
    rows.sort(key=lambda r: r[4])
    table = RunTables(spark, f"{scratch}/history")
    for run, first in enumerate(range(0, 150, 50)):
        load = spark.createDataFrame(rows[first:first + 50], REPORTS)
        for _ in range(2):
            history = H.update_report_history(table, load, str(run))
    assert sorted(str(list(r)) for r in history.drop("last_seen").collect()) == plain_history(rows)
