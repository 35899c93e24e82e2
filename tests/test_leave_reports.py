"""Absences, daily staffing and leave on days off against SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from tallyspark.operators.calendar import daily_members
from tallyspark.plans import leave_reports as L
from tallyspark.plans import workforce as W
from tests.oracle import assert_same_rows, duck

CASES = [
    (L.employee_absences, L.EMPLOYEE_ABSENCES_SQL),
    (L.department_daily_staffing, L.DEPARTMENT_DAILY_STAFFING_SQL),
    (L.leave_overlap_with_holidays, L.LEAVE_OVERLAP_WITH_HOLIDAYS_SQL),
]
LEAVES = "emp_id long, leave_date date, status string, seq long"
HOLIDAYS = "holiday_date date, reason string, seq long"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, query, sql):
    tables = f"{data_root}/{folder}"
    assert_same_rows(query(spark, tables), duck(tables), sql)


def plain_absences(leaves: set, holidays: set) -> Counter:
    """Walk day by day: an absence ends at the first working day that is not taken."""
    found = []
    for emp in {e for e, _ in leaves}:
        taken = {d for e, d in leaves if e == emp and d.weekday() < 5 and d not in holidays}
        run: list[dt.date] = []
        for offset in range((max(taken) - min(taken)).days + 2 if taken else 0):
            d = min(taken) + dt.timedelta(offset)
            if d.weekday() > 4 or d in holidays:
                continue
            if d in taken:
                run.append(d)
            elif run:
                found.append((emp, run[0], run[-1], len(run), (run[-1] - run[0]).days + 1))
                run = []
        if run:
            found.append((emp, run[0], run[-1], len(run), (run[-1] - run[0]).days + 1))
    return Counter(found)


def test_absences_match_a_walk_over_the_calendar(spark):
    rng = random.Random(3)
    start = day("1969-12-20")
    holidays = {start + dt.timedelta(rng.randrange(80)) for _ in range(12)}
    leaves = {(emp, start + dt.timedelta(rng.randrange(80))) for emp in range(12) for _ in range(5 * emp)}
    rows = spark.createDataFrame([(e, d, "ACTIVE", 1) for e, d in leaves] + [(1, start, "CANCELLED", 2)], LEAVES)
    leaves.discard((1, start))
    latest = W.latest_leaves(rows)
    free = spark.createDataFrame([(d, "day off", 1) for d in holidays], HOLIDAYS)
    assert Counter(map(tuple, L.absences(latest, free).collect())) == plain_absences(leaves, holidays)
    # Without holidays a Thursday, Friday and Monday are one absence.
    days = spark.createDataFrame([(1, day(d), "ACTIVE", 1) for d in ("2024-08-01", "2024-08-02", "2024-08-05")], LEAVES)
    assert [tuple(r) for r in L.absences(days, free.limit(0)).collect()] == [(1, day("2024-08-01"), day("2024-08-05"), 3, 5)]


def test_staffing_headcount_equals_the_report_of_that_day(spark, sf01):
    staffing = L.department_daily_staffing(spark, sf01).collect()
    periods = W.latest_timeframes(W.read_table(spark, sf01, "timeframes"))
    for on in (day("2024-01-02"), day("2025-06-18")):
        assert {r.dept: r.headcount for r in staffing if r.day == on} == {r.dept: r.headcount for r in W.headcount(periods, on).collect()}
    assert all(r.on_leave <= r.headcount for r in staffing)


def test_members_count_periods_that_touch_the_range(spark):
    rows = [("A", "2023-01-01", None), ("A", "2024-01-02", "2024-01-04"), ("A", "2023-01-01", "2024-01-01"),
            (None, "2024-01-03", None), ("B", "2024-01-06", None), ("B", "2023-05-01", "2023-06-01")]
    periods = spark.createDataFrame([(g, day(s), e and day(e)) for g, s, e in rows], "dept string, start_date date, end_date date")
    found = {(r.dept, r.day.day): r.members for r in daily_members(periods, "dept", day("2024-01-01"), day("2024-01-05")).collect()}
    assert found == {("A", 1): 1, ("A", 2): 2, ("A", 3): 2, ("A", 4): 1, ("A", 5): 1, (None, 3): 1, (None, 4): 1, (None, 5): 1}
