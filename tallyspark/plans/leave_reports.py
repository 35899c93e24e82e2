"""Reports that combine leave days with the working-day calendar and the department history.

* :func:`absences` merges leave days into continuous absences; weekends and holidays do not end one.
* :func:`daily_staffing` gives the share of each department's staff on leave on every working day.
* :func:`leave_on_days_off` lists leave days booked on weekends and holidays, which balances ignore.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.scalar import is_weekday, safe_ratio
from tallyspark.operators.calendar import as_of_lookup, daily_members, on_working_day, runs_of_days, with_working_day_number
from tallyspark.plans.workforce import (ACTIVE, LATEST_TABLES_CTE, active_leave_on_working_days, latest_holidays,
                                        latest_leaves, latest_timeframes)
from tallyspark.sources.tables import read_table

# The days that the staffing report covers.
STAFFING_DAYS = dt.date(2024, 1, 1), dt.date(2025, 12, 31)


def absences(leaves_latest: DataFrame, holidays_latest: DataFrame) -> DataFrame:
    """One row per employee and absence: its first and last leave day, and its length in both kinds of days."""
    taken = active_leave_on_working_days(leaves_latest, holidays_latest)
    numbered = with_working_day_number(taken.select("emp_id", "leave_date"), "leave_date", holidays_latest, "workday")
    runs = runs_of_days(numbered, "emp_id", "leave_date", "workday")
    return runs.select("emp_id", "first_day", "last_day", F.col("days").alias("working_days"),
                       (F.datediff("last_day", "first_day") + 1).cast("bigint").alias("calendar_days"))


def daily_staffing(leaves_latest: DataFrame, periods: DataFrame, holidays_latest: DataFrame,
                   first: dt.date, last: dt.date) -> DataFrame:
    """Headcount and people on leave per department and working day from ``first`` to ``last``.

    Leave is charged to the department that the employee belongs to on that day; leave of people
    without one is ignored.  Both sides are counts per department and day before they meet, and
    they meet in an aggregation, where a null department is a group like any other.
    """
    staff = on_working_day(daily_members(periods, "dept", first, last), "day", holidays_latest)
    taken = (active_leave_on_working_days(leaves_latest, holidays_latest)
             .where(F.col("leave_date").between(F.lit(first), F.lit(last))).select("emp_id", "leave_date"))
    placed = as_of_lookup(taken, periods, "emp_id", "leave_date", "start_date", ["start_date", "dept"])
    absent = (placed.where(F.col("start_date").isNotNull()).groupBy("dept", F.col("leave_date").alias("day"))
              .agg(F.count(F.lit(1)).alias("on_leave")))
    both = (staff.select("day", "dept", F.col("members").alias("headcount"), F.lit(0).alias("on_leave"))
            .unionByName(absent.select("day", "dept", F.lit(0).alias("headcount"), "on_leave")))
    return (both.groupBy("day", "dept").agg(F.sum("headcount").alias("headcount"), F.sum("on_leave").alias("on_leave"))
            .withColumn("leave_share", safe_ratio("on_leave", "headcount")))


def leave_on_days_off(leaves_latest: DataFrame, holidays_latest: DataFrame) -> DataFrame:
    """Active leave days on a Saturday, a Sunday or a company holiday, with the holiday's reason."""
    active = leaves_latest.where(F.col("status") == F.lit(ACTIVE)).select("emp_id", "leave_date")
    reasons = holidays_latest.select(F.col("holiday_date").alias("leave_date"), F.col("reason").alias("holiday_reason"),
                                     F.lit(True).alias("_holiday"))
    return (active.join(reasons, "leave_date", "left").withColumn("on_weekend", ~is_weekday("leave_date"))
            .where(F.col("on_weekend") | F.col("_holiday").isNotNull())
            .select("emp_id", "leave_date", "on_weekend", "holiday_reason"))


# ---------------------------------------------------------------- queries over the raw tables

def employee_absences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous absences of every employee."""
    return absences(latest_leaves(read_table(spark, tables_dir, "leaves")),
                    latest_holidays(read_table(spark, tables_dir, "holidays")))


def department_daily_staffing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each department's staff on leave on every working day of 2024 and 2025."""
    return daily_staffing(latest_leaves(read_table(spark, tables_dir, "leaves")),
                          latest_timeframes(read_table(spark, tables_dir, "timeframes")),
                          latest_holidays(read_table(spark, tables_dir, "holidays")), *STAFFING_DAYS)


def leave_overlap_with_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active leave days that fall on weekends or company holidays."""
    return leave_on_days_off(latest_leaves(read_table(spark, tables_dir, "leaves")),
                             latest_holidays(read_table(spark, tables_dir, "holidays")))


# ---------------------------------------------------------------- DuckDB statements of the same results

EMPLOYEE_ABSENCES_SQL = "WITH" + LATEST_TABLES_CTE + """,
bounds AS (SELECT MIN(leave_date) AS lo, MAX(leave_date) AS hi FROM worked),
calendar AS (SELECT CAST(d AS DATE) AS day, ROW_NUMBER() OVER (ORDER BY d) AS n
             FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
             WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM hol)),
placed AS (SELECT w.emp_id, w.leave_date, c.n - ROW_NUMBER() OVER (PARTITION BY w.emp_id ORDER BY w.leave_date) AS run
           FROM worked w JOIN calendar c ON c.day = w.leave_date)
SELECT emp_id, MIN(leave_date) AS first_day, MAX(leave_date) AS last_day, COUNT(*) AS working_days,
       MAX(leave_date) - MIN(leave_date) + 1 AS calendar_days
FROM placed GROUP BY emp_id, run"""

DEPARTMENT_DAILY_STAFFING_SQL = "WITH" + LATEST_TABLES_CTE + """,
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) g(d)
         WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM hol)),
member AS (SELECT d.day, p.dept, p.emp_id FROM days d
           JOIN periods p ON p.start_date <= d.day AND (p.end_date IS NULL OR p.end_date > d.day))
SELECT m.day, m.dept, COUNT(*) AS headcount, COUNT(w.emp_id) AS on_leave, COUNT(w.emp_id) / COUNT(*) AS leave_share
FROM member m LEFT JOIN worked w ON w.emp_id = m.emp_id AND w.leave_date = m.day GROUP BY m.day, m.dept"""

LEAVE_OVERLAP_WITH_HOLIDAYS_SQL = "WITH" + LATEST_TABLES_CTE + """
SELECT l.emp_id, l.leave_date, isodow(l.leave_date) > 5 AS on_weekend, h.reason AS holiday_reason
FROM lv l LEFT JOIN hol h ON h.holiday_date = l.leave_date
WHERE l.status = 'ACTIVE' AND (isodow(l.leave_date) > 5 OR h.holiday_date IS NOT NULL)"""
