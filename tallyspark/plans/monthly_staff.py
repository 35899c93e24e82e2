"""Monthly staff reports: attendance per employee for payroll, and movements between departments.

* :func:`monthly_attendance` counts working days and leave days, and what is left of the yearly quota.
* :func:`monthly_movements` counts who joined, moved in or moved out, with the headcount that results.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.scalar import normalized_label
from tallyspark.operators.calendar import working_days
from tallyspark.plans.workforce import (ACTIVE, LATEST_TABLES_CTE, latest_holidays, latest_leaves, latest_quotas,
                                        latest_timeframes)
from tallyspark.sources.tables import read_table

# The years that payroll covers.
PAYROLL_YEARS = (2024, 2025)


def month_of(date_col: str) -> F.Column:
    return F.trunc(date_col, "month")


def monthly_attendance(leaves_latest: DataFrame, quotas_latest: DataFrame, periods: DataFrame, holidays_latest: DataFrame,
                       years: Sequence[int] = PAYROLL_YEARS) -> DataFrame:
    """Working days, leave days and remaining quota per employee and month.

    An employee's periods follow each other without a gap, so they are employed from the first start
    on.  Employees meet the calendar month by month, never day by day: a month's working days travel as
    one array of at most 23 dates, and so do an employee's leave days of that month.  Leave before the
    first period, on weekends or on holidays counts nowhere.
    """
    first, last = f"{min(years)}-01-01", f"{max(years)}-12-31"
    calendar = (working_days(periods.sparkSession, first, last, holidays_latest).where(F.year("day").isin(*years))
                .groupBy(month_of("day").alias("month")).agg(F.collect_list("day").alias("_days")))
    leaves = (leaves_latest.where((F.col("status") == F.lit(ACTIVE)) & F.col("leave_date").between(first, last))
              .groupBy("emp_id", month_of("leave_date").alias("month")).agg(F.collect_list("leave_date").alias("_leave")))
    hired = periods.groupBy("emp_id").agg(F.min("start_date").alias("_hired")).where(F.col("_hired") <= F.lit(last).cast("date"))
    start = F.greatest(F.trunc("_hired", "month"), F.lit(first).cast("date"))
    months = hired.select("emp_id", "_hired", F.explode(F.sequence(start, F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    own_days = F.filter("_days", lambda day: day >= F.col("_hired"))
    counted = (months.join(calendar, "month").withColumn("_days", own_days).where(F.size("_days") > 0)
               .join(leaves, ["emp_id", "month"], "left")
               .select("emp_id", "month", F.size("_days").cast("bigint").alias("working_days"),
                       F.coalesce(F.size(F.array_intersect("_days", "_leave")), F.lit(0)).cast("bigint").alias("leave_days"),
                       F.year("month").alias("year")))
    so_far = Window.partitionBy("emp_id", "year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (counted.join(quotas_latest.select("emp_id", "year", "quota_days"), ["emp_id", "year"], "left")
            .select("emp_id", "month", "working_days", "leave_days",
                    (F.col("quota_days") - F.sum("leave_days").over(so_far)).cast("bigint").alias("quota_left")))


def monthly_movements(periods: DataFrame) -> DataFrame:
    """People who joined, moved into or moved out of each department, and its headcount at the end of the month.

    Departments are compared without outer white space and letter case; people without one form a
    department of their own.  Only months with a movement have a row.  Headcounts are running sums
    over one row per department and month.
    """
    history = Window.partitionBy("emp_id").orderBy("start_date")
    steps = periods.select("emp_id", "start_date", normalized_label("dept").alias("department")).select(
        month_of("start_date").alias("month"), "department", F.lag("department").over(history).alias("_from"),
        (F.row_number().over(history) == 1).alias("_first"))
    moves = steps.where(F.col("_first") | ~F.col("department").eqNullSafe(F.col("_from")))
    sides = F.when(F.col("_first"), F.array(F.struct("department", F.lit(1).alias("joined"), F.lit(0).alias("moved_in"), F.lit(0).alias("moved_out")))).otherwise(F.array(
        F.struct("department", F.lit(0).alias("joined"), F.lit(1).alias("moved_in"), F.lit(0).alias("moved_out")),
        F.struct(F.col("_from").alias("department"), F.lit(0).alias("joined"), F.lit(0).alias("moved_in"), F.lit(1).alias("moved_out"))))
    counts = (moves.select("month", F.inline(sides)).groupBy("month", "department")
              .agg(*[F.sum(c).alias(c) for c in ("joined", "moved_in", "moved_out")]))
    until = Window.partitionBy("department").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("headcount", F.sum(F.expr("joined + moved_in - moved_out")).over(until))


# ---------------------------------------------------------------- queries over the raw tables

def employee_monthly_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attendance of every employee in 2024 and 2025."""
    return monthly_attendance(latest_leaves(read_table(spark, tables_dir, "leaves")), latest_quotas(read_table(spark, tables_dir, "quotas")),
                              latest_timeframes(read_table(spark, tables_dir, "timeframes")),
                              latest_holidays(read_table(spark, tables_dir, "holidays")))


def department_monthly_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff movements of every department since its first employee."""
    return monthly_movements(latest_timeframes(read_table(spark, tables_dir, "timeframes")))


# ---------------------------------------------------------------- DuckDB statements of the same results

EMPLOYEE_MONTHLY_ATTENDANCE_SQL = "WITH" + LATEST_TABLES_CTE + """,
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) g(d)
         WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM hol)),
months AS (SELECT p.emp_id, CAST(date_trunc('month', d.day) AS DATE) AS month, COUNT(*) AS working_days, COUNT(w.emp_id) AS leave_days
           FROM days d JOIN periods p ON p.start_date <= d.day AND (p.end_date IS NULL OR p.end_date > d.day)
           LEFT JOIN worked w ON w.emp_id = p.emp_id AND w.leave_date = d.day GROUP BY ALL)
SELECT m.emp_id, m.month, m.working_days, m.leave_days,
       q.quota_days - SUM(m.leave_days) OVER (PARTITION BY m.emp_id, year(m.month) ORDER BY m.month) AS quota_left
FROM months m LEFT JOIN qt q ON q.emp_id = m.emp_id AND q.year = year(m.month)"""

DEPARTMENT_MONTHLY_MOVEMENTS_SQL = "WITH" + LATEST_TABLES_CTE + r""",
named AS (SELECT emp_id, start_date, end_date, lower(regexp_replace(dept, '^\s+|\s+$', '', 'g')) AS department,
                 CAST(date_trunc('month', start_date) AS DATE) AS month FROM periods),
steps AS (SELECT *, LAG(department) OVER w AS before, ROW_NUMBER() OVER w AS n FROM named WINDOW w AS (PARTITION BY emp_id ORDER BY start_date)),
sides AS (SELECT month, department, 1 AS joined, 0 AS moved_in, 0 AS moved_out FROM steps WHERE n = 1 UNION ALL
          SELECT month, department, 0, 1, 0 FROM steps WHERE n > 1 AND department IS DISTINCT FROM before UNION ALL
          SELECT month, before, 0, 0, 1 FROM steps WHERE n > 1 AND department IS DISTINCT FROM before),
counts AS (SELECT month, department, SUM(joined) AS joined, SUM(moved_in) AS moved_in, SUM(moved_out) AS moved_out FROM sides GROUP BY ALL)
SELECT c.*, (SELECT COUNT(*) FROM named p WHERE p.department IS NOT DISTINCT FROM c.department
             AND p.start_date <= last_day(c.month) AND (p.end_date IS NULL OR p.end_date > last_day(c.month))) AS headcount
FROM counts c"""
