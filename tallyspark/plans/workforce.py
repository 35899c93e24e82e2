"""Employee, department and leave tables, and the daily, monthly and yearly reports over them.

Every feed is versioned by ``seq``: the highest wins, ties go to the greatest value of a
named column (nulls lowest).  Loads merge incoming rows into the stored table, so loading
the same rows again, or in slices in any order, leaves the same table.  Only the exact
status text ``ACTIVE`` counts as taken leave.  A working day is Monday to Friday and not a
date of the loaded holiday calendar.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.scalar import month_start, safe_ratio, utc_date
from tallyspark.operators.calendar import (as_of_lookup, date_range, on_working_day, periods_at,
                                           periods_from_starts, working_days)
from tallyspark.operators.versions import earliest_per_key, latest_per_key, upsert_latest
from tallyspark.session import new_run_dir
from tallyspark.sources.run_tables import RunTables
from tallyspark.sources.sinks import replace_partitions
from tallyspark.sources.tables import read_table

AS_OF = dt.date(2024, 9, 1)
ACTIVE = "ACTIVE"


# ---------------------------------------------------------------- versioned loads

def latest_employees(employees: DataFrame) -> DataFrame:
    """Newest version of each employee (highest seq, then greatest name)."""
    return latest_per_key(employees.where(F.col("emp_id").isNotNull()), ["emp_id"], ["seq", "name"]) \
        .select("emp_id", "name", "seq")


def latest_timeframes(timeframes: DataFrame) -> DataFrame:
    """Newest version of every (employee, start date), each period ending where the next begins."""
    kept = timeframes.where(F.col("emp_id").isNotNull() & F.col("start_date").isNotNull())
    latest = latest_per_key(kept, ["emp_id", "start_date"], ["seq", "dept"])
    return periods_from_starts(latest, "emp_id", "start_date").select("emp_id", "dept", "start_date", "end_date", "seq")


def latest_leaves(leaves: DataFrame) -> DataFrame:
    """Latest status of each employee's leave day (highest seq, then greatest status)."""
    kept = leaves.where(F.col("emp_id").isNotNull() & F.col("leave_date").isNotNull())
    return latest_per_key(kept, ["emp_id", "leave_date"], ["seq", "status"]).select("emp_id", "leave_date", "status", "seq")


def latest_quotas(quotas: DataFrame) -> DataFrame:
    """Newest quota per employee and year (highest seq, then greatest quota)."""
    kept = quotas.where(F.col("emp_id").isNotNull())
    return latest_per_key(kept, ["emp_id", "year"], ["seq", "quota_days"]).select("emp_id", "year", "quota_days", "seq")


def latest_holidays(holidays: DataFrame) -> DataFrame:
    """One row per holiday date: the newest version (highest seq, then greatest reason)."""
    kept = holidays.where(F.col("holiday_date").isNotNull())
    return latest_per_key(kept, ["holiday_date"], ["seq", "reason"]).select("holiday_date", "reason", "seq")


def seq_conflicts(employees: DataFrame) -> DataFrame:
    """Employees whose highest ``seq`` is held by two or more distinct names (null is a name)."""
    versions = employees.where(F.col("emp_id").isNotNull()).select("emp_id", "seq", "name").distinct()
    top = versions.withColumn("_top", F.max("seq").over(Window.partitionBy("emp_id"))).where(F.col("seq") == F.col("_top"))
    return top.groupBy("emp_id", "seq").agg(F.count(F.lit(1)).alias("names")).where(F.col("names") >= 2)


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def load_versioned(incoming: DataFrame, table_path: str, keys: Sequence[str], order: Sequence[str],
                   carry: Sequence[str] = (), partition_by: Sequence[str] = ()) -> DataFrame:
    """Upsert ``incoming`` into the table at ``table_path`` and return the stored rows.

    With ``partition_by`` only the partitions present in the input are rewritten; the merged rows
    are checkpointed to the shared checkpoint folder first, so the write never reads the files it
    replaces.  Without it each load stores a complete new version, and the one before stays
    readable until the load has ended.
    """
    spark = incoming.sparkSession
    cols = list(dict.fromkeys([*keys, *order, *carry, *partition_by]))
    rest = [c for c in cols if c not in keys and c not in order]
    versions = RunTables(spark, table_path)
    current = _read_if_present(spark, table_path) if partition_by else versions.latest("rows")
    if current is None:
        merged = latest_per_key(incoming.select(*cols), keys, order, rest)
    else:
        if partition_by:
            current = current.join(incoming.select(*partition_by).distinct(), list(partition_by), "left_semi")
        merged = upsert_latest(current.select(*cols), incoming.select(*cols), keys, order, rest)
    merged = merged.select(*cols)
    if partition_by:
        replace_partitions(merged.checkpoint(eager=True), table_path, partition_by)
        return spark.read.parquet(table_path)
    versions.add({"rows": merged})
    return versions.latest("rows")


def load_employees(incoming: DataFrame, table_path: str) -> DataFrame:
    """Upsert employee records into the employee table by ``emp_id``."""
    rows = incoming.where(F.col("emp_id").isNotNull())
    return load_versioned(rows, table_path, ["emp_id"], ["seq", "name"]).select("emp_id", "name", "seq")


def load_leaves(incoming: DataFrame, table_path: str) -> DataFrame:
    """Upsert leave records by employee and day, rewriting only the leave years present."""
    rows = (incoming.where(F.col("emp_id").isNotNull() & F.col("leave_date").isNotNull())
            .withColumn("leave_year", F.year("leave_date")))
    out = load_versioned(rows, table_path, ["emp_id", "leave_date"], ["seq", "status"], partition_by=["leave_year"])
    return out.select("emp_id", "leave_date", "status", "seq")


def load_quotas(incoming: DataFrame, table_path: str) -> DataFrame:
    """Upsert yearly quotas by employee and year, rewriting only the years present."""
    rows = incoming.where(F.col("emp_id").isNotNull())
    out = load_versioned(rows, table_path, ["emp_id", "year"], ["seq", "quota_days"], partition_by=["year"])
    return out.select("emp_id", F.col("year").cast("int").alias("year"), "quota_days", "seq")


def load_holidays(incoming: DataFrame, table_path: str) -> DataFrame:
    """Upsert the holiday calendar by date, rewriting only the years present."""
    rows = incoming.where(F.col("holiday_date").isNotNull()).withColumn("holiday_year", F.year("holiday_date"))
    out = load_versioned(rows, table_path, ["holiday_date"], ["seq", "reason"], partition_by=["holiday_year"])
    return out.select("holiday_date", "reason", "seq")


def load_timeframes(incoming: DataFrame, table_path: str) -> DataFrame:
    """Merge old and new timeframe versions into one history table, then derive the periods."""
    rows = incoming.where(F.col("emp_id").isNotNull() & F.col("start_date").isNotNull())
    stored = load_versioned(rows, table_path, ["emp_id", "start_date"], ["seq", "dept"])
    return periods_from_starts(stored, "emp_id", "start_date").select("emp_id", "dept", "start_date", "end_date", "seq")


# ---------------------------------------------------------------- reports

def headcount(periods: DataFrame, as_of=AS_OF) -> DataFrame:
    """Distinct employees per department on the report date."""
    return (periods_at(periods, as_of).groupBy("dept")
            .agg(F.countDistinct("emp_id").alias("headcount")))


def active_employees(periods: DataFrame, as_of=AS_OF) -> DataFrame:
    """Employees with a department period covering the report date."""
    return periods_at(periods, as_of).select("emp_id").distinct()


def current_department(periods: DataFrame, employees_latest: DataFrame, as_of=AS_OF) -> DataFrame:
    """Each employee's department, period start and name on the report date."""
    at = periods_at(periods, as_of).select("emp_id", "dept", "start_date")
    return at.join(employees_latest.select("emp_id", "name"), "emp_id", "left").select("emp_id", "name", "dept", "start_date")


def active_leave_on_working_days(leaves_latest: DataFrame, holidays_latest: DataFrame) -> DataFrame:
    """Leave days with status exactly 'ACTIVE' that fall on working days."""
    active = leaves_latest.where(F.col("status") == F.lit(ACTIVE))
    return on_working_day(active, "leave_date", holidays_latest)


def calendar_by_month(spark: SparkSession, holidays_latest: DataFrame, years: Sequence[int] = (2024, 2025)) -> DataFrame:
    """Working days and weekday holidays per month of the given years."""
    start, end = dt.date(min(years), 1, 1), dt.date(max(years), 12, 31)
    days = date_range(spark, start, end, "day").where(F.year("day").isin(list(years)))
    hol = holidays_latest.select(F.col("holiday_date").alias("day"), F.lit(True).alias("_holiday")).distinct()
    flagged = F.broadcast(days).join(hol, "day", "left")
    weekday = F.dayofweek("day").between(2, 6)
    return (flagged.groupBy(F.year("day").cast("int").alias("year"), F.month("day").cast("int").alias("month"))
            .agg(F.count(F.when(weekday & F.col("_holiday").isNull(), 1)).alias("working_days"),
                 F.count(F.when(weekday & F.col("_holiday").isNotNull(), 1)).alias("holidays_on_weekdays")))


def upcoming_leave(leaves_latest: DataFrame, holidays_latest: DataFrame, as_of=AS_OF,
                   threshold: Decimal | float = Decimal("0.08")) -> DataFrame:
    """Employees whose active working-day leave after ``as_of`` (to 31 December) exceeds the threshold share."""
    spark = leaves_latest.sparkSession
    as_of = dt.date.fromisoformat(str(as_of))
    first, last = as_of + dt.timedelta(days=1), dt.date(as_of.year, 12, 31)
    total = working_days(spark, first, last, holidays_latest).agg(F.count(F.lit(1)).alias("n")).scalar()
    taken = active_leave_on_working_days(
        leaves_latest.where(F.col("leave_date").between(F.lit(first), F.lit(last))), holidays_latest)
    per_emp = taken.groupBy("emp_id").agg(F.count(F.lit(1)).alias("upcoming_leave_days"))
    return (per_emp.select("emp_id", "upcoming_leave_days", total.cast("bigint").alias("working_days"))
            .where(F.col("upcoming_leave_days") > F.lit(Decimal(str(threshold))) * F.col("working_days"))
            .withColumn("share", safe_ratio("upcoming_leave_days", "working_days")))


def quota_alerts(leaves_latest: DataFrame, quotas_latest: DataFrame, holidays_latest: DataFrame, as_of=AS_OF,
                 threshold: Decimal | float = Decimal("0.8")) -> DataFrame:
    """Employees whose active working-day leave this year before ``as_of`` exceeds the threshold share of quota."""
    as_of = dt.date.fromisoformat(str(as_of))
    year_start = dt.date(as_of.year, 1, 1)
    window = leaves_latest.where((F.col("leave_date") >= F.lit(year_start)) & (F.col("leave_date") < F.lit(as_of)))
    used = (active_leave_on_working_days(window, holidays_latest)
            .groupBy("emp_id").agg(F.count(F.lit(1)).alias("used_days")))
    quota = quotas_latest.where((F.col("year") == as_of.year) & F.col("quota_days").isNotNull()).select("emp_id", "year", "quota_days")
    return (used.join(quota, "emp_id", "inner")
            .where(F.col("used_days") > F.lit(Decimal(str(threshold))) * F.col("quota_days"))
            .select("emp_id", F.col("year").cast("int").alias("year"), "used_days", "quota_days",
                    safe_ratio("used_days", "quota_days").alias("used_share")))


def leave_balance(leaves_latest: DataFrame, quotas_latest: DataFrame, holidays_latest: DataFrame) -> DataFrame:
    """Quota minus active working-day leave per employee and year."""
    used = (active_leave_on_working_days(leaves_latest, holidays_latest)
            .groupBy("emp_id", F.year("leave_date").alias("year")).agg(F.count(F.lit(1)).alias("used_days")))
    quota = quotas_latest.where(F.col("quota_days").isNotNull()).select("emp_id", "year", "quota_days")
    joined = quota.join(used, ["emp_id", "year"], "left")
    return joined.select("emp_id", F.col("year").cast("int").alias("year"), "quota_days",
                         F.coalesce("used_days", F.lit(0)).cast("bigint").alias("used_days"),
                         (F.col("quota_days") - F.coalesce("used_days", F.lit(0))).cast("bigint").alias("remaining_days"))


def monthly_leave_by_dept(leaves_latest: DataFrame, periods: DataFrame) -> DataFrame:
    """Active leave days per month, each charged to the department the employee was in that day."""
    active = leaves_latest.where(F.col("status") == F.lit(ACTIVE)).select("emp_id", "leave_date")
    charged = as_of_lookup(active, periods.select("emp_id", "start_date", "dept"), "emp_id", "leave_date",
                           "start_date", ["dept"])
    return (charged.groupBy(month_start("leave_date").alias("leave_month"), "dept")
            .agg(F.count(F.lit(1)).alias("leave_days")))


def seed_strikes(existing: DataFrame, active_emp_ids: DataFrame) -> DataFrame:
    """Keep every existing strike row; add active employees missing from it with zero strikes."""
    missing = active_emp_ids.select("emp_id").distinct().join(existing.select("emp_id"), "emp_id", "left_anti")
    return existing.select("emp_id", "strike_count").unionByName(
        missing.select("emp_id", F.lit(0).cast("bigint").alias("strike_count")))


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """First received copy of each message id."""
    return earliest_per_key(messages, ["message_id"], ["received_at", "ts", "emp_id", "flagged"]) \
        .select("message_id", "ts", "emp_id", "flagged", "received_at")


def daily_active_senders(messages: DataFrame) -> DataFrame:
    """Approximate distinct senders per UTC day (mergeable HyperLogLog++ sketch)."""
    return (messages.where(F.col("emp_id").isNotNull()).groupBy(utc_date("ts").alias("day"))
            .agg(F.approx_count_distinct("emp_id", 0.01).cast("bigint").alias("senders")))


# ---------------------------------------------------------------- queries over the raw tables

def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def employee_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the employees feed into a fresh employee table and return the table."""
    return load_employees(_t(spark, tables_dir, "employees"), f"{new_run_dir(spark, 'employee_load')}/employees")


def employee_seq_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose newest version is ambiguous: two names share the highest seq."""
    return seq_conflicts(_t(spark, tables_dir, "employees"))


def employee_timeframes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the timeframe feed into the history table and return each employee's periods."""
    return load_timeframes(_t(spark, tables_dir, "timeframes"), f"{new_run_dir(spark, 'timeframes')}/timeframes")


def leave_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the leave feed into a fresh leave table and return the table."""
    return load_leaves(_t(spark, tables_dir, "leaves"), f"{new_run_dir(spark, 'leave_load')}/leaves")


def leave_quota_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the quota feed into a fresh quota table and return the table."""
    return load_quotas(_t(spark, tables_dir, "quotas"), f"{new_run_dir(spark, 'quota_load')}/quotas")


def holiday_calendar_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the holiday feed into a fresh calendar table and return the table."""
    return load_holidays(_t(spark, tables_dir, "holidays"), f"{new_run_dir(spark, 'holiday_load')}/holidays")


def department_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many employees each department has on the report date."""
    return headcount(latest_timeframes(_t(spark, tables_dir, "timeframes")), AS_OF)


def employee_current_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's department and name on the report date."""
    return current_department(latest_timeframes(_t(spark, tables_dir, "timeframes")),
                              latest_employees(_t(spark, tables_dir, "employees")), AS_OF)


def working_day_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working days and weekday holidays per month, the denominator of the leave reports."""
    return calendar_by_month(spark, latest_holidays(_t(spark, tables_dir, "holidays")), (2024, 2025))


def upcoming_leave_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose booked leave exceeds 8% of the year's remaining working days."""
    return upcoming_leave(latest_leaves(_t(spark, tables_dir, "leaves")),
                          latest_holidays(_t(spark, tables_dir, "holidays")), AS_OF, Decimal("0.08"))


def leave_quota_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees who have used more than 80% of this year's quota before the report date."""
    return quota_alerts(latest_leaves(_t(spark, tables_dir, "leaves")), latest_quotas(_t(spark, tables_dir, "quotas")),
                        latest_holidays(_t(spark, tables_dir, "holidays")), AS_OF, Decimal("0.8"))


def leave_balance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remaining leave per employee and year."""
    return leave_balance(latest_leaves(_t(spark, tables_dir, "leaves")), latest_quotas(_t(spark, tables_dir, "quotas")),
                         latest_holidays(_t(spark, tables_dir, "holidays")))


def monthly_leave_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active leave days per month, charged to the department the employee was in that day."""
    return monthly_leave_by_dept(latest_leaves(_t(spark, tables_dir, "leaves")),
                                 latest_timeframes(_t(spark, tables_dir, "timeframes")))


def message_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat messages with redelivered copies removed, keeping the first received copy."""
    return dedupe_messages(_t(spark, tables_dir, "messages"))


def approx_daily_active_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of employees sending messages each day."""
    return daily_active_senders(_t(spark, tables_dir, "messages"))


# ---------------------------------------------------------------- DuckDB statements of the same results

LATEST_TABLES_CTE = """
emp AS (SELECT emp_id, name, seq FROM employees WHERE emp_id IS NOT NULL
        QUALIFY ROW_NUMBER() OVER (PARTITION BY emp_id ORDER BY seq DESC, name DESC NULLS LAST) = 1),
tf AS (SELECT emp_id, dept, start_date, seq FROM timeframes WHERE emp_id IS NOT NULL AND start_date IS NOT NULL
       QUALIFY ROW_NUMBER() OVER (PARTITION BY emp_id, start_date ORDER BY seq DESC, dept DESC NULLS LAST) = 1),
periods AS (SELECT emp_id, dept, start_date, LEAD(start_date) OVER (PARTITION BY emp_id ORDER BY start_date) AS end_date, seq FROM tf),
lv AS (SELECT emp_id, leave_date, status, seq FROM leaves WHERE emp_id IS NOT NULL AND leave_date IS NOT NULL
       QUALIFY ROW_NUMBER() OVER (PARTITION BY emp_id, leave_date ORDER BY seq DESC, status DESC NULLS LAST) = 1),
qt AS (SELECT emp_id, year, quota_days, seq FROM quotas WHERE emp_id IS NOT NULL
       QUALIFY ROW_NUMBER() OVER (PARTITION BY emp_id, year ORDER BY seq DESC, quota_days DESC NULLS LAST) = 1),
hol AS (SELECT holiday_date, reason, seq FROM holidays WHERE holiday_date IS NOT NULL
        QUALIFY ROW_NUMBER() OVER (PARTITION BY holiday_date ORDER BY seq DESC, reason DESC) = 1),
worked AS (SELECT * FROM lv WHERE status = 'ACTIVE' AND isodow(leave_date) <= 5
           AND leave_date NOT IN (SELECT holiday_date FROM hol))"""

EMPLOYEE_LOAD_SQL = "WITH" + LATEST_TABLES_CTE + "\nSELECT emp_id, name, seq FROM emp"

EMPLOYEE_SEQ_CONFLICTS_SQL = """
WITH top AS (SELECT emp_id, MAX(seq) AS seq FROM employees WHERE emp_id IS NOT NULL GROUP BY emp_id)
SELECT e.emp_id, e.seq, COUNT(DISTINCT COALESCE(e.name, chr(0) || 'null')) AS names
FROM employees e JOIN top t ON e.emp_id = t.emp_id AND e.seq = t.seq
GROUP BY e.emp_id, e.seq HAVING COUNT(DISTINCT COALESCE(e.name, chr(0) || 'null')) >= 2"""

EMPLOYEE_TIMEFRAMES_SQL = "WITH" + LATEST_TABLES_CTE + "\nSELECT emp_id, dept, start_date, end_date, seq FROM periods"

LEAVE_LOAD_SQL = "WITH" + LATEST_TABLES_CTE + "\nSELECT emp_id, leave_date, status, seq FROM lv"

LEAVE_QUOTA_LOAD_SQL = "WITH" + LATEST_TABLES_CTE + "\nSELECT emp_id, year, quota_days, seq FROM qt"

HOLIDAY_CALENDAR_LOAD_SQL = "WITH" + LATEST_TABLES_CTE + "\nSELECT holiday_date, reason, seq FROM hol"

DEPARTMENT_HEADCOUNT_SQL = "WITH" + LATEST_TABLES_CTE + """
SELECT dept, COUNT(DISTINCT emp_id) AS headcount FROM periods
WHERE start_date <= DATE '2024-09-01' AND (end_date IS NULL OR end_date > DATE '2024-09-01') GROUP BY dept"""

EMPLOYEE_CURRENT_DEPARTMENT_SQL = "WITH" + LATEST_TABLES_CTE + """
SELECT p.emp_id, emp.name, p.dept, p.start_date FROM periods p LEFT JOIN emp USING (emp_id)
WHERE p.start_date <= DATE '2024-09-01' AND (p.end_date IS NULL OR p.end_date > DATE '2024-09-01')"""

WORKING_DAY_CALENDAR_SQL = "WITH" + LATEST_TABLES_CTE + """,
days AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) g(d))
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       COUNT(*) FILTER (WHERE isodow(d) <= 5 AND d NOT IN (SELECT holiday_date FROM hol)) AS working_days,
       COUNT(*) FILTER (WHERE isodow(d) <= 5 AND d IN (SELECT holiday_date FROM hol)) AS holidays_on_weekdays
FROM days GROUP BY 1, 2"""

UPCOMING_LEAVE_ALERTS_SQL = "WITH" + LATEST_TABLES_CTE + """,
wd AS (SELECT COUNT(*) AS n FROM generate_series(DATE '2024-09-02', DATE '2024-12-31', INTERVAL 1 DAY) g(d)
       WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM hol)),
up AS (SELECT emp_id, COUNT(*) AS upcoming_leave_days FROM worked
       WHERE leave_date BETWEEN DATE '2024-09-02' AND DATE '2024-12-31' GROUP BY emp_id)
SELECT emp_id, upcoming_leave_days, wd.n AS working_days, upcoming_leave_days / wd.n AS share
FROM up, wd WHERE upcoming_leave_days > 0.08 * wd.n"""

LEAVE_QUOTA_ALERTS_SQL = "WITH" + LATEST_TABLES_CTE + """,
used AS (SELECT emp_id, COUNT(*) AS used_days FROM worked
         WHERE leave_date >= DATE '2024-01-01' AND leave_date < DATE '2024-09-01' GROUP BY emp_id)
SELECT u.emp_id, q.year, u.used_days, q.quota_days, u.used_days / NULLIF(q.quota_days, 0) AS used_share
FROM used u JOIN qt q ON q.emp_id = u.emp_id AND q.year = 2024 AND q.quota_days IS NOT NULL
WHERE u.used_days > 0.8 * q.quota_days"""

LEAVE_BALANCE_REPORT_SQL = "WITH" + LATEST_TABLES_CTE + """,
used AS (SELECT emp_id, year(leave_date) AS year, COUNT(*) AS used_days FROM worked GROUP BY 1, 2)
SELECT q.emp_id, q.year, q.quota_days, COALESCE(u.used_days, 0) AS used_days,
       q.quota_days - COALESCE(u.used_days, 0) AS remaining_days
FROM qt q LEFT JOIN used u ON u.emp_id = q.emp_id AND u.year = q.year WHERE q.quota_days IS NOT NULL"""

MONTHLY_LEAVE_BY_DEPARTMENT_SQL = "WITH" + LATEST_TABLES_CTE + """
SELECT CAST(date_trunc('month', l.leave_date) AS DATE) AS leave_month, p.dept, COUNT(*) AS leave_days
FROM lv l LEFT JOIN periods p ON p.emp_id = l.emp_id AND p.start_date <= l.leave_date
     AND (p.end_date IS NULL OR l.leave_date < p.end_date)
WHERE l.status = 'ACTIVE' GROUP BY 1, 2"""

MESSAGE_DEDUPE_SQL = """
SELECT message_id, ts, emp_id, flagged, received_at FROM messages
QUALIFY ROW_NUMBER() OVER (PARTITION BY message_id ORDER BY received_at) = 1"""

DAILY_ACTIVE_SENDERS_EXACT_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, COUNT(DISTINCT emp_id) AS senders
FROM messages WHERE emp_id IS NOT NULL GROUP BY 1"""
