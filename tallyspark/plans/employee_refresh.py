"""The daily employee run: load the feeds, then the reports and the strike table that build on them."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans import workforce as W
from tallyspark.plans.strikes import update_strike_table
from tallyspark.session import new_run_dir
from tallyspark.sources.run_tables import RunTables
from tallyspark.sources.sinks import write_parquet
from tallyspark.sources.tables import read_table


def refresh_employees(spark: SparkSession, tables_dir: str, root: str, as_of: dt.date = W.AS_OF) -> DataFrame:
    """Bring the tables under ``root`` up to date and return the number of rows of each report.

    Loads write their tables first and every report reads the loaded ones, so none sees half a
    feed.  The strike table counts messages that arrived since the run before.
    """
    def feed(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    employees = W.load_employees(feed("employees"), f"{root}/employees")
    periods = W.load_timeframes(feed("timeframes"), f"{root}/timeframes")
    leaves = W.load_leaves(feed("leaves"), f"{root}/leaves")
    holidays = W.load_holidays(feed("holidays"), f"{root}/holidays")
    quotas = W.load_quotas(feed("quotas"), f"{root}/quotas")
    reports = {
        "department_headcount": W.headcount(periods, as_of),
        "upcoming_leave_alerts": W.upcoming_leave(leaves, holidays, as_of),
        "leave_quota_alerts": W.quota_alerts(leaves, quotas, holidays, as_of),
    }
    for name, report in reports.items():
        write_parquet(report, f"{root}/{name}")
    stored = {name: spark.read.parquet(f"{root}/{name}") for name in reports}
    active = W.active_employees(periods, as_of).join(employees.select("emp_id"), "emp_id", "left_semi")
    stored["strikes"] = update_strike_table(RunTables(spark, f"{root}/strikes"), feed("messages"), employees, active)
    counts = [rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, rows in stored.items()]
    return reduce(DataFrame.unionByName, counts)


def employee_daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run over fresh tables."""
    return refresh_employees(spark, tables_dir, new_run_dir(spark, "employee_daily"))
