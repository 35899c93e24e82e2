"""Department extract: the staff table from the operational database, filtered, counted and exported.

Department labels compare exactly (case-sensitive, untrimmed); the audits report labels
and ids that disagree with themselves so stewards can fix them at the source.
"""

from __future__ import annotations

import os
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.changes import extract_changes
from tallyspark.operators.cleaning import filter_equals
from tallyspark.plans.covid import label_variants
from tallyspark.session import new_run_dir
from tallyspark.sources.files import CORRUPT, csv_scan
from tallyspark.sources.sinks import CSV_WRITE_OPTIONS, export_counted, write_parquet
from tallyspark.sources.sql_scripts import run_sql_scripts
from tallyspark.sources.tables import STAFF_SCHEMA, read_table

STAFF_COLUMNS = ["id", "name", "dept"]
SCRIPTS_DIR = os.path.join(os.path.dirname(__file__), "department_scripts")
# The extract's scripts, run in this order: every row, one department's rows, counts.
DEFAULT_SCRIPTS = ["all_staff.sql", "staff_in_department.sql", "staff_per_department.sql"]


def count_by(df: DataFrame, col: str = "dept", out: str = "staff_count") -> DataFrame:
    """Rows per exact value of ``col``; null is its own group."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(out))


def id_conflicts(staff: DataFrame) -> DataFrame:
    """Ids holding two or more distinct (name, dept) pairs; null equals null."""
    per_version = (staff.where(F.col("id").isNotNull()).groupBy("id", "name", "dept")
                   .agg(F.count(F.lit(1)).alias("n")))
    return (per_version.groupBy("id").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") >= 2))


def export_staff_csv(staff: DataFrame, folder: str) -> int:
    """Append the table to ``folder`` as headerless standard CSV; return rows written."""
    return export_counted(staff.select(*STAFF_COLUMNS), folder, fmt="csv", mode="append", header="false",
                          **CSV_WRITE_OPTIONS)


def read_staff_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read a headerless standard-CSV export back with the three-column schema."""
    return csv_scan(spark, folder, STAFF_SCHEMA, header=False, multi_line=True)


def department_extract(staff: DataFrame, out_root: str, dept: str = "Finance") -> dict[str, str]:
    """Write every row, one department's rows and the per-department counts, in that order."""
    paths = {"all": f"{out_root}/all_staff", "dept": f"{out_root}/staff_{dept.lower()}",
             "counts": f"{out_root}/staff_per_department"}
    write_parquet(staff.select(*STAFF_COLUMNS), paths["all"])
    write_parquet(filter_equals(staff, "dept", dept).select(*STAFF_COLUMNS), paths["dept"])
    write_parquet(count_by(staff), paths["counts"])
    return paths


def flag_malformed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an unquoted comma-joined export with the three-column schema, flagging bad lines.

    Quoting is switched off, so a field is exactly the text between commas.  A line is
    malformed when it does not split into three fields or its id is not an integer; such
    lines are kept, with ``malformed`` set and their fields left null.
    """
    raw = csv_scan(spark, path, STAFF_SCHEMA, header=False, keep_corrupt=True, quote="\u0000", escape="\u0000")
    bad = F.col(CORRUPT).isNotNull()
    return raw.select(*[F.when(~bad, F.col(c)).alias(c) for c in STAFF_COLUMNS], bad.alias("malformed"))


# ---------------------------------------------------------------- queries over the raw tables

def department_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of staff rows per exact department label."""
    return count_by(read_table(spark, tables_dir, "staff_directory"))


def department_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each department label with its normalised form, row count and number of spellings."""
    return label_variants(read_table(spark, tables_dir, "staff_directory").select("dept"), "dept")


def staff_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff ids recorded with more than one (name, department) pair."""
    return id_conflicts(read_table(spark, tables_dir, "staff_directory"))


def department_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three extracts and return the Finance rows as written."""
    staff = read_table(spark, tables_dir, "staff_directory")
    paths = department_extract(staff, new_run_dir(spark, "department_report"), "Finance")
    return spark.read.parquet(paths["dept"])


def department_sql_scripts(spark: SparkSession, tables_dir: str,
                           scripts: Sequence[str] | None = None, params: dict | None = None) -> DataFrame:
    """Run the extract's SQL scripts in order against the staff table; return the last result."""
    staff = read_table(spark, tables_dir, "staff_directory")
    paths = [os.path.join(SCRIPTS_DIR, s) for s in (scripts or DEFAULT_SCRIPTS)]
    results = run_sql_scripts(spark, {"staff_directory": staff}, paths, params or {"dept": "Finance"})
    return results[-1]


def staff_export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the staff table to a headerless CSV export and report the rows written."""
    staff = read_table(spark, tables_dir, "staff_directory")
    written = export_staff_csv(staff, f"{new_run_dir(spark, 'staff_export')}/export")
    return spark.createDataFrame([(written,)], "rows_written bigint")


def staff_extract_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed since yesterday's extract, so that consumers need not reload everything."""
    today, before = (read_table(spark, tables_dir, name).select(*STAFF_COLUMNS) for name in ("staff_directory", "staff_previous"))
    path = f"{new_run_dir(spark, 'staff_changes')}/changes"
    write_parquet(extract_changes(today, before), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- DuckDB statements of the same results

DEPARTMENT_COUNTS_SQL = "SELECT dept, COUNT(*) AS staff_count FROM staff_directory GROUP BY dept"

DEPARTMENT_REPORT_SQL = "SELECT id, name, dept FROM staff_directory WHERE dept = 'Finance'"

DEPARTMENT_LABEL_AUDIT_SQL = """
WITH v AS (SELECT dept, COUNT(*) AS rows FROM staff_directory WHERE dept IS NOT NULL GROUP BY dept)
SELECT dept, lower(regexp_replace(dept, '^\\s+|\\s+$', '', 'g')) AS normalized, rows,
       COUNT(*) OVER (PARTITION BY lower(regexp_replace(dept, '^\\s+|\\s+$', '', 'g'))) AS variants
FROM v"""

STAFF_ID_CONFLICTS_SQL = """
SELECT id, COUNT(*) AS rows, COUNT(DISTINCT (name, dept)) AS versions FROM staff_directory
WHERE id IS NOT NULL GROUP BY id HAVING COUNT(DISTINCT (name, dept)) >= 2"""

STAFF_EXPORT_COUNT_SQL = "SELECT COUNT(*) AS rows_written FROM staff_directory"

STAFF_EXTRACT_CHANGES_SQL = """
WITH signed AS (SELECT id, name, dept, 1 AS n FROM staff_directory UNION ALL SELECT id, name, dept, -1 FROM staff_previous)
SELECT id, name, dept, CASE WHEN SUM(n) > 0 THEN 'added' ELSE 'removed' END AS change, abs(SUM(n)) AS copies
FROM signed GROUP BY id, name, dept HAVING SUM(n) <> 0"""
