"""Every version of each region's daily testing figures, with the time during which it was valid.

Corrections replace earlier figures in all other reports.  The history keeps them, so what was
published at any moment can be reproduced.  It is a stored table (see
:mod:`tallyspark.sources.run_tables`): a run merges newly arrived reports into it, and one that is
repeated or stopped midway adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.operators.versions import latest_per_key
from tallyspark.plans.covid_regions import named_regions
from tallyspark.session import new_run_dir
from tallyspark.sources.run_tables import RunTables
from tallyspark.sources.tables import read_table

FIGURES = ["TotalSamples", "Positive"]


def report_versions(reports: DataFrame) -> DataFrame:
    """Merge reports (``Date``, ``region``, ``arrived_at`` and figures) that say the same one after the other.

    Of reports that arrived together the one with the greatest figures counts.  ``last_seen`` is when a
    version's figures were last reported.
    """
    one = latest_per_key(reports, ["Date", "region", "arrived_at"], ["Positive", "TotalSamples"])
    order = Window.partitionBy("Date", "region").orderBy("arrived_at")
    same = F.lag(F.struct(*FIGURES)).over(order).eqNullSafe(F.struct(*FIGURES))
    numbered = one.withColumn("_starts", (~same).cast("int")).withColumn("_version", F.sum("_starts").over(order))
    versions = numbered.groupBy("Date", "region", "_version").agg(
        *[F.first(c).alias(c) for c in FIGURES], F.min("arrived_at").alias("valid_from"), F.max("arrived_at").alias("last_seen"))
    return versions.select("Date", "region", *FIGURES, "valid_from", F.lead("valid_from").over(
        Window.partitionBy("Date", "region").orderBy("valid_from")).alias("valid_to"), "last_seen")


def merge_reports(history: DataFrame | None, testing: DataFrame) -> DataFrame:
    """The history after ``testing``, whose rows arrived no earlier than those already merged.

    The first and the last report of a stored version stand for all of its reports.
    """
    reports = named_regions(testing).select("Date", "region", "arrived_at", *FIGURES)
    if history is not None:
        ends = F.explode(F.array("valid_from", "last_seen")).alias("arrived_at")
        reports = reports.unionByName(history.select("Date", "region", ends, *FIGURES))
    return report_versions(reports)


def update_report_history(table: RunTables, testing: DataFrame, run: str) -> DataFrame:
    """Merge the reports of one run into the stored history and return it; a repeated run changes nothing."""
    table.add({"history": merge_reports(table.latest("history"), testing)}, run)
    return table.latest("history")


# ---------------------------------------------------------------- queries over the raw tables

def covid_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the stored history year by year of arrival."""
    testing = read_table(spark, tables_dir, "covid_testing")
    table = RunTables(spark, f"{new_run_dir(spark, 'report_history')}/testing")
    first, last = testing.agg(F.min(F.year("arrived_at")), F.max(F.year("arrived_at"))).first()
    if first is None:
        return merge_reports(None, testing).drop("last_seen")
    for year in range(first, last + 1):
        history = update_report_history(table, testing.where(F.year("arrived_at") == year), str(year))
    return history.drop("last_seen")


# ---------------------------------------------------------------- DuckDB statements of the same results

REPORT_HISTORY_SQL = r"""
WITH kept AS (SELECT Date, lower(regexp_replace(State, '^\s+|\s+$', '', 'g')) AS region, TotalSamples, Positive, arrived_at
              FROM covid_testing WHERE Date IS NOT NULL AND State IS NOT NULL
              QUALIFY ROW_NUMBER() OVER (PARTITION BY Date, region, arrived_at ORDER BY Positive DESC NULLS LAST, TotalSamples DESC NULLS LAST) = 1),
starts AS (SELECT * FROM kept WINDOW w AS (PARTITION BY Date, region ORDER BY arrived_at)
           QUALIFY ROW_NUMBER() OVER w = 1 OR TotalSamples IS DISTINCT FROM LAG(TotalSamples) OVER w OR Positive IS DISTINCT FROM LAG(Positive) OVER w)
SELECT Date, region, TotalSamples, Positive, arrived_at AS valid_from,
       LEAD(arrived_at) OVER (PARTITION BY Date, region ORDER BY arrived_at) AS valid_to
FROM starts"""
