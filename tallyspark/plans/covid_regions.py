"""COVID figures per region, where one region may be spelled with other letter case or outer spaces.

Each report is the latest to arrive for its date and region.  Both reports read a region's rows in
date order; there is one row per region and day, so a region's window stays small however many
files repeat its figures.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.scalar import normalized_label, rate_percent
from tallyspark.operators.versions import latest_per_key
from tallyspark.sources.tables import read_table


def named_regions(reports: DataFrame) -> DataFrame:
    """Reports with a date and a state, and the state's ``region`` in one spelling."""
    return (reports.where(F.col("Date").isNotNull() & F.col("State").isNotNull())
            .withColumn("region", normalized_label("State")))


def latest_by_region(reports: DataFrame, measures: Sequence[str]) -> DataFrame:
    """The latest report per date and region; a tie goes to the greatest ``measures`` in turn, nulls lowest."""
    return latest_per_key(named_regions(reports), ["Date", "region"], ["arrived_at", *measures])


def seven_day_positivity(testing: DataFrame, days: int = 7) -> DataFrame:
    """Positive rate over the last seven days of each region's reports.

    The window is a range of dates, not of rows, so days without a report shorten it.  Reports that
    lack either count take no part, but still get a row.
    """
    reports = latest_by_region(testing, ["Positive", "TotalSamples"])
    complete = F.col("Positive").isNotNull() & F.col("TotalSamples").isNotNull()
    window = Window.partitionBy("region").orderBy(F.unix_date("Date")).rangeBetween(1 - days, 0)
    return reports.select(
        "Date", "region",
        F.count(F.when(complete, 1)).over(window).alias("reports_7d"),
        F.sum(F.when(complete, F.col("Positive"))).over(window).alias("positive_7d"),
        F.sum(F.when(complete, F.col("TotalSamples"))).over(window).alias("samples_7d"),
    ).withColumn("positivity_7d", rate_percent("positive_7d", "samples_7d"))


def new_cases(cases: DataFrame) -> DataFrame:
    """Increase of each running total since the region's last known value.

    A first value counts whole, a missing one gives null, and the next value covers the days
    between.  Corrections downward give negative numbers, so the increases always add up to the
    last total.
    """
    earlier = Window.partitionBy("region").orderBy("Date").rowsBetween(Window.unboundedPreceding, -1)

    def increase(total: str, name: str) -> F.Column:
        known = F.last(total, ignorenulls=True).over(earlier)
        return (F.col(total) - F.coalesce(known, F.lit(0))).alias(name)

    return latest_by_region(cases, ["Confirmed", "Cured", "Deaths"]).select(
        "Date", "region", increase("Confirmed", "new_confirmed"), increase("Cured", "new_cured"), increase("Deaths", "new_deaths"))


# ---------------------------------------------------------------- queries over the raw tables

def covid_seven_day_positivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day positive rate per region and reporting day."""
    return seven_day_positivity(read_table(spark, tables_dir, "covid_testing"))


def covid_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly confirmed cases, recoveries and deaths per region and reporting day."""
    return new_cases(read_table(spark, tables_dir, "covid_cases"))


# ---------------------------------------------------------------- DuckDB statements of the same results

SEVEN_DAY_POSITIVITY_SQL = r"""
WITH kept AS (SELECT Date, lower(regexp_replace(State, '^\s+|\s+$', '', 'g')) AS region, Positive, TotalSamples
              FROM covid_testing WHERE Date IS NOT NULL AND State IS NOT NULL
              QUALIFY ROW_NUMBER() OVER (PARTITION BY Date, region ORDER BY arrived_at DESC, Positive DESC NULLS LAST,
                                         TotalSamples DESC NULLS LAST) = 1)
SELECT a.Date, a.region, COUNT(b.Date) AS reports_7d, SUM(b.Positive) AS positive_7d, SUM(b.TotalSamples) AS samples_7d,
       CAST(SUM(b.Positive) AS DOUBLE) / NULLIF(SUM(b.TotalSamples), 0) * 100 AS positivity_7d
FROM kept a LEFT JOIN kept b ON b.region = a.region AND b.Date BETWEEN a.Date - 6 AND a.Date
     AND b.Positive IS NOT NULL AND b.TotalSamples IS NOT NULL
GROUP BY a.Date, a.region"""

NEW_CASES_SQL = r"""
WITH kept AS (SELECT Date, lower(regexp_replace(State, '^\s+|\s+$', '', 'g')) AS region, Confirmed, Cured, Deaths
              FROM covid_cases WHERE Date IS NOT NULL AND State IS NOT NULL
              QUALIFY ROW_NUMBER() OVER (PARTITION BY Date, region ORDER BY arrived_at DESC, Confirmed DESC NULLS LAST,
                                         Cured DESC NULLS LAST, Deaths DESC NULLS LAST) = 1)
SELECT k.Date, k.region,
       Confirmed - COALESCE((SELECT arg_max(p.Confirmed, p.Date) FROM kept p WHERE p.region = k.region AND p.Date < k.Date AND p.Confirmed IS NOT NULL), 0) AS new_confirmed,
       Cured - COALESCE((SELECT arg_max(p.Cured, p.Date) FROM kept p WHERE p.region = k.region AND p.Date < k.Date AND p.Cured IS NOT NULL), 0) AS new_cured,
       Deaths - COALESCE((SELECT arg_max(p.Deaths, p.Date) FROM kept p WHERE p.region = k.region AND p.Date < k.Date AND p.Deaths IS NOT NULL), 0) AS new_deaths
FROM kept k"""
