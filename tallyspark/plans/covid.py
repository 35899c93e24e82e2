"""COVID testing and case analytics over the silver tables.

Rates divide first and multiply by 100 afterwards, in double, with true division and a
null on a zero denominator; equal inputs therefore give bit-identical rates, and the
per-date leaders are decided by exact equality.  Shares of a whole-table total use a
scalar subquery, which Spark evaluates once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.scalar import normalized_label, rate_percent, utc_date
from tallyspark.operators.ranking import top_per_group
from tallyspark.operators.shares import percent_of_total, share_of_combined_total
from tallyspark.session import new_run_dir
from tallyspark.sources.sinks import write_parquet
from tallyspark.sources.tables import read_table

CASE_COLUMNS = ["Date", "Time", "State", "ConfirmedIndianNational", "ConfirmedForeignNational",
                "Cured", "Deaths", "Confirmed", "source_file", "arrived_at"]


def with_positive_rate(testing: DataFrame) -> DataFrame:
    """Adds ``PositiveRate`` (percent of samples that were positive)."""
    return testing.withColumn("PositiveRate", rate_percent("Positive", "TotalSamples"))


def top_positivity_states(testing: DataFrame) -> DataFrame:
    """(Date, State) of every row at its date's highest rate; ties and repeats kept."""
    return top_per_group(with_positive_rate(testing), "Date", "PositiveRate", keep=["Date", "State"])


def foreign_share_percent(cases: DataFrame) -> DataFrame:
    """Adds each row's foreign-national cases as a rounded percentage of all foreign-national cases."""
    return percent_of_total(cases, "ConfirmedForeignNational", "ConfirmedForeignNationalPer", 2)


def foreign_share_fraction(cases: DataFrame) -> DataFrame:
    """Adds each row's foreign-national cases as a fraction of all confirmed cases."""
    return share_of_combined_total(cases, "ConfirmedForeignNational",
                                   ["ConfirmedForeignNational", "ConfirmedIndianNational"],
                                   "confirmedforeignnational_per")


def leader_days(top_states: DataFrame) -> DataFrame:
    """Distinct leading dates per state (null states are left out)."""
    return (top_states.where(F.col("State").isNotNull())
            .groupBy("State").agg(F.countDistinct("Date").alias("leader_days")))


def latest_reports(testing: DataFrame) -> DataFrame:
    """Latest-arriving report per (Date, State); ties go to the greatest counts (nulls lowest)."""
    best = F.max(F.struct("arrived_at", "Positive", "TotalSamples", "Negative", "source_file")).alias("b")
    return (testing.where(F.col("Date").isNotNull() & F.col("State").isNotNull())
            .groupBy("Date", "State").agg(best)
            .select("Date", "State", "b.TotalSamples", "b.Negative", "b.Positive", "b.source_file", "b.arrived_at"))


def latest_case_reports(cases: DataFrame) -> DataFrame:
    """Latest-arriving case report per (Date, State); ties go to the greatest counts (nulls lowest)."""
    best = F.max(F.struct("arrived_at", "Confirmed", "Cured", "Deaths", "ConfirmedIndianNational",
                          "ConfirmedForeignNational", "Time", "source_file")).alias("b")
    return (cases.where(F.col("Date").isNotNull() & F.col("State").isNotNull())
            .groupBy("Date", "State").agg(best)
            .select("Date", "State", "b.ConfirmedIndianNational", "b.ConfirmedForeignNational", "b.Confirmed",
                    "b.Cured", "b.Deaths"))


def state_day_view(cases: DataFrame, testing: DataFrame) -> DataFrame:
    """One row per (Date, State) reported by either feed: the latest testing and case figures.

    Both sides are reduced to one row per key by partial aggregation before they meet, so
    the full outer join is one-to-one and reuses the aggregates' partitioning.
    """
    t = latest_reports(testing).select("Date", "State", "TotalSamples", "Positive",
                                       rate_percent("Positive", "TotalSamples").alias("PositiveRate"))
    return t.join(latest_case_reports(cases), ["Date", "State"], "full_outer")


def daily_totals(testing: DataFrame) -> DataFrame:
    """Country-wide report count, samples, positives and positivity per reporting date."""
    both = F.col("Positive").isNotNull() & F.col("TotalSamples").isNotNull()
    pos_b = F.sum(F.when(both, F.col("Positive")))
    tot_b = F.sum(F.when(both, F.col("TotalSamples")))
    return (testing.where(F.col("Date").isNotNull()).groupBy("Date")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.sum("TotalSamples").alias("total_samples"),
                 F.sum("Positive").alias("positive"),
                 rate_percent(pos_b, tot_b).alias("positivity")))


def late_files(cases: DataFrame, testing: DataFrame, max_lag_days: int = 2) -> DataFrame:
    """Files holding at least one row reported more than ``max_lag_days`` after its date."""
    rows = (cases.select("source_file", "Date", "arrived_at")
            .unionByName(testing.select("source_file", "Date", "arrived_at"))
            .withColumn("lag", F.datediff(utc_date("arrived_at"), F.col("Date"))))
    return (rows.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("lag") > max_lag_days, 1)).alias("late_rows"),
                 F.max("lag").cast("int").alias("max_lag_days"),
                 F.min("Date").alias("min_date"), F.max("Date").alias("max_date"))
            .where(F.col("late_rows") > 0))


def label_variants(values: DataFrame, col: str) -> DataFrame:
    """Per distinct exact label: its normalised form, row count and number of sibling spellings.

    The rows are first reduced to one per exact label (partially on every task), so the
    window that counts spellings per normalised form only sees distinct labels.
    """
    per_value = (values.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("normalized", normalized_label(col)))
    w = Window.partitionBy("normalized")
    return per_value.select(col, "normalized", "rows", F.count(F.lit(1)).over(w).alias("variants"))


def state_name_audit(cases: DataFrame, testing: DataFrame) -> DataFrame:
    """Region names whose trimmed, lower-cased form is shared by another spelling."""
    states = cases.select("State").unionByName(testing.select("State"))
    return label_variants(states, "State").where(F.col("variants") >= 2)


def positivity_median(testing: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median positive rate across reporting rows per date (mergeable sketch)."""
    rated = with_positive_rate(testing).where(F.col("Date").isNotNull() & F.col("PositiveRate").isNotNull())
    return rated.groupBy("Date").agg(F.count(F.lit(1)).alias("n"),
                                     F.percentile_approx("PositiveRate", 0.5, accuracy).alias("median_rate"))


# ---------------------------------------------------------------- queries over the raw tables

def covid_positivity_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive rate in percent for every testing report row."""
    t = read_table(spark, tables_dir, "covid_testing")
    return with_positive_rate(t).select("Date", "State", "Positive", "TotalSamples", "PositiveRate")


def covid_top_positivity_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the leaders as Parquet to a results folder and return them in date order."""
    t = read_table(spark, tables_dir, "covid_testing")
    path = write_parquet(top_positivity_states(t), f"{new_run_dir(spark, 'covid_results')}/top_positivity_states")
    return spark.read.parquet(path).orderBy("Date")


def covid_foreign_share_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the shares as Parquet to a folder separate from the input and return them."""
    cases = read_table(spark, tables_dir, "covid_cases")
    path = write_parquet(foreign_share_percent(cases), f"{new_run_dir(spark, 'covid_results')}/foreign_share")
    return spark.read.parquet(path).select(*CASE_COLUMNS, "ConfirmedForeignNationalPer")


def covid_foreign_share_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each case report's foreign-national cases as a fraction of all confirmed cases."""
    cases = read_table(spark, tables_dir, "covid_cases")
    return foreign_share_fraction(cases).select(*CASE_COLUMNS, "confirmedforeignnational_per")


def covid_positivity_leader_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days each state had the highest positive rate."""
    return leader_days(top_positivity_states(read_table(spark, tables_dir, "covid_testing")))


def covid_latest_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One testing report per date and state: the latest to arrive, so re-sent files count once."""
    return latest_reports(read_table(spark, tables_dir, "covid_testing"))


def covid_state_day_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest testing and case figures per date and state, side by side."""
    return state_day_view(read_table(spark, tables_dir, "covid_cases"), read_table(spark, tables_dir, "covid_testing"))


def covid_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country-wide testing totals and positivity per reporting date."""
    return daily_totals(read_table(spark, tables_dir, "covid_testing"))


def covid_late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files holding rows reported more than two days after their reporting date."""
    return late_files(read_table(spark, tables_dir, "covid_cases"), read_table(spark, tables_dir, "covid_testing"))


def covid_state_name_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region names that differ only in case or surrounding spaces and so split a region's reports."""
    return state_name_audit(read_table(spark, tables_dir, "covid_cases"),
                            read_table(spark, tables_dir, "covid_testing"))


def approx_positivity_median_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median positive rate across reporting states for each date."""
    return positivity_median(read_table(spark, tables_dir, "covid_testing"))


# ---------------------------------------------------------------- DuckDB statements of the same results

_RATES_CTE = """
rates AS (SELECT *, CAST(Positive AS DOUBLE) / CAST(NULLIF(TotalSamples, 0) AS DOUBLE) * 100 AS PositiveRate
          FROM covid_testing)"""

POSITIVITY_RATES_SQL = "WITH" + _RATES_CTE + """
SELECT Date, State, Positive, TotalSamples, PositiveRate FROM rates"""

TOP_POSITIVITY_STATES_SQL = "WITH" + _RATES_CTE + """
SELECT Date, State FROM rates WHERE Date IS NOT NULL AND PositiveRate IS NOT NULL
QUALIFY RANK() OVER (PARTITION BY Date ORDER BY PositiveRate DESC) = 1
ORDER BY Date"""

LEADER_DAYS_SQL = "WITH" + _RATES_CTE + """,
top AS (SELECT Date, State FROM rates WHERE Date IS NOT NULL AND PositiveRate IS NOT NULL
        QUALIFY RANK() OVER (PARTITION BY Date ORDER BY PositiveRate DESC) = 1)
SELECT State, COUNT(DISTINCT Date) AS leader_days FROM top WHERE State IS NOT NULL GROUP BY State"""

# Rounded half up with integer arithmetic, so the statement does not depend on how an
# engine rounds a binary double.
FOREIGN_SHARE_PERCENT_SQL = """
WITH s AS (SELECT SUM(ConfirmedForeignNational) AS total FROM covid_cases)
SELECT c.*, CASE WHEN s.total IS NULL OR s.total = 0 OR c.ConfirmedForeignNational IS NULL THEN NULL
                 ELSE CAST((CAST(c.ConfirmedForeignNational AS HUGEINT) * 20000 + s.total) // (2 * s.total) AS DOUBLE) / 100
            END AS ConfirmedForeignNationalPer
FROM covid_cases c, s"""

FOREIGN_SHARE_FRACTION_SQL = """
WITH s AS (SELECT SUM(ConfirmedForeignNational + ConfirmedIndianNational) AS total FROM covid_cases)
SELECT c.*, CAST(c.ConfirmedForeignNational AS DOUBLE) / CAST(NULLIF(s.total, 0) AS DOUBLE) AS confirmedforeignnational_per
FROM covid_cases c, s"""

LATEST_REPORTS_SQL = """
SELECT Date, State, TotalSamples, Negative, Positive, source_file, arrived_at FROM covid_testing
WHERE Date IS NOT NULL AND State IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY Date, State ORDER BY arrived_at DESC, Positive DESC NULLS LAST,
                           TotalSamples DESC NULLS LAST, Negative DESC NULLS LAST, source_file DESC) = 1"""

STATE_DAY_VIEW_SQL = """
WITH t AS (SELECT Date, State, TotalSamples, Positive,
                  CAST(Positive AS DOUBLE) / CAST(NULLIF(TotalSamples, 0) AS DOUBLE) * 100 AS PositiveRate
           FROM covid_testing WHERE Date IS NOT NULL AND State IS NOT NULL
           QUALIFY ROW_NUMBER() OVER (PARTITION BY Date, State ORDER BY arrived_at DESC, Positive DESC NULLS LAST,
                                      TotalSamples DESC NULLS LAST, Negative DESC NULLS LAST, source_file DESC) = 1),
c AS (SELECT Date, State, ConfirmedIndianNational, ConfirmedForeignNational, Confirmed, Cured, Deaths
      FROM covid_cases WHERE Date IS NOT NULL AND State IS NOT NULL
      QUALIFY ROW_NUMBER() OVER (PARTITION BY Date, State ORDER BY arrived_at DESC, Confirmed DESC NULLS LAST,
                                 Cured DESC NULLS LAST, Deaths DESC NULLS LAST, ConfirmedIndianNational DESC NULLS LAST,
                                 ConfirmedForeignNational DESC NULLS LAST, Time DESC NULLS LAST, source_file DESC) = 1)
SELECT COALESCE(t.Date, c.Date) AS Date, COALESCE(t.State, c.State) AS State, t.TotalSamples, t.Positive, t.PositiveRate,
       c.ConfirmedIndianNational, c.ConfirmedForeignNational, c.Confirmed, c.Cured, c.Deaths
FROM t FULL OUTER JOIN c ON t.Date = c.Date AND t.State = c.State"""

DAILY_TOTALS_SQL = """
SELECT Date, COUNT(*) AS reports, CAST(SUM(TotalSamples) AS BIGINT) AS total_samples,
       CAST(SUM(Positive) AS BIGINT) AS positive,
       CAST(SUM(Positive) FILTER (WHERE Positive IS NOT NULL AND TotalSamples IS NOT NULL) AS DOUBLE)
         / CAST(NULLIF(SUM(TotalSamples) FILTER (WHERE Positive IS NOT NULL AND TotalSamples IS NOT NULL), 0) AS DOUBLE)
         * 100 AS positivity
FROM covid_testing WHERE Date IS NOT NULL GROUP BY Date"""

LATE_FILES_SQL = """
WITH r AS (SELECT source_file, Date, arrived_at FROM covid_cases UNION ALL
           SELECT source_file, Date, arrived_at FROM covid_testing),
l AS (SELECT *, CAST(CAST(epoch_us(arrived_at) // 86400000000 AS INTEGER) AS INTEGER) - (Date - DATE '1970-01-01') AS lag FROM r)
SELECT source_file, COUNT(*) AS rows, COUNT(*) FILTER (WHERE lag > 2) AS late_rows,
       CAST(MAX(lag) AS INTEGER) AS max_lag_days, MIN(Date) AS min_date, MAX(Date) AS max_date
FROM l GROUP BY source_file HAVING COUNT(*) FILTER (WHERE lag > 2) > 0"""

STATE_NAME_AUDIT_SQL = """
WITH v AS (SELECT State, COUNT(*) AS rows FROM (SELECT State FROM covid_cases UNION ALL SELECT State FROM covid_testing)
           WHERE State IS NOT NULL GROUP BY State),
n AS (SELECT State, lower(regexp_replace(State, '^\\s+|\\s+$', '', 'g')) AS normalized, rows FROM v)
SELECT State, normalized, rows, COUNT(*) OVER (PARTITION BY normalized) AS variants FROM n
QUALIFY COUNT(*) OVER (PARTITION BY normalized) >= 2"""

POSITIVITY_MEDIAN_EXACT_SQL = "WITH" + _RATES_CTE + """
SELECT Date, COUNT(*) AS n, list(PositiveRate ORDER BY PositiveRate) AS sorted_rates FROM rates
WHERE Date IS NOT NULL AND PositiveRate IS NOT NULL GROUP BY Date"""
