"""The stored strike table: how many flagged messages each employee has sent.

Every row says in ``counted_to`` up to which arrival time its messages are counted, so an update can
be repeated, and people who fell behind catch up on their own.  Each update stores a complete new
version (see :mod:`tallyspark.sources.run_tables`); until it ends, readers see the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators.versions import earliest_per_key
from tallyspark.plans.workforce import (AS_OF, LATEST_TABLES_CTE, active_employees, latest_employees, latest_timeframes,
                                        seed_strikes)
from tallyspark.session import new_run_dir
from tallyspark.sources.run_tables import RunTables
from tallyspark.sources.tables import read_table

STRIKES = "emp_id bigint, strike_count bigint, counted_to timestamp"


def new_strikes(stored: DataFrame, messages: DataFrame, employees: DataFrame) -> DataFrame:
    """Flagged messages per known employee that the stored counts do not cover yet.

    Only the copy of a message that was received first matters: when it arrived decides whether the
    message is already counted, and its own flag and sender whether it is a strike.
    """
    first = earliest_per_key(messages, ["message_id"], ["received_at", "ts", "emp_id", "flagged"])
    flagged = first.where("flagged").join(employees.select("emp_id"), "emp_id", "left_semi")
    return (flagged.join(stored.select("emp_id", "counted_to"), "emp_id", "left")
            .where(F.col("counted_to").isNull() | (F.col("received_at") > F.col("counted_to")))
            .groupBy("emp_id").agg(F.count(F.lit(1)).alias("strikes")))


def updated_strikes(stored: DataFrame, messages: DataFrame, employees: DataFrame, active: DataFrame) -> DataFrame:
    """The strike table after ``messages``, with a row for every active employee.

    ``employees`` and ``active`` hold each ``emp_id`` once.  Counts of people without an employee
    record stay as they are, and so does the time up to which they are counted: their messages are
    taken into account once they have a record.
    """
    counts = new_strikes(stored, messages, employees)
    people = (stored.select("emp_id", F.col("strike_count").alias("n"), "counted_to")
              .unionByName(counts.select("emp_id", F.col("strikes").alias("n")), allowMissingColumns=True)
              .unionByName(active.select("emp_id", F.lit(0).alias("n")), allowMissingColumns=True)
              .groupBy("emp_id").agg(F.sum("n").alias("strike_count"), F.max("counted_to").alias("counted_to")))
    reached = messages.agg(F.max("received_at")).scalar()
    known = employees.select("emp_id", F.lit(True).alias("_known"))
    return people.join(known, "emp_id", "left").select(
        "emp_id", "strike_count", F.when(F.col("_known"), F.greatest("counted_to", reached)).otherwise(F.col("counted_to")).alias("counted_to"))


def update_strike_table(table: RunTables, messages: DataFrame, employees: DataFrame, active: DataFrame) -> DataFrame:
    """Count new messages into the stored table, add missing active employees, and return the table."""
    stored = table.latest("strikes")
    if stored is None:
        stored = table.spark.createDataFrame([], STRIKES)
    table.add({"strikes": updated_strikes(stored, messages, employees, active)})
    return table.latest("strikes")


def seed_strike_table(table: RunTables, active: DataFrame) -> DataFrame:
    """Insert active employees that the stored table lacks, with zero strikes; never change a count."""
    table.add({"strikes": seed_strikes(table.latest("strikes"), active)})
    return table.latest("strikes")


def merge_tally(table: RunTables, tally: DataFrame) -> DataFrame:
    """Upsert complete counts by employee into the stored table; a replay of the same counts changes nothing."""
    stored = table.latest("strikes").select("emp_id", F.col("strike_count").alias("_stored"))
    merged = (stored.join(tally.select("emp_id", F.col("strike_count").alias("_new")), "emp_id", "full_outer")
              .select("emp_id", F.coalesce("_new", "_stored").alias("strike_count")))
    table.add({"strikes": merged})
    return table.latest("strikes")


# ---------------------------------------------------------------- queries over the raw tables

def strike_table_daily_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take over the delivered strike table, then bring it up to date with all messages."""
    table = RunTables(spark, f"{new_run_dir(spark, 'strike_table')}/strikes")
    table.add({"strikes": read_table(spark, tables_dir, "strikes")}, "delivered")
    active = active_employees(latest_timeframes(read_table(spark, tables_dir, "timeframes")), AS_OF)
    updated = update_strike_table(table, read_table(spark, tables_dir, "messages"),
                                  latest_employees(read_table(spark, tables_dir, "employees")), active)
    return updated.select("emp_id", "strike_count")


# ---------------------------------------------------------------- DuckDB statements of the same results

STRIKE_TABLE_DAILY_UPDATE_SQL = "WITH" + LATEST_TABLES_CTE + """,
first_copy AS (SELECT * FROM messages QUALIFY ROW_NUMBER() OVER (PARTITION BY message_id ORDER BY received_at) = 1),
new AS (SELECT m.emp_id, COUNT(*) AS n FROM first_copy m LEFT JOIN strikes s ON s.emp_id = m.emp_id
        WHERE m.flagged AND m.emp_id IN (SELECT emp_id FROM emp) AND (s.emp_id IS NULL OR m.received_at > s.counted_to)
        GROUP BY m.emp_id),
everyone AS (SELECT emp_id, strike_count AS n FROM strikes UNION ALL SELECT emp_id, n FROM new UNION ALL
             SELECT emp_id, 0 FROM periods WHERE start_date <= DATE '2024-09-01' AND (end_date IS NULL OR end_date > DATE '2024-09-01'))
SELECT emp_id, SUM(n) AS strike_count FROM everyone GROUP BY emp_id"""
