"""Working-day calendars and point-in-time lookups over dated periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.scalar import is_weekday


def date_range(spark: SparkSession, start: dt.date | str, end: dt.date | str, col: str = "day") -> DataFrame:
    """Every date from ``start`` to ``end`` inclusive (empty when ``end < start``).

    The size is fixed by the two dates (366 rows a year), never by the data, which is what
    makes broadcasting a calendar safe.
    """
    s, e = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    days = F.when(e >= s, F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).otherwise(F.array().cast("array<date>"))
    return spark.range(1).select(F.explode(days).alias(col))


def working_days(spark: SparkSession, start, end, holiday_dates: DataFrame, col: str = "day") -> DataFrame:
    """Monday-to-Friday dates in ``[start, end]`` that are not holidays."""
    cal = date_range(spark, start, end, col).where(is_weekday(col))
    holidays = holiday_dates.select(F.col("holiday_date").alias(col)).where(F.col(col).isNotNull())
    return F.broadcast(cal).join(holidays, col, "left_anti")


def on_working_day(df: DataFrame, date_col: str, holiday_dates: DataFrame) -> DataFrame:
    """Rows whose date is Monday to Friday and not a holiday.

    The holiday side is left to adaptive execution, which broadcasts it once its real
    size is known to be small.
    """
    holidays = holiday_dates.select(F.col("holiday_date").alias("_hday")).where(F.col("_hday").isNotNull()).distinct()
    return (df.where(is_weekday(date_col))
            .join(holidays, F.col(date_col) == F.col("_hday"), "left_anti"))


def with_working_day_number(df: DataFrame, date_col: str, holiday_dates: DataFrame, out: str) -> DataFrame:
    """Number each working day so that the next working day has the next number.

    Weekdays are counted by arithmetic and the holidays up to the date are taken off, so no calendar
    has to span the dates of the data.  The holidays, at most one for each day of their years, reach
    the tasks as one sorted array.
    """
    weekday_holidays = holiday_dates.where(is_weekday("holiday_date"))
    dates = weekday_holidays.agg(F.sort_array(F.collect_set("holiday_date")).alias("dates")).scalar()
    since_monday = F.datediff(date_col, F.lit("1970-01-05").cast("date"))
    weekdays = F.floor(since_monday / 7) * 5 + F.pmod(since_monday, F.lit(7))
    before = F.size(F.filter("_dates", lambda holiday: holiday <= F.col(date_col)))
    return df.withColumn("_dates", dates).withColumn(out, weekdays - before).drop("_dates")


def runs_of_days(days: DataFrame, key: str, date_col: str, number: str) -> DataFrame:
    """Merge the days of each key whose numbers follow each other without a gap.

    ``days`` holds a key, date and ``number`` once.  Within a run the number minus the row's rank stays the
    same, which makes runs groups of an ordinary aggregation.  Returns ``key``, ``first_day``,
    ``last_day`` and ``days``.
    """
    order = Window.partitionBy(key).orderBy(number)
    return (days.withColumn("_run", F.col(number) - F.row_number().over(order)).groupBy(key, "_run")
            .agg(F.min(date_col).alias("first_day"), F.max(date_col).alias("last_day"), F.count(F.lit(1)).alias("days"))
            .drop("_run"))


def daily_members(periods: DataFrame, group: str, first: dt.date, last: dt.date, start: str = "start_date",
                  end: str = "end_date") -> DataFrame:
    """How many periods of each group cover each day from ``first`` to ``last``; days without any are left out.

    A sweep over the days on which a period starts or ends: changes are added up per group and day,
    a running sum gives the members from then on, and only then is each stretch spread over its
    days.  The work grows with the changes and the result, not with members times days.  A null
    group is a group.  Returns ``group``, ``day`` and ``members``.
    """
    first_day, last_day = F.lit(first), F.lit(last)
    within = periods.where((F.col(start) <= last_day) & (F.col(end).isNull() | (F.col(end) > F.greatest(first_day, F.col(start)))))
    starts = within.select(group, F.greatest(F.col(start), first_day).alias("day"), F.lit(1).alias("_change"))
    ends = within.where(F.col(end) <= last_day).select(group, F.col(end).alias("day"), F.lit(-1).alias("_change"))
    changes = starts.unionByName(ends).groupBy(group, "day").agg(F.sum("_change").alias("_change"))
    order = Window.partitionBy(group).orderBy("day")
    stretches = changes.select(group, "day", F.sum("_change").over(order).alias("members"),
                               F.coalesce(F.date_sub(F.lead("day").over(order), 1), last_day).alias("_until"))
    return (stretches.where(F.col("members") > 0)
            .select(group, F.explode(F.sequence("day", "_until")).alias("day"), "members"))


def periods_from_starts(versions: DataFrame, key: str, start: str, end: str = "end_date") -> DataFrame:
    """Close each period where the next one of the same key begins (half-open periods).

    Starts are unique per key after the versioned load, so a key's window holds at most
    one row per calendar day.
    """
    w = Window.partitionBy(key).orderBy(start)
    return versions.withColumn(end, F.lead(start).over(w))


def periods_at(periods: DataFrame, as_of, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Periods covering the day ``as_of``: ``start <= as_of < end`` (an open end never closes)."""
    d = F.lit(str(as_of)).cast("date")
    return periods.where((F.col(start) <= d) & (F.col(end).isNull() | (F.col(end) > d)))


def as_of_lookup(events: DataFrame, periods: DataFrame, key: str, event_date: str, start: str,
                 payload: list[str]) -> DataFrame:
    """Attach to each event the payload of the latest period of its key starting on or before it.

    A range join on ``start <= event_date < end`` would pair every event with every period
    of its key.  Instead events and period starts are unioned, ordered by date within the
    key (a period starting on the event's day sorts first), and the last period seen is
    carried forward - one sort per key, no pairs.  When events are unique per (key, date)
    and periods per (key, start), as the versioned loads guarantee, a key's group holds at
    most two rows per calendar day, however large the tables grow.
    """
    ev_cols = events.columns
    tagged_events = events.select(*[F.col(c) for c in ev_cols],
                                  F.col(event_date).alias("_on"), F.lit(1).alias("_kind"),
                                  F.lit(None).cast(periods.select(F.struct(*payload)).schema[0].dataType).alias("_p"))
    tagged_periods = periods.select(
        *[(F.col(key) if c == key else F.lit(None).cast(events.schema[c].dataType)).alias(c) for c in ev_cols],
        F.col(start).alias("_on"), F.lit(0).alias("_kind"), F.struct(*payload).alias("_p"))
    both = tagged_events.unionByName(tagged_periods)
    w = (Window.partitionBy(key).orderBy("_on", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = both.withColumn("_cur", F.last("_p", ignorenulls=True).over(w))
    return (carried.where(F.col("_kind") == 1)
            .select(*ev_cols, *[F.col(f"_cur.{p}").alias(p) for p in payload]))
