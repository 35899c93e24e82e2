"""Matching each row with the most similar row of another table, within limits on date and amount."""

from __future__ import annotations

from decimal import Decimal
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nearest_match(left: DataFrame, right: DataFrame, keys: Sequence[str], date: str, measure: str,
                  max_days: int, max_gap: Decimal, tie: str) -> DataFrame:
    """Each ``left`` row with a candidate, and its best candidate from ``right``.

    A candidate has equal ``keys``, a ``date`` at most ``max_days`` away and a ``measure`` at most
    ``max_gap`` away.  The best is nearest in time, then in measure, then earliest, then has the
    smallest ``tie`` value.  Adds ``days_apart`` and ``gap`` (both right minus left, signed) and
    ``match``, a struct of the candidate's ``date`` and ``tie``.  Rows with a null in any compared
    column match nothing; equal ``left`` rows give one row.

    Dates are cut into buckets of ``max_days`` days.  A left row visits its own bucket and the two
    beside it, so only candidates close in time meet, however many rows share the keys; an ordered
    minimum, combined on the map side, keeps the best one without sorting or ranking them.
    """
    bucket = F.floor(F.unix_date(date) / F.lit(max(max_days, 1)))
    near = left.withColumn("_bucket", F.explode(F.array(bucket - 1, bucket, bucket + 1)))
    other = right.select(*keys, bucket.alias("_bucket"), F.col(date).alias("_date"), F.col(measure).alias("_measure"),
                         F.col(tie).alias("_tie"))
    days, gap = F.datediff("_date", date), F.col("_measure") - F.col(measure)
    pairs = near.join(other, [*keys, "_bucket"]).where((F.abs(days) <= max_days) & (F.abs(gap) <= F.lit(max_gap)))
    best = F.min(F.struct(F.abs(days).alias("days"), F.abs(gap).alias("distance"), F.col("_date").alias(date),
                          F.col("_tie").alias(tie), days.alias("days_apart"), gap.alias("gap"))).alias("_best")
    return (pairs.groupBy(*left.columns).agg(best)
            .select(*left.columns, F.col("_best.days_apart").alias("days_apart"), F.col("_best.gap").alias("gap"),
                    F.struct(f"_best.{date}", f"_best.{tie}").alias("match")))
