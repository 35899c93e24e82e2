"""Each row as a share of a whole-table total.

The total is an uncorrelated scalar subquery: Spark computes it once with a partially
combined aggregate and hands the single value to every task, so nothing is collected by
hand and no join is needed.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.scalar import round_half_up


def column_total(df: DataFrame, expr) -> DataFrame:
    """A one-row, one-column aggregate of ``expr`` over the whole table, kept lazy."""
    return df.agg(F.sum(expr).alias("total"))


def row_count(df: DataFrame) -> DataFrame:
    """Rows in ``df`` as a one-row table, kept lazy."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def percent_of_total(df: DataFrame, col: str, out: str, scale: int = 2) -> DataFrame:
    """``out = round(col / sum(col) * 100, scale)``; null on a null value or a null or zero sum."""
    total = column_total(df, F.col(col)).scalar()
    share = F.try_divide(F.col(col).cast("double"), F.nullif(total, F.lit(0)).cast("double")) * F.lit(100.0)
    return df.withColumn(out, round_half_up(share, scale))


def share_of_combined_total(df: DataFrame, col: str, parts: Sequence[str], out: str) -> DataFrame:
    """``out = col / sum(parts...)`` unrounded, where a row with any null part adds nothing."""
    combined = None
    for p in parts:
        combined = F.col(p) if combined is None else combined + F.col(p)
    total = column_total(df, combined).scalar()
    share = F.try_divide(F.col(col).cast("double"), F.nullif(total, F.lit(0)).cast("double"))
    return df.withColumn(out, share)
