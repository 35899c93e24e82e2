"""Differences between two extracts of a table without a key, and applying them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def extract_changes(today: DataFrame, before: DataFrame) -> DataFrame:
    """Rows that ``today`` holds more or fewer copies of than ``before``.

    Returns the columns of ``today``, ``change`` ('added' or 'removed') and ``copies`` (how many
    more or fewer).  All columns are compared exactly, and null equals null.  Every row counts +1
    or -1 in a single aggregation, so the extracts are neither sorted nor joined, and copies are
    added up before the shuffle.
    """
    columns = today.columns
    signed = (today.withColumn("_sign", F.lit(1))
              .unionByName(before.select(*columns).withColumn("_sign", F.lit(-1))))
    balance = signed.groupBy(*columns).agg(F.sum("_sign").alias("_balance")).where(F.col("_balance") != 0)
    return balance.select(*columns, F.when(F.col("_balance") > 0, "added").otherwise("removed").alias("change"),
                          F.abs("_balance").alias("copies"))


def apply_changes(before: DataFrame, changes: DataFrame) -> DataFrame:
    """The extract that :func:`extract_changes` compared with ``before``, copies included.

    Raises an error when ``changes`` removes a row more often than ``before`` holds it, which means
    that they belong to another extract.
    """
    columns = before.columns
    signed = (before.withColumn("_copies", F.lit(1).cast("bigint"))
              .unionByName(changes.select(*columns, F.when(F.col("change") == "added", F.col("copies"))
                                          .otherwise(-F.col("copies")).alias("_copies"))))
    left = signed.groupBy(*columns).agg(F.sum("_copies").alias("_copies"))
    checked = F.when(F.col("_copies") < 0, F.raise_error(F.lit("the changes remove rows that the extract does not hold"))
                     .cast("bigint")).otherwise(F.col("_copies"))
    return (left.withColumn("_copies", checked).where(F.col("_copies") > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies")))).select(*columns))
