"""Row-level cleaning steps: imputation, zero-filling, key checks and derived totals."""

from __future__ import annotations

from decimal import Decimal
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def impute_constant(df: DataFrame, col: str = "amount", value=Decimal("10.00")) -> DataFrame:
    """Replace a null in ``col`` by a constant, line by line and before any summing."""
    dtype = df.schema[col].dataType
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value).cast(dtype)))


def numeric_columns(df: DataFrame, only: Iterable[str] | None = None) -> list[str]:
    """Names of the numeric columns of ``df`` (optionally only those in ``only``)."""
    allowed = None if only is None else set(only)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and (allowed is None or f.name in allowed)]


def fill_numeric_nulls(df: DataFrame, value: int = 0, only: Iterable[str] | None = None) -> DataFrame:
    """Zero-fill numeric columns (optionally just ``only``); text, dates and booleans stay."""
    cols = numeric_columns(df, only)
    if not cols:
        return df
    return df.na.fill(value, subset=cols)


def null_key(keys: Iterable[str]) -> Column:
    """True when any of ``keys`` is null."""
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else (cond | c)
    return cond


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop a row if any key column is null; blank strings are kept.

    Written as one ``IsNotNull`` per key so the predicates reach the Parquet reader.
    """
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else (cond & c)
    return df if cond is None else df.where(cond)


def rows_with_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """The complement of :func:`drop_null_keys`, for a quarantine side output."""
    return df.where(null_key(keys))


def derive_total(df: DataFrame, amount: str = "amount", tax: str = "gst", out: str = "total_amount",
                 dtype: str = "decimal(38,2)") -> DataFrame:
    """``out = amount + tax``; null when the tax is null."""
    return df.withColumn(out, (F.col(amount) + F.col(tax)).cast(dtype))


def project(df: DataFrame, cols: Iterable[str] | None = None, rename: dict[str, str] | None = None,
            drop: Iterable[str] = ()) -> DataFrame:
    """Select, rename and drop columns; dropping an absent column does nothing."""
    out = df if cols is None else df.select(*cols)
    for old, new in (rename or {}).items():
        out = out.withColumnRenamed(old, new)
    return out.drop(*[c for c in drop if c in out.columns])


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Keep rows whose column equals ``value`` exactly (case-sensitive, untrimmed)."""
    return df.where(F.col(col) == F.lit(value))
