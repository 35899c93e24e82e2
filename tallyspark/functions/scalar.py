"""Column expressions shared by the jobs.

All of them are built from Spark's own functions, so they run inside whole-stage code
generation with no Python worker.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def rate_percent(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator * 100`` in double; null on a null part or a zero denominator.

    The division happens before the multiplication, so equal inputs give bit-identical
    rates and ties between rows survive exact comparison.
    """
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), F.nullif(den, F.lit(0)).cast("double")) * F.lit(100.0)


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """True division in double, null on a zero or null denominator."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def round_half_up(col: str | Column, scale: int = 2) -> Column:
    """Half-up rounding (``round``, not banker's ``bround``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, scale)


def round_measures(df, cols, scale: int = 2):
    """Round several measure columns half up in place."""
    return df.select(*[round_half_up(c, scale).alias(c) if c in cols else F.col(c) for c in df.columns])


def hash_column(df, col: str):
    """Replace a column with the lower-case hex MD5 of its UTF-8 text."""
    return df.select(*[F.md5(F.col(c).cast("string")).alias(c) if c == col else F.col(c) for c in df.columns])


def run_length_encode(col: str | Column) -> Column:
    """Character-then-count runs, counts of one included: ``AAB`` -> ``A2B1``.

    A run is a maximal repeat of one character; the regular expression captures each run
    and ``transform`` rewrites it as its first character plus its length.  Null stays
    null and the empty string encodes to the empty string.
    """
    c = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(c, F.lit(r"(?s)(.)\1*+"), 0)
    return F.array_join(F.transform(runs, lambda r: F.concat(F.substring(r, 1, 1), F.length(r).cast("string"))), "")


def masked_id(col: str | Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes of the run-length encoding.

    The digest is unsalted and two ids can share it; it is not anonymous and must never
    serve as a join key.
    """
    return F.md5(run_length_encode(col))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def normalized_label(col: str | Column) -> Column:
    """A label with leading and trailing white space removed, lower-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def file_name_of(path: str | Column) -> Column:
    """Last segment of a path or object key."""
    c = F.col(path) if isinstance(path, str) else path
    return F.element_at(F.split(c, "/"), -1)


def read_path() -> Column:
    """The path of the file a row was read from, as listings spell it.

    Spark's file metadata encodes spaces and other characters of names; listings do not.
    """
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def dataset_of(path: str | Column, zone: str = "bronze") -> Column:
    """The path segment right after the zone folder (``bronze/<dataset>/<file>``)."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, rf"(?:^|/){zone}/([^/]+)/", 1)


def is_weekday(date: str | Column) -> Column:
    """Monday to Friday."""
    c = F.col(date) if isinstance(date, str) else date
    return F.dayofweek(c).between(2, 6)


def month_start(date: str | Column) -> Column:
    """The first day of the date's month."""
    c = F.col(date) if isinstance(date, str) else date
    return F.trunc(c, "month")
