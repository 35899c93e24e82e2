"""Keeping the newest version of each record.

Versioned feeds carry a ``seq`` column; for each key the row with the highest ``seq`` wins,
and ties are broken by the greatest value of further columns (nulls lowest).  The choice is
a ``max`` over a struct, an ordinary hash aggregate: it combines partially on the map side,
so a key that holds a large share of the rows never lands whole in one task, and the
result does not depend on row order or on how the input was split into loads.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   carry: Sequence[str] = ()) -> DataFrame:
    """One row per key: the greatest ``order`` tuple, with ``carry`` columns from that row.

    ``order`` lists the columns compared in turn (for example ``["seq", "name"]``); a null
    compares lower than any value.  Rows with a null key are kept as their own group, so
    callers drop them first when the key must be present.
    """
    order = list(order)
    carry = [c for c in carry if c not in order and c not in keys]
    packed = F.max(F.struct(*[F.col(c) for c in order + carry])).alias("_best")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + carry])


def upsert_latest(current: DataFrame, incoming: DataFrame, keys: Sequence[str], order: Sequence[str],
                  carry: Sequence[str] = ()) -> DataFrame:
    """Merge ``incoming`` into ``current``: per key the newest version of either wins.

    Loading the same rows again, or in several slices in any order, gives the same table.
    """
    cols = list(dict.fromkeys([*keys, *order, *carry]))
    both = current.select(*cols).unionByName(incoming.select(*cols))
    return latest_per_key(both, keys, order, carry).select(*cols)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     carry: Sequence[str] = ()) -> DataFrame:
    """One row per key: the smallest ``order`` tuple (nulls lowest), with ``carry`` columns."""
    order = list(order)
    carry = [c for c in carry if c not in order and c not in keys]
    packed = F.min(F.struct(*[F.col(c) for c in order + carry])).alias("_first")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + carry])
