"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import Workspace


def connected_components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Label every node of ``links`` (columns ``a`` and ``b``) with the smallest node it reaches.

    Alternates two steps until nothing changes: each node hands its larger neighbours to its
    smallest neighbour, then each node and its smaller neighbours move to the smallest of them.
    The number of rounds grows with the logarithm of the longest path.  Every step is a partial
    aggregation and a join that Spark can split on a node with very many links.  Returns
    ``node`` and ``component``; nodes without a link to another node are absent.
    """
    edges = work.save(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}-0")
    state, round_no = _state(edges), 0
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low).distinct()
        round_no += 1
        edges = work.save(small, f"{name}-{round_no}")
        work.drop(f"{name}-{round_no - 1}")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
