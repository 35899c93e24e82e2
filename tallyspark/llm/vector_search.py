"""Exact top-k search by inner product over an impact-ordered index.

Vectors are cut into shards.  A shard's postings are its components, grouped into segments of
equal quantised impact (the size of the component); queries process the segments from the highest
impact down and add up scores.  After each segment the rest of a score is bounded by the lengths
of what is left of both vectors.  A query stops early only when these bounds prove that few
vectors can still be among its best; those are rescored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import Workspace

SCALE = 256
TOP = 5
SHARD_VECTORS, QUERY_BLOCK = 2_048, 1_024
#: Lower ends of the impact segments as shares of the shard's largest component.
SEGMENTS = (0.5, 0.25, 0.1, 0.0)
#: A query stops when at most this share of the shard can still be among its best.
FEW = 0.05


def top_of_shard(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vector_ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, vector row and exact score of each query's best vectors in a shard.

    Ties go to the smaller vector id; a vector with the query's own id is no candidate.
    """
    order = np.argsort(vector_ids, kind="stable")
    vectors = vectors[order]
    exact = vectors.astype(np.float64) if _fits_double(queries, vectors) else vectors.astype(object)
    wanted = queries.astype(exact.dtype)
    own = query_ids[:, None] == vector_ids[order][None, :]
    impact = np.abs(vectors)
    highest = int(impact.max(initial=0))
    best: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    scores = np.zeros((len(queries), len(vectors)), exact.dtype)
    open_, above = np.arange(len(queries)), highest + 1
    query_length = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
    for share in SEGMENTS:
        low = int(np.ceil(share * highest))
        segment = np.where((impact >= low) & (impact < above), exact, 0)
        scores[open_] += wanted[open_] @ segment.T
        above = low
        if low == 0:
            break
        rest = np.sqrt(np.where(impact < low, impact.astype(np.float64) ** 2, 0).sum(axis=1))
        bound = query_length[open_, None] * rest[None, :] * (1 + 1e-9) + 1e-6
        lower = np.where(own[open_], -np.inf, (scores[open_] - bound).astype(np.float64))
        if lower.shape[1] <= top:
            continue
        floor = np.partition(lower, -top, axis=1)[:, -top]
        possible = ((scores[open_] + bound).astype(np.float64) >= floor[:, None]) & ~own[open_]
        proven = possible.sum(axis=1) <= max(top, FEW * len(vectors))
        row, column = np.nonzero(possible[proven])
        if len(row):
            query = open_[proven][row]
            best.append((query, column, (wanted[query] * exact[column]).sum(axis=1)))
        open_ = open_[~proven]
    row, column = np.nonzero(~own[open_])
    best.append((open_[row], column, scores[open_[row], column]))
    query, column, score = (np.concatenate(parts) for parts in zip(*best))
    ranked = np.lexsort((column, -score, query))
    query, column, score = query[ranked], column[ranked], score[ranked]
    first = np.searchsorted(query, query)
    keep = np.arange(len(query)) - first < top
    return query[keep], order[column[keep]], score[keep].astype(np.int64)


def _fits_double(queries: np.ndarray, vectors: np.ndarray) -> bool:
    return float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(vectors.shape[1], 1) < 2**53


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Rows of a list column; shorter ones end in zeros."""
    matrix = np.zeros((len(column), width), np.int64)
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.asarray(lists.value_lengths())
    row = np.repeat(np.arange(len(sizes)), sizes)
    matrix[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.asarray(lists.flatten())
    return matrix


def _search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
    width = max([0, *(int(np.asarray(t.column("vector").combine_chunks().value_lengths()).max(initial=0)) for t in (queries, vectors))])
    query_ids, vector_ids = queries.column("id").to_numpy(), vectors.column("id").to_numpy()
    row, column, score = top_of_shard(_matrix(queries.column("vector"), width), query_ids, _matrix(vectors.column("vector"), width), vector_ids, TOP)
    return pa.table({"query_id": query_ids[row], "vec_id": vector_ids[column], "score": score})


def top_matches(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """The TOP vectors with the highest inner product for each query, ties to the smaller id.

    Both inputs have ``id`` and ``vector`` (whole numbers, shorter vectors count as ending in
    zeros); a query never matches a vector of its own id.  Rows without id or vector take no part,
    and rows that repeat an id and its vector count once.  Every query block meets every shard, so
    the work is the number of queries times that of vectors, in pieces of bounded size.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    work = Workspace(vectors.sparkSession, "vector-search")

    def stored(table: DataFrame, name: str) -> tuple[DataFrame, int]:
        saved = work.save(table.where("id is not null and vector is not null").select("id", "vector").dropDuplicates(["id", "vector"]), name)
        return saved, saved.count()

    (vectors, n_vectors), (queries, n_queries) = stored(vectors, "vectors"), stored(queries, "queries")
    shards, query_blocks = -(-n_vectors // SHARD_VECTORS) or 1, -(-n_queries // QUERY_BLOCK) or 1

    def dealt(table: DataFrame, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.lit(own)).cast("int")
        return table.select("id", "vector", part.alias(names[0]), F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(names[1]))

    left = dealt(queries, query_blocks, shards, ("block", "shard")).groupBy("shard", "block")
    right = dealt(vectors, shards, query_blocks, ("shard", "block")).groupBy("shard", "block")
    found = left.cogroup(right).applyInArrow(_search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``id`` and ``vector`` of ``embeddings`` in steps of 1/256, without vectors that are null or
    hold a null or non-finite component."""
    x = F.transform("embedding", lambda c: c.cast("double"))
    usable = F.col("embedding").isNotNull() & ~F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return embeddings.where(usable).select(F.col("vec_id").cast("long").alias("id"), F.transform(x, lambda c: F.floor(c * SCALE).cast("long")).alias("vector"))


def embedding_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best matches of every fiftieth vector among the whole embeddings table."""
    vectors = whole_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return top_matches(vectors, vectors.where("id % 50 = 0"))
