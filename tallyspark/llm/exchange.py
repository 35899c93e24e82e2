"""Count keys over a whole corpus and tell every chunk of texts the counts of its own keys.

Keys are whole numbers in one or more columns, sorted.  A chunk sends each distinct key once, with
its count, so a very frequent key costs one entry per chunk however many rows hold it.  Entries
travel packed, one row per chunk and bucket, and buckets are ranges of the key order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text of a chunk and keys of a bucket, on average; both fit a Python worker many times over.
CHUNK_BYTES, BUCKET_KEYS = 2 << 20, 2_000_000


def in_chunks(texts: DataFrame) -> DataFrame:
    """Add the column ``chunk`` to rows with a ``text``; equal rows share a chunk."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return texts.withColumn("chunk", F.pmod(F.xxhash64(*texts.columns), F.lit(n_bytes // CHUNK_BYTES + 1)).cast("int"))


def key_order(keys: list[np.ndarray]) -> np.ndarray:
    """Order by the first column, then sort only its ties by the next, and so on."""
    order = np.argsort(keys[0])
    if len(keys) > 1 and len(order) > 1:
        equal = keys[0][order][1:] == keys[0][order][:-1]
        tied = np.flatnonzero(np.concatenate([equal, [False]]) | np.concatenate([[False], equal]))
        group = np.cumsum(np.concatenate([[0], ~equal]))[tied]
        part = order[tied]
        inner = key_order([k[part] for k in keys[1:]])
        order[tied] = part[inner[np.argsort(group[inner], kind="stable")]]
    return order


def totals(keys: list[np.ndarray], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the keys, where each distinct key begins in it, and the sum of its counts."""
    order = key_order(keys)
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    heads = np.flatnonzero(new)
    return order, heads, np.add.reduceat(counts[order], heads) if len(heads) else counts[:0]


def packed(keys: np.ndarray) -> bytes:
    """Sorted keys as all first bytes, then all second ones, and so on: the first ones hardly change,
    so the shuffle compresses them away."""
    return keys.byteswap().view(np.uint8).reshape(-1, keys.itemsize).T.tobytes()


def unpacked(raw: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, -1).T).view(kind).reshape(-1).byteswap()


def corpus_counts(chunks: DataFrame, keys_of: Callable, bucket_of: Callable, kinds: list[str]) -> DataFrame:
    """Counts over all chunks for the keys of each.

    ``keys_of(table)`` gives a chunk's distinct keys in order (one array per column, of numpy types
    ``kinds``) and their counts; ``bucket_of(keys)`` an ascending bucket for each.  Returns
    ``chunk``, ``bucket`` and ``totals`` (packed 64-bit sums in the chunk's key order).
    """
    def send(table: pa.Table) -> pa.Table:
        keys, counts = keys_of(table)
        buckets = np.asarray(bucket_of(keys))
        heads = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]])) if len(buckets) else np.empty(0, np.int64)
        cuts = [*heads.tolist(), len(buckets)]
        parts = list(zip(cuts, cuts[1:]))
        return pa.table({
            "bucket": pa.array(buckets[heads], pa.int32()), "chunk": pa.array([table.column("chunk")[0].as_py()] * len(parts), pa.int32()),
            "keys": pa.array([b"".join(packed(k[s:e]) for k in keys) for s, e in parts], pa.binary()),
            "counts": pa.array([counts[s:e].astype(np.int64).tobytes() for s, e in parts], pa.binary())})

    def add_up(table: pa.Table) -> pa.Table:
        counts = [np.frombuffer(c, np.int64) for c in table.column("counts").to_pylist()]
        columns: list[list] = [[] for _ in kinds]
        for raw, own in zip(table.column("keys").to_pylist(), counts):
            place = 0
            for column, kind in zip(columns, kinds):
                end = place + len(own) * np.dtype(kind).itemsize
                column.append(unpacked(raw[place:end], kind))
                place = end
        order, heads, sums = totals([np.concatenate(c) for c in columns], np.concatenate(counts))
        answer = np.empty(len(order), np.int64)
        answer[order] = np.repeat(sums, np.diff(np.append(heads, len(order))))
        cuts = np.cumsum([0, *map(len, counts)]).tolist()
        return pa.table({"chunk": table.column("chunk"), "bucket": table.column("bucket"),
                         "totals": pa.array([answer[s:e].tobytes() for s, e in zip(cuts, cuts[1:])], pa.binary())})

    sent = chunks.groupBy("chunk").applyInArrow(send, "bucket int, chunk int, keys binary, counts binary")
    return sent.groupBy("bucket").applyInArrow(add_up, "chunk int, bucket int, totals binary")


def answers(table: pa.Table) -> np.ndarray:
    """The counts of a chunk's keys, in their order, from its rows of ``corpus_counts``."""
    rows = sorted(zip(table.column("bucket").to_pylist(), table.column("totals").to_pylist()))
    return np.frombuffer(b"".join(total for _, total in rows), np.int64)
