"""Pack tokenized documents into as few training sequences as possible.

All pieces of one length are alike, so packing is a linear program over patterns (the lengths that
share a sequence) and the length histogram.  Multiplicative weights solve it: each round covers the
same share of every length, a knapsack over the weights prices what fills the rest of a sequence,
and lengths that patterns cover too often lose weight.  Whole multiples of full patterns are kept,
and what rounding leaves is filled largest first.  Only the histogram and
the patterns reach the driver; neither grows with the number of documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import Workspace
from .text import blocks
from .tokenizer import byte_bpe, encode_rows

SEQUENCE_TOKENS = 1024
END_ID = 2
#: Rounds that solve the linear program, and how fast weights react to coverage.
ROUNDS, STEP = 120, 0.1
ENCODE_BYTES = 1 << 20


def knapsack(lengths: np.ndarray, weights: np.ndarray, capacity: int) -> list[int]:
    """For every room up to ``capacity``, the length to take next for the greatest weight; -1 if
    one token less is worth as much."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if fitting[room]:
            values = best[room - lengths[:fitting[room]]] + weights[:fitting[room]]
            i = int(values.argmax())
            if values[i] > best[room]:
                best[room], choice[room] = values[i], i
    return choice.tolist()


def fractional_plan(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> dict[tuple, float]:
    """Patterns, as pairs of a length's index and its number of pieces, with how often to use each."""
    size, weights = lengths.tolist(), (lengths / capacity) ** 1.1
    covered, plan = np.zeros(len(lengths)), {}
    for round_no in range(1, ROUNDS + 1):
        target = counts * (round_no / ROUNDS)
        choice = knapsack(lengths, weights, capacity)
        for i in reversed(range(len(size))):
            if covered[i] >= target[i]:
                continue
            pattern, room = {i: 1}, capacity - size[i]
            while room > 0:
                taken = choice[room]
                if taken < 0:
                    room -= 1
                else:
                    pattern[taken] = pattern.get(taken, 0) + 1
                    room -= size[taken]
            times = (target[i] - covered[i]) / pattern[i]
            for j, pieces in pattern.items():
                covered[j] += times * pieces
            key = tuple(sorted(pattern.items()))
            plan[key] = plan.get(key, 0.0) + times
        weights = np.minimum(weights * np.exp(-STEP * (np.minimum(covered / target, 3) - 1)), 1)
    return plan


def fullest_pattern(lengths: np.ndarray, left: np.ndarray, capacity: int) -> np.ndarray:
    """The largest piece left, the one or two pieces that fill its sequence best, and any that still fit."""
    pattern, largest = np.zeros(len(lengths), np.int64), np.flatnonzero(left)[-1]
    pattern[largest] = 1
    room = capacity - lengths[largest]
    free = np.flatnonzero((left > pattern) & (lengths <= room))
    if len(free):
        own = lengths[free]
        partner = np.searchsorted(own, room - own, "right") - 1
        paired = (partner >= 0) & ((partner != np.arange(len(own))) | (left[free] - pattern[free] > 1))
        total = own + np.where(paired, own[partner], 0)
        i = len(total) - 1 - int(total[::-1].argmax())
        pattern[free[i]] += 1
        pattern[free[partner[i]]] += int(paired[i])
        room -= total[i]
    while len(free := np.flatnonzero((left > pattern) & (lengths <= room))):
        pattern[free[-1]] += 1
        room -= lengths[free[-1]]
    return pattern


def packing_plan(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """Patterns with the number of sequences that use each; together they hold every piece.

    ``lengths`` ascend and are at most ``capacity``; a pattern has a count for each of them.
    """
    left, plan = counts.astype(np.int64), []

    def use(pattern: np.ndarray, most: int | None = None) -> None:
        held = pattern > 0
        times = int((left[held] // pattern[held]).min())
        times = times if most is None else min(times, most)
        if times:
            plan.append((times, pattern))
            left[held] -= times * pattern[held]

    for key, times in fractional_plan(lengths, counts, capacity).items() if len(lengths) else ():
        pattern = np.zeros(len(lengths), np.int64)
        for i, pieces in key:
            pattern[i] = pieces
        if pattern @ lengths == capacity:
            use(pattern, int(times))
    while left.any():
        use(fullest_pattern(lengths, left, capacity))
    return plan


def token_pieces(documents: DataFrame, tokenizer_path: str, keep_ids: bool = True) -> DataFrame:
    """Tokenize whole texts, end each document with the end id, and cut those that are too long.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids before it),
    ``length``, ``ids_crc32`` and, if asked for, ``ids``.  Every piece after the first is full.  A
    null text is empty and yields the end id alone.  Rows are independent, repeated ones included.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_bpe(tokenizer_path)
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for block in blocks(batch.column("text"), ENCODE_BYTES):
                tokens, begin = encode_rows(encoding, block)
                rows = []
                for i in range(block.rows):
                    ids = np.append(tokens[begin[i]:begin[i + 1]], np.uint32(END_ID)).astype("<u4")
                    first = len(ids) % SEQUENCE_TOKENS or SEQUENCE_TOKENS
                    cuts = [0, *range(first, len(ids) + 1, SEQUENCE_TOKENS)]
                    for k, (s, e) in enumerate(zip(cuts, cuts[1:])):
                        rows.append((doc_ids[block.first + i], k, s, e - s, zlib.crc32(ids[s:e].tobytes()), *([ids[s:e].astype(np.int32)] if keep_ids else [])))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), KINDS)], names=NAMES[:len(rows[0])])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
KINDS = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]


def _ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the pieces of each length within the task."""
    seen = np.zeros(SEQUENCE_TOKENS + 1, np.int64)
    for batch in batches:
        length = batch.column("length").to_numpy()
        counts = np.bincount(length, minlength=len(seen))
        order = np.argsort(length, kind="stable")
        rank = np.empty(len(length), np.int64)
        rank[order] = np.arange(len(length)) - np.repeat(np.cumsum(counts) - counts, counts)
        part = np.full(len(length), TaskContext.get().partitionId())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part), pa.array(rank + seen[length])], names=[*batch.schema.names, "_part", "_rank"])
        seen += counts


def pack(pieces: DataFrame) -> DataFrame:
    """Give every piece (a row with a ``length`` of 1 to 1024) a ``sequence_id`` and an ``offset``.

    Sequences are filled without gaps from offset 0.  Other columns pass through.
    """
    spark = pieces.sparkSession
    work = Workspace(spark, "packing")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    ranked = work.save(pieces.mapInArrow(_ranked, f"{schema}, _part long, _rank long"), "pieces")
    by_part = ranked.groupBy("length", "_part").agg(F.count("*").alias("n"))
    before = work.save(by_part.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("_part")) - F.col("n")), "part-counts")
    histogram = before.groupBy("length").agg(F.sum("n").alias("n")).orderBy("length").collect()
    lengths, counts = np.array([r.length for r in histogram], np.int64), np.array([r.n for r in histogram], np.int64)

    slots, used, sequence = [], np.zeros(len(lengths), np.int64), 0
    for times, pattern in packing_plan(lengths, counts, SEQUENCE_TOKENS):
        offset = 0
        for i in np.flatnonzero(pattern)[::-1]:
            slots.append((lengths[i] << 48 | used[i], used[i], pattern[i], sequence, offset))
            used[i] += times * pattern[i]
            offset += pattern[i] * lengths[i]
        sequence += times
    shared = spark.sparkContext.broadcast(np.array(sorted(slots), np.int64).reshape(-1, 5))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first, each, sequence, offset = shared.value.T
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("_rank").to_numpy() + batch.column("before").to_numpy()
            at = np.searchsorted(key, length << 48 | rank, "right") - 1
            turn, slot = np.divmod(rank - first[at], each[at])
            columns = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence[at] + turn), pa.array(offset[at] + slot * length)], names=[*names, "sequence_id", "offset"])

    names = pieces.columns
    return ranked.join(before.drop("n"), ["length", "_part"]).mapInArrow(place, f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the whole documents table; the vocabulary folder defaults to TOKENIZER_DIR."""
    return pack_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer_dir)


def pack_texts(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize, cut and pack ``documents``; each piece keeps a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(token_pieces(documents, path, keep_ids=False))
