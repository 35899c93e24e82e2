"""Remove passages of 200 bytes or more that occur more than once in a corpus.

Every byte position starts a suffix; a passage repeats when two suffixes agree on their first 200
bytes.  Only suffixes that can have such a partner are sorted: each window of 200 bytes is known by
its smallest 64-byte run (by hash), equal windows have equal smallest runs, and a run that occurs
once in the corpus rules its windows out.  Splitters sampled from the rest cut the suffix order
into ranges by leading bytes; each range is sorted by leading bytes, ties by the next key, a hash of
all 200 bytes.  Equal passages are neighbours then, and they never lie on both sides of a boundary,
because a splitter in the middle of equal leading bytes goes by the next key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .exchange import BUCKET_KEYS, answers, corpus_counts, totals
from .storage import Workspace
from .text import Block, SpanHasher, blocks

PASSAGE, RUN = 200, 64
WIDTH = PASSAGE - RUN + 1
#: Text of a chunk on average; its suffixes take many times that in a Python worker.
CHUNK_BYTES = 512 << 10
#: Text looked at, and suffixes kept of it, to choose the splitters.
SAMPLED_BYTES, SAMPLED = 32 << 20, 50_000
FAR = np.uint64(2**64 - 1)


def sliding(values: np.ndarray, width: int, pick: np.ufunc, edge: np.uint64) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours, by runs within blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, edge)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = pick.accumulate(rows, axis=1).reshape(-1)
    behind = pick.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return pick(behind[:n], ahead[width - 1:width - 1 + n])


def window_runs(block: Block, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs, the smallest one of each window, and the windows inside a single row."""
    n = len(block.data)
    start = np.arange(n - RUN + 1)
    runs = hasher(start, start + RUN)
    smallest = sliding(runs, WIDTH, np.minimum, FAR)
    inside = np.ones(n - PASSAGE + 1, bool)
    for cut in block.offsets[1:-1]:
        inside[max(cut - PASSAGE + 1, 0):cut] = False
    return runs, smallest, inside


def _run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs that stand for some window of a row, with their number of places."""
    for batch in batches:
        for block in blocks(batch.column("text")):
            if len(block.data) < PASSAGE:
                continue
            runs, smallest, inside = window_runs(block, SpanHasher(block.data))
            known_by = np.concatenate([np.zeros(WIDTH - 1, np.uint64), np.where(inside, smallest, 0), np.zeros(WIDTH - 1, np.uint64)])
            place = np.flatnonzero(sliding(known_by, WIDTH, np.maximum, np.uint64(0)) == runs)
            row = np.searchsorted(block.offsets, place, "right") - 1
            order, heads, counts = totals([row, runs[place]], np.ones(len(place), np.int64))
            first = order[heads]
            ids = batch.column("row").slice(block.first, block.rows).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(runs[place[first]].view(np.int64)), pa.array(ids[row[first]]), pa.array(counts)], names=["run", "row", "n"])


class Suffixes:
    """The suffixes of a chunk that may repeat, with their leading bytes and passage hashes."""

    def __init__(self, table: pa.Table):
        column = table.column("text").combine_chunks()
        self.block = next(blocks(column if isinstance(column, pa.Array) else column.chunk(0), 1 << 62))
        data = self.block.data
        self.start, self.lead, self.hash = np.empty(0, np.int64), np.empty(0, np.uint32), np.empty(0, np.uint64)
        repeated = np.unique(np.concatenate([np.empty(0, np.int64), *(np.asarray(r, np.int64) for r in table.column("runs").to_pylist())])).view(np.uint64)
        repeated.sort()
        if len(data) < PASSAGE or not len(repeated):
            return
        hasher = SpanHasher(data)
        _, smallest, inside = window_runs(self.block, hasher)
        change = np.concatenate([[True], smallest[1:] != smallest[:-1]])
        values = smallest[change]
        at = np.minimum(np.searchsorted(repeated, values), len(repeated) - 1)
        self.start = np.flatnonzero(inside & (repeated[at] == values)[np.cumsum(change) - 1])
        self.hash = hasher(self.start, self.start + PASSAGE)
        self.lead = np.zeros(len(self.start), np.uint32)
        for i in range(4):
            self.lead = self.lead << np.uint32(8) | data[self.start + i]


def _suffix_keys(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    own = Suffixes(table)
    order, heads, counts = totals([own.lead, own.hash], np.ones(len(own.start), np.int64))
    return [own.lead[order[heads]], own.hash[order[heads]]], counts


def _removed(table: pa.Table, found: pa.Table) -> pa.Table:
    """Cut every passage that occurs twice from the rows of a chunk."""
    own = Suffixes(table)
    order, heads, _ = totals([own.lead, own.hash], np.ones(len(own.start), np.int64))
    repeats = np.repeat(answers(found) > 1, np.diff(np.append(heads, len(order))))
    start = own.start[order[repeats]]
    depth = np.zeros(len(own.block.data) + 1, np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, start + PASSAGE, -1)
    gone = np.cumsum(depth[:-1]) > 0
    spans, digests = [], []
    for s, e in zip(own.block.offsets.tolist(), own.block.offsets[1:].tolist()):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[s:e], [False]]).astype(np.int8)))
        spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
        digests.append(hashlib.sha256(own.block.data[s:e][~gone[s:e]].tobytes()).hexdigest())
    return pa.table({"row": table.column("row"), "spans": pa.array(spans, SPANS), "kept_sha256": digests})


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _together(chosen: DataFrame, work: Workspace, n_bytes: int) -> DataFrame:
    """Deal rows to chunks by their smallest repeated run, so that most copies meet in one chunk and
    it sends their common suffixes once.  A run with more text than a chunk holds is spread."""
    rows = chosen.withColumn("lowest", F.array_min("runs"))
    crowded = work.save(rows.groupBy("lowest").agg(F.ceil(F.sum(F.octet_length("text")) / CHUNK_BYTES).alias("parts")).where("parts > 1"), "crowded-runs")
    part = F.coalesce(F.pmod(F.xxhash64("row"), F.col("parts")), F.lit(0))
    return (rows.join(crowded, "lowest", "left")
            .withColumn("chunk", F.pmod(F.xxhash64("lowest", part), F.lit(n_bytes // CHUNK_BYTES + 1)).cast("int")).drop("lowest", "parts"))


def _splitters(chunks: DataFrame, n_suffixes: int) -> np.ndarray:
    """Leading bytes and hashes that cut the suffixes into ranges of about BUCKET_KEYS."""
    every = n_suffixes // SAMPLED_BYTES + 1
    share = np.uint64(min(SAMPLED * every / max(n_suffixes, 1), 1) * (2**64 - 2**12))
    chunks = chunks.where(F.pmod(F.xxhash64("row"), F.lit(every)) == 0)

    def sample(table: pa.Table) -> pa.Table:
        own = Suffixes(table)
        chosen = (own.hash * np.uint64(0x9E3779B97F4A7C15)) <= share
        return pa.table({"lead": own.lead[chosen].astype(np.int64), "hash": own.hash[chosen].view(np.int64)})

    found = chunks.groupBy("chunk").applyInArrow(sample, "lead long, hash long").distinct().toArrow()
    lead, hashes = found.column("lead").to_numpy().astype(np.uint64), found.column("hash").to_numpy().view(np.uint64)
    keys = np.sort(lead << np.uint64(32) | hashes >> np.uint64(32))
    n = n_suffixes // BUCKET_KEYS
    return keys[np.arange(1, n + 1) * len(keys) // (n + 1)] if len(keys) else keys


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Find all bytes that lie in a passage of 200 bytes which also starts elsewhere.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (what to remove, in bytes,
    ends exclusive, merged) and ``kept_sha256`` (a digest of the bytes left).  Passages never cross
    rows, and each row is a text of its own, so rows that repeat remove each other.  A null text is
    empty.  Whole texts that repeat are settled by their digest; one of them stands for all in the
    search.
    """
    work = Workspace(documents.sparkSession, "repeated-passages")
    texts = work.save(documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")), "texts")
    known = work.save(texts.select("row", "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("sha256")), "digests")
    whole = work.save(known.where(F.col("n_bytes") >= PASSAGE).groupBy("sha256").agg(F.count("*").alias("n"), F.min("row").alias("first")).where("n > 1"), "whole-copies")
    copies = work.save(known.join(whole, "sha256").select("row", (F.col("row") == F.col("first")).alias("stands")), "copy-rows")

    runs = work.save(texts.select("row", "text").mapInArrow(_run_batches, "run long, row long, n long"), "runs")
    repeated = work.save(runs.groupBy("run").agg(F.sum("n").alias("n")).where("n > 1").select("run"), "repeated-runs")
    by_row = runs.join(repeated, "run").join(copies.where("not stands"), "row", "left_anti").groupBy("row").agg(F.collect_list("run").alias("runs"))
    chosen = work.save(texts.select("row", "text").join(by_row, "row"), "candidates")
    work.drop("texts", "runs", "repeated-runs")
    n_suffixes = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = _together(chosen, work, n_suffixes)
    splitters = _splitters(chunks, n_suffixes)

    def range_of(keys: list[np.ndarray]) -> np.ndarray:
        return np.searchsorted(splitters, keys[0].astype(np.uint64) << np.uint64(32) | keys[1] >> np.uint64(32), "right").astype(np.int32)

    counts = work.save(corpus_counts(chunks, _suffix_keys, range_of, ["u4", "u8"]), "counts")
    cut = work.save(chunks.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(
        _removed, "row long, spans array<struct<start:long,end:long>>, kept_sha256 string"), "cut")

    everything = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    none = F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)")
    return known.join(cut, "row", "left").join(copies, "row", "left").select(
        "doc_id", "n_bytes", F.when(F.col("stands").isNotNull(), everything).otherwise(F.coalesce("spans", none)).alias("spans"),
        F.when(F.col("stands").isNotNull(), hashlib.sha256().hexdigest()).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of the whole documents table."""
    found = repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")
