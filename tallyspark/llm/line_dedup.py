"""Remove lines that many documents repeat, such as menus and notices, and keep one copy of each.

An index stores which document refers to which line, so it can take in new documents and forget
deleted ones, after which their lines come back.  Lines stand there as 128-bit hashes of what is left
after trimming and lower-casing.  The exact counts of references say which lines are repeated; cuckoo
filters of these, one for each shard of the hash range, let a scan of the references pass over all
other lines before anything is shuffled.  What a filter lets through is confirmed by the exact table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.sources.run_tables import RunTables

from .storage import Workspace
from .text import mix

LEAST_LENGTH, LEAST_DOCUMENTS = 20, 3
SHARDS, SLOTS = 256, 4
#: Filters reach the tasks in groups of about this size, and the references are scanned once for each.
FILTER_BYTES = 32 << 20
OUTER_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
KEY = ["a", "b"]


def line_key(line: bytes) -> bytes | None:
    """Hash of a trimmed, lower-cased line; None if it is too short to count."""
    line = line.strip(OUTER_SPACE)
    if len(line) < LEAST_LENGTH or len(line) < 4 * LEAST_LENGTH and len(line.decode()) < LEAST_LENGTH:
        return None
    return hashlib.blake2b(line.lower(), digest_size=16).digest()


def _texts(column: pa.Array) -> list[bytes]:
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def _reference_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [{line_key(line) for line in text.split(b"\n")} - {None} for text in _texts(batch.column("text"))]
        hashes = np.frombuffer(b"".join(key for own in keys for key in own), np.int64).reshape(-1, 2)
        doc_id = np.repeat(batch.column("doc_id").to_numpy(), [len(own) for own in keys])
        yield pa.RecordBatch.from_arrays([pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), pa.array(doc_id, pa.int64())], ["a", "b", "doc_id"])


class CuckooFilter:
    """A set of hash pairs in two bytes each, which can also be taken out again.

    Every pair has two buckets of SLOTS fingerprints; a full bucket moves one of its own to that one's
    other bucket.  Pairs that find no room go to a further layer of the same size.  Members are always
    found; one in 8,000 others is taken for a member.
    """

    def __init__(self, buckets: int, data: bytes = b""):
        self.buckets = buckets
        self.layers = [layer.copy() for layer in np.frombuffer(data, np.uint16).reshape(-1, buckets, SLOTS)]

    @staticmethod
    def sized(n: int) -> "CuckooFilter":
        return CuckooFilter(1 << int(np.ceil(np.log2(max(n / SLOTS / 0.8, 1)))))

    def _place(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mark = (b.view(np.uint64) >> np.uint64(48)).astype(np.uint16)
        mark[mark == 0] = 1
        return mark, (mix(a.view(np.uint64)) & np.uint64(self.buckets - 1)).astype(np.int64)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(mark.astype(np.uint64)) & np.uint64(self.buckets - 1)).astype(np.int64)

    def contains(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        mark, bucket = self._place(a, b)
        found = np.zeros(len(a), bool)
        for layer in self.layers:
            for place in (bucket, self._other(bucket, mark)):
                found |= (layer[place] == mark[:, None]).any(axis=1)
        return found

    def insert(self, a: np.ndarray, b: np.ndarray) -> None:
        mark, bucket = self._place(a, b)
        layer, rounds = 0, 0
        while len(mark):
            if layer == len(self.layers):
                self.layers.append(np.zeros((self.buckets, SLOTS), np.uint16))
            slots = self.layers[layer]
            _, turn = np.unique(bucket, return_index=True)
            own, value = bucket[turn], mark[turn]
            free = slots[own] == 0
            room = free.any(axis=1)
            slot = np.where(room, free.argmax(axis=1), rounds % SLOTS)
            moved = slots[own, slot]
            slots[own, slot] = value
            mark[turn], bucket[turn] = moved, self._other(own, moved)
            keep = np.ones(len(mark), bool)
            keep[turn[room]] = False
            mark, bucket, rounds = mark[keep], bucket[keep], rounds + 1
            if rounds % 500 == 0:
                layer += 1

    def delete(self, a: np.ndarray, b: np.ndarray) -> None:
        """Take out pairs that have been inserted."""
        for mark, bucket in zip(*self._place(a, b)):
            own = np.array([bucket]), np.array([mark])
            places = ((layer, place) for layer in self.layers for place in (bucket, int(self._other(*own)[0])))
            layer, place = next((layer, place) for layer, place in places if (layer[place] == mark).any())
            layer[place, (layer[place] == mark).argmax()] = 0

    def data(self) -> bytes:
        return b"".join(layer.tobytes() for layer in self.layers)


def _changed_filter(changes: pa.Table, filters: pa.Table) -> pa.Table:
    """A shard's filter after some lines have become repeated or ceased to be."""
    a, b, change = (changes.column(c).to_numpy() for c in ("a", "b", "change"))
    if len(filters):
        shard, own = filters.column("shard")[0].as_py(), CuckooFilter(filters.column("buckets")[0].as_py(), filters.column("data")[0].as_py())
    else:
        shard, own = changes.column("shard")[0].as_py(), CuckooFilter.sized(len(changes))
    if len(changes):
        own.delete(a[change < 0], b[change < 0])
        own.insert(a[change > 0], b[change > 0])
    return pa.table({"shard": pa.array([shard], pa.int32()), "buckets": pa.array([own.buckets], pa.int64()), "data": pa.array([own.data()], pa.binary())})


class LineIndex:
    """References from documents to their lines, kept under ``root`` from update to update.

    Every update is one run of :class:`RunTables`: it counts if it ends, and only the lines it touches
    are counted again.  Documents without a doc_id take no part.  Rows that repeat a doc_id count as
    documents of their own, and are deleted together.
    """

    def __init__(self, spark: SparkSession, root: str, least_documents: int = LEAST_DOCUMENTS):
        self.spark, self.least = spark, least_documents
        self.kept = RunTables(spark, root)

    def _none(self, schema: str) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def references(self) -> DataFrame:
        """``a``, ``b`` (the line) and ``doc_id`` of all documents that have not been deleted since they came."""
        rows = self.kept.all("references")
        if rows is None:
            return self._none("a long, b long, doc_id long")
        deleted = self.kept.all("deleted")
        if not deleted.isEmpty():
            last = deleted.groupBy("doc_id").agg(F.max("step").alias("gone"))
            rows = rows.join(last, "doc_id", "left").where("gone is null or step > gone")
        return rows.select("a", "b", "doc_id")

    def insert(self, documents: DataFrame) -> None:
        """Take in ``documents`` (``doc_id``, ``text``)."""
        own = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
        work = Workspace(self.spark, "line-references")
        added = work.save(own.mapInArrow(_reference_batches, "a long, b long, doc_id long"), "added")
        before = self.references() if self.kept.log() else None
        self._update(before, added, added, self._none("doc_id long"))

    def delete(self, doc_ids: DataFrame) -> None:
        """Forget the documents in the column ``doc_id``."""
        gone = doc_ids.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
        before = self.references()
        self._update(before.join(gone, "doc_id", "left_anti"), self._none("a long, b long, doc_id long"), before.join(gone, "doc_id", "left_semi"), gone)

    def _update(self, others: DataFrame | None, added: DataFrame, touching: DataFrame, deleted: DataFrame) -> None:
        earlier, filters = self.kept.latest("repeated"), self.kept.latest("filters")
        if others is None:
            counted = added
        else:
            touched = touching.select(*KEY).distinct()
            counted = others.join(touched, KEY, "left_semi").select("a", "b", "doc_id").union(added)
        repeated = counted.groupBy(*KEY).agg(F.count("*").alias("n"), F.max("doc_id").alias("last")).where(F.col("n") >= self.least)
        if earlier is None:
            earlier = self._none("a long, b long, n long, last long")
        elif others is not None:
            repeated = repeated.union(earlier.join(touched, KEY, "left_anti").select("a", "b", "n", "last"))
        work = Workspace(self.spark, "line-counts")
        repeated = work.save(repeated, "repeated")
        change = repeated.select(*KEY, F.lit(1).alias("change")).union(earlier.select(*KEY, F.lit(-1))).groupBy(*KEY).agg(F.sum("change").alias("change"))
        change = change.where("change <> 0").withColumn("shard", F.pmod("a", F.lit(SHARDS)).cast("int"))
        if filters is None:
            filters = self._none("shard int, buckets long, data binary")
        filters = change.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(_changed_filter, filters.schema)
        step = F.lit(len(self.kept.log()) + 1)
        self.kept.add({"references": added.withColumn("step", step), "deleted": deleted.withColumn("step", step), "repeated": repeated, "filters": filters})

    def surplus(self) -> DataFrame:
        """``doc_id`` and ``lines``, the hashes of the repeated lines that each document must give up.

        Of the documents that hold a repeated line, the one with the largest doc_id keeps it.
        """
        filters, references = self.kept.latest("filters"), self.references()
        sizes, groups = filters.select("shard", F.length("data").alias("n")).orderBy("shard").collect(), [[]]
        room = FILTER_BYTES
        for shard, n in sizes:
            if groups[-1] and n > room:
                groups.append([])
                room = FILTER_BYTES
            groups[-1].append(shard)
            room -= n
        maybe = None
        for group in groups:
            own = {r.shard: (r.buckets, r.data) for r in filters.where(F.col("shard").isin(group)).collect()}
            passed = references.mapInArrow(_filtering(self.spark.sparkContext.broadcast(own)), "a long, b long, doc_id long")
            maybe = passed if maybe is None else maybe.union(passed)
        return (maybe.join(self.kept.latest("repeated").select("a", "b", "last"), KEY).where("doc_id <> last")
                .groupBy("doc_id").agg(F.collect_set(F.struct("a", "b")).alias("lines")))


def _filtering(shared):
    """A scan of references that lets pass what the filters in ``shared`` may hold."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = {shard: CuckooFilter(*own) for shard, own in shared.value.items()}
        for batch in batches:
            a, b = batch.column("a").to_numpy(), batch.column("b").to_numpy()
            shard = a % SHARDS
            order = np.argsort(shard, kind="stable")
            keep = np.zeros(len(a), bool)
            for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                if len(part) and int(shard[part[0]]) in filters:
                    keep[part] = filters[int(shard[part[0]])].contains(a[part], b[part])
            yield batch.filter(pa.array(keep))
    return scan


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, totals, dropped = [], [], []
        for text, surplus in zip(_texts(batch.column("text")), batch.column("lines").to_pylist()):
            lines = text.split(b"\n")
            totals.append(len(lines))
            if surplus:
                gone = {np.array([key["a"], key["b"]], np.int64).tobytes() for key in surplus}
                lines = [line for line in lines if line_key(line) not in gone]
            dropped.append(totals[-1] - len(lines))
            kept.append(b"\n".join(lines))
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())],
                                         ["row", "text", "n_lines", "n_dropped"])


def without_surplus(documents: DataFrame, surplus: DataFrame) -> DataFrame:
    """``documents`` with their surplus lines (see :meth:`LineIndex.surplus`) taken out of ``text``.

    Adds ``n_lines`` (before) and ``n_dropped``; columns of these names are replaced, all others pass
    through.  A null text is one empty line.  One row comes back for each row.
    """
    results = T.StructType().add("text", "string").add("n_lines", "long").add("n_dropped", "long")
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), "text", F.col("doc_id").cast("long").alias("doc_id"))
    cut = rows.join(surplus, "doc_id", "left").select("row", "text", "lines").mapInArrow(
        _cut_batches, T.StructType([T.StructField("row", rows.schema["row"].dataType), *results]))
    own = [F.col(f"row.`{c}`").alias(c) for c in documents.columns if c not in results.names]
    return cut.select(*own, *results.names)


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the whole documents table, take out repeated lines, and return a digest of what is left."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    work = Workspace(spark, "line-dedup")
    index = LineIndex(spark, f"{work.root}/index")
    index.insert(documents)
    cut = without_surplus(documents, work.save(index.surplus(), "surplus"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
