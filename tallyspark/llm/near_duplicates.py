"""Near-duplicate documents, found by banded SetSketch registers and confirmed on full sets.

A document's set holds its distinct runs of five words.  A sketch keeps, per register, the
smallest of exponentially distributed hash values of the set, truncated to a logarithmic scale,
so equal sets have equal sketches and similar sets share most registers.  Documents that agree on
all registers of a band are candidates; the counts of smaller, equal and larger registers give
the likelihood of each similarity, which drops candidates that cannot be similar enough; the rest
are compared on their full sets.

Large groups are never paired out.  Equal sets form one class first.  A class leaves when too few
of its shingles occur in any other candidate for a link to exist.  Within a bucket the rest are
compared with the class that shares most of its own shingles, which connects nearly all of a
group.  Classes that still belong to different components are then compared with each other, unless
what each shares with that leading class shows that they cannot be linked: in every range of hashes,
two classes share at most the smaller of their parts inside the leading class, and over all ranges at
most the smaller of their parts outside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .storage import Workspace
from .text import LOWER, WHITESPACE, Block, SpanHasher, blocks, mix, release_memory, word_spans

WORDS = 5
#: Similarity threshold as a fraction of integers, so that no rounding decides a link.
SIMILAR = (75, 100)
#: A pair at the threshold misses every one of 52 bands of 5 registers once in a million times.
BANDS, BAND_REGISTERS = 52, 5
REGISTERS = BANDS * BAND_REGISTERS
#: Base and rate of the register scale: values of sets up to 10^27 elements fit 16 bits.
SCALE_BASE, SCALE_RATE = 1.001, 20.0
#: A candidate goes when its best similarity is e^18 times as likely as any at the threshold.
LIKELIHOOD_MARGIN = 18.0
#: Ranges of hashes in which shared shingles are counted apart; more ranges rule out more pairs.
RANGE_BITS = 4

_GOLD = np.uint64(0x9E3779B97F4A7C15)
_WORD_FACTORS = mix(np.arange(1, WORDS + 1, dtype=np.uint64) * _GOLD) | np.uint64(1)


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and hashes of each row's distinct shingles, in row order, hashes ascending."""
    data = LOWER[block.data]
    starts, ends, first = word_spans(data, block.offsets, ~WHITESPACE)
    words = SpanHasher(data)(starts, ends)
    counts = np.diff(first)
    row = np.repeat(np.arange(block.rows), counts)
    if len(words) >= WORDS:
        at = np.flatnonzero(row[:len(row) - WORDS + 1] == row[WORDS - 1:])
        hashes = np.zeros(len(at), np.uint64)
        for i, factor in enumerate(_WORD_FACTORS):
            hashes += words[at + i] * factor
    else:
        at, hashes = np.empty(0, np.int64), np.empty(0, np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < WORDS))
    whole = np.zeros(len(short), np.uint64)
    for i in range(WORDS - 1):
        has = counts[short] > i
        whole[has] += words[first[short[has]] + i] * _WORD_FACTORS[i]
    row = np.concatenate([row[at], short])
    hashes = mix(np.concatenate([hashes, whole]))
    order = np.argsort(hashes)
    order = order[np.argsort(row[order], kind="stable")]
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    return row[new], hashes[new]


def sketches(row: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """SetSketch registers of each row's set (rows x REGISTERS, 16 bits); ``row`` is ascending.

    Every element starts a stream of exponentially spaced points, each of which falls on one
    register; a register keeps its earliest point.  A stream stops at a time by which all of the
    row's registers are all but surely taken; rows where one is still free get twice that time.
    """
    earliest = np.full((len(sizes), REGISTERS), np.inf)
    until = (np.log(REGISTERS) + 5) / np.maximum(sizes, 1)
    live = np.arange(len(row))
    while len(live):
        _points(row[live], hashes[live], until, earliest)
        free = np.isinf(earliest).any(axis=1)
        until[free] *= 2
        live = live[free[row[live]]]
    with np.errstate(invalid="ignore"):
        levels = np.floor(1 - np.log(earliest / SCALE_RATE) / np.log(SCALE_BASE))
    return np.clip(np.nan_to_num(levels), 0, 65535).astype(np.uint16)


def _points(row: np.ndarray, hashes: np.ndarray, until: np.ndarray, earliest: np.ndarray) -> None:
    flat, time, step = earliest.reshape(-1), np.zeros(len(row)), 0
    while len(row):
        width = int(np.clip((1 << 19) // len(row), 8, 4096))
        for part in range(0, len(row), 1 << 16):
            own = slice(part, part + (1 << 16))
            points = mix(hashes[own, None] + np.arange(step + 1, step + width + 1, dtype=np.uint64) * _GOLD)
            times = -np.log(((points >> np.uint64(24)).astype(np.float64) + 0.5) / 2**40) / REGISTERS
            times[:, 0] += time[own]
            np.cumsum(times, axis=1, out=times)
            early = times < until[row[own], None]
            register = ((points & np.uint64(0xFFFFFF)) * np.uint64(REGISTERS)) >> np.uint64(24)
            target = row[own, None] * REGISTERS + register.astype(np.int64)
            np.minimum.at(flat, target[early], times[early])
            time[own] = times[:, -1]
        go_on = time < until[row]
        row, hashes, time, step = row[go_on], hashes[go_on], time[go_on], step + width


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key per row and band."""
    bands = registers.reshape(len(registers), BANDS, BAND_REGISTERS).astype(np.uint64)
    keys = np.zeros(bands.shape[:2], np.uint64)
    for i in range(BAND_REGISTERS):
        keys = mix(keys + bands[:, :, i] + np.arange(BANDS, dtype=np.uint64) * _GOLD)
    return keys.view(np.int64)


def may_be_similar(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether registers and set sizes leave the similarity threshold likely enough."""
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    share_a, share_b = size_a / (size_a + size_b), size_b / (size_a + size_b)

    def likelihood(similarity):
        def chance(x):
            return -np.log1p(-np.clip(x, 1e-12, 1) * (SCALE_BASE - 1) / SCALE_BASE) / np.log(SCALE_BASE)

        higher, lower = chance(share_a - similarity * share_b), chance(share_b - similarity * share_a)
        equal = np.maximum(1 - higher - lower, 1e-12)
        return above * np.log(higher) + below * np.log(lower) + (a.shape[1] - above - below) * np.log(equal)

    grid = np.linspace(0, 1, 81)
    values = np.stack([np.where(s <= np.minimum(share_a / share_b, share_b / share_a) + 1e-9, likelihood(s), -np.inf) for s in grid])
    return values[grid >= SIMILAR[0] / SIMILAR[1] - 1e-9].max(axis=0) >= values.max(axis=0) - LIKELIHOOD_MARGIN


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            row, hashes = shingles(block)
            sizes = np.bincount(row, minlength=block.rows)
            registers = sketches(row, hashes, sizes)
            marks = []
            for factor in _WORD_FACTORS[:2]:
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ factor), dtype=np.uint64)])
                ends = np.cumsum(sizes)
                marks.append((sums[ends] - sums[ends - sizes]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(block.first, block.rows), pa.array(sizes.astype(np.int64)),
                 pa.array(marks[0]), pa.array(marks[1]), _rows_as_binary(registers)],
                ["doc_id", "n_shingles", "mark_a", "mark_b", "sketch"])


def _rows_as_binary(values: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(values.shape[1] * values.itemsize), len(values), [None, pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), REGISTERS)


def _band_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = band_keys(_registers(batch.column("sketch")))
        node = np.repeat(batch.column("node").to_numpy(), BANDS)
        yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1)), pa.array(node)], ["band", "node"])
    release_memory()


def _likely_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            keep = may_be_similar(_registers(batch.column("sketch_a")), _registers(batch.column("sketch_b")),
                                  batch.column("size_a").to_numpy(), batch.column("size_b").to_numpy())
            yield batch.select(["a", "b"]).filter(pa.array(keep))
    release_memory()


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            row, hashes = shingles(block)
            cuts = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=block.rows))]) * 8
            raw = hashes.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").slice(block.first, block.rows), pa.array([raw[s:e] for s, e in zip(cuts, cuts[1:])], pa.binary())], ["node", "members"])


def _member_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for node, members in zip(batch.column("node").to_numpy(), batch.column("members")):
            hashes = np.frombuffer(members.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.full(len(hashes), node))], ["shingle", "node"])
    release_memory()


def _compared_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shared, linked = [], []
        for a, b in zip(batch.column("members_a"), batch.column("members_b")):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            both = np.concatenate([a, b])
            both.sort(kind="stable")
            same = both[1:][both[1:] == both[:-1]]
            shared.append(np.bincount((same >> np.uint64(64 - RANGE_BITS)).astype(np.int64), minlength=1 << RANGE_BITS))
            linked.append(SIMILAR[1] * len(same) >= SIMILAR[0] * (len(both) - len(same)))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(shared, pa.list_(pa.int64())), pa.array(linked, pa.bool_())],
                                         ["a", "b", "shared", "linked"])
    release_memory()


def _both_sides(pairs: DataFrame, table: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add columns of ``table`` for both nodes of each pair."""
    for side in "ab":
        own = table.select(F.col("node").alias(side), *[F.col(c).alias(f"{short}_{side}") for c, short in columns.items()])
        pairs = pairs.join(own, side)
    return pairs


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word shingles have a similarity of 0.75 or more.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable over
    links) and ``kept`` (whether it is that one).  A null or wordless text has no shingles and no
    links.  Rows that repeat a doc_id stand for one document and share its links.  A row without
    doc_id links nothing: its component is null and it is kept.
    """
    work = Workspace(documents.sparkSession, "near-duplicates")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = work.save(texts.mapInArrow(_sketch_batches, "doc_id long, n_shingles long, mark_a long, mark_b long, sketch binary"), "sketches")
    linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    copies = work.save(sketched.where(linkable).groupBy("mark_a", "mark_b").agg(F.min("doc_id").alias("low"), F.count("*").alias("n"))
                       .where("n > 1").drop("n"), "copies")
    members = work.save(sketched.where(linkable).join(copies, ["mark_a", "mark_b"], "left").withColumn("node", F.coalesce("low", "doc_id"))
                        .select("doc_id", "n_shingles", "node", F.when(F.col("doc_id") == F.col("node"), F.col("sketch")).alias("sketch")), "members")
    nodes = members.where("sketch is not null").select("node", F.col("n_shingles").alias("size"), "sketch")

    bands = nodes.select("node", "sketch").mapInArrow(_band_batches, "band long, node long")
    shared = work.save(bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("band"), "shared-bands")
    buckets = work.save(bands.join(shared, "band"), "buckets")
    sets = work.save(texts.withColumnRenamed("doc_id", "node").join(buckets.select("node").distinct(), "node").dropDuplicates(["node"])
                     .mapInArrow(_set_batches, "node long, members binary"), "sets")

    unique = (sets.mapInArrow(_member_batches, "shingle long, node long").groupBy("shingle").agg(F.min("node").alias("node"), F.count("*").alias("n"))
              .where("n = 1").groupBy("node").agg(F.count("*").alias("unique")))
    common = (sets.select("node", (F.length("members") / 8).cast("long").alias("size")).join(unique, "node", "left")
              .select("node", "size", (F.col("size") - F.coalesce("unique", F.lit(0))).alias("common")))
    hopeful = work.save(common.where(SIMILAR[1] * F.col("common") >= SIMILAR[0] * F.col("size")), "hopeful")
    entries = buckets.join(hopeful, "node")
    leads = work.save(entries.groupBy("band").agg(F.max_by("node", F.struct(F.col("common") / F.col("size"), -F.col("node"))).alias("lead"), F.count("*").alias("n"))
                      .where("n > 1").drop("n"), "leads")
    entries = work.save(entries.join(leads, "band"), "entries")

    def compared(pairs: DataFrame, name: str) -> DataFrame:
        sketch_pairs = _both_sides(pairs, nodes, {"sketch": "sketch", "size": "size"})
        likely = sketch_pairs.mapInArrow(_likely_batches, "a long, b long")
        return work.save(_both_sides(likely, sets, {"members": "members"}).mapInArrow(_compared_batches, "a long, b long, shared array<long>, linked boolean"), name)

    with_lead = compared(entries.where("node <> lead").select(F.col("lead").alias("a"), F.col("node").alias("b")).distinct(), "lead-pairs")
    to_lead = with_lead.where("linked").select("a", "b")
    first = connected_components(to_lead, work, "lead-components")
    inside = with_lead.select(F.col("a").alias("lead"), F.col("b").alias("node"), F.col("shared").alias("inside"),
                              F.aggregate("shared", F.lit(0).cast("long"), lambda total, n: total + n).alias("n_inside"))
    placed = work.save(entries.join(first, "node", "left").withColumn("component", F.coalesce("component", "node"))
                       .join(inside, ["lead", "node"], "left").withColumn("outside", F.col("common") - F.col("n_inside")), "placed")
    split = work.save(placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band"), "split-bands")
    left, right = (placed.join(split, "band").where("node <> lead")
                   .select("band", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "component", "size", "common", "inside", "n_inside", "outside")]) for side in "ab")
    known = F.col("inside_a").isNotNull() & F.col("inside_b").isNotNull()
    outside = F.least("outside_a", "outside_b")
    by_range = sum(F.least(F.col("inside_a")[i], F.col("inside_b")[i]) for i in range(1 << RANGE_BITS))

    def enough(shared):
        return sum(SIMILAR) * shared >= SIMILAR[0] * (F.col("size_a") + F.col("size_b"))

    # The cheap bounds come first: they spare most pairs the sum over all ranges.
    rest = (left.join(right, "band").where("component_a < component_b").where(enough(F.least("common_a", "common_b")))
            .where(~known | enough(F.least("n_inside_a", "n_inside_b") + outside)).where(~known | enough(by_range + outside))
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())
    components = connected_components(to_lead.union(compared(rest, "cross-pairs").where("linked").select("a", "b")), work, "components")

    grouped = (members.select("doc_id", "n_shingles", "node").join(components, "node", "left")
               .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id")))
    alone = sketched.where(~linkable).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
