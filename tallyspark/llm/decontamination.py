"""Find benchmark passages in training documents.

A benchmark item is searched as phrases of 13 consecutive words.  Each shard of training text gets
an FM-index over its words: backward search narrows all phrases at once, sampled suffix positions
locate the occurrences, and overlapping occurrences merge into the spans to remove.  Words that no
item uses end a passage, and passages shorter than the shortest phrase can hold none, so neither
enters the index.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .fm_index import FMIndex
from .storage import Workspace
from .text import LOWER, SpanHasher, blocks, word_spans

PHRASE_WORDS = 13
#: Share of a document's words inside benchmark phrases from which it counts as contaminated.
CONTAMINATED = (1, 20)
#: Benchmark text sent to the executors at once; larger benchmarks are searched part by part.
PART_BYTES = 8 << 20
#: Text searched at once; a search takes about thirty times as much memory.
SHARD_BYTES = 512 << 10

WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[48:58] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True

HITS = "row long, doc_id long, n_words long, spans array<struct<first_word:long,end_word:long,start:long,end:long>>, items array<string>"

SPANS = pa.list_(pa.struct([(name, pa.int64()) for name in ("first_word", "end_word", "start", "end")]))


class Phrases:
    """The phrases of benchmark items as word numbers, by length, each with its item."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        self.items = [item for item, _ in items]
        words, counts = [], []
        for block in blocks(pa.array([text for _, text in items], pa.string())):
            data = LOWER[block.data]
            starts, ends, first = word_spans(data, block.offsets, WORD_BYTES)
            words.append(SpanHasher(data)(starts, ends))
            counts.append(np.diff(first))
        hashes = np.concatenate([np.empty(0, np.uint64), *words])
        counts = np.concatenate([np.empty(0, np.int64), *counts])
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        first = np.cumsum(counts) - counts
        for length in np.unique(np.minimum(counts, PHRASE_WORDS)):
            if length:
                own = np.flatnonzero(np.minimum(counts, PHRASE_WORDS) == length)
                windows = counts[own] - length + 1
                item = np.repeat(own, windows)
                start = np.repeat(first[own], windows) + np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
                self.by_length[int(length)] = (numbers[start[:, None] + np.arange(length)] + 1, item)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers from 1; 0 for words that no item uses."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def find_phrases(phrases: Phrases, words: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end word and item of every phrase occurrence within a row of ``words``."""
    none = np.empty(0, np.int64)
    if not phrases.by_length or not len(words):
        return none, none, none
    new = np.ones(len(words), bool)
    new[1:] = (row[1:] != row[:-1]) | (words[:-1] == 0)
    passage = np.cumsum(new | (words == 0)) - 1
    long_enough = (np.bincount(passage) >= min(phrases.by_length))[passage] & (words > 0)
    at = np.flatnonzero(long_enough)
    if not len(at):
        return none, none, none
    _, dense = np.unique(passage[at], return_inverse=True)
    slot = np.arange(len(at)) + dense
    text = np.zeros(slot[-1] + 2, np.int64)
    text[slot] = words[at]
    origin = np.zeros(len(text), np.int64)
    origin[slot] = at
    index = FMIndex(text)
    starts, ends, items = [], [], []
    for length, (windows, item) in phrases.by_length.items():
        which, position = index.find(windows)
        starts.append(origin[position])
        ends.append(origin[position] + length)
        items.append(item[which])
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(items)


def _searcher(shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        for batch in batches:
            for block in blocks(batch.column("text"), SHARD_BYTES):
                data = LOWER[block.data]
                starts, ends, first = word_spans(data, block.offsets, WORD_BYTES)
                counts = np.diff(first)
                row = np.repeat(np.arange(block.rows), counts)
                numbers = phrases.number(SpanHasher(data)(starts, ends)) if phrases.by_length else np.zeros(len(starts), np.int64)
                begin, end, item = find_phrases(phrases, numbers, row)
                spans: list[list] = [[] for _ in range(block.rows)]
                items: list[list] = [[] for _ in range(block.rows)]
                if len(begin):
                    depth = np.zeros(len(starts) + 1, np.int64)
                    np.add.at(depth, begin, 1)
                    np.add.at(depth, end, -1)
                    hit = np.cumsum(depth[:-1]) > 0
                    opens = np.flatnonzero(hit & np.concatenate([[True], ~hit[:-1] | (row[1:] != row[:-1])]))
                    closes = np.flatnonzero(hit & np.concatenate([~hit[1:] | (row[1:] != row[:-1]), [True]])) + 1
                    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                    for a, b in zip(opens.tolist(), closes.tolist()):
                        r = row[a]
                        base = letters[block.offsets[r]]
                        spans[r].append({"first_word": a - first[r], "end_word": b - first[r], "start": letters[starts[a]] - base, "end": letters[ends[b - 1]] - base})
                    for r, i in np.unique(np.stack([row[begin], item]), axis=1).T.tolist():
                        if phrases.items[i] is not None:
                            items[r].append(phrases.items[i])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(block.first, block.rows), batch.column("doc_id").slice(block.first, block.rows), pa.array(counts), pa.array(spans, SPANS), pa.array(items, pa.list_(pa.string()))],
                    ["row", "doc_id", "n_words", "spans", "items"])
    return search


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Mark the words of each document that lie inside a benchmark phrase.

    Returns one row per document row: ``doc_id``, ``n_words``, ``n_hit`` (words inside any phrase
    occurrence), ``items`` (sorted ids of the items found), ``spans`` (merged hits as word numbers
    and code points, ends exclusive) and ``contaminated`` (hits are a twentieth of the words or
    more).  Words are runs of digits, lower-cased letters and non-ASCII characters.  Null texts
    have no words.  An item without words matches nothing; one without an id hits words but is not
    listed.  The benchmark reaches the executors in parts of bounded size.
    """
    spark = documents.sparkSession
    texts = documents.select(F.lit(0).cast("long").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(n_bytes / PART_BYTES) or 1
    if parts > 1:
        texts = Workspace(spark, "decontamination").save(texts.withColumn("row", F.monotonically_increasing_id()), "texts")
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        hits = texts.mapInArrow(_searcher(spark.sparkContext.broadcast(Phrases([tuple(r) for r in own]))), HITS)
        found = hits if found is None else found.union(hits)
    if parts > 1:
        found = (found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                                          F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"), F.flatten(F.collect_list("items")).alias("items"))
                 .withColumn("spans", F.expr(MERGED_SPANS)))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return (found.withColumn("n_hit", n_hit)
            .select("doc_id", "n_words", "n_hit", F.array_sort(F.array_distinct("items")).alias("items"), "spans",
                    ((F.col("n_hit") > 0) & (CONTAMINATED[1] * F.col("n_hit") >= CONTAMINATED[0] * F.col("n_words"))).alias("contaminated")))


#: Spans sorted by start, joined where they touch or overlap.
MERGED_SPANS = """
aggregate(spans, cast(array() as array<struct<first_word:bigint,end_word:bigint,start:bigint,end:bigint>>), (done, s) ->
  if(size(done) > 0 and element_at(done, -1).end_word >= s.first_word,
     concat(slice(done, 1, size(done) - 1), array(named_struct(
       'first_word', element_at(done, -1).first_word, 'end_word', greatest(element_at(done, -1).end_word, s.end_word),
       'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, s.end)))),
     concat(done, array(s))))
"""


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of the whole documents table with the benchmark table, item lists as a digest."""
    found = benchmark_overlap(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated", "spans")
