"""Score documents with a bigram language model of the rest of the corpus.

The score is stupid backoff: the share of a word's occurrences that the next word follows, or, for
a pair that no other document holds, 0.4 times the next word's share of all words.  Counts of words
and pairs are tables partitioned by hash; each document's own occurrences are taken off, so a
document cannot vouch for itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .exchange import BUCKET_KEYS, answers, corpus_counts, in_chunks, totals
from .storage import Workspace
from .text import LOWER, WHITESPACE, SpanHasher, blocks, mix, word_spans

BACKOFF = 0.4
_PAIR = np.uint64(0xD6E8FEB86659FD93)


def ngrams(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, pair hashes (0 before a row's end), word rows and words per row of a chunk."""
    column = table.column("text").combine_chunks()
    words, rows, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for block in blocks(column if isinstance(column, pa.Array) else column.chunk(0)):
        data = LOWER[block.data]
        starts, ends, first = word_spans(data, block.offsets, ~WHITESPACE)
        words.append(SpanHasher(data)(starts, ends))
        counts.append(np.diff(first))
        rows.append(block.first + np.repeat(np.arange(block.rows), counts[-1]))
    word, row = np.concatenate(words), np.concatenate(rows)
    pair = np.zeros(len(word), np.uint64)
    pair[:-1] = np.where(row[1:] == row[:-1], mix(word[:-1] * _PAIR + word[1:]) | np.uint64(1), 0)
    return word, pair, row, np.concatenate(counts)


def _keys(word: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """Words have even keys and pairs odd ones, so that both share one table."""
    return np.concatenate([word & ~np.uint64(1), pair[pair > 0]])


def _chunk_keys(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    word, pair, _, _ = ngrams(table)
    keys, counts = np.unique(_keys(word, pair), return_counts=True)
    return [keys], counts


def _scores(table: pa.Table, corpus: np.ndarray, n_words: int) -> np.ndarray:
    """Summed natural logarithms of the word scores of each row."""
    word, pair, row, _ = ngrams(table)
    keys = np.unique(_keys(word, pair))

    def others(key: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Occurrences outside the own row."""
        order, heads, own = totals([owner, key], np.ones(len(key), np.int64))
        within = np.empty(len(key), np.int64)
        within[order] = np.repeat(own, np.diff(np.append(heads, len(key))))
        return corpus[np.searchsorted(keys, key)] - within

    single = others(word & ~np.uint64(1), row)
    has_pair = np.flatnonzero(pair)
    together = others(pair[has_pair], row[has_pair])
    elsewhere = n_words - np.bincount(row, minlength=table.num_rows)[row]
    logs = np.log(BACKOFF * np.maximum(single, 0.5) / np.maximum(elsewhere, 1))
    seen = together > 0
    logs[has_pair[seen] + 1] = np.log(together[seen] / np.maximum(single[has_pair[seen]], together[seen]))
    return np.bincount(row, logs, minlength=table.num_rows)


def scored_documents(documents: DataFrame) -> DataFrame:
    """Score every text by all other texts.

    Returns one row per input row: ``doc_id``, ``n_words``, ``log_score`` (summed over the words)
    and ``mean_log_score`` (null for texts without words, null texts included).  A word that no
    other text holds counts as half an occurrence.  Rows that repeat are texts of their own and
    vouch for each other.
    """
    work = Workspace(documents.sparkSession, "language-model")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chunks = in_chunks(texts)
    n_bytes = chunks.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = np.uint64(n_bytes // 8 // BUCKET_KEYS + 1)

    def bucket_of(keys: list[np.ndarray]) -> np.ndarray:
        return ((keys[0] >> np.uint64(32)) * buckets >> np.uint64(32)).astype(np.int32)

    counts = work.save(corpus_counts(chunks, _chunk_keys, bucket_of, ["u8"]), "counts")
    n_words = texts.select(F.regexp_count("text", F.lit(r"[^\x20\t-\r]+")).alias("n")).agg(F.sum("n")).first()[0] or 0

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        sizes = ngrams(texts)[3]
        scores = _scores(texts, answers(found), n_words)
        return pa.table({"doc_id": texts.column("doc_id"), "n_words": sizes, "log_score": scores})

    found = chunks.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(score, "doc_id long, n_words long, log_score double")
    return found.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))


def corpus_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of the whole documents table."""
    return scored_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
