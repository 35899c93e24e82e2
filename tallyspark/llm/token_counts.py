"""Count the tokens of a unigram tokenizer without producing them.

A unigram tokenizer cuts each word into the vocabulary pieces with the highest total score.  An
Aho-Corasick automaton lists all pieces inside a block's distinct words; dynamic programming then
carries the best score and its number of pieces from place to place, for all words at once.  Ties
go to the longest last piece, as in the ``tokenizers`` library, and characters that no piece covers
count as their bytes.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import Block, SpanHasher, blocks

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
COUNT_BYTES = 2 << 20


def unigram_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and log-probabilities of a SentencePiece file, bytes and control pieces left out.

    A BPE file ranks its pieces and has no probabilities; they then follow Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = [model.get_score(i) for i in ids]
    if all(score == int(score) for score in scores):
        scores = [-math.log(2 + i) for i in range(len(ids))]
    return [(model.id_to_piece(i), score) for i, score in zip(ids, scores)]


class PieceCounter:
    """Counts pieces of words, each of which begins with the space mark."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        self.sizes = np.array([len(piece) for piece, _ in vocabulary] or [0], np.int64)
        self.scores = np.array([score for _, score in vocabulary] or [0.0])
        self.unknown = float(self.scores.min()) - UNKNOWN_PENALTY
        for i, (piece, _) in enumerate(vocabulary):
            if piece and SPACE not in piece[1:]:
                self.automaton.add_word(piece, i)
        self.automaton.make_automaton()

    def count(self, words: list[str]) -> np.ndarray:
        """Pieces of each word; ``words`` come without their space mark."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        text = SPACE + SPACE.join(words)
        found = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2) if len(self.automaton) else np.empty((0, 2), np.int64)
        end, size, score = found[:, 0] + 1, self.sizes[found[:, 1]], self.scores[found[:, 1]]
        single = np.zeros(len(text), bool)
        single[end[size == 1] - 1] = True
        lone = np.flatnonzero(~single)
        code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)[lone]
        n_bytes = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        end = np.concatenate([end, lone + 1])
        start = end - np.concatenate([size, np.ones(len(lone), np.int64)])
        score = np.concatenate([score, np.full(len(lone), self.unknown)])
        pieces = np.concatenate([np.ones(len(size), np.int64), n_bytes])

        first = np.cumsum(sizes) - sizes
        word = np.repeat(np.arange(len(words)), sizes)[start]
        local = end - first[word]
        order = np.lexsort((start, word, local))
        start, score, pieces, word, local = (a[order] for a in (start, score, pieces, word, local))
        place = start + word
        best, count = np.zeros(len(text) + len(words)), np.zeros(len(text) + len(words), np.int64)
        cuts = np.searchsorted(local, np.arange(1, int(sizes.max(initial=0)) + 2))
        for low, high in zip(cuts.tolist(), cuts[1:].tolist()):
            total = best[place[low:high]] + score[low:high]
            owner = word[low:high]
            heads = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            highest = np.maximum.reduceat(total, heads)
            ties = np.flatnonzero(total == np.repeat(highest, np.diff(np.append(heads, high - low))))
            chosen = ties[np.searchsorted(ties, heads)]
            target = first[owner[heads]] + owner[heads] + local[low]
            best[target] = highest
            count[target] = count[place[low:high][chosen]] + pieces[low:high][chosen]
        return count[first + np.arange(len(words)) + sizes]


@lru_cache(maxsize=2)
def counter(path: str) -> PieceCounter:
    return PieceCounter(unigram_vocabulary(path))


def count_rows(pieces: PieceCounter, block: Block) -> np.ndarray:
    """Tokens of each row.  A word runs from one space to the next, and every space starts one."""
    space = np.flatnonzero(block.data == 32)
    heads = np.flatnonzero(np.diff(block.offsets) > 0)
    heads = heads[block.data[block.offsets[heads]] != 32]
    starts = np.concatenate([block.offsets[heads], space + 1])
    row = np.concatenate([heads, np.searchsorted(block.offsets, space, "right") - 1])
    ends = np.minimum(np.append(space, len(block.data))[np.searchsorted(space, starts)], block.offsets[row + 1])
    _, first, word = np.unique(SpanHasher(block.data)(starts, ends), return_index=True, return_inverse=True)
    raw = block.data.tobytes()
    counts = pieces.count([raw[s:e].decode("utf-8", "replace") for s, e in zip(starts[first].tolist(), ends[first].tolist())]) if len(first) else np.empty(0, np.int64)
    return np.bincount(row, counts[word], minlength=block.rows).astype(np.int64)


def with_token_counts(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every text; null and empty texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = counter(vocabulary_path)
        for batch in batches:
            text = pc.replace_substring(batch.column("text"), SPACE, " ")
            counts = [np.empty(0, np.int64), *(count_rows(pieces, block) for block in blocks(text, COUNT_BYTES))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(counts))], names=["doc_id", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the whole documents table; the vocabulary folder defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return with_token_counts(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
