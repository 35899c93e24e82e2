"""Group the spelling variants of a corpus: words one edit apart, led by the most frequent form.

The vocabulary is a finite-state acceptor, and so is the set of words one edit away from it: the
acceptor composed with a transducer that inserts, deletes or replaces one letter.  Composed with the
vocabulary again it accepts exactly the pairs of near words, which are enumerated without comparing
other pairs.  The work is partitioned by initial state, the one reached after the first half of a
word; there a minimised acceptor of the remaining halves is small.  A pair whose edit lies in the
first half agrees in the second, and is found the same way on words read backwards.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import Workspace

LETTERS = re.compile("[a-zÀ-ÿ]+")
LEAST_LETTERS, LEAST_OCCURRENCES = 6, 5
#: A near word this many times as frequent is taken for the right form.
LEADS_BY = 5


def _word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for text in batch.column("text").cast(pa.binary()):
            if text.is_valid:
                counts.update(LETTERS.findall(text.as_py().lower().decode()))
        words = [word for word in counts if len(word) >= LEAST_LETTERS]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([counts[word] for word in words], pa.int64())], ["word", "n"])


def vocabulary(documents: DataFrame) -> DataFrame:
    """Words of at least six letters and five occurrences in all texts, with their number ``n``.

    A-Z count as a-z; other capital letters differ from their small ones.
    """
    return (documents.select("text").mapInArrow(_word_batches, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= LEAST_OCCURRENCES))


class Acceptor:
    """The minimised automaton of some words, given sorted: equal sets of word endings share a state."""

    def __init__(self, words: list[str]):
        self.final: list[bool] = []
        self.arcs: list[tuple[tuple[str, int], ...]] = []
        known: dict[tuple, int] = {}
        # Letters of the current word whose states may still get arcs; the others are minimised.
        path: list[list] = [[False, []]]
        letters: list[str] = []

        def close(depth: int) -> None:
            while len(letters) > depth:
                final, arcs = path.pop()
                state = known.setdefault((final, tuple(arcs)), len(known))
                path[-1][1].append((letters.pop(), state))

        for word in words:
            shared = 0
            while shared < min(len(word), len(letters)) and word[shared] == letters[shared]:
                shared += 1
            close(shared)
            for letter in word[shared:]:
                letters.append(letter)
                path.append([False, []])
            path[-1][0] = True
        close(0)
        self.start = known.setdefault((path[0][0], tuple(path[0][1])), len(known))
        for final, arcs in known:
            self.final.append(final)
            self.arcs.append(arcs)

    def common(self, one: int, other: int, but: str = "") -> Iterator[str]:
        """Endings accepted from both states, without those that begin with the letter ``but``."""
        stack = [(one, other, "")]
        while stack:
            p, q, ending = stack.pop()
            if self.final[p] and self.final[q]:
                yield ending
            follow = dict(self.arcs[q])
            stack += [(x, follow[letter], ending + letter) for letter, x in self.arcs[p] if letter in follow and (ending or letter != but)]

    def one_edit_apart(self) -> Iterator[tuple[str, str]]:
        """Every pair of accepted words that differ by one inserted, deleted or replaced letter, once."""
        stack = [(self.start, "")]
        while stack:
            state, begun = stack.pop()
            arcs = self.arcs[state]
            for i, (letter, x) in enumerate(arcs):
                for other, y in arcs[i + 1:]:
                    yield from ((begun + letter + end, begun + other + end) for end in self.common(x, y))
                # In a run of equal letters the last one counts as inserted.
                yield from ((begun + letter + end, begun + end) for end in self.common(x, state, but=letter))
                stack.append((x, begun + letter))


def _partitions(words: DataFrame) -> DataFrame:
    """Each word in the partitions of its halves: ``part`` (shorter length of a pair, direction, shared half) and the ``rest``."""
    size = F.length("word")
    entries = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("m")).where(F.col("m") >= LEAST_LETTERS)
    half = F.floor(F.col("m") / 2).cast("int")
    tail = F.col("m") - half
    ways = F.array(
        F.struct(F.concat_ws(">", "m", F.left("word", half)).alias("part"), F.substring("word", half + 1, size).alias("rest")),
        F.struct(F.concat_ws("<", "m", F.right("word", tail)).alias("part"), F.reverse(F.left("word", size - tail)).alias("rest")))
    return entries.select("n", F.inline(ways))


def _pair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("part", "rest", "n"))))
    found: list[tuple] = []
    for part, members in groupby(rows, key=lambda row: row[0]):
        counts = {rest: n for _, rest, n in members}
        if len(counts) > 1:
            found += _near_words(part, counts)
        if len(found) > 50_000:
            yield _pairs(found)
            found = []
    yield _pairs(found)


def _pairs(found: list[tuple]) -> pa.RecordBatch:
    words, near, n = zip(*found) if found else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(near, pa.string()), pa.array(n, pa.int64())], ["word", "near", "near_n"])


def _near_words(part: str, counts: dict[str, int]) -> Iterator[tuple[str, str, int]]:
    """Both directions of each near pair of a partition, except those that another partition finds."""
    shorter, forward, half = re.match("([0-9]+)([<>])(.*)", part, re.S).groups()
    shorter = int(shorter)
    for pair in Acceptor(list(counts)).one_edit_apart():
        one, other = (half + rest if forward == ">" else rest[::-1] + half for rest in pair)
        if min(len(one), len(other)) == shorter and (forward == ">" or one[:shorter // 2] != other[:shorter // 2]):
            yield one, other, counts[pair[1]]
            yield other, one, counts[pair[0]]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (``word``, ``n``) one edit apart, in both directions: ``word``, ``near``, ``near_n``.

    Words are distinct and have at least six letters.  How many near words a word can have depends on
    its length and the alphabet, so pairs grow with the vocabulary, not with its square.
    """
    parts = _partitions(words).repartition("part").sortWithinPartitions("part", "rest")
    return parts.mapInArrow(_pair_batches, "word string, near string, near_n long")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """The corpus vocabulary with the right form of each word.

    Returns ``word``; ``form``, its most frequent near word (of equals the first in code-point order)
    if that is at least five times as frequent, else null; ``root``, where following forms from the
    word ends; ``n``; ``n_near``; and ``form_n``.  Null texts hold no words, and repeated rows count as
    often as they occur.  Without words the result is empty.
    """
    work = Workspace(documents.sparkSession, "spelling")
    words = work.save(vocabulary(documents), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = -F.col("best.rank") >= LEADS_BY * F.col("n")
    found = work.save(words.join(near, "word", "left").select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, -F.col("best.rank")).alias("form_n")), "forms")

    # Each step doubles how far a root lies ahead.  Forms grow fivefold, so the steps are few.
    roots, step = work.save(found.where("form is not null").select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step += 1
        moved = work.save(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{step}")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_spelling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants of the whole documents table."""
    return spelling_variants(spark.read.parquet(f"{tables_dir}/documents.parquet"))
