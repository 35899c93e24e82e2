"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

The unlabelled texts hold toxic ones too, so they are no negative examples.  The risk of a
classifier is therefore estimated as the class prior times its loss on toxic examples, plus its
loss as negatives on unlabelled text minus the toxic share of that loss, which never falls below
zero.  Features are runs of five and eight bytes of lower-cased words, so stems count in any
inflection, also those that only a longer run tells from common syllables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import LOWER, Block, blocks

#: Most texts of each kind that a model is fitted on; they are chosen by a hash of their id.
TOXIC_SAMPLE, UNLABELLED_SAMPLE = 2_000, 4_000
FEATURES, MIN_TOXIC_TEXTS = 1_024, 3
THRESHOLD = 0.3
GRAMS = (5, 8)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

#: Letters, digits and non-ASCII bytes stay; everything else separates words.
WORD_LETTERS = LOWER.copy()
WORD_LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = 32


@dataclass
class ToxicityModel:
    """Weights of byte runs, sorted by their codes, and the score of a text without any."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, block: Block) -> np.ndarray:
        row, gram, amount = present(block, self.grams)
        total = self.bias + np.bincount(row, self.weights[gram] * amount, minlength=block.rows)
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Places and codes of all runs inside a word or from the space before it.

    Rows are set apart by a space each, so row i begins at place ``offsets[i] + i``.
    """
    n = len(block.data) + block.rows
    data = np.full(n + max(GRAMS), 32, np.uint64)
    data[np.arange(len(block.data)) + np.repeat(np.arange(1, block.rows + 1), np.diff(block.offsets))] = WORD_LETTERS[block.data]
    code, whole = data[:n].copy(), np.ones(n, bool)
    places, codes = [], []
    for i in range(1, max(GRAMS)):
        code <<= np.uint64(8)
        code |= data[i:n + i]
        whole &= data[i:n + i] != 32
        if i + 1 in GRAMS:
            places.append(np.flatnonzero(whole))
            codes.append(code[places[-1]])
    return np.concatenate(places), np.concatenate(codes)


def present(block: Block, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and index in ``chosen`` of the chosen runs that a block holds, with 1 + log2 of how often."""
    place, code = grams(block)
    if not len(chosen) or not len(code):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    maybe = np.zeros(1 << 16, bool)
    maybe[(chosen * MULTIPLIER) >> np.uint64(48)] = True
    near = np.flatnonzero(maybe[(code * MULTIPLIER) >> np.uint64(48)])
    place, code = place[near], code[near]
    at = np.minimum(np.searchsorted(chosen, code), len(chosen) - 1)
    hit = chosen[at] == code
    row = np.searchsorted(block.offsets + np.arange(block.rows + 1), place[hit], "right") - 1
    pair, times = np.unique(row * len(chosen) + at[hit], return_counts=True)
    return pair // len(chosen), pair % len(chosen), 1 + np.log2(times)


def text_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs, ascending, and the number of texts that hold each."""
    codes, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for first in range(0, len(texts), 200):
        own = [np.unique(grams(block)[1]) for text in texts[first:first + 200] for block in blocks(pa.array([text], pa.string()), len(text) * 4 + 1)]
        new, n = np.unique(np.concatenate(own), return_counts=True)
        codes, place = np.unique(np.concatenate([codes, new]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, n])).astype(np.int64)
    return codes, counts


def fit(toxic: list[str], unlabelled: list[str], prior: float) -> ToxicityModel:
    """Fit weights by gradient descent on the non-negative risk.

    ``prior`` is the toxic share of the unlabelled texts.  If it is too low, the surplus is learned
    as harmless.
    """
    if not toxic or not unlabelled:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -500.0)
    code, n_toxic = text_counts(toxic)
    code, n_toxic = code[n_toxic >= MIN_TOXIC_TEXTS], n_toxic[n_toxic >= MIN_TOXIC_TEXTS]
    elsewhere = np.zeros(len(code))
    for block in blocks(pa.array(unlabelled, pa.string())):
        elsewhere += np.bincount(present(block, code)[1], minlength=len(code))
    toxic_rate, base_rate = n_toxic / len(toxic), (elsewhere + 1) / (len(unlabelled) + 1)
    gain = toxic_rate * np.log(toxic_rate / base_rate)
    best = np.argsort(-gain, kind="stable")[:FEATURES]
    chosen = np.sort(code[best[gain[best] > 0]])
    x = []
    for texts in (toxic, unlabelled):
        matrix = np.zeros((len(texts), len(chosen)), np.float32)
        for block in blocks(pa.array(texts, pa.string())):
            row, gram, amount = present(block, chosen)
            matrix[block.first + row, gram] = amount
        x.append(matrix)
    return ToxicityModel(chosen, *_descend(*x, prior))


def _descend(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    weights, bias = np.zeros(toxic.shape[1]), float(np.log(prior / (1 - prior)))
    moments = np.zeros((2, len(weights) + 1))
    for step in range(1, steps + 1):
        p_toxic, p_unlabelled = (1 / (1 + np.exp(-(m @ weights + bias))) for m in (toxic, unlabelled))
        negative_risk = -np.log1p(-np.minimum(p_unlabelled, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(p_toxic, 1 - 1e-9)).mean()
        as_toxic = -prior * (1 - p_toxic) / len(toxic)
        if negative_risk >= 0:
            on_toxic, on_unlabelled = as_toxic - prior * p_toxic / len(toxic), p_unlabelled / len(unlabelled)
        else:
            on_toxic, on_unlabelled = prior * p_toxic / len(toxic), -p_unlabelled / len(unlabelled)
        gradient = np.append(on_toxic @ toxic + on_unlabelled @ unlabelled + decay * weights, on_toxic.sum() + on_unlabelled.sum())
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.999 * moments[1] + 0.001 * gradient**2
        change = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return weights, float(bias)


def held_out(doc_id) -> F.Column:
    """Documents whose labels are never learned from: a quarter, by a checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on documents that are not held out.

    Toxic examples are documents whose ``labels.toxic`` is 1.  The unlabelled ones are drawn from all
    documents with a label, whatever it says: only of these is the toxic share, the class prior,
    known.  Among other documents toxic text may be more or less common.  At most TOXIC_SAMPLE and
    UNLABELLED_SAMPLE texts reach the driver.  Without toxic examples every score is 0.
    """
    open_labels = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
    prior = open_labels.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    prior = min(max(prior, 0.001), 0.9)

    def sample(ids: DataFrame, most: int) -> list[str]:
        chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).collect()
        return [r.text or "" for r in sorted(rows, key=lambda r: r.doc_id)]

    return fit(sample(open_labels.where("toxic = 1"), TOXIC_SAMPLE), sample(open_labels, UNLABELLED_SAMPLE), prior)


def with_toxicity(documents: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """Add each text's score from 0 to 1; a null or empty text gets that of a text without any
    telling words.  A column that already has the name is replaced."""
    documents = documents.drop(name)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.empty(0), *(shared.value.score(block) for block in blocks(batch.column("text")))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], names=[*batch.schema.names, name])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(score, f"{columns}, `{name}` double")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the whole documents table with a model fitted on the labels table."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = with_toxicity(documents.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
