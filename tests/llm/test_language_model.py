"""Language-model scores against counts held in dictionaries."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyspark.llm import exchange
from tallyspark.llm.exchange import key_order
from tallyspark.llm.language_model import scored_documents

SCHEMA = "doc_id long, text string, chunk string, bucket int"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts: list[str | None]) -> list[float]:
    docs = [words(t) for t in texts]
    single, pair = Counter(w for d in docs for w in d), Counter(p for d in docs for p in zip(d, d[1:]))
    total, scores = sum(single.values()), []
    for d in docs:
        own, own_pair, score = Counter(d), Counter(zip(d, d[1:])), 0.0
        for i, w in enumerate(d):
            together = pair[d[i - 1], w] - own_pair[d[i - 1], w] if i else 0
            if together > 0:
                score += math.log(together / max(single[d[i - 1]] - own[d[i - 1]], together))
            else:
                score += math.log(0.4 * max(single[w] - own[w], 0.5) / max(total - len(d), 1))
        scores.append(score)
    return scores


def test_scores_match_dictionary_counts(spark, monkeypatch):
    monkeypatch.setattr(exchange, "CHUNK_BYTES", 3_000)
    rng = random.Random(2)
    texts: list[str | None] = [None, "", "\n", "alone", "The the THE", "the cat " * 2_000]
    texts += [" ".join(rng.choice(["The", "cat", "sat", "été", "on", f"w{rng.randrange(50)}"]) for _ in range(rng.choice([2, 30, 90]))) for _ in range(80)]
    texts += [texts[20]] * 3
    found = scored_documents(spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)], SCHEMA)).collect()
    scores = {r.doc_id: r for r in found}
    assert len(found) == len(texts)
    for i, score in enumerate(expected(texts)):
        assert scores[i].log_score == pytest.approx(score) and scores[i].n_words == len(words(texts[i]))
        assert (scores[i].mean_log_score is None) == (not words(texts[i]))


def test_empty_table(spark):
    assert scored_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_key_order_is_that_of_all_columns():
    rng = np.random.default_rng(4)
    for size in (0, 1, 2, 500):
        keys = [rng.integers(0, 4, size).astype(np.uint64) for _ in range(3)]
        order = key_order(keys)
        found = list(zip(*(k[order].tolist() for k in keys)))
        assert found == sorted(zip(*(k.tolist() for k in keys)))
