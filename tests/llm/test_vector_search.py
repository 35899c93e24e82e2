"""Top matches against scores of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tallyspark.llm import vector_search
from tallyspark.llm.vector_search import top_matches, top_of_shard, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, score int, id string"


def test_matches_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 40)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 3)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.3) for _ in range(12)] for _ in range(5)]
    rows = [(i, [rng.gauss(c, 0.03) for c in rng.choice(centres)], 1, "x") for i in range(300)]
    rows += [(300 + i, rows[7][1], 1, "x") for i in range(20)]
    odd = [(400, None, 1, ""), (450, [1.0, None], 1, ""), (500, [math.nan] * 12, 1, ""), (550, [math.inf], 1, ""), (None, [0.1] * 12, 1, ""), (600, [], 1, ""), (650, [0.9], 1, ""), rows[3]]
    frame = whole_vectors(spark.createDataFrame(rows + odd, SCHEMA))
    found = top_matches(frame, frame.where("id % 50 = 0")).collect()
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, *_ in rows + [odd[5], odd[6]]}
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(tuple(r) for r in found) == sorted(expected)


@pytest.mark.parametrize("size", [3, 1_000, 2**26])
def test_early_stops_lose_nothing(size):
    rng = np.random.default_rng(size % 97)
    vectors = (rng.standard_t(2, (500, 16)) * size / 10).astype(np.int64)
    queries = vectors[:40]
    row, column, score = top_of_shard(queries, np.arange(40), vectors, np.arange(500), 5)
    exact = queries.astype(object) @ vectors.T.astype(object)
    for q in range(40):
        best = sorted((-exact[q, v], v) for v in range(500) if v != q)[:5]
        assert [(-s, v) for s, v in best] == list(zip(score[row == q].tolist(), column[row == q].tolist()))


def test_empty_tables(spark):
    frame = whole_vectors(spark.createDataFrame([], SCHEMA))
    assert top_matches(frame, frame).count() == 0
    one = whole_vectors(spark.createDataFrame([(50, [1.0], 0, "")], SCHEMA))
    assert top_matches(one, one).count() == 0
