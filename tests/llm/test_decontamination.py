"""Benchmark phrases in documents, against a search of every window at every place."""

from __future__ import annotations

import random
import re
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tallyspark.llm import decontamination
from tallyspark.llm.decontamination import benchmark_overlap
from tallyspark.llm.fm_index import FMIndex

DOCUMENTS, BENCHMARK = "doc_id long, text string, row string, items int", "item_id long, text string, doc_id int"


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text: str | None, benchmark: list[tuple]) -> tuple:
    own, hit, items = words(text), set(), set()
    for item_id, phrase, _ in benchmark:
        item = words(phrase)
        size = min(13, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                items.add(str(item_id))
    return len(own), len(hit), sorted(items), bool(hit) and 20 * len(hit) >= len(own)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    text = np.concatenate([np.append(rng.integers(1, 4, n), 0) for n in (50, 1, 7, 200, 3)])
    index = FMIndex(text)
    for size in (1, 2, 5):
        phrases = np.unique(rng.integers(1, 5, (40, size)), axis=0)
        which, position = index.find(phrases)
        found = sorted(zip(which.tolist(), position.tolist()))
        assert found == [(k, i) for k, p in enumerate(phrases) for i in range(len(text) - size + 1) if (text[i:i + size] == p).all()]


@pytest.mark.parametrize("part_bytes", [8 << 20, 400])
def test_overlap_matches_a_search_of_all_windows(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    rng = random.Random(2)
    vocabulary = ["The", "of", "Été", "x1", "and", "it", "ñ", "7"]
    benchmark: list[tuple] = [(i, ", ".join(rng.choice(vocabulary) for _ in range(rng.choice([1, 5, 13, 20, 40]))), 0) for i in range(12)]
    benchmark += [(90, None, 0), (91, "?! ", 0), (92, benchmark[3][1], 0)]
    texts: list[str | None] = [None, "", "...", "the of " * 20_000]
    for _ in range(60):
        parts = [rng.choice(benchmark)[1] or "" if rng.random() < 0.4 else " ".join(f"{rng.choice(vocabulary)}{rng.choice(['', '', 'q'])}" for _ in range(30))
                 for _ in range(rng.randrange(1, 6))]
        texts.append(" - ".join(parts))
    rows = [(i, text, "clash", 1) for i, text in enumerate(texts)]
    found = benchmark_overlap(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(benchmark, BENCHMARK)).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found} == {i: expected(t, benchmark) for i, t, *_ in rows}
    for r in found:
        text = texts[r.doc_id] or ""
        assert [words(text[s.start:s.end]) for s in r.spans] == [words(text)[s.first_word:s.end_word] for s in r.spans]


def test_empty_tables(spark):
    nothing, one = spark.createDataFrame([], BENCHMARK), spark.createDataFrame([(1, "a b", "", 0)] * 2, DOCUMENTS)
    assert [(r.n_words, r.n_hit) for r in benchmark_overlap(one, nothing).collect()] == [(2, 0), (2, 0)]
    assert benchmark_overlap(one.limit(0), spark.createDataFrame([(1, "a b", 0)], BENCHMARK)).count() == 0


def test_search_memory_does_not_grow_with_a_batch():
    # Made-up words: four times as many bytes as one search takes at once.
    draw = random.Random(1)
    vocabulary = [f"word{i}" for i in range(2000)]
    phrases = decontamination.Phrases([(str(i), " ".join(draw.choices(vocabulary, k=40))) for i in range(100)])
    texts = [" ".join(draw.choices(vocabulary, k=1000)) for _ in range(600)]
    batch = pa.RecordBatch.from_arrays([pa.array([0] * 600), pa.array(range(600)), pa.array(texts)], ["row", "doc_id", "text"])
    tracemalloc.start()
    try:
        assert sum(found.num_rows for found in decontamination._searcher(SimpleNamespace(value=phrases))([batch])) == 600
        assert tracemalloc.get_traced_memory()[1] < 40_000_000
    finally:
        tracemalloc.stop()
