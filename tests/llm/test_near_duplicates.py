"""Near-duplicate groups against a comparison of all pairs of sets."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np

from tallyspark.llm.near_duplicates import may_be_similar, near_duplicates, sketches

SCHEMA = "doc_id long, text string, node long, band string"


def word_set(text: str | None) -> set:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def expected_groups(rows: list[tuple]) -> dict[int, int]:
    sets = {doc_id: word_set(text) for doc_id, text, *_ in rows}
    group = {doc_id: doc_id for doc_id in sets}
    links = [(a, b) for a, b in itertools.combinations(sorted(sets), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def edited(rng: random.Random, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def test_groups_match_all_pairs_comparison(spark):
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \t\n", "two words", "Two  WORDS", "É é", "é É", "x " * 30_000, "x " * 7]
    shared = [f"shared{i}" for i in range(60)]
    for _ in range(12):
        base = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([8, 40, 200]))]
        texts += [" ".join(edited(rng, base, rng.randrange(1 + len(base) // 30))) for _ in range(8)]
    texts += [" ".join(shared + [f"own{i}-{j}" for j in range(30)]) for i in range(40)]
    chain = [f"c{i}" for i in range(100)]
    texts += [" ".join(chain[i:] + [f"d{j}" for j in range(i)]) for i in range(0, 60, 6)]
    crowd = [f"crowd{i}" for i in range(120)]
    texts += [" ".join(edited(rng, crowd, rng.randrange(1, 6))) for _ in range(80)]
    rng.shuffle(texts)
    rows = [(i * 3 + 1, text, 7, "clash") for i, text in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in found} == expected_groups(rows)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(word_set(t)) for i, t, *_ in rows}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(4, "a b c d e f", 0, ""), (4, "a b c d e f", 0, ""), (None, "a b c d e f", 0, ""), (2, "A b c d e f", 0, "")]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found) == [(0, None, True), (2, 2, True), (4, 2, False), (4, 2, False)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sketches_follow_similarity():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 1000, np.uint64)
    other = np.concatenate([base[:850], rng.integers(0, 2**63, 150, np.uint64)])
    far = np.concatenate([base[:300], rng.integers(0, 2**63, 700, np.uint64)])
    sets = [np.sort(s) for s in (base, other, far, base[:1])]
    sizes = np.array([len(s) for s in sets])
    registers = sketches(np.repeat(np.arange(4), sizes), np.concatenate(sets), sizes)
    assert abs((registers[0] == registers[1]).mean() - 850 / 1150) < 0.12
    pairs = [(0, 1), (0, 2), (0, 3)]
    left, right = (np.array(side) for side in zip(*pairs))
    assert may_be_similar(registers[left], registers[right], sizes[left], sizes[right]).tolist() == [True, False, False]
