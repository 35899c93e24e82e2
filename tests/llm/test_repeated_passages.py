"""Repeated passages against a dictionary of all 200-byte strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from tallyspark.llm import repeated_passages as passages

SCHEMA = "doc_id long, text string, row string, n int"


def expected(texts: list[str | None]) -> list[tuple]:
    rows = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + 200] for r in rows for i in range(len(r) - 199))
    result = []
    for r in rows:
        gone = bytearray(len(r))
        for i in range(len(r) - 199):
            if seen[r[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        spans = bytes(gone).replace(b"\0", b" ").split()
        result.append((len(r), sum(gone), len(spans), hashlib.sha256(bytes(b for b, g in zip(r, gone) if not g)).hexdigest()))
    return result


def test_matches_a_dictionary_of_all_passages(spark, monkeypatch):
    monkeypatch.setattr(passages, "CHUNK_BYTES", 4_000)
    monkeypatch.setattr(passages, "BUCKET_KEYS", 3_000)
    rng = random.Random(11)

    def text(n: int) -> str:
        return "".join(rng.choice("abcdé \n") for _ in range(n))

    shared = [text(n) for n in (150, 190, 200, 230, 500, 900)]
    texts: list[str | None] = [None, "", "a" * 199, "b" * 200, "c" * 201, "d" * 450, "ab" * 3_000, shared[4], shared[4], shared[1], shared[1]]
    texts += ["".join(rng.choice([text(rng.randrange(300)), rng.choice(shared)]) for _ in range(rng.randrange(1, 7))) for _ in range(90)]
    found = passages.repeated_passages(spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(found) == len(texts)
    results = {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), r.kept_sha256) for r in found}
    wrong = [(i, results[i], e) for i, e in enumerate(expected(texts)) if results[i] != e]
    assert not wrong, (len(wrong), wrong[:3])


def test_repeated_rows_and_empty_tables(spark):
    row = (1, "x y " * 60, "", 0)
    found = passages.repeated_passages(spark.createDataFrame([row, row, (None, "short", "", 0)], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, [tuple(s) for s in r.spans]) for r in found) == [(0, []), (1, [(0, 240)]), (1, [(0, 240)])]
    assert passages.repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
