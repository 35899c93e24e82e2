"""Repeated lines against a plain count over all documents; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tallyspark.llm.line_dedup import CuckooFilter, LineIndex, unrepeated_documents, without_surplus


def key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\x09\x0a\x0b\x0c\x0d"))


def expected(rows: list[tuple]) -> dict:
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or doc_id == max(holders[key(x)])]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def made_up(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    pool = [f"Line number {i} of a notice" for i in range(30)] + ["é" * 19, "é" * 20, "É" * 20, "x" * 19, " short ", "", "\r"]

    def text():
        return "\n".join(rng.choice(["", " ", "\t"]) + rng.choice([str.upper, str])(rng.choice(pool)) + rng.choice(["", "\r"]) for _ in range(rng.randrange(9)))

    return [(i, text()) for i in range(n)] + [(n, None), (n + 1, ""), (n + 2, "The page is long enough\n" * 20_000)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_plain_count_over_whole_tables(spark, data_root, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()]
    found = {r.doc_id: tuple(r)[1:] for r in unrepeated_documents(spark, f"{data_root}/{folder}").collect()}
    assert found == {k: (n, dropped, hashlib.sha256(text.encode()).hexdigest()) for k, (n, dropped, text) in expected(rows).items()}
    assert any(dropped for _, dropped, _ in found.values())


def test_insertions_and_deletions_can_be_undone(spark, scratch):
    rows = made_up(1, 60)
    documents = spark.createDataFrame([(i, text, "clash", "other") for i, text in rows], "doc_id long, text string, n_lines string, `a.b` string")
    index = LineIndex(spark, f"{scratch}/index")

    def holds(wanted: list[tuple]) -> None:
        cut = without_surplus(documents.where(documents.doc_id.isin([i for i, _ in wanted])), index.surplus())
        assert cut.columns == ["doc_id", "a.b", "text", "n_lines", "n_dropped"]
        assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in cut.collect()} == expected(wanted)

    index.insert(documents.where("doc_id % 3 > 0"))
    holds([r for r in rows if r[0] % 3])
    index.insert(documents.where("doc_id % 3 = 0"))
    holds(rows)
    index.delete(documents.where("doc_id > 20"))
    holds(rows[:21])
    index.insert(documents.where("doc_id > 20"))
    holds(rows)


def test_nothing_to_index(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string")
    index = LineIndex(spark, f"{scratch}/index")
    index.insert(empty)
    assert without_surplus(empty, index.surplus()).count() == 0
    index.insert(spark.createDataFrame([(None, "a line without any document\n" * 3)] * 3, "doc_id long, text string"))
    assert index.surplus().count() == 0


def test_filter_holds_members_through_growth_and_deletion():
    rng = np.random.default_rng(4)
    a, b, c, d = (rng.integers(-2**63, 2**63 - 1, 5000, np.int64) for _ in range(4))
    own = CuckooFilter.sized(1000)
    own.insert(a[:1000], b[:1000])
    own.insert(a[1000:], b[1000:])
    assert own.contains(a, b).all() and own.contains(c, d).mean() < 0.01 and len(own.layers) > 1
    own.delete(a[::2], b[::2])
    assert own.contains(a[1::2], b[1::2]).all() and own.contains(a[::2], b[::2]).mean() < 0.01
    assert CuckooFilter(own.buckets, own.data()).contains(a[1::2], b[1::2]).all()
