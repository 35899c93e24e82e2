"""Token ids against the tokenizer library, and packing against its bounds."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyspark.llm.packing import pack, packing_plan, token_pieces

SCHEMA = "doc_id long, text string, length string, offset int"


@pytest.fixture(scope="module")
def vocabulary() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_pieces_hold_the_tokenizer_ids_and_fill_sequences(spark, vocabulary):
    rng = random.Random(4)
    parts = ["the", "It's", " ", "  ", "\n", "\t ", "été", " ", " x", "12,5", "<|endoftext|>", "a" * 50, "漢字", "🙂", "don't", "　", "\x1c"]
    texts: list[str | None] = [None, "", " ", "\n\n", "word " * 9000]
    texts += ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.choice([3, 30, 900]))) for _ in range(150)]
    rows = [(i, text, "clash", 3) for i, text in enumerate(texts)] + [(1, "", "clash", 3)]
    tokenizer = Tokenizer.from_file(vocabulary)
    found = pack(token_pieces(spark.createDataFrame(rows, SCHEMA), vocabulary)).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.offset + r.length))
        assert r.length == len(r.ids) <= 1024 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted(by_doc[doc_id], key=lambda r: r.piece)
        if doc_id == 1:
            assert [r.ids for r in pieces] == [[2], [2]]
            continue
        assert [i for r in pieces for i in r.ids] == ids
        assert [r.piece for r in pieces] == list(range(len(pieces))) and all(r.length == 1024 for r in pieces[1:])
        assert [r.start for r in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
    for spans in by_sequence.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 1024 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


@pytest.mark.parametrize("size", [5, 2_000, 10**9])
def test_plan_holds_every_piece_near_the_lower_bound(size):
    rng = np.random.default_rng(size)
    lengths = np.unique(np.concatenate([rng.integers(1, 1025, 300), rng.integers(1, 300, 200)]))
    counts = rng.integers(1, max(size // 300, 2), len(lengths))
    plan = packing_plan(lengths, counts, 1024)
    assert (sum(times * pattern for times, pattern in plan) == counts).all()
    assert all(pattern @ lengths <= 1024 for _, pattern in plan)
    assert sum(times for times, _ in plan) <= 1.01 * (counts @ lengths) / 1024 + 3


def test_empty_table(spark, vocabulary):
    assert pack(token_pieces(spark.createDataFrame([], SCHEMA), vocabulary)).count() == 0
