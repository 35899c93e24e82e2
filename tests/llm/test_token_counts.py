"""Token counts against the tokenizer library with the same vocabulary."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyspark.llm.text import blocks
from tallyspark.llm.token_counts import PieceCounter, count_rows, unigram_vocabulary, with_token_counts


def library(vocabulary: list[tuple[str, float]]) -> Tokenizer:
    padded = [("<unk>", 0.0), *vocabulary, *[(f"<0x{b:02X}>", 0.0) for b in range(256)]]
    lowest = min(score for _, score in vocabulary)
    tokenizer = Tokenizer(models.Unigram([(p, s if 0 < i <= len(vocabulary) else lowest) for i, (p, s) in enumerate(padded)], 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


def test_ties_and_unknown_characters_follow_the_library():
    rng = random.Random(1)
    pieces = {"▁", "a", "b", "▁a", *("".join(rng.choice("abcé") for _ in range(rng.randrange(2, 5))) for _ in range(40))}
    vocabulary = [(piece, -float(rng.randrange(1, 5))) for piece in sorted(pieces)]
    texts = ["", " ", "  ", "a", " a ", "\n", "é", "漢字a🙂"] + ["".join(rng.choice("abcé  x漢") for _ in range(rng.choice([3, 12, 60]))) for _ in range(600)]
    tokenizer = library(vocabulary)
    found = [n for block in blocks(pa.array(texts), 500) for n in count_rows(PieceCounter(vocabulary), block)]
    wrong = [(t, n, tokenizer.encode(t).tokens) for t, n in zip(texts, found) if len(tokenizer.encode(t).ids) != n]
    assert not wrong, wrong[:5]


def test_counts_of_whole_documents(spark, data_root):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "piece_bpe_32k.model")
    tokenizer = library(unigram_vocabulary(path))
    documents = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text", "lang")
    odd = spark.createDataFrame([(-1, None, ""), (-2, "", ""), (-3, "x" * 50_000, ""), (None, "a b", "")], documents.schema)
    rows = documents.union(odd).union(documents.limit(2))
    texts = {r.doc_id: r.text or "" for r in rows.collect()}
    found = with_token_counts(rows, path).collect()
    assert len(found) == rows.count() and all(r.n_tokens == len(tokenizer.encode(texts[r.doc_id]).ids) for r in found)
    assert with_token_counts(rows.limit(0), path).count() == 0
