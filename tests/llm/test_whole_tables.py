"""Results over whole tables against plain Python, written without the operators' methods."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyspark.llm import decontamination, near_duplicates, repeated_passages, vector_search


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def rows(frame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, frame.select(*columns).collect()))


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root) -> str:
    return f"{data_root}/{request.param}"


@pytest.fixture()
def texts(spark, tables) -> dict[int, str | None]:
    return dict(map(tuple, spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()))


def test_document_groups(spark, tables, texts):
    shingles, holders = {}, defaultdict(list)
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles[doc] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
        for shingle in shingles[doc]:
            holders[shingle].append(doc)
    group = {doc: doc for doc in texts}

    def root(doc: int) -> int:
        while group[doc] != doc:
            doc = group[doc]
        return doc

    for doc, own in shingles.items():
        for other, both in Counter(o for shingle in own for o in holders[shingle] if o < doc).items():
            if 100 * both >= 75 * (len(own) + len(shingles[other]) - both):
                low, high = sorted((root(doc), root(other)))
                group[high] = low
    want = sorted((doc, len(shingles[doc]), root(doc), root(doc) == doc) for doc in texts)
    assert rows(near_duplicates.document_groups(spark, tables), "doc_id", "n_shingles", "component_id", "kept") == want
    assert any(not kept for *_, kept in want)


def test_contaminated_documents(spark, tables, texts):
    def words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = defaultdict(set)
    for item, text in spark.read.parquet(f"{tables}/benchmark.parquet").select("item_id", "text").collect():
        phrase = words(text)
        for i in range(max(len(phrase) - 12, 1) if phrase else 0):
            windows[tuple(phrase[i:i + 13])].add(str(item))
    want = []
    for doc, text in texts.items():
        own, hit, items = words(text), set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(own) - size + 1):
                if found := windows.get(tuple(own[i:i + size])):
                    items |= found
                    hit.update(range(i, i + size))
        want.append((doc, len(own), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(own)))
    found = rows(decontamination.contaminated_documents(spark, tables), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert found == sorted(want) and any(r[-1] for r in want)


def test_document_passages(spark, data_root):
    tables = f"{data_root}/sf0.001"
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}
    seen = Counter(hash(text[i:i + 200]) for text in texts.values() for i in range(len(text) - 199))
    want = []
    for doc, text in texts.items():
        removed = np.zeros(len(text) + 2, bool)
        for i in range(len(text) - 199):
            if seen[hash(text[i:i + 200])] > 1:
                removed[i + 1:i + 201] = True
        kept = np.frombuffer(text, np.uint8)[~removed[1:-1]].tobytes()
        want.append((doc, len(text), len(text) - len(kept), int((removed[1:] & ~removed[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    found = rows(repeated_passages.document_passages(spark, tables), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert found == sorted(want) and any(r[2] for r in want)


def test_embedding_matches(spark, tables):
    table = spark.read.parquet(f"{tables}/embeddings.parquet")
    vector = next(f.name for f in table.schema if f.dataType.typeName() == "array")
    vectors = {i: [math.floor(256 * x) for x in v] for i, v in table.select("vec_id", vector).collect()
               if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids], np.int64)
    want = []
    for query in (i for i in ids.tolist() if i % 50 == 0):
        scores = matrix @ np.array(vectors[query], np.int64)
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:5]
        want += [(query, rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert rows(vector_search.embedding_matches(spark, tables), "query_id", "rank", "vec_id", "score") == sorted(want) and want
