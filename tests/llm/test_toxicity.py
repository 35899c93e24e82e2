"""Toxicity scores: accuracy on texts held out from learning, and odd rows."""

from __future__ import annotations

import os
import random

import pyarrow as pa
from pyspark.sql import functions as F

from tallyspark.llm.text import blocks
from tallyspark.llm.toxicity import grams, toxicity_scores, train, with_toxicity

DOCUMENTS = "doc_id long, text string, toxicity string, label int"


def test_runs_stay_inside_words_and_rows():
    block = next(blocks(pa.array(["Bad wordsmiths", "", "wo", None, "rdsxy"])))
    place, code = grams(block)
    found = [(int(p), int(c).to_bytes(8, "big").lstrip(b"\0").decode()) for p, c in zip(place, code)]
    assert found == [(4, " word"), (5, "words"), (6, "ordsm"), (7, "rdsmi"), (8, "dsmit"), (9, "smith"), (10, "miths"), (20, " rdsx"), (21, "rdsxy"),
                     (4, " wordsmi"), (5, "wordsmit"), (6, "ordsmith"), (7, "rdsmiths")]


def test_stems_are_learned_from_toxic_and_unlabelled_texts(spark):
    rng = random.Random(8)
    plain = [f"{a}{b}{c}" for a in ("lor", "mip", "dol", "set") for b in "aeiou" for c in ("nt", "mus", "ra")]
    rows, toxic = [], {}
    for i in range(900):
        words = [rng.choice(plain) for _ in range(60)]
        toxic[i] = int(rng.random() < 0.2)
        if toxic[i]:
            for _ in range(4):
                words[rng.randrange(60)] = f"grumb{rng.choice(plain)}"
        rows.append((i, " ".join(words), "clash", 1))
    odd = [(None, "grumbla", "", 1), (1001, None, "", 1), (1002, "", "", 1), (1003, "x" * 300_000, "", 1), (5, rows[5][1], "", 1)]
    documents = spark.createDataFrame(rows + odd, DOCUMENTS)
    labels = spark.createDataFrame([(i, t if i % 5 else None) for i, t in toxic.items()] + [(None, 1)], "doc_id long, toxic int")
    scores = with_toxicity(documents, train(documents, labels)).collect()
    assert len(scores) == 905 and all(0 <= r.toxicity <= 1 for r in scores)
    wrong = [r.doc_id for r in scores if r.doc_id is not None and (r.toxicity >= 0.3) != bool(toxic.get(r.doc_id, 0))]
    assert len(wrong) <= 9


def test_toxic_text_may_be_more_common_than_among_labels(spark):
    """Made-up texts: a tenth of the labels are toxic, but four tenths of the documents; a sixth of all is one toxic text."""
    rng = random.Random(3)
    plain = [f"{a}{b}{c}" for a in ("lor", "mip", "dol", "set") for b in "aeiou" for c in ("nt", "mus", "ra")]

    def text(toxic):
        words = [rng.choice(plain) for _ in range(60)]
        for _ in range(4 * toxic):
            words[rng.randrange(60)] = f"grumb{rng.choice(plain)}"
        return " ".join(words)

    toxic = {i: i % 10 == 0 if i < 800 else i % 5 < 3 for i in range(2000)}
    copied = " ".join(["grumblont"] * 30)
    rows = [(i, copied if i >= 800 and i % 5 == 0 else text(toxic[i]), "", 1) for i in toxic]
    labels = spark.createDataFrame([(i, int(toxic[i])) for i in range(800)], "doc_id long, toxic int")
    documents = spark.createDataFrame(rows, DOCUMENTS)
    found = {r.doc_id: r.toxicity >= 0.3 for r in with_toxicity(documents, train(documents, labels)).collect()}
    missed, wrong = (sum(found[i] != toxic[i] for i in toxic if toxic[i] == kind) for kind in (True, False))
    assert missed <= 0.03 * sum(toxic.values()) and wrong <= 20


def test_without_toxic_examples_nothing_is_toxic(spark):
    documents = spark.createDataFrame([(1, "a word", "", 0)], DOCUMENTS)
    model = train(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.toxicity < 0.01 for r in with_toxicity(documents, model).collect()] == [True]
    assert with_toxicity(documents.limit(0), model).count() == 0


def test_accuracy_on_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    found = toxicity_scores(spark, tables).where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").agg(F.count("*").alias("n")).collect()
    n = {(r.toxic, r.predicted): r.n for r in found}
    assert n[1, 1] >= 0.85 * (n[1, 1] + n.get((1, 0), 0)) and n.get((0, 1), 0) <= 0.02 * n[0, 0]
