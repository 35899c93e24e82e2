"""The pipeline's stages on a few made-up documents, among them rows with nulls."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(9)

    def text(n=60):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))

    exam = text(20)
    docs = [(i, text(), "en", "s", 1, i) for i in range(60)]
    docs += [(100 + i, f"{text(30)} grumblestump {text(5)} grumblestump {text(20)}", "en", "s", 1, i) for i in range(20)]
    docs += [(200, docs[5][1], "en", "s", 1, 0), (201, docs[6][1] + " more", "en", None, 1, 0), (202, f"{text(20)} {exam}", None, "s", 1, 0),
             (203, f"{text(20)} mail me@home.org", "en", "s", 1, 0), (204, None, None, None, None, None), (None, text(), "en", "s", 1, 0)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, toxicity int"
    spark.createDataFrame(docs, columns).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(100 <= i < 120)) for i in [*range(60), *range(100, 120)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, exam)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    left = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch)
        kept[name] = {r.doc_id: r for r in left.collect()}
        assert left.columns == ["doc_id", "text", "lang", "source", "n_chars", "toxicity"]
    clean = {*range(60), 203, 204, None}
    assert set(kept["toxicity"]) == clean | {200, 201, 202}
    assert set(kept["near duplicates"]) == clean | {202}
    assert set(kept["decontamination"]) == set(kept["personal data"]) == clean
    assert kept["personal data"][203].text.endswith("mail [EMAIL]") and kept["personal data"][203].n_chars == len(kept["personal data"][203].text)
    assert kept["personal data"][3] == kept["toxicity"][3] and kept["personal data"][204].text is None

    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == clean


def test_rows_without_or_with_repeated_ids_are_told_apart(spark, scratch):
    rng = random.Random(10)

    def text(n=60):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))

    exam, copied, clean, other = text(20), text(), text(), text()
    spark.createDataFrame([(1, exam)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    schema = "doc_id long, text string"

    copies = spark.createDataFrame([(None, copied), (7, copied), (7, copied), (7, clean), (9, copied), (None, other), (None, other), (None, None)], schema)
    left = corpus_pipeline.drop_near_duplicates(spark, copies, scratch)
    assert sorted(map(str, left.collect())) == sorted(map(str, spark.createDataFrame([(7, copied), (7, clean), (None, other), (None, None)], schema).collect()))

    exams = spark.createDataFrame([(None, f"{text(20)} {exam}"), (3, f"{text(20)} {exam}"), (3, clean), (None, other)], schema)
    left = corpus_pipeline.drop_contaminated(spark, exams, scratch)
    assert {(r.doc_id, r.text) for r in left.collect()} == {(3, clean), (None, other)}
