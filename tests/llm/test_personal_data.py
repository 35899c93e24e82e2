"""Personal data spans against plain regular expressions, and the learned credential kind.

All addresses, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tallyspark.llm.personal_data import BASE_KINDS, KINDS, estimate_reliability, masked, personal_data, personal_data_spans

SCHEMA = "doc_id long, text string, spans string, base int"
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text: str | None) -> list[tuple]:
    found = []
    for kind, pattern in enumerate((EMAIL, IP, CARD, PHONE)):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = [True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True,
                    12 <= len(digits) <= 19 and luhn(digits), 9 <= len(digits) <= 15][kind]
            if good:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_fixed_kinds_match_plain_regular_expressions(spark):
    rng = random.Random(6)
    parts = ["a.b@c.de", "@", ".", "-", "+", " ", "1", "22", "255.1.2.3", "256.1.1.1", "1.2.3.4.5.6.7.8", "é", "🙂", "x%y@z.q-r.s", "+49 (30) 1234-567",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "\n", "(", "word", "0", "00255.0.0.1", "@a.b", "+1"]
    texts: list[str | None] = [None, "", "+", "@" * 50, "a" * 60_000, "7 " * 30_000, ("1.2.3.4 " * 3000)]
    texts += ["".join(rng.choice(parts) for _ in range(rng.choice([5, 20, 80]))) for _ in range(400)]
    rows = [(i, text, "clash", 1) for i, text in enumerate(texts)] + [(2, "+", "clash", 1)]
    found = personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert [tuple(s) for s in r.spans if s.kind < len(BASE_KINDS)] == expected(texts[r.doc_id])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_counts_and_digest_over_whole_tables(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    wanted = []
    for r in rows:
        base = expected(r.text)
        counts = [sum(kind == k for _, kind, _ in base) for k in range(len(BASE_KINDS))]
        listed = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in base)
        wanted.append((r.doc_id, *counts, hashlib.sha256(listed.encode()).hexdigest()))
    found = personal_data_spans(spark, tables).drop("spans").collect()
    assert sorted(map(tuple, found)) == sorted(wanted)


def test_credentials_are_learned_and_masked(spark):
    rng = random.Random(7)
    rows = []
    for i in range(300):
        value = "".join(rng.choice("0123456789abcdef") for _ in range(32))
        rows.append((i, f'the set token = "{value}" was' if i % 3 == 0 else f"see page 2024{i:04d}x, or mail é@x a{i}@b.org now", "", 0))
    documents = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r for r in personal_data(documents, ["doc_id", "text"]).withColumn("clean", masked(F.col("text"), F.col("spans"))).collect()}
    assert {i for i, r in found.items() if any(KINDS[s.kind] == "credential" for s in r.spans)} == set(range(0, 300, 3))
    assert found[0].clean == 'the set token = "[CREDENTIAL]" was'
    assert found[1].clean == "see page 20240001x, or mail é@x [EMAIL] now"


def test_reliability_follows_the_labelers_that_agree():
    belief = estimate_reliability({(1, 1, -1): 90, (1, 1, 1): 85, (-1, -1, 1): 400, (-1, -1, -1): 410, (0, 1, 0): 5})
    assert belief[1, 1, -1] > 0.9 > 0.1 > belief[-1, -1, 1]


def test_plan_has_no_python(spark):
    found = personal_data(spark.createDataFrame([(1, "a@b.c", "", 0)], SCHEMA).limit(0))
    assert found.count() == 0 and "Python" not in found._jdf.queryExecution().toString()
