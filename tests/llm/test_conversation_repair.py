"""Conversation repair against a search over all edits; the turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from functools import cache

import pytest

from tallyspark.llm import conversation_repair
from tallyspark.llm.conversation_repair import repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string, at int, audit string"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
ROLES = {"u": "user", "a": "assistant"}


def repair(rows: list[tuple]) -> tuple:
    """Everything expected of one conversation, from its (turn, role, text) rows."""
    rows = sorted(((t, r or (" " if r is None else ""), " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.strip("\x20\x09\x0a\x0b\x0c\x0d")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i: int, state: str, room: int = 2) -> tuple:
        """Cost, audit and repaired turns from turn i on, with at most ``room`` turns added before it."""
        options = [(0, "", ())] if i == len(rows) and state in ("", "a") else []

        def use(price, edit, following, turn=()):
            cost, audit, turns = following
            options.append((price + cost, edit + audit, turn + turns))

        fresh = "a" if state == "u" else "u"
        if room:
            use(5, "I", best(i, fresh, room - 1), ((ROLES[fresh], ""),))
        if i < len(rows):
            _, role, text = rows[i]
            use(2, "D", best(i + 1, state))
            if faults[i] in ("", "truncated"):
                extra = 5 * (faults[i] == "truncated")
                if (state, role[:1]) in NEXT:
                    use(extra, "K", best(i + 1, role[0]), ((role, text),))
                use(1 + extra, "R", best(i + 1, fresh), ((ROLES[fresh], text),))
        return min(options, default=(10**9, "", ()))

    cost, audit, turns = best(0, "")
    numbers = [t for t, *_ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    text = "\n".join(f"{role}:{text}" for role, text in turns)
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


def expected(rows) -> dict:
    own = defaultdict(list)
    for conv, *turn in rows:
        own[conv].append(tuple(turn))
    return {conv: repair(turns) for conv, turns in own.items()}


@pytest.mark.parametrize("block", [1 << 15, 4])
def test_matches_a_search_over_all_edits(spark, monkeypatch, block):
    """With small blocks most conversations are chained from several."""
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", block)
    rng = random.Random(9)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "", None, "u"]
    texts = ["Yes.", "No!", "Why?", "and then", "a. \n", "", " ", None, "é", "\x0b", "Well. "] + [f"Turn {i}." for i in range(20)]
    rows = [(conv, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts)) for conv in range(250) for _ in range(rng.randrange(1, 14))]
    rows += [(1000, i, ("user", "assistant")[i % 2], f"Number {i}" + "." * (i % 7 > 0)) for i in range(150)] + [(1001, 3, "user", "Again.")] * 40
    turns = spark.createDataFrame([(*r, 1, "clash") for r in rows] + [(None, 1, "user", "Lost.", 1, "")], SCHEMA)
    ids = spark.createDataFrame([(conv,) for conv in [*range(250), 1000, 1001, 5000, None]], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repaired_conversations(turns, ids).collect()}
    assert found.pop(5000) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    wanted = expected(rows)
    assert {k: (found.get(k), v) for k, v in wanted.items() if found.get(k) != v} == {} and len(found) == len(wanted)


def test_no_turns(spark):
    assert repaired_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
