"""Near words and their forms against a comparison of all pairs; words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from tallyspark.llm.spelling import Acceptor, spelling_variants


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    others = defaultdict(list)
    for a in words:
        for b in words:
            if a < b and near(a, b):
                others[a].append(b)
                others[b].append(a)
    form = {}
    for w, n in words.items():
        best = min(others[w], key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 5 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(others[w]), words.get(form[w])) for w, n in words.items()}


def results(spark, texts: list[str | None]) -> dict[str, tuple]:
    rows = spelling_variants(spark.createDataFrame([(text, 1, 2) for text in texts], "text string, word int, n int")).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: tuple(r)[1:] for r in rows}


def test_all_pairs_of_a_dense_vocabulary(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice("abé×") for _ in range(rng.choice([5, 6, 6, 7, 7, 8]))) for _ in range(500)} | {"a" * n for n in range(4, 14)}
    counts = {w: rng.choice([4, 5, 6, 25, 30, 150, 800]) for w in words}
    spelled = [w.replace("a", "A") if i % 3 else w for w, n in counts.items() for i in range(n)]
    rng.shuffle(spelled)
    texts = [" ".join(spelled[i:i + 97]) for i in range(0, len(spelled), 97)] + [None, "", "É 1 _"]
    found, wanted = results(spark, texts), expected(counts)
    assert found == wanted
    assert any(root not in (form, word) for word, (form, root, *_) in found.items() if form)


def test_long_words_and_no_words(spark):
    word = "abcdefghij" * 2000
    found = results(spark, [f"{word} " * 30, f"{word[:9000]}{word[9001:]} " * 5])
    assert found[word[:9000] + word[9001:]] == (word, word, 5, 1, 30) and found[word][0] is None
    assert results(spark, [None, "", "short words only"]) == {}


def test_acceptor_shares_endings():
    words = sorted(["talking", "walking", "talked", "walked"])
    own = Acceptor(words)
    assert len(own.arcs) < len(set("".join(words))) and Counter(own.one_edit_apart()) == Counter([("talked", "walked"), ("talking", "walking")])
