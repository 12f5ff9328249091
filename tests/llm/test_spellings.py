"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from vitalake.llm import spellings


def near(a, b):
    """One letter inserted, deleted or replaced."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(n, times=5):
    found = {}
    for w in n:
        others = [x for x in n if near(w, x)]
        best = min(others, key=lambda x: (-n[x], x), default=None)
        found[w] = (best if best and n[best] >= times * n[w] else None, len(others))
    def root(w):
        return w if found[w][0] is None else root(found[w][0])
    return sorted((w, f, root(w), n[w], k, f and n[f]) for w, (f, k) in found.items())


@pytest.mark.parametrize("listed", [40_000, 300])
def test_equals_all_pairs(spark, monkeypatch, listed):
    monkeypatch.setattr(spellings, "LISTED", listed)
    monkeypatch.setattr(spellings, "TOGETHER", 500)
    rnd = random.Random(4)
    n = {"".join(rnd.choice("aéz") for _ in range(rnd.randint(6, 9))): int(5 ** rnd.uniform(1, 6)) for _ in range(900)}
    n |= {"abcdefgh" * 9: 5, "abcdefgh" * 8 + "abcdefg": 25}
    words = spark.createDataFrame(list(n.items()), "word string, n long")
    assert sorted(tuple(r) for r in spellings.with_forms(words).collect()) == expected(n)


def test_counts_runs_of_letters(spark, docs):
    texts = ["Straße straße STRASSE ÉTUDES", None, "", "x" * 7 + "1" + "x" * 7, "Letter-letters letter_ 漢字letter", "short"]
    words = spellings.runs(docs(texts).select("doc_id", "text"))
    got = {r["word"]: r["n"] for r in spellings.vocabulary(words, least_count=1).collect()}
    assert got == {"straße": 2, "strasse": 1, "Études": 1, "x" * 7: 2, "letter": 3, "letters": 1}


def test_no_words(spark):
    assert spellings.with_forms(spark.createDataFrame([], "word string, n long")).count() == 0
