"""The language model on made-up languages."""

from __future__ import annotations

import itertools
import random

import numpy as np

from vitalake.llm import language

SOUNDS = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "er"], "cc": ["ción", "ado", "que"]}


def text(rnd, name, n):
    return " ".join("".join(rnd.choices(SOUNDS[name], k=rnd.randint(1, 4))) for _ in range(n))


def test_forward_backward_equals_the_sum_over_all_paths():
    rng = np.random.default_rng(1)
    scores, switches = rng.normal(size=(1, 5, 3)), rng.normal(size=(3, 3))
    want, total = np.zeros((5, 3)), 0.0
    for path in itertools.product(range(3), repeat=5):
        p = np.exp(sum(scores[0, t, k] for t, k in enumerate(path)) + sum(switches[a, b] for a, b in zip(path, path[1:])))
        total += p
        for t, k in enumerate(path):
            want[t, k] += p
    got, _ = language.marginals(scores, np.ones((1, 5), bool), switches)
    assert np.allclose(got[0], want / total)


def test_held_out_texts_and_texts_without_letters(docs):
    rnd = random.Random(4)
    names = [n for n in SOUNDS for _ in range(30)]
    frame = docs([text(rnd, n, 40) for n in names] + [None, "x"], lang=names + ["aa", None])
    model = language.fit(frame)
    fresh = [text(rnd, n, 150) for n in SOUNDS] + [None, "", "12 !? ½ ②", text(rnd, "aa", 60) + " " + text(rnd, "bb", 20)]
    got = [(r["lang_pred"], r["score"]) for r in language.with_language(docs(fresh), model).orderBy("doc_id").collect()]
    assert [n for n, _ in got] == [*SOUNDS, "und", "und", "und", "aa"]
    assert all(0 <= s <= 1 for _, s in got) and 0.6 < got[-1][1] < 0.9


def test_nothing_to_learn_from(docs):
    empty = docs(["abc"], lang=[None])
    assert language.with_language(empty, language.fit(empty)).first()["lang_pred"] == "und"


def test_other_languages_are_unfamiliar(docs):
    rnd = random.Random(6)
    names = ["aa", "bb"] * 30
    model = language.fit(docs([text(rnd, n, 40) for n in names], lang=names), words_per_row=30)
    found = language.with_language(docs([text(rnd, n, 100) for n in SOUNDS]), model).orderBy("doc_id").collect()
    assert [r["familiar"] > 0.9 for r in found] == [True, True, False]
