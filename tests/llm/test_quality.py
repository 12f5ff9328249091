"""Quality scores on held-out texts, and on odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.conftest import ODD_TEXTS
from vitalake.llm import quality


def texts(n, seed):
    """Made-up prose (label 1), and the same with a sign after each word, in capitals or stuttering (label 0)."""
    rnd = random.Random(seed)
    for i in range(n):
        words = ["".join(rnd.choice(["an", "ti", "lo", "re", "us"]) for _ in range(rnd.randint(1, 4))) for _ in range(rnd.randint(20, 80))]
        if i % 2:
            yield 1, " ".join(words)
        else:
            yield 0, [" ".join(w + rnd.choice("#%&") for w in words), " ".join(words).upper(), " ".join(words[:1] * 50)][i // 2 % 3]


def test_tells_held_out_texts_apart(spark):
    frame = lambda seed: spark.createDataFrame([(i, t, label) for i, (label, t) in enumerate(texts(300, seed))], "doc_id long, text string, label int")
    first = frame(1)
    model = quality.fit(first, first)
    others = frame(2)
    found = others.select("label", quality.quality(others.text, model).alias("score")).collect()
    assert np.mean([(r["score"] >= 0.5) == r["label"] for r in found]) > 0.97


def test_scores_equal_the_average_of_all_vectors(spark, docs):
    rng = np.random.default_rng(1)
    model = quality.Model(rng.normal(size=(quality.ROWS, quality.SIZE)).astype(np.float32), rng.normal(size=(quality.SIZE, 2)), np.array([0.1, 0.4]))
    rows = docs([*ODD_TEXTS, "one one one two", "\x00 \x02\x03"])
    for r in rows.select("text", quality.quality(rows.text, model).alias("score")).collect():
        used, shares = quality.features(r["text"] or "")
        logits = shares @ model.vectors[used] @ model.weights + model.biases
        assert r["score"] == pytest.approx(1 / (1 + np.exp(logits[0] - logits[1])), abs=1e-4)


def test_without_labels_every_text_scores_a_half(spark, docs):
    rows = docs(["a b", None])
    model = quality.fit(rows, rows.selectExpr("doc_id", "cast(null as int) AS label"))
    assert [r[0] for r in rows.select(quality.quality(rows.text, model)).collect()] == [0.5, 0.5]
    assert rows.where("false").select(quality.quality(rows.text, model)).count() == 0
