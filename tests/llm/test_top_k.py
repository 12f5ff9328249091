"""Vector search against all scores."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from vitalake.llm import top_k


@pytest.mark.parametrize("block", [8192, 50])
def test_equals_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(top_k, "VECTORS", block)
    monkeypatch.setattr(top_k, "QUERIES", block)
    rnd = random.Random(8)
    rows = [(i, [rnd.gauss(0, 0.2) for _ in range(12)]) for i in range(400)]
    rows += [(400 + i, [0.5] * 12) for i in range(60)] + [(500, None), (501, [0.1, None]), (502, [float("nan")]), (503, [float("inf")]), (520, [1.0] * 3), (540, [])]
    vectors = top_k.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = {}
    for r in top_k.top_k(vectors, vectors.where("vec_id % 20 = 0"), k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = {}
    for q in (i for i in whole if i % 20 == 0):
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q]
        want[q] = [(-s, i) for s, i in sorted(scores)[:7]]
    assert got == want


@pytest.mark.parametrize("large", [1, 10**4, 3 * 10**7])
def test_every_way_of_scoring_is_exact(monkeypatch, large):
    """Few and many possible members, many ties, and numbers of each width."""
    monkeypatch.setattr(top_k, "ALONGSIDE", 64)
    rng = np.random.default_rng(large)
    vectors = np.concatenate([rng.integers(-9, 10, (500, 8)), np.full((300, 8), 4), np.zeros((30, 8), np.int64)]) * large
    ids = rng.permutation(len(vectors))
    for few in (0.0, 0.02, 1.0):
        monkeypatch.setattr(top_k, "FEW", few)
        asked, found, score = top_k.best(vectors[::9], ids[::9], vectors, ids, 5)
        for q, own in zip(vectors[::9], ids[::9], strict=True):
            want = sorted((-s, i) for s, i in zip((vectors @ q).tolist(), ids.tolist(), strict=True) if i != own)[:5]
            assert [(-s, i) for s, i in zip(score[asked == own].tolist(), found[asked == own].tolist(), strict=True)] == want


def test_fewer_vectors_than_results(spark):
    vectors = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "vec_id long, v array<long>")
    assert [tuple(r) for r in top_k.top_k(vectors, vectors.where("vec_id = 0")).collect()] == [(0, 1, 1, 11)]
    assert top_k.top_k(vectors.where("false"), vectors.where("false")).count() == 0
