"""The mix against a budget computed node by node."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from vitalake.llm import mixing, queries


def pour(budget, children):
    """Share a budget by weight among {name: (weight, capacity)}, filling up the ones that hold less."""
    got, left = {}, dict(children)
    while left:
        width = sum(w for w, _ in left.values())
        full = [n for n, (w, c) in left.items() if c <= budget * w / width]
        if not full:
            return got | {n: budget * w / width for n, (w, _) in left.items()}
        for n in full:
            got[n] = left[n][1]
            budget -= left.pop(n)[1]
    return got


def test_shortages_go_to_siblings_first(spark):
    rnd = random.Random(3)
    leaves = [(f"d{d}", f"l{i}", f"s{s}", 1, float(rnd.choice([0, 5, 40, 300, 2000]))) for d in range(3) for i in range(3) for s in range(4)]
    weights = {"domain": {"d0": 5.0, "d1": 2.0}, "language": {"l0": 3.0}, "origin": {"s1": 0.5}}
    frame = spark.createDataFrame(leaves, "domain string, language string, origin string, n_docs long, tokens double")
    total = 0.7 * 2 * sum(r[4] for r in leaves)
    got = {tuple(r[:3]): r["budget"] for r in mixing.leaf_budgets(frame, total, weights, 2).collect()}
    size = lambda *key: 2 * sum(r[4] for r in leaves if r[: len(key)] == key)
    for d, b in pour(total, {d: (weights["domain"].get(d, 1.0), size(d)) for d in ("d0", "d1", "d2")}).items():
        for i, c in pour(b, {i: (weights["language"].get(i, 1.0), size(d, i)) for i in ("l0", "l1", "l2")}).items():
            for s, e in pour(c, {s: (weights["origin"].get(s, 1.0), size(d, i, s)) for s in ("s0", "s1", "s2", "s3")}).items():
                assert abs(got[d, i, s] - e) < 1e-6 * total


def test_prefix_fills_the_budget_and_repeats_whole_epochs(docs):
    texts = ["w " * (i % 7 + 1) for i in range(3000)]
    frame = docs(texts, source=["src0" if i % 3 else "src1" for i in range(3000)])
    weights = {"origin": {"src0": 1.0, "src1": 2.0}}
    got = mixing.mix(frame, F.lit("web"), weights, max_epochs=3).collect()
    total = sum(i % 7 + 1 for i in range(3000))
    by = {s: sum(r["doc_id"] % 7 + 1 for r in got if r["source"] == s) for s in ("src0", "src1")}
    assert total / 3 - 7 <= by["src0"] <= total / 3 and 2 * total / 3 - 7 <= by["src1"] <= 2 * total / 3
    assert len({(r["doc_id"], r["mix_epoch"]) for r in got}) == len(got)
    first = {r["doc_id"] for r in got if r["source"] == "src1" and r["mix_epoch"] == 0}
    assert first == set(range(0, 3000, 3))
    assert sorted(got) == sorted(mixing.mix(frame.repartition(5), F.lit("web"), weights, max_epochs=3).collect())


def test_nulls_zero_weights_and_empty_tables(docs, spark):
    frame = docs([None, "a b", "c d", ""], lang=[None, "en", "de", None], source=[None, "src0", "src0", None])
    got = mixing.mix(frame, F.lit(None), {"language": {"de": 0.0}})
    assert {r["doc_id"] for r in got.collect()} == {0, 1, 3} and got.columns == [*frame.columns, "mix_epoch"]
    assert mixing.mix(frame.where("false"), F.lit("web"), {}).count() == 0
