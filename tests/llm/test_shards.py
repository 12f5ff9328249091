"""Shard placement."""

from __future__ import annotations

from collections import Counter

import pytest

from vitalake.llm import shards


def test_even_slots_and_few_moves():
    names = [f"s{i}" for i in range(20)]
    before, after = shards.fill_slots(names, 10_007), shards.fill_slots(names[:-1], 10_007)
    counts = Counter(before)
    assert max(counts.values()) - min(counts.values()) <= 1
    assert sum(a != b and a != 19 for a, b in zip(before, after, strict=True)) < 0.05 * 10_007


@pytest.mark.parametrize(("names", "size"), [([], 7), (["a", "a"], 7), (["a", "b"], 8), (["a", "b", "c"], 2)])
def test_impossible_tables(names, size):
    with pytest.raises(ValueError, match="must be"):
        shards.fill_slots(names, size)


def test_rows_keep_their_place(docs, spark):
    frame = docs(["x"] * 500).union(spark.sql("select null, 'x', null, null, null")).selectExpr("*", "'old' as shard")
    placed = shards.place(frame, ["a", "b", "c"], 101)
    rows = {r["doc_id"]: r["shard"] for r in placed.collect()}
    assert placed.columns == frame.columns and len(rows) == 501 and set(rows.values()) == {"a", "b", "c"}
    assert {r["doc_id"]: r["shard"] for r in shards.place(frame.repartition(3), ["a", "b", "c"], 101).collect()} == rows
    assert shards.place(frame.where("false"), ["a"], 2).count() == 0
