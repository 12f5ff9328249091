"""Merkle manifests against a plain recursive computation."""

from __future__ import annotations

import hashlib

import pytest

from vitalake.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def root(nodes):
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.mark.parametrize("levels", [4, 1])
def test_roots_and_proofs(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    sizes = {None: 1, "": 9, "=": 3, "de": 8, "en": 700, "ß": 65}
    rows = [(i * 11 % n, lang, digest(f"{lang}{i * 11 % n}"), "kept") for lang, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "id long, lang string, leaf string, root string").repartition(7)
    found = manifest.manifest(frame, "lang", "id", "leaf")
    folded = manifest.folded(found.leaf, found.proof)
    got = found.select("*", folded.alias("folded"), manifest.proof_digest(found.proof).alias("d")).collect()
    subroots = {lang: root([digest(f"{lang}{i}") for i in range(n)]) for lang, n in sizes.items()}
    assert len(got) == len(rows)
    assert {(r["lang"], r["subroot"]) for r in got} == set(subroots.items())
    assert {r["root"] for r in got} == {root(list(subroots.values()))} == {r["folded"] for r in got}
    assert all(r["d"] == digest("".join(p["before"] + p["after"] for p in r["proof"])) for r in got)


def test_one_row_repeated_rows_and_none(spark):
    frame = spark.createDataFrame([(1, "a", "x")], "id int, lang string, leaf string")
    (one,) = manifest.manifest(frame, "lang", "id", "leaf").collect()
    assert (one["subroot"], one["root"], one["proof"]) == ("x", "x", [])
    twice = manifest.manifest(frame.union(frame), "lang", "id", "leaf").collect()
    assert [r["root"] for r in twice] == [digest("xx")] * 2
    assert manifest.manifest(frame.where("false"), "lang", "id", "leaf").count() == 0


def test_record_digest_tells_null_from_text(spark):
    frame = spark.createDataFrame([(None, 5), ("-", 5), ("ß", None)], "a string, b int")
    got = [r[0] for r in frame.select(manifest.record_digest(frame.a, frame.b)).collect()]
    assert got == [digest("-1:5"), digest("1:-1:5"), digest("2:ß-")]
