"""Fingerprints and the order of documents."""

from __future__ import annotations

import hashlib

from tests.llm.conftest import ODD_TEXTS
from vitalake.llm import digests


def test_edits_and_neighbours(docs):
    texts = [*ODD_TEXTS, *(f"document {i} has its own words {i * i} and {i**3}" for i in range(300)), "same text", "same text"]
    frame = docs(texts).selectExpr("doc_id * 17 - 900 as doc_id", "text", "doc_id as n_chars")
    got = sorted(digests.compare_with_edits(frame.repartition(7)).collect())
    plain = [t or "" for t in texts]
    for i, row in enumerate(got):
        text, after = plain[i], plain[(i + 1) % len(plain)]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (row["doc_id"], row["n_chars"]) == (i * 17 - 900, len(text))
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row["near_edited"] <= 1 and (row["near_next"] == 1) == (row["fingerprint"] == got[(i + 1) % len(got)]["fingerprint"])
    assert got[-1]["fingerprint"] == got[-2]["fingerprint"]


def test_one_document_and_none(docs):
    assert digests.compare_with_edits(docs(["abc def"])).first()["near_next"] == 1
    assert digests.compare_with_edits(docs(["abc"]).where("false")).count() == 0
