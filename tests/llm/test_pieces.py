"""Token counts and ids against the SentencePiece library."""

from __future__ import annotations

import random

import pytest
import sentencepiece

from tests.llm.conftest import ODD_TEXTS
from vitalake.llm import pieces
from vitalake.llm.queries import model_path


@pytest.fixture(scope="module")
def model():
    return pieces.read_model(model_path())


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def texts():
    rnd = random.Random(2)
    return ODD_TEXTS + ["".join(rnd.choice("abcdeht .,\n=-▁é漢 the in ") for _ in range(rnd.randint(1, 90))) for _ in range(400)]


def test_counts_equal_the_library(docs, model, library):
    got = {r["doc_id"]: r for r in pieces.count_tokens(docs(texts()), model, limit=50).collect()}
    for i, text in enumerate(texts()):
        n = len(library.encode(text or ""))
        assert (got[i]["n_tokens"], got[i]["n_bytes"], got[i]["over_limit"]) == (n, len((text or "").encode()), n > 50)


def test_ids_equal_the_library_and_decode_to_the_text(docs, model, library):
    got = {r["doc_id"]: r for r in pieces.encode_documents(docs(texts()), model).collect()}
    for i, text in enumerate(texts()):
        assert got[i]["token_ids"] == library.encode(text or "")
        assert got[i]["restored"] == ("▁" not in (text or ""))


def test_each_text_is_encoded_once(docs, model, capsys):
    pieces.encode_documents(docs(["a"]), model).explain()
    steps = [line for line in capsys.readouterr().out.splitlines() if "ArrowEvalPython" in line]
    assert len(steps) == 1 and steps[0].count("coalesce(text") == 1


def test_empty_table(docs, model):
    assert pieces.encode_documents(docs(["a"]).where("false"), model).count() == 0
