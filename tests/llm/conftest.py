"""Fixtures for the corpus operators; the texts in these tests are made up."""

from __future__ import annotations

import pytest

from vitalake.llm.common import share_package

ODD_TEXTS = [None, "", " ", "a", "  two  spaces ", "tab\tand\nlines\n\n", "Ünïcode 漢字 🤖 ① é", "▁mark", "word " * 3000, "x" * 4000, "<s> </s>", "12 34"]


@pytest.fixture(scope="session", autouse=True)
def shared(spark):
    share_package(spark)


@pytest.fixture()
def docs(spark):
    """A frame of documents from texts, with extra columns whose names the operators use too."""

    def make(texts, **columns):
        rows = [(i, t, columns.get("lang", ["en"] * len(texts))[i], columns.get("source", ["src0"] * len(texts))[i], 7) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_tokens long")

    return make
