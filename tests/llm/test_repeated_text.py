"""Repeated passages."""

from __future__ import annotations

from tests.llm.conftest import ODD_TEXTS
from vitalake.llm.repeated_text import without_repeats


def sentences(name, n):
    return " ".join(f"The {name} number {i} stands here alone." for i in range(n))


def test_later_passages_go_and_offsets_stay(docs):
    passage = sentences("passage", 8)
    texts = [f"{sentences('first', 3)} {passage} {sentences('end', 2)}", f"{sentences('second', 4)} {passage.upper()}\n{sentences('tail', 2)}", sentences("clean", 9), "Short line here now.", "Short line here now.", passage, *ODD_TEXTS]
    got = {r["doc_id"]: r for r in without_repeats(docs(texts)).collect()}
    assert len(got) == len(texts)
    for i in (0, 2, 3, *range(6, len(texts))):
        if i != 6 + ODD_TEXTS.index("word " * 3000):
            assert got[i]["text"] == texts[i] and got[i]["removed"] == []
    assert "PASSAGE" not in got[1]["text"] and "tail number 1" in got[1]["text"]
    (span,) = got[1]["removed"]
    assert texts[1][span["start"] : span["end"]].strip() == passage.upper()
    assert got[4]["text"] == "" and got[5]["text"] == ""


def test_every_later_line_and_sentence_goes(docs):
    line, short = "One short line that many have.", "Yes."
    texts = [f"{line}\n{short}\nAlpha stands here alone.", f"Beta is new here. Hm.\n{line}\n{short}\nGamma is new here.", f"Delta is new here. {line} Dr. Alpha stands here alone."]
    got = [r["text"] for r in without_repeats(docs(texts)).orderBy("doc_id").collect()]
    assert got == [texts[0], "Beta is new here. Hm.\nGamma is new here.", "Delta is new here. Dr. "]


def test_copied_parts_of_long_sentences_go(docs):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    texts = [f"{words('a', 9)} {words('copied', 60)} {words('b', 9)}.", f"{words('c', 30)} {words('copied', 60)} {words('d', 30)}.", "again " * 100, "Hey! " * 100]
    got = [r["text"] for r in without_repeats(docs(texts)).orderBy("doc_id").collect()]
    assert got[0] == texts[0] and got[1].startswith(words("c", 30)) and got[1].endswith(f"{words('d', 30)}.")
    # At either end of the part, fewer words than a drawn run has can stay.
    assert got[1].count("copied") <= 24 and 13 <= got[2].count("again") < 26 and 13 <= got[3].count("Hey") < 26


def test_empty_table(docs):
    assert without_repeats(docs(["a"]).where("false")).count() == 0


def test_rows_that_share_an_id_keep_their_own_text(spark):
    line, other = sentences("common", 4), sentences("other", 4)
    rows = [(1, line), (2, None), (2, f"{other}\n{line}"), (2, f"New words stand before it.\n{line}"), (3, other), (3, other)]
    got = sorted((r["doc_id"], r["text"]) for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r["text"])
    assert got == [(1, line), (2, "New words stand before it.\n"), (2, f"{other}\n")]
