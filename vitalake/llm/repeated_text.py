"""Removal of passages that an earlier document already has.

Texts are cut into units: whole lines, the sentences within them, and drawn runs
of words within long sentences, for copied passages that begin or end inside
one. Equal units are found by hash over the whole corpus; the first in document
order stays, and all later ones go.
"""

from __future__ import annotations

import re
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.common import saved

LINE = re.compile(r"\s*[^\n]*\n*")
SENTENCE = re.compile(r"\s*[^.!?\n]*[.!?\n]*\s*")
WORD = re.compile(r"\S+")
#: A shorter sentence, such as an abbreviation, only goes with its line or with the sentence beside it.
UNIT_WORDS = 4
#: Words in a drawn run. One of this many neighbouring runs is drawn at least, so a copied part of twice the length has one.
RUN_WORDS = 13


def _version() -> Column:
    """Tells texts with the same id apart; a null text has none."""
    return F.when(F.col("text").isNotNull(), F.xxhash64("text"))


def _digest(words: list[str]) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(words)) - (1 << 63)


def _runs(text: str, start: int, end: int, words: list[str]) -> dict[tuple[int, int], int]:
    """Runs of words in a sentence, drawn by their first word so that equal parts of two sentences have the same ones."""
    first = {max(words[i : i + RUN_WORDS]) for i in range(len(words) - 2 * RUN_WORDS + 2)}
    if not first:
        return {}
    places = [*(m.start() for m in WORD.finditer(text, start, end)), end]
    drawn = (i for i in range(len(words) - RUN_WORDS + 1) if words[i] in first)
    return {(places[i], places[i + RUN_WORDS]): _digest(words[i : i + RUN_WORDS]) for i in drawn}


def units(text: str) -> list[tuple[int, int, int]]:
    """Start, end and hash of each unit, which may overlap; case and spacing don't count."""
    found: dict[tuple[int, int], int] = {}
    for line in LINE.finditer(text):
        words = line[0].lower().split()
        if not words:
            continue
        found[line.span()] = _digest(words)
        start, short, last = line.start(), [], None
        for match in SENTENCE.finditer(text, *line.span()):
            words = match[0].lower().split()
            if len(words) < UNIT_WORDS:
                short += words
                continue
            found[match.span()] = _digest(words)
            if short:
                found[start, match.end()] = _digest(short + words)
                found |= _runs(text, start, match.start(), text[start : match.start()].lower().split())
            found |= _runs(text, *match.span(), words)
            start, short, last = match.end(), [], (match.start(), words)
        # Many short sentences in a row are searched like a long one.
        found |= _runs(text, start, line.end(), text[start : line.end()].lower().split())
        if short and last:
            found[last[0], line.end()] = _digest(last[1] + short)
    return [(*span, digest) for span, digest in found.items()]


UNITS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("digest", pa.int64())]))
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _units(texts: pa.Array) -> pa.Array:
    """The units of every text, as a list of structs."""
    found = [units(text.as_py()) for text in texts]
    columns = [pa.array([row[i] for rows in found for row in rows], f.type) for i, f in enumerate(UNITS.value_type)]
    ends = [0, *accumulate(map(len, found))]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(UNITS.value_type)))


def passages(found: list[dict]) -> list[dict]:
    """Join units that touch or overlap; they come in order of their start."""
    out: list[dict] = []
    for unit in found:
        if out and unit["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], unit["end"])
        else:
            out.append(dict(unit))
    return out


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` and ``removed``, the passages that occur earlier, for each text that has any.

    ``removed`` lists start and end (exclusive) in characters of the original
    text. Earlier means a smaller ``doc_id``, then a smaller ``version`` (the text's
    hash, which tells rows with the same id apart), then a smaller start. Equal rows count as
    one. Null and empty texts have no passages.
    """

    @F.arrow_udf("array<struct<start:int,end:int>>")
    def joined(lists: pa.Array) -> pa.Array:
        return pa.array([passages(x) for x in lists.to_pylist()], SPANS)

    split = F.arrow_udf(_units, "array<struct<start:int,end:int,digest:bigint>>")
    rows = docs.where(F.col("text").isNotNull()).select("doc_id", _version().alias("version"), F.explode(split("text")).alias("unit"))
    rows = saved(rows.select("doc_id", "version", "unit.*"), "text-units")
    firsts = rows.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "version", "start", "end")).alias("first")).where("n > 1")
    # Stored before the join, so that Spark can split the rows of a very common unit over several tasks.
    firsts = saved(firsts, "text-firsts")
    # In a text that repeats a few words over and over, equal runs overlap; those that reach into the first one stay.
    later = rows.join(firsts, "digest").where((F.struct("doc_id", "version") != F.struct("first.doc_id", "first.version")) | (F.col("start") >= F.col("first.end")))
    listed = later.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("found"))
    return listed.select("doc_id", "version", joined("found").alias("removed"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """All documents, with repeated passages cut out of ``text`` and listed in ``removed``.

    ``removed`` holds offsets in the original text and is empty where nothing was
    cut; such texts, null included, stay as they are.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts, lists, strict=True):
            text, kept, at = text.as_py(), [], 0
            for span in spans.as_py() or ():
                kept.append(text[at : span["start"]])
                at = span["end"]
            out.append(text if not at else "".join([*kept, text[at:]]))
        return pa.array(out, pa.string())

    found = repeated_passages(docs).withColumnsRenamed({"removed": "_removed", "version": "_version"})
    both = docs.drop("removed").withColumn("_version", _version()).join(found, ["doc_id", "_version"], "left")
    none = F.array().cast("array<struct<start:int,end:int>>")
    both = both.withColumns({"text": cut("text", "_removed"), "removed": F.coalesce("_removed", none)})
    return both.select(*(c for c in docs.columns if c != "removed"), "removed")
