"""Personal data in texts, found by labelers that vote and a classifier trained on their agreement.

Base patterns find e-mail addresses, IP addresses, payment cards and phone
numbers, and every match that passes its check is a span. Wider patterns find
further candidates, such as spelled-out addresses and local phone numbers. Three
kinds of labelers vote on all of them: form (patterns and checks), gazetteers
(endings of host names, card issuers, dialling codes) and the words around.
Expectation-maximisation estimates from the counts of votes how reliable each labeler is,
and a logistic classifier trained on the resulting probabilities decides which of
the further candidates become spans. All work on texts is done by built-in functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.common import saved, text_or_empty

KINDS = ("email", "ip", "card", "phone")
#: A match starts where no character of its first part stands before it, or where the last match ended.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:(?<![0-9])|\G)[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WIDER = {
    "email": r"(?i)(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:[\[(]dot[\])]|\.) ?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+(-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])",
}
#: Public endings of host names, first digits of card issuers, and words that speak for or against a kind.
ENDINGS = "com org net edu gov int info biz io de fr es it nl uk eu us ca au at ch be pt pl se no dk fi ie jp cn in br mx ar cl co".split()
ISSUERS = "^(?:4|5[1-5]|2[2-7]|3[47]|3[0689]|35|6)"
FOR = {"email": "mail|contact|write", "ip": "ip|host|server|address", "card": "card|visa|credit|payment", "phone": "tel|phone|call|fax|mobile"}
AGAINST = "version|release|isbn|order|invoice|token|build|serial|section"
CONTEXT = 24


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often and in whatever loops it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _totals(sizes: Column) -> Column:
    """Running totals of an array, from 0 on; one element longer than the array.

    Blocks of 256 are summed on their own, so that long arrays aren't copied for every element.
    """
    scan = lambda a: F.aggregate(a, F.array(F.lit(0).cast("long")), lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x))
    last = F.floor((F.size(sizes) - 1) / 256).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda i: scan(F.slice(sizes, i * 256 + 1, 256)))
    ends = lambda blocks: scan(F.transform(blocks, lambda b: F.element_at(b, -1)))
    moved = lambda blocks, before: F.transform(blocks, lambda b, i: _once(F.get(before, i), lambda a: F.transform(F.slice(b, 1, F.size(b) - 1), lambda x: x + a)))
    return _once(blocks, lambda blocks: _once(ends(blocks), lambda before: F.flatten(moved(blocks, before))))


def _passes(kind: str, match: Column) -> Column:
    """The check a base match has to pass."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        part = lambda p: F.ltrim(p, F.lit("0"))
        return F.forall(F.split(match, r"\."), lambda p: (F.length(part(p)) < 3) | ((F.length(part(p)) == 3) & (part(p) <= "255")))
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _found(text: Column, kind: str, pattern: str, base: bool) -> Column:
    """Matches of a pattern with offsets in characters and the text around them."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint,match:string,before:string,after:string,base:boolean,wider:boolean>>")

    def located(found: Column, gaps: Column) -> Column:
        sizes = F.transform(found, lambda m, i: (F.char_length(m) + F.char_length(F.get(gaps, i))).cast("long"))
        return _once(_totals(sizes), lambda starts: placed(found, gaps, starts))

    def placed(found: Column, gaps: Column, starts: Column) -> Column:
        return F.transform(
            found,
            lambda m, i: F.struct(
                (F.get(starts, i) + F.char_length(F.get(gaps, i))).alias("start"),
                F.lit(KINDS.index(kind)).alias("kind"),
                (F.get(starts, i) + F.char_length(F.get(gaps, i)) + F.char_length(m)).alias("end"),
                m.alias("match"),
                F.right(F.get(gaps, i), F.lit(CONTEXT)).alias("before"),
                F.left(F.get(gaps, i + 1), F.lit(1)).alias("after"),
                (_passes(kind, m) if base else F.lit(False)).alias("base"),
                F.lit(not base).alias("wider"),
            ),
        )

    return _once(matches, lambda m: F.when(F.size(m) > 0, _once(F.split(text, pattern, -1), lambda g: located(m, g))).otherwise(none))


def candidates(text: Column) -> Column:
    """All matches of the base and wider patterns; ``base`` marks the ones that are spans in any case.

    A wider match that overlaps a base span is left out.
    """
    base = F.concat(*(_found(text, kind, BASE[kind], True) for kind in KINDS))
    wider = F.concat(*(_found(text, kind, pattern, False) for kind, pattern in WIDER.items()))
    apart = lambda w, found: ~F.exists(found, lambda b: b["base"] & (b["start"] < w["end"]) & (w["start"] < b["end"]))
    return _once(base, lambda found: F.concat(found, F.filter(wider, lambda w: apart(w, found))))


def votes(c: Column) -> Column:
    """The labelers' votes on a candidate: 1 for, -1 against, 0 for none."""
    digits = F.regexp_replace(c["match"], "[^0-9]", "")
    kind = lambda name: c["kind"] == KINDS.index(name)
    near = F.lower(c["before"])
    ending = F.lower(F.regexp_extract(c["match"], r"([A-Za-z0-9-]+)$", 1))
    shape = F.when(c["base"], 1).when(kind("email") | (kind("phone") & F.length(digits).between(10, 15)), 0).otherwise(-1)
    listed = (
        F.when(kind("email"), F.when(ending.isin(ENDINGS), 1).otherwise(-1))
        .when(kind("card"), F.when(digits.rlike(ISSUERS), 1).otherwise(-1))
        .when(kind("ip"), F.when(c["match"].rlike(r"^(?:0|127|255)\."), -1).otherwise(0))
        .otherwise(F.when(digits.rlike("^0{3}|^(.)\\1+$"), -1).otherwise(0))
    )
    speaks = reduce(lambda a, k: a | (kind(k) & near.rlike(rf"\b(?:{FOR[k]})")), KINDS, F.lit(False))
    context = F.when(near.rlike(rf"\b(?:{AGAINST})\b"), -1).when(speaks, 1).otherwise(0)
    alone = F.when(near.rlike(r"[a-z0-9]$") | c["after"].rlike("[A-Za-z0-9]"), -1).otherwise(0)
    return F.array(shape, listed, context, alone).cast("array<int>")


def reliabilities(counts: dict[tuple[int, ...], float], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a candidate with given votes is personal data, by expectation-maximisation.

    Each labeler has its own chance of each vote on true and on false candidates,
    estimated from all candidates at once.
    """
    if not counts:
        return {}
    labelers = range(len(next(iter(counts))))
    chance = {(i, v, y): {0: 0.4, 1: 0.5, -1: 0.1}[v if y else -v] for i in labelers for v in (-1, 0, 1) for y in (0, 1)}
    prior, found = 0.5, {}
    for _ in range(rounds):
        for pattern in counts:
            odds = [p * math.prod(chance[i, v, y] for i, v in enumerate(pattern)) for y, p in ((0, 1 - prior), (1, prior))]
            found[pattern] = odds[1] / sum(odds)
        # One count for each expected vote keeps rare votes from certainty.
        weight = [2 + sum(n * abs(1 - y - found[p]) for p, n in counts.items()) for y in (0, 1)]
        prior = weight[1] / sum(weight)
        for i in labelers:
            for y in (0, 1):
                own = {v: {0: 0.8, 1: 1.0, -1: 0.2}[v if y else -v] + sum(n * abs(1 - y - found[p]) for p, n in counts.items() if p[i] == v) for v in (-1, 0, 1)}
                chance |= {(i, v, y): own[v] / sum(own.values()) for v in own}
    return found


def classifier(counts: dict[tuple[int, ...], float], chances: dict[tuple[int, ...], float], rounds: int = 400) -> list[float]:
    """Weights of a logistic span classifier: a constant, then one weight for each labeler's vote."""
    size = len(next(iter(counts), (0, 0, 0, 0))) + 1
    weights, total = [0.0] + [1.0] * (size - 1), sum(counts.values()) or 1
    for _ in range(rounds):
        slope = [0.001 * w for w in weights]
        for pattern, n in counts.items():
            row = (1, *pattern)
            wrong = 1 / (1 + math.exp(-sum(w * x for w, x in zip(weights, row, strict=True)))) - chances[pattern]
            slope = [s + wrong * x * n / total for s, x in zip(slope, row, strict=True)]
        weights = [w - s for w, s in zip(weights, slope, strict=True)]
    return weights


def fit(found: DataFrame) -> list[float]:
    """Train the span classifier on all candidates of ``found``, a frame with a column ``candidates``.

    Only the counts of the 81 possible vote patterns reach the driver.
    """
    voted = found.select(F.explode("candidates").alias("c")).select(votes(F.col("c")).alias("votes"))
    counts = {tuple(r["votes"]): float(r["count"]) for r in voted.groupBy("votes").count().collect()}
    return classifier(counts, reliabilities(counts))


def spans(found: Column, weights: list[float]) -> Column:
    """Start, kind, end and ``base`` of the spans among candidates, by start and then kind."""

    def likely(c: Column) -> Column:
        v = votes(c)
        return reduce(lambda a, i: a + F.lit(weights[i + 1]) * F.get(v, i), range(len(weights) - 1), F.lit(weights[0])) > 0

    # A match that failed its check stays dropped.
    kept = F.filter(found, lambda c: c["base"] | (c["wider"] & likely(c)))
    return F.array_sort(F.array_distinct(F.transform(kept, lambda c: F.struct(c["start"], c["kind"], c["end"], c["base"]))))


def listed(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row; a null or empty text has none, and rows are kept as they repeat."""
    found = saved(docs.select("doc_id", candidates(text_or_empty()).alias("candidates")), "personal-data")
    return found.select("doc_id", spans(F.col("candidates"), fit(found)).alias("spans"))


def redact(text: Column, found: Column) -> Column:
    """The text with every span replaced by its kind in square brackets; overlapping spans go together, as the kind of the first."""
    name = lambda s: F.element_at(F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS)), s["kind"] + 1)
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int"))
        done = F.struct(s["end"].alias("at"), F.concat(acc["parts"], F.array(gap, name(s))).alias("parts"))
        longer = F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["parts"].alias("parts"))
        return F.when(s["start"] >= acc["at"], done).otherwise(longer)

    rest = lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(text, (acc["at"] + 1).cast("int"), F.char_length(text)))
    return _once(found, lambda spans: F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, rest)).otherwise(text))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """All rows with the personal data in ``text`` replaced by its kind; null texts stay null."""
    found = candidates(text_or_empty())
    weights = fit(docs.select(found.alias("candidates")))
    return docs.withColumn("text", redact(F.col("text"), spans(found, weights)))
