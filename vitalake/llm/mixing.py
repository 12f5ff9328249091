"""Mixing of sources to target weights, budgeted over a domain-language-source tree.

The token budget flows down the tree by weight. A node that holds less than its
share is filled up and what it lacks goes to its siblings; only when all
children of a node are full does the shortage reach the node's own siblings.
Each leaf then gives whole passes ("epochs") over its documents and, of the last
pass, the longest prefix that fits, in an order drawn anew from the seed for
every pass.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.llm.common import saved, text_or_empty

LEVELS = ("domain", "language", "origin")


def word_count(text: Column) -> Column:
    """Words separated by white space; 0 for an empty text."""
    return F.size(F.filter(F.split(text, r"\s+"), lambda w: w != "")).cast("long")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    """Weight of a node's name at one level; names without an entry weigh 1."""
    known = weights.get(level, {})
    if not known:
        return F.lit(1.0)
    pairs = [F.lit(x) for name, w in known.items() for x in (name, float(w))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(level)), F.lit(1.0))


def leaf_budgets(
    leaves: DataFrame,
    total: float,
    weights: Mapping[str, Mapping[str, float]],
    max_epochs: int,
) -> DataFrame:
    """Share a token budget among leaves; adds ``budget``.

    ``leaves`` has one row per leaf: the three level columns, ``n_docs`` and
    ``tokens``. A leaf can give at most ``max_epochs`` times its tokens. Among
    siblings the budget rises like water in vessels as wide as their weights:
    the level is the largest of the levels that follow from filling the first
    0, 1, 2, ... siblings, ordered by capacity per weight.
    """
    nodes = leaves.withColumn("capacity", F.col("tokens") * F.lit(float(max_epochs)))
    given = None
    above: list[str] = []
    for level in LEVELS:
        here = [*above, level]
        children = nodes.groupBy(*here).agg(F.sum("capacity").alias("capacity")).withColumn("weight", _weight(level, weights))
        children = children.join(given, above) if above else children.withColumn("budget", F.lit(float(total)))
        family = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
        fullness = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(float("inf")))
        first = family.orderBy(fullness, level)
        children = (
            children.withColumn("filled", F.sum("capacity").over(first) - F.col("capacity"))
            .withColumn("width", F.sum("weight").over(family) - F.sum("weight").over(first) + F.col("weight"))
            .withColumn("level_here", F.when(F.col("width") > 1e-12, (F.col("budget") - F.col("filled")) / F.col("width")))
            .withColumn("height", F.max("level_here").over(family))
        )
        given = children.select(*here, F.greatest(F.lit(0.0), F.least("capacity", F.col("weight") * F.coalesce("height", F.lit(0.0)))).alias("budget"))
        above = here
    return leaves.join(given, list(LEVELS))


def mix(
    docs: DataFrame,
    domain: Column,
    weights: Mapping[str, Mapping[str, float]],
    share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 17,
    tokens: Column | None = None,
) -> DataFrame:
    """Documents drawn to the target weights, one row per document and epoch.

    docs: ``doc_id``, ``text``, ``lang``, ``source`` and any other columns.
    domain: the domain of a row, from its columns.
    weights: per level (``domain``, ``language``, ``origin``) the relative
        weight of each name; names that are not listed weigh 1, a weight of 0
        leaves a node out.
    share: the budget as a share of all tokens in ``docs``.
    max_epochs: how often a document can be repeated at most.
    tokens: token count of a row; words of the text if not given.

    Returns the columns of ``docs`` and ``mix_epoch`` (from 0). Null names count as
    the name ``unknown``; a null text has no tokens. Documents without tokens
    come along in every whole pass. Equal rows are drawn alike. An empty
    table gives an empty result.
    """
    named = {
        "domain": F.coalesce(domain.cast("string"), F.lit("unknown")),
        "language": F.coalesce(F.col("lang"), F.lit("unknown")),
        "origin": F.coalesce(F.col("source"), F.lit("unknown")),
    }
    counted = tokens if tokens is not None else word_count(text_or_empty())
    slim = saved(docs.select("doc_id", *(c.alias(k) for k, c in named.items()), counted.alias("tokens")), "mix-tokens")
    leaves = slim.groupBy(*LEVELS).agg(F.count("*").alias("n_docs"), F.sum("tokens").cast("double").alias("tokens"))
    leaves = saved(leaves, "mix-leaves")
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0.0)).alias("t")).first()["t"] * share
    plan = leaf_budgets(leaves, total, weights, max_epochs)
    # A budget a hair under a whole number of epochs, from rounding, counts as whole.
    plan = plan.withColumn("whole", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(F.lit(1)))
    plan = plan.withColumn("left", F.greatest(F.lit(0.0), F.col("budget") - F.col("whole") * F.col("tokens")))
    plan = saved(plan.select(*LEVELS, "n_docs", "whole", "left"), "mix-plan")

    # The prefix of the last epoch: bins of about a thousand documents in drawn
    # order are summed first, so only the bin where the budget ends is sorted.
    turn = F.xxhash64(F.lit(seed), F.col("whole"), F.col("doc_id"))
    bin_no = F.floor((F.shiftrightunsigned(turn, 11) / F.lit(float(1 << 53))) * F.ceil(F.col("n_docs") / 1000))
    drawn = slim.join(plan, list(LEVELS)).where(F.col("left") > 0).withColumn("turn", turn).withColumn("bin", bin_no)
    bins = drawn.groupBy(*LEVELS, "bin", "left").agg(F.sum("tokens").alias("bin_tokens"))
    in_order = Window.partitionBy(*LEVELS).orderBy("bin")
    bins = bins.withColumn("before", F.sum("bin_tokens").over(in_order) - F.col("bin_tokens"))
    last = bins.where((F.col("before") <= F.col("left")) & (F.col("before") + F.col("bin_tokens") > F.col("left")))
    within = Window.partitionBy(*LEVELS).orderBy("key")
    key = F.struct(F.shiftrightunsigned("turn", 11).alias("turn"), F.col("doc_id"))
    ends = (
        drawn.join(last.select(*LEVELS, "bin", "before"), [*LEVELS, "bin"])
        .withColumn("key", key)
        .withColumn("over", F.col("before") + F.sum("tokens").over(within) > F.col("left"))
        .where("over")
        .groupBy(*LEVELS)
        .agg(F.min("key").alias("end"))
    )
    plan = saved(plan.join(ends, list(LEVELS), "left"), "mix-ends")

    own = docs.withColumn("_mix", F.struct(*(c.alias(k) for k, c in named.items())))
    rules = plan.select(F.struct(*LEVELS).alias("_mix"), F.struct("whole", "left", "end").alias("_rule"))
    rule = F.col("_rule")
    place = F.struct(F.shiftrightunsigned(F.xxhash64(F.lit(seed), rule["whole"], F.col("doc_id")), 11).alias("turn"), F.col("doc_id"))
    partial = (rule["left"] > 0) & (rule["end"].isNull() | (place < rule["end"]))
    copies = rule["whole"] + F.when(partial, 1).otherwise(0)
    return (
        own.join(rules, "_mix")
        .withColumn("_copies", copies.cast("int"))
        .where("_copies > 0")
        .withColumn("mix_epoch", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
        .select(*(c for c in docs.columns if c != "mix_epoch"), "mix_epoch")
    )
