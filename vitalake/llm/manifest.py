"""A Merkle tree over the rows of a data set, and a proof for every row.

Each group of rows has a tree of its own, whose root is a leaf of the tree over all
groups. Every eight neighbours are hashed together until one node is left.

The trees are computed by time-forward processing: nodes are visited in the order of
their labels, level by level, and each sends its digest to its parent through a
priority queue ordered by label. Blocks of 4096 neighbours, four levels deep, are
climbed in one task each; what leaves a block goes through a stored table that Spark
deals and orders by label, which is the external part of the queue. A second sweep in
reverse order hands each node's proof to its children, down to the rows.
"""

from __future__ import annotations

import hashlib
import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalake.llm.common import saved

#: Nodes hashed together, and levels climbed within one task.
FAN, LEVELS = 8, 4
PROOF = "array<struct<before:string,after:string>>"


def record_digest(*values: Column) -> Column:
    """SHA-256, in lower-case hex, of a row's values: each as its UTF-8 length, a colon and the value, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a row's digest leads to with the digests of its proof."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _height(nodes: int) -> int:
    """How often neighbours are hashed together until one node is left."""
    height = 0
    while nodes > 1:
        nodes, height = -(-nodes // FAN), height + 1
    return height


def climb(digests: list[str], height: int) -> list[list[str]]:
    """Digests of each level above a block of neighbours, the block itself first."""
    levels: list[list[str]] = [digests, *([] for _ in range(height))]
    queue = [(1, i // FAN, i, d) for i, d in enumerate(digests)] if height else []
    while queue:
        level, label = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, label):
            children.append(heapq.heappop(queue)[3])
        digest = hashlib.sha256("".join(children).encode()).hexdigest()
        levels[level].append(digest)
        if level < height:
            heapq.heappush(queue, (level + 1, label // FAN, label, digest))
    return levels


def descend(levels: list[list[str]], above: list[dict]) -> list[list[dict]]:
    """The proof of each node of the lowest level, given that of the highest one."""
    given = [above]
    for nodes in reversed(levels[:-1]):
        brothers = [nodes[i - i % FAN : i - i % FAN + FAN] for i in range(len(nodes))]
        given = [
            [{"before": "".join(near[: i % FAN]), "after": "".join(near[i % FAN + 1 :])}, *given[i // FAN]] for i, near in enumerate(brothers)
        ]
    return given


def _numbered(nodes: DataFrame) -> DataFrame:
    """Replace ``place`` by ``at``, the position within the tree from 0, and add ``n``, the tree's number of nodes."""
    dealt = saved(nodes.repartitionByRange("tree", "place", "digest").withColumn("part", F.spark_partition_id()), "manifest-order")
    tree = Window.partitionBy("tree")
    sizes = dealt.groupBy("tree", "part").agg(F.count("*").alias("size"))
    before = (F.sum("size").over(tree.orderBy("part")) - F.col("size")).alias("before")
    sizes = sizes.select("tree", "part", before, F.sum("size").over(tree).alias("n"))
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy("place", "digest"))
    return dealt.withColumn("at", within).join(sizes, ["tree", "part"]).select("tree", (F.col("before") + F.col("at") - 1).alias("at"), "n", "digest", "row")


def _climbed(nodes: DataFrame) -> list[DataFrame]:
    """Nodes at every fourth level (``tree``, ``at``, ``n``, ``digest``), up to one for each tree."""

    def tops(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        n = block["n"][0].as_py()
        height = min(LEVELS, _height(n))
        return pa.table({
            "tree": [block["tree"][0].as_py()],
            "at": [block["at"][0].as_py() // FAN**LEVELS],
            "n": [-(-n // FAN**height)],
            "digest": climb(block["digest"].to_pylist(), height)[-1],
        })

    levels = [nodes]
    while len(levels) == 1 or levels[-1].where("n > 1").limit(1).count():
        block = F.floor(F.col("at") / FAN**LEVELS)
        found = levels[-1].select("tree", "at", "n", "digest").groupBy("tree", block.alias("block")).applyInArrow(tops, "tree string, at long, n long, digest string")
        levels.append(saved(found, "manifest-level"))
    return levels


def _proven(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Add ``proof``, ``subroot`` and ``root`` to the lowest nodes; ``roots`` holds them for each ``tree``."""

    def proofs(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        height = min(LEVELS, _height(block["n"][0].as_py()))
        found = descend(climb(block["digest"].to_pylist(), height), above["proof"][0].as_py())
        block = block.append_column("proof", pa.array(found, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))))
        for name in ("subroot", "root"):
            block = block.append_column(name, pa.array([above[name][0].as_py()] * len(block), pa.string()))
        return block

    added = ["proof", "subroot", "root"]
    given = roots.withColumn("at", F.lit(0).cast("long"))
    for nodes in reversed(levels[:-1]):
        schema = T.StructType([*nodes.schema.fields, *(given.schema[c] for c in added)])
        blocks = nodes.groupBy("tree", F.floor(F.col("at") / FAN**LEVELS).alias("block"))
        given = blocks.cogroup(given.select("tree", F.col("at").alias("block"), *added).groupBy("tree", "block")).applyInArrow(proofs, schema)
    return given


def manifest(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to every row.

    ``leaf`` names the column with a row's digest, ``group`` the column whose values have a tree of
    their own, ``order`` the column that orders a group's rows (ties by digest). ``subroot`` is the
    root of the group's tree and ``root`` that of the tree over all subroots, ordered by the group as
    text, null first. ``proof`` lists, from the row up to the root, the digests before and after the
    row's own branch. A tree of one row has that row's digest as its root. Existing columns of the
    three names are replaced, others stay; an empty table stays empty.

    Leave long columns out of ``rows``: only digests are needed, and every row is sorted.
    """
    rest = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    # An equals sign before each value makes null, which has none, the first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    nodes = rows.select(tree.alias("tree"), F.col(order).alias("place"), F.col(leaf).alias("digest"), F.struct(*rest).alias("row"))
    trees = _climbed(saved(_numbered(saved(nodes, "manifest-leaves")), "manifest-nodes"))
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest", F.struct(F.col("tree").alias("of")).alias("row"))
    over = _climbed(saved(_numbered(subroots), "manifest-subroots"))
    top = over[-1].select("tree", F.array().cast(PROOF).alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    roots = _proven(over, top).select(F.col("row.of").alias("tree"), "proof", F.col("digest").alias("subroot"), "root")
    return _proven(trees, saved(roots, "manifest-roots")).select("row.*", "subroot", "root", "proof")
