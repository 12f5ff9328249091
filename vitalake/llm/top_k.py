"""Exact search for the vectors with the highest inner products.

Components are whole numbers. The postings of a block of vectors (one for each
vector and dimension) are put into two segments by the size of their component,
and the one with the larger components is scored first. What the other can still
add is at most the product of the norms. So scoring ends where few vectors could
still be among the best, and those are scored exactly; elsewhere the second
segment is added, after which all scores are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that meet in one task.
VECTORS, QUERIES = 8192, 4096
#: Queries and vectors scored at once, the share of postings in the second segment, and the
#: largest share of possible members that are scored one by one instead of by that segment.
TOGETHER, ALONGSIDE, SMALL, FEW = 256, 2048, 0.25, 0.02


def whole_numbers(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``v``, the components as floor(scale * x); vectors that are null or have a null, NaN or infinite component are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(F.col("embedding").isNotNull() & usable).select("vec_id", parts.alias("v"))


def segments(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The postings with the larger components, and the rest; both with zeros for the other's."""
    size = np.abs(vectors)
    large = size > (np.quantile(size, SMALL) if size.size else 0)
    return np.where(large, vectors, 0), np.where(large, 0, vectors)


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and scores of each query's ``k`` best vectors other than itself, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")  # so that a later vector loses a tie
    ids, vectors = ids[order], vectors[order]
    most = float(np.abs(queries).sum(1).max(initial=0)) * float(np.abs(vectors).max(initial=0))
    # The narrowest numbers that hold every score exactly.
    kind, never = (np.float32, -np.inf) if most < 1 << 24 else (np.float64, -np.inf) if most < 1 << 53 else (np.int64, np.iinfo(np.int64).min // 2)
    first, second = (part.astype(kind) for part in segments(vectors))
    rest = np.linalg.norm(second.astype(np.float64), axis=1)
    found = []
    for i in range(0, len(queries), TOGETHER):
        own, asked = query_ids[i : i + TOGETHER], queries[i : i + TOGETHER]
        some, norm = asked.astype(kind), np.linalg.norm(asked.astype(np.float64), axis=1)
        top = tuple(np.empty(0, np.int64) for _ in range(3))  # row, vector and score of the best so far
        floor = np.full(len(some), never, kind)  # a score that a further vector has to exceed
        for j in range(0, len(ids), ALONGSIDE):
            part = slice(j, j + ALONGSIDE)
            scores = some @ first[part].T
            starts, ends = np.searchsorted(ids[part], own, "left"), np.searchsorted(ids[part], own, "right")
            for row in np.flatnonzero(starts < ends):
                scores[row, starts[row] : ends[row]] = never
            left = (norm[:, None] * rest[None, part] * 1.001 + 2).astype(kind)  # rounded up
            row, column = np.nonzero(scores + left > floor[:, None])
            if len(row) <= FEW * scores.size:
                exact = np.einsum("ij,ij->i", asked[row], vectors[j + column])
                exact[scores[row, column] == never] = np.iinfo(np.int64).min
            else:
                scores += some @ second[part].T
                if scores.shape[1] > k:
                    least = np.partition(scores, -k, axis=1)[:, -k]
                    row, column = np.nonzero((scores > floor[:, None]) & (scores >= least[:, None]) & (scores > never / 2))
                else:
                    row, column = np.nonzero((scores > floor[:, None]) & (scores > never / 2))
                exact = scores[row, column].astype(np.int64)
            keep = exact > np.iinfo(np.int64).min
            row, column, exact = (np.concatenate(x) for x in zip(top, (row[keep], j + column[keep], exact[keep]), strict=True))
            ranked = np.lexsort((column, -exact, row))
            rank = np.arange(len(row)) - np.searchsorted(row[ranked], row[ranked])
            ranked, rank = ranked[rank < k], rank[rank < k]
            top = row[ranked], column[ranked], exact[ranked]
            full = rank == k - 1
            floor[top[0][full]] = top[2][full]
        found.append((own[top[0]], ids[top[1]], top[2]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width)[None, :] < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For every query its ``k`` vectors with the highest inner product.

    Both frames hold ``vec_id`` and ``v``, a list of whole numbers. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores are ordered
    by ``vec_id``. A vector is no result for a query of the same id. Where lengths differ, missing
    components count as 0. With fewer than ``k`` other vectors all are returned.

    Blocks of queries meet blocks of vectors, each pair in a task of its own, so
    memory is bounded at any size.
    """
    blocks = max(1, -(-vectors.count() // VECTORS))
    groups = max(1, -(-queries.count() // QUERIES))
    spread = lambda salt, n: F.pmod(F.xxhash64(F.lit(salt), F.col("vec_id")), F.lit(n)).cast("int")
    left = queries.withColumns({"group": spread("group", groups), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    right = vectors.withColumns({"block": spread("block", blocks), "group": F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))})

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(asked) or not len(held):
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        width = max(int(np.diff(c.combine_chunks().offsets.to_numpy()).max()) for c in (asked["v"], held["v"]))
        found = best(_matrix(asked["v"], width), asked["vec_id"].to_numpy(), _matrix(held["v"], width), held["vec_id"].to_numpy(), k)
        return pa.table(dict(zip(names, found, strict=True)))

    near = left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
