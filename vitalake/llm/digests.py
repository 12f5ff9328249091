"""Document fingerprints: which buckets of hashed byte triplets are used more or less than others.

Every window of four bytes gives two triplets, hashed into 256 buckets. A
fingerprint holds, for each bucket, the quarter of the counts it falls into
(2 bits) and the text's length on a logarithmic scale. Small edits move few
buckets over a quartile, so the summed difference of two fingerprints says how
unlike the texts are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalake.llm.common import text_or_empty

BUCKETS = 256
#: Bytes of text handled at once by one Python worker; a longer text is counted in parts.
BLOCK_BYTES = 1 << 20
#: Largest difference of two fingerprints: 3 for each bucket and 96 for the lengths.
MOST = 3 * BUCKETS + 96


def _counts(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Triplets per text and bucket; ``data`` holds the texts' bytes, ``first`` where each begins, and the end."""
    total = np.zeros((len(first) - 1) * BUCKETS, np.int64)
    for start in range(0, len(data), BLOCK_BYTES):
        part = data[start : start + BLOCK_BYTES + 3].astype(np.uint32)
        if len(part) < 4:
            break
        at = np.arange(start, start + len(part) - 3)
        text = np.searchsorted(first, at, "right") - 1
        inside = at + 4 <= first[text + 1]
        for third, salt in ((2, 0x9E3779B1), (3, 0x85EBCA77)):
            mixed = (part[:-3] << 16 | part[1:-2] << 8 | part[third : len(part) - 3 + third]) * np.uint32(salt)
            mixed ^= mixed >> np.uint32(15)
            bucket = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(24)
            total += np.bincount((text * BUCKETS + bucket)[inside], minlength=len(total))
    return total.reshape(-1, BUCKETS)


def _pack(counts: np.ndarray, sizes: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal text: a byte for the length, then 2 bits a bucket."""
    quartiles = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, :, None] > quartiles[:, None, :]).sum(2).astype(np.uint8)
    packed = codes[:, 0::4] << 6 | codes[:, 1::4] << 4 | codes[:, 2::4] << 2 | codes[:, 3::4]
    scale = np.minimum(255, np.round(8 * np.log2(sizes + 1))).astype(np.uint8)
    return [row.tobytes().hex() for row in np.concatenate([scale[:, None], packed], axis=1)]


def fingerprints(texts: pa.Array) -> list[str]:
    """Fingerprints of an array of texts without nulls."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]] if len(texts) else np.empty(0, np.uint8)
    out: list[str] = []
    for i in range(0, len(texts), 1024):
        some = ends[i : i + 1025] - ends[0]
        out += _pack(_counts(data[some[0] : some[-1]], some - some[0]), np.diff(some))
    return out


def likeness(left: list[str], right: list[str]) -> np.ndarray:
    """1 for equal fingerprints, 0 for the largest difference there can be."""
    a, b = (np.frombuffer(bytes.fromhex("".join(x)), np.uint8).reshape(len(x), -1).astype(np.int64) for x in (left, right))
    apart = sum(np.abs((a[:, 1:] >> s & 3) - (b[:, 1:] >> s & 3)).sum(1) for s in (0, 2, 4, 6))
    return 1 - (apart + np.minimum(96, np.abs(a[:, 0] - b[:, 0]))) / MOST


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; null counts as empty."""

    @F.arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts), pa.string())

    return digest(F.coalesce(text, F.lit("")))


def _runs(docs: DataFrame, at: Column) -> tuple[np.ndarray, np.ndarray]:
    """Cut points that deal the ids into runs of about equal size, and the smallest id of each run."""
    runs = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select(at.alias("at"))
    cuts = np.unique(np.array(ids.approxQuantile("at", [i / runs for i in range(1, runs)], 0.25 / runs), np.float64))
    run = _run_of(cuts)
    firsts = ids.groupBy(run("at").alias("run")).agg(F.min("at").alias("first")).collect()
    return cuts, np.sort(np.array([r["first"] for r in firsts], np.int64))


def _run_of(cuts: np.ndarray):
    @F.arrow_udf("int")
    def run(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, ids.to_numpy(zero_copy_only=False).astype(np.float64), "right"), pa.int32())

    return run


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text`` and ``next_fingerprint``: those of the document with the next larger id.

    The document with the largest id is followed by the one with the smallest. The
    ids are dealt into runs by their quantiles and only ordered within a run; the
    first document of each run is also sent to the run before it.
    """
    at = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    cuts, firsts = _runs(docs, at)
    run = _run_of(cuts)
    runs_of_firsts = np.searchsorted(cuts, firsts.astype(np.float64), "right")

    @F.arrow_udf("int")
    def run_before(ids: pa.Array) -> pa.Array:
        """For the first id of a run the run before it, else -1."""
        values = ids.to_numpy(zero_copy_only=False).astype(np.int64)
        place = np.minimum(np.searchsorted(firsts, values), len(firsts) - 1)
        return pa.array(np.where(firsts[place] == values, runs_of_firsts[place - 1], -1), pa.int32())

    dealt = docs.withColumns({"_at": at}).withColumns({"_own": run("_at"), "_before": run_before("_at")})
    own = F.struct(F.col("_own").alias("run"), F.lit(False).alias("sent"))
    sent = F.struct(F.col("_before").alias("run"), F.lit(True).alias("sent"))
    dealt = dealt.withColumn("_place", F.explode(F.when(F.col("_before") < 0, F.array(own)).otherwise(F.array(own, sent))))
    following = Window.partitionBy("_place.run").orderBy("_place.sent", "_at", "text")
    found = dealt.withColumns({"next_text": F.lead("text").over(following), "next_fingerprint": F.lead("fingerprint").over(following)})
    return found.where(~F.col("_place.sent")).drop("_at", "_own", "_before", "_place")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited version of it, and say how alike they are.

    The edit replaces the last half of the characters by as many of the next
    document's first ones, or all it has. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next`` (0 to 1). A null text counts as empty; rows that share an id are
    ordered by text; a single document is its own next. An empty table gives no rows.
    """

    @F.arrow_udf("double")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(likeness(left.to_pylist(), right.to_pylist()) if len(left) else [], pa.float64())

    slim = docs.select("doc_id", text_or_empty().alias("text"))
    paired = with_next_text(slim.withColumn("fingerprint", fingerprint(F.col("text"))))
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    paired = paired.select("doc_id", n.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited"))
    paired = paired.withColumns({"edited_sha256": F.sha2("edited", 256), "edited_fingerprint": fingerprint(F.col("edited"))})
    return paired.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        alike("fingerprint", "edited_fingerprint").alias("near_edited"),
        alike("fingerprint", "next_fingerprint").alias("near_next"),
    )
