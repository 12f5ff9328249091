"""Placement of documents on shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a table of prime
size. The shards take turns claiming their next free slot until the table is
full, so each holds almost the same number of slots, and adding or removing a
shard moves few others. A document's slot is its hashed id modulo the table
size: one lookup in a small broadcast table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def fill_slots(shards: Sequence[str], size: int) -> list[int]:
    """For each slot the index of its shard. ``size`` must be prime and at least the number of shards."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be given and distinct")
    if not _is_prime(size) or size < len(shards):
        raise ValueError("the table size must be a prime, at least the number of shards")
    steps = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        steps.append((int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:16], "big") % (size - 1) + 1 if size > 2 else 1))
    slots, nexts, free = [-1] * size, [0] * len(shards), size
    while free:
        for i, (offset, skip) in enumerate(steps):
            while slots[place := (offset + nexts[i] * skip) % size] >= 0:
                nexts[i] += 1
            slots[place] = i
            free -= 1
            if not free:
                break
    return slots


def slot_table(spark: SparkSession, shards: Sequence[str], size: int) -> DataFrame:
    """The filled table as rows of ``slot`` and ``shard``."""
    names = F.split(F.lit("\n".join(shards)), "\n")
    filled = F.split(F.lit(",".join(map(str, fill_slots(shards, size)))), ",")
    return spark.range(1, numPartitions=1).select(F.posexplode(filled).alias("slot", "i")).select("slot", F.element_at(names, F.col("i").cast("int") + 1).alias("shard"))


def place(docs: DataFrame, shards: Sequence[str], size: int = 65_537, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` to every row, by its key.

    The lookup table has ``size`` rows whatever the data, so it is broadcast.
    Equal keys go to the same shard; a null key counts as one more key value. An
    existing column ``shard`` is replaced; an empty table stays empty.
    """
    table = slot_table(docs.sparkSession, shards, size).select(F.col("slot").alias("_slot"), F.col("shard").alias("_shard"))
    placed = docs.withColumn("_slot", F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(size)).cast("int"))
    return placed.join(F.broadcast(table), "_slot", "left").withColumn("shard", F.col("_shard")).drop("_slot", "_shard")
